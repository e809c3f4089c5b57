"""Streaming jobs on late, repeated and unreadable deliveries."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from docketframe import schemas
from docketframe.streaming import jobs

NEWEST = datetime(2024, 5, 31)


def deliver(spark, source, captures):
    """Made-up failed captures, as (id, attempt, age in days)."""
    rows = [
        (i, "D-1", "/comment/1", None, None, attempt, 500, None, NEWEST - timedelta(days=age), NEWEST)
        for i, attempt, age in captures
    ]
    spark.createDataFrame(rows, schemas.CAPTURES).coalesce(1).write.mode("append").parquet(source)


def test_late_captures_stay_and_repeated_ones_go(spark, tmp_path):
    source, clean, alerts = (str(tmp_path / name) for name in ("source", "clean", "alerts"))
    for captures in ([(1, 1, 0), (2, 2, 0), (2, 2, 0)], [(3, 3, 30), (1, 1, 0)], [(3, 3, 30)]):
        deliver(spark, source, captures)
        jobs.dedup_captures(spark, source, clean, f"{clean}-state")
        jobs.retry_alerts(spark, source, alerts, f"{alerts}-state")
    found = jobs.read_clean_captures(spark, clean)
    assert found.columns == schemas.CAPTURES.names
    assert sorted(r.capture_id for r in found.collect()) == [1, 2, 3]
    assert [tuple(r) for r in jobs.read_exhausted_urls(spark, alerts).collect()] == [("/comment/1", "D-1", 3)]


def test_unreadable_earlier_output_fails_the_batch(spark, tmp_path):
    batch = spark.createDataFrame([(1,)], "capture_id long")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs._unseen(batch, str(tmp_path / "missing"), 1, "capture_id").collect()


PAGE = '<main id="mainContent"></main>'


def made_up_captures(seed):
    """Comment pages fetched several times, with late, repeated, failed and unlisted ones, in order of arrival."""
    pick = random.Random(seed)
    rows = []
    for i in range(150):
        fetched = NEWEST - timedelta(hours=pick.randint(0, 200))
        arrived = fetched + timedelta(hours=pick.choice([0, 1, 24, 25, 300]))
        url = f"/comment/{pick.randint(0, 25)}"
        rows.append((i, f"D-{pick.randint(0, 2)}", url, None, None, pick.randint(1, 4), 200, pick.choice([PAGE, PAGE, "", None]), fetched, arrived))
        if i % 7 == 0:
            rows.append(rows[-1])
    return sorted(rows, key=lambda r: r[9])


@pytest.mark.parametrize("deliveries", [1, 3, 20])
def test_counts_and_alerts_do_not_depend_on_deliveries(spark, tmp_path, deliveries):
    source, activity, alerts = (str(tmp_path / name) for name in ("source", "activity", "alerts"))
    rows = made_up_captures(4)
    listed = spark.createDataFrame([(f"/comment/{n}",) for n in [*range(20), 3, 99]], "url string")
    runs = min(deliveries, 3)
    for run in range(runs):
        for part in range(run, deliveries, runs):
            size = -(-len(rows) // deliveries)
            some = spark.createDataFrame(rows[part * size : (part + 1) * size], schemas.CAPTURES)
            some.coalesce(1).write.mode("append").parquet(source)
        jobs.docket_activity(spark, source, listed, activity, f"{activity}-state", files_per_batch=1)
        jobs.retry_alerts(spark, source, alerts, f"{alerts}-state", files_per_batch=1)

    chosen, tries = {}, defaultdict(dict)
    for i, docket, url, _, _, attempt, _, html, fetched, arrived in rows:
        if attempt <= 3:
            tries[url][i] = attempt, bool(html)
            if html and int(url[9:]) < 20:
                choice = (attempt, fetched, i, docket, arrived - fetched > timedelta(hours=24))
                chosen[url] = min(chosen.get(url, choice), choice)
    wanted = defaultdict(lambda: [0, 0])
    for _, fetched, _, docket, late in chosen.values():
        wanted[docket, fetched.date()][0] += 1
        wanted[docket, fetched.date()][1] += late
    found = jobs.read_docket_activity(spark, activity).withColumn("day", F.to_date("window_start")).collect()
    assert {(r.docket_id, r.day): [r.comments, r.late] for r in found} == wanted
    failed = {u: len(t) for u, t in tries.items() if {a for a, _ in t.values()} == {1, 2, 3} and not any(ok for _, ok in t.values())}
    assert {r.url: r.attempts for r in jobs.read_exhausted_urls(spark, alerts).collect()} == failed


def test_one_wrong_future_time_hides_no_later_capture(spark, tmp_path):
    source, rates = str(tmp_path / "source"), str(tmp_path / "rates")
    for captures in ([(1, 1, -4000)], [(2, 1, 0), (3, 2, 30)], [(2, 1, 0)]):
        deliver(spark, source, captures)
        jobs.capture_rates(spark, source, rates, f"{rates}-state")
    assert sum(r.captures for r in jobs.read_capture_rates(spark, rates).collect()) == 3
