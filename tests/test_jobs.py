"""Write jobs, round trips and harvest laws on the sample tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from docketframe import jobs
from docketframe.plans.comments import comment_table, comments_per_docket, merge_into_comment_table
from docketframe.plans.harvest import Harvest
from docketframe.plans.sections import section_retrieval
from docketframe.sources.tables import read_captures


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def built(spark, sample_dir):
    return Harvest(read_captures(spark, sample_dir))


def test_harvest_laws(built):
    counts = built.counts.collect()
    assert counts, "the sample holds listings"
    for r in counts:
        assert r.listed == r.rejected + r.completed + r.failed
        assert r.listed <= r.declared
    accepted = {(r.listing_id, r.seq) for r in built.listing.accepted.collect()}
    done = [(r.listing_id, r.seq) for r in built.full.collect()]
    failed = [(r.listing_id, r.seq) for r in built.failed.collect()]
    assert len(done) + len(failed) == len(accepted)
    assert set(done) | set(failed) == accepted


def test_harvest_job_round_trips_records(spark, sample_dir, built, tmp_path):
    paths = jobs.run_harvest(spark, sample_dir, str(tmp_path / "out"))
    back = jobs.read_records(spark, paths["comments"])
    want = built.full
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    # Nulls are written out, not dropped, and [] stays [].
    line = spark.read.text(paths["comments"]).first().value
    obj = json.loads(line)
    assert set(obj) >= {"seq", "id", "tracking_number", "dates", "submitter", "attachments", "document_subtype"}
    assert isinstance(obj["attachments"], list)
    failed = spark.read.json(paths["failed_details"])
    assert failed.count() == built.failed.count()


def test_listing_job_writes_rows_and_rejects(spark, sample_dir, tmp_path):
    paths = jobs.run_listing(spark, sample_dir, str(tmp_path / "listing"))
    rows = spark.read.json(paths["listing"])
    build = Harvest(read_captures(spark, sample_dir)).listing
    assert rows.count() == build.accepted.count()
    assert os.path.isdir(paths["card_rejects"])


def test_merge_is_idempotent_and_latest_capture_wins(spark, sample_dir, tmp_path):
    table = comment_table(spark, sample_dir)
    base = str(tmp_path)
    jobs.update_comments(spark, base, sample_dir)
    first = comment_table(spark, base).select(table.columns)
    assert first.count() == table.count() and first.exceptAll(table).count() == 0
    merge_into_comment_table(spark, base, table)
    again = comment_table(spark, base).select(table.columns)
    assert again.count() == table.count() and again.exceptAll(table).count() == 0

    files = set(tmp_path.glob("comments.parquet/bucket=*/*.parquet"))
    day = F.expr("INTERVAL 1 DAY")
    newer = table.orderBy("id").limit(1).withColumn("fetched_at", F.col("fetched_at") + day).withColumn("content", F.lit("revised"))
    older = table.orderBy(F.desc("id")).limit(1).withColumn("fetched_at", F.col("fetched_at") - day).withColumn("content", F.lit("stale"))
    merge_into_comment_table(spark, base, newer.unionByName(older))
    after = comment_table(spark, base)
    assert after.count() == table.count()
    (cid,) = [r.id for r in newer.collect()]
    assert [r.id for r in after.where("content in ('revised', 'stale')").collect()] == [cid]
    replaced = {file.parent for file in files - set(tmp_path.glob("comments.parquet/bucket=*/*.parquet"))}
    assert 1 <= len(replaced) <= 2


def test_reports_on_a_stored_comment_table_need_no_captures(spark, sample_dir, tmp_path):
    for name in ("dockets", "rule_sections"):
        os.symlink(os.path.join(sample_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    jobs.update_comments(spark, str(tmp_path), sample_dir)
    for report in (comments_per_docket, section_retrieval):
        stored, harvested = report(spark, str(tmp_path)), report(spark, sample_dir)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, harvested.collect()))


def test_archive_keeps_html_unchanged(spark, sample_dir, tmp_path):
    path = jobs.run_archive(spark, sample_dir, str(tmp_path / "archive"))
    back = spark.read.parquet(path)
    caps = read_captures(spark, sample_dir).where(F.length("html") > 0).select("capture_id", "html").distinct()
    assert back.select("capture_id", "html").exceptAll(caps).count() == 0
    assert caps.exceptAll(back.select("capture_id", "html")).count() == 0
