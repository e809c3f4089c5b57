"""Reports over the comment table, checked against SQL run by DuckDB on the
same comment table (written out by Spark) and the reference tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from docketframe.plans import comments, reference_sql, report_sql, report_sql_names, sections, tags, text
from docketframe.plans.comments import comment_table

REPORTS = {
    "agency_rollup": comments.agency_rollup,
    "attachment_coverage": comments.attachment_coverage,
    "comment_documents": comments.comment_documents,
    "comments_per_docket": comments.comments_per_docket,
    "daily_posted_counts": comments.daily_posted_counts,
    "docket_distinctive_terms": text.docket_distinctive_terms,
    "docket_key_phrases": text.docket_key_phrases,
    "form_letter_groups": text.form_letter_groups,
    "keyword_search": text.keyword_search,
    "late_comments": comments.late_comments,
    "repeat_submitters": comments.repeat_submitters,
    "section_citation_counts": sections.section_citation_counts,
    "section_citations": sections.section_citations,
    "submitter_geography": comments.submitter_geography,
    "tag_counts_per_docket": tags.tag_counts_per_docket,
    "top_dockets": comments.top_dockets,
    "top_organizations": comments.top_organizations,
}


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v == int(v) else round(v, 6)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in df.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    out = str(tmp_path_factory.mktemp("comments") / "table")
    comment_table(spark, folder).write.parquet(out)
    con = duckdb.connect()
    for name in ("dockets", "agencies", "attachment_files", "comment_tags", "rule_sections"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"CREATE VIEW comments AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute("CREATE VIEW tag_consensus AS " + reference_sql("tag_consensus"))
    return folder, con


def test_every_report_has_sql():
    assert sorted(REPORTS) == report_sql_names()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_its_sql(spark, tables, name):
    folder, con = tables
    want = con.execute(report_sql(name)).df()
    got = REPORTS[name](spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
