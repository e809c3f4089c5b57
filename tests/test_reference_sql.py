"""Queries whose result SQL can state, checked against that SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from docketframe.plans import crawl, reference_sql, sections, tags
from docketframe.plans.comments import latest_attachment_files
from docketframe.plans.rule_search import rule_text_search

QUERIES = {
    "crawl_latency": crawl.crawl_latency,
    "current_sections": sections.current_sections,
    "duplicate_captures": crawl.duplicate_captures,
    "latest_attachment_files": latest_attachment_files,
    "passage_chunks": sections.passage_chunks,
    "section_revision_changes": sections.section_revision_changes,
    "section_tree": sections.section_tree,
    "rule_text_search": rule_text_search,
    "reviewer_agreement": tags.reviewer_agreement,
    "tag_consensus": tags.tag_consensus,
}


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v == int(v) else round(v, 6)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_its_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for table in ("captures", "rule_sections", "attachment_files", "comment_tags"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(reference_sql(name)).df()
    got = QUERIES[name](spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
