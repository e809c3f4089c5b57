"""Declared totals, read from first pages only, against those of the whole listing rebuild."""

from __future__ import annotations

from docketframe.plans.listing import ListingBuild, declared_totals
from docketframe.sources.tables import read_captures


def test_first_pages_give_the_totals_of_the_rebuild(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rebuilt = ListingBuild(read_captures(spark, folder)).totals
    found = declared_totals(spark, folder)
    assert found.schema == rebuilt.schema
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rebuilt.collect()))
    assert found.where("total > 0").count() > 0
