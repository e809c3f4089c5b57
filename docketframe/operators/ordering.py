"""Order-dependent operators that stay distributed when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sum(
    df: DataFrame, key: str, order: str, value: str, out: str = "offset", block_size: int = 1024
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``key`` with a
    smaller ``order`` (``order`` unique within a key).

    A single window over ``key`` would put a whole group into one task, and
    one listing can hold a third of all pages. Instead rows are cut into
    blocks of ``block_size`` consecutive ``order`` values: block totals get a
    running sum per key (``block_size`` times fewer rows), and rows get a
    running sum within their (key, block), which spreads a hot key over many
    tasks.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    totals = blocked.groupBy(key, "_block").agg(F.sum(value).alias("_block_sum"))
    per_key = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = totals.select(
        key, "_block", F.coalesce(F.sum("_block_sum").over(per_key), F.lit(0)).alias("_block_offset")
    )
    within = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_inner", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(block_offsets, [key, "_block"])
        .withColumn(out, (F.col("_block_offset") + F.col("_inner")).cast("long"))
        .drop("_block", "_inner", "_block_offset")
    )
