"""Joins that stay spread when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = 32


def spread_join(
    large: DataFrame, small: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner", splits: int = SPLITS
) -> DataFrame:
    """Join ``large`` to ``small`` on ``keys``, with each key dealt to ``splits`` tasks.

    For a ``small`` side with few rows per key (often an aggregate on the key,
    whose partitioning Spark would reuse and so could not split). ``small`` is
    repeated ``splits`` times; rows of ``large`` pick a copy by a hash of
    ``spread_by``, so a retried task deals its rows the same way. ``how`` is
    inner, left, left_semi or left_anti. The copies are always shuffled: Spark judges
    their size by one copy, and would collect all of them on the driver to broadcast them.
    """
    split = F.pmod(F.xxhash64(*spread_by), F.lit(splits)).cast("int")
    copies = small.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    return large.withColumn("_split", split).join(copies.hint("merge"), [*keys, "_split"], how).drop("_split")


#: A narrow table of this many rows takes some tens of megabytes on each executor.
BROADCAST_ROWS = 500_000


def checked_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join that keeps ``large`` in place while ``small``, a written table of narrow rows, is small.

    Its rows are counted; up to BROADCAST_ROWS it is sent to every executor, beyond
    that both sides are shuffled and Spark splits skewed keys.
    """
    return large.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, keys, how)
