"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed number of characters. Blocks that occur more
than once are sorted and named by their place in that order; then adjacent names
are paired and the pairs named in the same way, until each document has one name.
Two documents with as many blocks have the same name only if their texts are equal:
blocks are compared by content, so no hash collision can merge two texts.

A block whose 64-bit hash occurs once has no copy, and neither has its document, so
only blocks with a repeated hash are moved and named. The number of levels grows
with the logarithm of the longest text that has repeated blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.session import materialize

BLOCK_CHARS = 4096


def collapse_space(text: Column) -> Column:
    """Null as empty; each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]{2,}|[\t\n\x0B\f\r]", " ")


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``documents`` with the group of equal texts it belongs to.

    ``documents`` holds ``doc_id`` and ``text``; other columns are ignored. Texts are
    compared after ``collapse_space``, so null, empty and missing texts are equal.
    Columns: ``doc_id``, ``keep_id`` (smallest id of the group, null only if all are),
    ``group_size`` in rows, ``kept`` and ``text_sha256`` of the normalised text. Exactly
    one row of each group is kept, also where a row or an id is repeated.
    """
    texts = documents.select("doc_id", collapse_space(F.col("text")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    # Rows that repeat an id with the same text share a key and are counted.
    keyed = texts.withColumn("row_key", F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256"))
    rows = keyed.groupBy("row_key", "doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    names = materialize(_document_names(keyed.select("row_key", "text"), block_chars), "names")
    named = materialize(rows.join(names, "row_key", "left"), "named")
    groups = named.where("name is not null").groupBy("blocks", "name")
    groups = groups.agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    joined = named.join(materialize(groups, "groups"), ["blocks", "name"], "left")
    alone = F.col("group_size").isNull()
    grouped = joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        "text_sha256",
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return grouped.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def _document_names(texts: DataFrame, block_chars: int) -> DataFrame:
    """``(row_key, blocks, name)`` for each document whose blocks all repeat."""
    whole = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    cut = texts.select("row_key", whole.alias("parts")).select(
        "row_key", F.size("parts").alias("blocks"), F.posexplode("parts").alias("at", "block")
    )
    cut = cut.withColumn("hash", F.xxhash64("block"))
    repeated = materialize(cut.groupBy("hash").count().where("count > 1").select("hash"), "hashes")
    shared = materialize(cut.join(repeated, "hash", "left_semi").drop("hash"), "blocks")
    level = _named(shared, ["block"]).dropDuplicates(["row_key", "at"])
    complete = level.groupBy("row_key", "blocks").count().where("count = blocks").select("row_key")
    level = materialize(level.join(complete, "row_key", "left_semi"), "level")
    done, width = [], 1
    while True:
        done.append(level.where(F.col("blocks") <= width).select("row_key", "blocks", "name"))
        level = level.where(F.col("blocks") > width)
        if level.isEmpty():
            break
        pairs = level.groupBy("row_key", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        level = materialize(_named(materialize(pairs, "pairs"), ["first", "second"]), "level")
        width *= 2
    names = done[0]
    for part in done[1:]:
        names = names.union(part)
    return names


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace the ``content`` columns by ``name``, the place of each distinct content.

    Contents are dealt out by hash and sorted within their partition; a global sort
    would sample blocks of text on the driver and gain nothing.
    """
    distinct = rows.select(content).distinct().sortWithinPartitions(content)
    names = materialize(distinct.withColumn("name", F.monotonically_increasing_id()), "order")
    return rows.join(names, content).drop(*content)
