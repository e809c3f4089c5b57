"""Near-duplicate vectors by learned binary codes.

Iterative quantisation learns rotations of the unit vectors whose signs lose least,
on a bounded sample; the signs of every vector then form its binary code. Each stretch
of CODE_BITS bits indexes a Hamming table, vectors that share a bucket in any table are
candidates, and these are compared by cosine on the original vectors. Equal vectors are
collapsed first, a pair that meets in several tables is counted in the first, and large
buckets are compared in parts of bounded size.

There are as many rotations as TABLES tables need. A pair at cosine 0.93 agrees in all bits
of a table with a chance of about 0.13, so 48 tables find it with a chance of 0.998. The
vectors are not centred: that would widen the angles of close pairs near a common mean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketframe.operators.components import connected_components
from docketframe.session import materialize

CODE_BITS = 16
TABLES = 48
SAMPLE_VECTORS = 20_000
FIT_ROUNDS = 30
COMPARED_AT_ONCE = 1024
ROWS_PER_GROUP = 20_000


def learn_rotations(sample: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Rotation matrices that bring the sample close to its signs, side by side, cut to the bits of ``tables``."""
    dims, found = sample.shape[1], []
    for seed in range(-(-tables * CODE_BITS // dims)):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
        for _ in range(FIT_ROUNDS):
            signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ signs)
            rotation = left @ right
        found.append(rotation)
    return np.hstack(found)[:, : tables * CODE_BITS]


def table_keys(units: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table."""
    bits = (units @ rotations >= 0).reshape(len(units), -1, CODE_BITS)
    return bits @ (1 << np.arange(CODE_BITS))


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, short ones filled with zeros."""
    rows = np.zeros((len(vectors), dims))
    lengths = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    # Scale first, so that squares of very large or small numbers stay in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors with equal labels link when their cosine is at least ``cosine``. A vector that
    is null, empty or zero, holds a null or a number that is not finite, or has no label
    links with nothing. Repeated rows are vectors of their own; rows that share an id share
    a component. ``kept`` marks the smallest ``vec_id`` that links reach.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(number, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", number.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("label", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("id", F.monotonically_increasing_id()), "vectors")
    found = materialize(_compared(distinct, cosine), "links") if not distinct.isEmpty() else None
    joined = rows.join(distinct, ["label", "embedding"], "left")
    if found is None:
        return joined.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    counts = found.where("dst IS NULL").groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    joined = materialize(joined.select("vec_id", "id", "first", "copies").join(counts, "id", "left"), "joined")
    # Components run over the vectors' own ids, so that the smallest one names them.
    named = distinct.select("id", "first")
    edges = found.where("dst IS NOT NULL").join(named.toDF("src", "a"), "src").join(named.toDF("dst", "b"), "dst")
    edges = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    copies = joined.where("vec_id != first").select(F.col("vec_id").alias("src"), F.col("first").alias("dst"))
    components = connected_components(edges.union(copies)).withColumnRenamed("node", "own")
    result = joined.withColumn("own", F.coalesce("vec_id", "first")).join(components, "own", "left")
    result = result.withColumn("component_id", F.coalesce("component", "own"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return result.select("vec_id", n_links.cast("long").alias("n_links"), "component_id", kept.alias("kept"))


def _compared(distinct: DataFrame, cosine: float) -> DataFrame:
    """Rows ``(src, null, links)`` with link counts and ``(src, dst, null)`` with spanning links."""
    dims = distinct.agg(F.max(F.size("embedding"))).first()[0]
    sample = distinct.orderBy(F.xxhash64("embedding"), "id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    rotations = learn_rotations(unit_rows(sample.column(0).combine_chunks(), dims))

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                keys = table_keys(unit_rows(batch.column("embedding"), dims), rotations)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel().astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), listed], ["id", "label", "keys"])

    coded = distinct.select("id", "label", "embedding").mapInArrow(index, "id long, label int, keys array<int>")
    coded = materialize(coded, "codes")
    buckets = coded.select("id", "label", F.posexplode("keys").alias("table", "key"))
    sizes = materialize(buckets.groupBy("label", "table", "key").count().where("count > 1"), "buckets")
    parts = F.ceil(F.col("count") / (COMPARED_AT_ONCE // 2))
    met = buckets.join(sizes, ["label", "table", "key"]).withColumn("parts", parts)
    met = met.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    bucket = F.xxhash64("label", "table", "key", F.least("part", "other"), F.greatest("part", "other"))
    met = materialize(met.select("id", "table", "part", bucket.alias("bucket")), "met")
    groups = met.count() // ROWS_PER_GROUP + 1
    full = met.join(distinct.select("id", "embedding", "copies"), "id").join(coded.select("id", "keys"), "id")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("bucket")
        ids, part, table, copies = (group.column(c).to_numpy() for c in ("id", "part", "table", "copies"))
        units = unit_rows(group.column("embedding").combine_chunks(), dims)
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        starts = np.flatnonzero(np.diff(group.column("bucket").to_numpy(), prepend=-1, append=-1) != 0)
        counted, edges = np.zeros(len(ids), np.int64), []
        for start, end in zip(starts, starts[1:]):
            run = slice(start, end)
            linked = units[run] @ units[run].T >= cosine
            for earlier in range(table[start]):
                if not linked.any():
                    break
                linked &= keys[run, earlier][:, None] != keys[run, earlier]
            np.fill_diagonal(linked, False)
            if part[run].min() != part[run].max():
                linked &= part[run][:, None] != part[run]
            counted[run] = linked @ copies[run]
            edges += [(ids[start + i], ids[start + k]) for i, k in spanning(linked)]
        some = counted > 0
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "src": np.concatenate([ids[some], src]),
                "dst": pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(dst)]),
                "links": pa.concat_arrays([pa.array(counted[some]), pa.nulls(len(src), pa.int64())]),
            }
        )

    return full.groupBy(F.pmod("bucket", F.lit(groups)).alias("group")).applyInArrow(compare, "src long, dst long, links long")


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that ``linked`` connects."""
    label, edges = np.arange(len(linked)), []
    for i, row in enumerate(linked):
        found = np.flatnonzero(row & (label != label[i]))
        joined, one_each = np.unique(label[found], return_index=True)
        edges += [(i, int(found[k])) for k in one_each]
        label[np.isin(label, joined)] = label[i]
    return edges
