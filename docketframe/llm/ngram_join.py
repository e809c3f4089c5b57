"""Similarity join of documents by the Jaccard similarity of their word shingles.

Each document gets parity sketches: its shingles are dealt to blocks by hash, and a
block's sketch is the XOR of the 64-bit hashes in it. A shingle that only one of two
documents has changes one block, so the number of differing blocks is a lower bound
of the symmetric difference. A similarity and a size band limit that difference to d;
with d + 1 + s blocks, two similar documents must agree in more than s (pigeonhole). So
each document can leave out the s of its sketches that most documents have, and similar
documents still share one. Passages that many unlike documents quote drop out this way.

Documents that share one of the other sketches form candidate clusters, whose documents are
compared by their whole shingle sets in parts of bounded volume, so the result is exact.
Equal sets are collapsed first, each comparison returns a spanning set of links, never
all pairs, and documents already known to belong together are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketframe.llm.bpe import Cache
from docketframe.operators.components import connected_components
from docketframe.operators.skew import checked_join
from docketframe.session import materialize

#: Volume of a part, of which a task compares two: shingles, and a fixed cost for each document.
PART_VOLUME = 1 << 20
DOCUMENT_COST = 256
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)
MAX_SIZE = 1 << 40


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> SHIFT)) * MULTIPLIER
    return values ^ (values >> SHIFT)


class Shingler:
    """Distinct word shingles of a text as sorted 64-bit hashes."""

    def __init__(self, words: int) -> None:
        self.words, self.hashes = words, Cache(xxhash.xxh3_64_intdigest)

    def shingles(self, text: str | None) -> np.ndarray:
        # On bytes, lower() and split() know ASCII letters and white space only.
        found = (text or "").encode().lower().split()
        hashed = np.fromiter(map(self.hashes.__getitem__, found), np.uint64, len(found))
        if not len(hashed):
            return hashed
        width = min(self.words, len(hashed))
        rolled = np.full(len(hashed) - width + 1, width, np.uint64)
        for i in range(width):
            rolled = mix(rolled + hashed[i : len(hashed) - width + 1 + i])
        return np.unique(rolled)


class ParitySketches:
    """Block sketches for all size bands in which a document can have a partner."""

    def __init__(self, percent: int) -> None:
        self.percent, self.starts = percent, [1]
        while self.starts[-1] < MAX_SIZE:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 3 // 2))

    def bands(self, shingles: np.ndarray) -> list[dict]:
        size = len(shingles)
        if not size:
            return []
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        smallest_partner = -(-size * self.percent // 100)
        bands = [b for b in range(band + 1) if self.starts[b + 1] > smallest_partner]
        return [self._band(shingles, b) for b in bands]

    def _band(self, shingles: np.ndarray, band: int) -> dict:
        """Sketches for pairs whose smaller set lies in ``band``, and how many may be left out.

        Similar sets agree in more than ``spare`` blocks. Blocks without shingles are the
        first to be left out, unless a document has more than ``spare`` of them.
        """
        largest = self.starts[band + 1] - 1
        difference = largest * (100 - self.percent) // self.percent
        spare = difference // 2 + 1
        blocks = difference + 1 + spare
        block = (mix(shingles) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        used, first = np.unique(block[order], return_index=True)
        parity = np.bitwise_xor.reduceat(shingles[order], first)
        unneeded = spare - (blocks - len(used))
        if unneeded < 0:
            full = np.zeros(blocks, np.uint64)
            full[used] = parity
            used, parity = np.arange(blocks), full
        keys = mix(parity + mix(np.uint64(band << 40) + used.astype(np.uint64)))
        return {"unneeded": max(unneeded, 0), "keys": keys.view(np.int64)}


def link_similar_texts(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id``
    that links reach. Words are runs without ASCII white space, ASCII letters lowered. A
    text of fewer words is one shingle; null, empty and blank texts have none and link
    with nothing. Columns other than ``doc_id`` and ``text`` are ignored. Rows that share
    an id are one document; a row without id takes the component of its text's others.
    """
    sketched = materialize(_sketched(documents.select("doc_id", "text"), words, percent), "sketches")
    sets = sketched.select("doc_id", "n_shingles", "digest")
    equal = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    equal = materialize(equal, "equal")
    firsts = equal.select(F.col("first").alias("doc_id"))
    bands = checked_join(sketched, firsts, ["doc_id"], "left_semi").select("doc_id", F.posexplode("bands").alias("band", "b"))
    keys = _needed_keys(bands.select("doc_id", "band", "b.unneeded", F.explode("b.keys").alias("key")))
    leader = F.min("doc_id").over(Window.partitionBy("key"))
    met = keys.withColumn("leader", leader).where("doc_id != leader")
    clusters = connected_components(met.select(F.col("doc_id").alias("src"), F.col("leader").alias("dst")))
    links = _verified_links(documents, sets, clusters, words, percent)
    copies = sets.join(equal, "digest").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    components = connected_components(links.union(copies.where("src != dst")))
    joined = sets.join(equal, "digest", "left").withColumn("node", F.coalesce("doc_id", "first"))
    joined = joined.join(components, "node", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def _needed_keys(keys: DataFrame) -> DataFrame:
    """Sketches that several documents have, without the most frequent ones that each can leave out."""
    shared = keys.withColumn("owners", F.count("*").over(Window.partitionBy("key"))).where("owners > 1")
    frequent_first = Window.partitionBy("doc_id", "band").orderBy(F.desc("owners"), "key")
    return shared.withColumn("place", F.row_number().over(frequent_first)).where("place > unneeded").select("doc_id", "key")


def _sketched(texts: DataFrame, words: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, sketches = Shingler(words), ParitySketches(percent)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingler.shingles(text.as_py())
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(sketches.bands(shingles))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            columns.append(pa.array(bands, band_type))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands"])

    band_type = pa.list_(pa.struct([("unneeded", pa.int32()), ("keys", pa.list_(pa.int64()))]))
    bands = "array<struct<unneeded: int, keys: array<long>>>"
    return texts.mapInArrow(sketch, f"doc_id long, n_shingles long, digest binary, bands {bands}")


def _verified_links(documents: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within candidate clusters by whole shingle sets.

    A cluster is dealt to parts of bounded volume. The first pass compares each part
    with itself and with one common part, which joins near copies however many there
    are. The second compares what is left outside a cluster's largest group with all
    parts, so its work grows with the documents that are not near copies of that group.
    """
    clusters = materialize(clusters.withColumnRenamed("node", "doc_id"), "clusters")
    volume = F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_COST) / PART_VOLUME)
    volumes = checked_join(sets, clusters, ["doc_id"]).groupBy("component").agg(volume.alias("parts"))
    divided = materialize(volumes.where("parts > 1"), "divided")
    parts = F.coalesce("parts", F.lit(1))
    placed = checked_join(clusters, divided, ["component"], "left").withColumn("parts", parts)
    placed = materialize(placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")), "placed")
    last = F.col("parts") - 1
    met = F.when(F.col("part") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array("part"))
    places = F.transform(met, lambda part: _place(F.lit(0), part, asked=True))
    first = placed.select("doc_id", "component", F.col("doc_id").alias("label"), places.alias("places"))
    links = _compared(documents, first, words, percent)
    if divided.where("parts > 2").isEmpty():
        return links
    links = materialize(links, "links")
    return links.union(_compared(documents, _outside_largest_group(placed, links), words, percent))


def _place(asker: Column, part: Column, asked: bool) -> Column:
    """A task of a cluster, and whether the document is compared there or only compared with."""
    return F.struct(asker.cast("long").alias("asker"), part.cast("long").alias("part"), F.lit(asked).alias("asked"))


def _outside_largest_group(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Where documents meet in the second pass: those outside the largest group ask all parts."""
    groups = connected_components(links).toDF("doc_id", "label")
    labelled = placed.where("parts > 2").join(groups, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    labelled = materialize(labelled, "labelled")
    counts = labelled.groupBy("component", "label").count()
    largest = counts.groupBy("component").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside"),
        F.sum("count").alias("all"),
    )
    largest = materialize(largest.where("outside > 0"), "largest")
    met = checked_join(labelled, largest, ["component"])
    askers = F.ceil(F.col("parts") * F.col("outside") / F.col("all"))
    told = F.transform(F.sequence(F.lit(0), askers - 1), lambda asker: _place(asker, F.col("part"), asked=False))
    asker = F.pmod(F.xxhash64("doc_id", F.lit("asker")), askers)
    asks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: _place(asker, part, asked=True))
    places = F.when(F.col("label") == F.col("largest"), told).otherwise(F.concat(told, asks))
    return met.select("doc_id", "component", "label", places.alias("places"))


def _compared(documents: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the labels of similar documents placed in one task."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(text.as_py()).tobytes() for text in batch.column("text")]
            yield batch.drop_columns("text").append_column("shingles", pa.array(sets, pa.binary()))

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")]
        asked = group.column("asked").to_numpy()
        edges = spanning_links(sets, group.column("label").to_numpy(), asked, percent)
        return pa.table({"src": ids[edges[:, 0]], "dst": ids[edges[:, 1]]})

    placed = materialize(placed, "places")
    texts = checked_join(documents.select("doc_id", "text"), placed, ["doc_id"])
    place = "array<struct<asker: long, part: long, asked: boolean>>"
    sets = texts.select("doc_id", "component", "label", "places", "text").mapInArrow(
        shingle, f"doc_id long, component long, label long, places {place}, shingles binary"
    )
    met = sets.select("doc_id", "component", "label", "shingles", F.inline("places"))
    return met.groupBy("component", "asker", "part").applyInArrow(link, "src long, dst long")


def spanning_links(sets: list[np.ndarray], labels: np.ndarray, asked: np.ndarray, percent: int) -> np.ndarray:
    """Index pairs of similar sets that connect all labels which similar pairs connect.

    Only pairs with an ``asked`` set count.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owners = owners[order]
    distinct, first, count = np.unique(tokens[order], return_index=True, return_counts=True)
    label, edges, all_asked = labels.copy(), [], asked.all()
    for i in np.flatnonzero(asked):
        # Once most sets share a label, the others ask for them.
        if all_asked and 2 * np.count_nonzero(label == label[i]) > len(sets):
            continue
        run = np.searchsorted(distinct, sets[i])
        lengths = count[run]
        at = np.repeat(first[run] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        found = np.flatnonzero(similar & (label != label[i]))
        joined, one_each = np.unique(label[found], return_index=True)
        edges += [(i, found[k]) for k in one_each]
        label[np.isin(label, joined)] = label[i]
    return np.array(edges, np.int64).reshape(-1, 2)
