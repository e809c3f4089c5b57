"""The operators applied to the tables of a data folder, with production parameters.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one row per
input row. Where texts or token ids would make a result large, it holds their digests.
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.llm.bpe import decode_ids, encode_text
from docketframe.llm.embedding_dedup import link_similar_vectors
from docketframe.llm.exact_dedup import exact_duplicates
from docketframe.llm.host_reputation import judge_urls, url_host
from docketframe.llm.licence_scan import find_licences
from docketframe.llm.ngram_join import link_similar_texts
from docketframe.llm.packing import pack_documents
from docketframe.llm.quality import grade_documents, train_quality_model
from docketframe.llm.secret_ledger import scan_versions
from docketframe.llm.token_alignment import align_tokenizers

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BASE_SECRETS = ("assign", "access", "hex")
#: The first licence templates: those mentions that count as plain ones.
PLAIN_MENTIONS = 4
#: Toxic, of low quality, good.
GRADES = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read_tokenizer(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return link_similar_texts(read_table(spark, data_dir, "documents"), words=4, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and link counts of vectors of one label with a cosine of at least 0.93."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades for the classifier: 0 for toxic documents, 1 for low quality, 2 for the rest."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of each document and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(documents, document_grades(read_table(spark, data_dir, "labels")), GRADES)
    return grade_documents(documents, model, GRADES - 1).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, by explicit rules and else by its host's labelled documents.

    A page's path holds the id of the document taken from it; the page is bad when
    that document is labelled toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    labels = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/(\d{1,18})", 1)
    taken = pages.select(url_host(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    return judge_urls(pages, taken.join(labels, "doc_id").select("host", "bad"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, tokenizer_path(), SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", encode_text(spark, F.col("text"), tokenizer_path()).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("ids"), tokenizer_path()), 256).alias("decoded_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which row of its group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, as counts and as listed spans."""
    findings, _ = scan_versions(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_SECRETS]
    return findings.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of each document: places of the plain mentions, and the labels of all that was found."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("licences", lambda place: place["template"] < PLAIN_MENTIONS)
    places = found.select("doc_id", "n_words", "licences", base.alias("base"))

    def listed(licences: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(licences)["label"])), ",")

    return places.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("long").alias("last_word"),
        listed("base").alias("base_labels"),
        listed("licences").alias("labels"),
        F.coalesce(F.array_max(F.col("licences")["share"]), F.lit(0.0)).alias("score"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual its links are."""
    documents = read_table(spark, data_dir, "documents")
    found, _ = align_tokenizers(documents, *[read_tokenizer(name) for name in ALIGNED_TOKENIZERS])
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return found.select("doc_id", *counts, F.col("groups").alias("groups_sha256"))
