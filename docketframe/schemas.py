"""Declared schemas of the input tables and of the harvest outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAPTURES = _struct(
    ("capture_id", L),
    ("docket_id", S),
    ("url", S),
    ("listing_id", S),
    ("page_no", I),
    ("attempt", I),
    ("status", I),
    ("html", S),
    ("fetched_at", TS),
    ("ingested_at", TS),
)

DOCKETS = _struct(
    ("docket_id", S),
    ("agency_code", S),
    ("rule_doc_id", S),
    ("rule_title", S),
    ("docket_type", S),
    ("comment_open", TS),
    ("comment_close", TS),
    ("listing_path", S),
)

AGENCIES = _struct(("agency_code", S), ("agency_name", S), ("parent_code", S), ("department", S))

RULE_SECTIONS = _struct(
    ("section_id", L),
    ("docket_id", S),
    ("section_no", S),
    ("parent_no", S),
    ("heading", S),
    ("body", S),
    ("revision", I),
    ("published_at", TS),
)

ATTACHMENT_FILES = _struct(
    ("file_id", L),
    ("file_url", S),
    ("comment_id", S),
    ("content_type", S),
    ("byte_size", L),
    ("page_count", I),
    ("text", S),
    ("fetched_at", TS),
)

COMMENT_TAGS = _struct(("comment_id", S), ("reviewer", S), ("tag", S), ("tagged_at", TS), ("note", S))

LETTER_PAGES = _struct(("page_id", L), ("comment_id", S), ("page_no", I), ("text", S), ("scanned_at", TS))

TABLES = {
    "captures": CAPTURES,
    "dockets": DOCKETS,
    "agencies": AGENCIES,
    "rule_sections": RULE_SECTIONS,
    "attachment_files": ATTACHMENT_FILES,
    "comment_tags": COMMENT_TAGS,
    "letter_pages": LETTER_PAGES,
}

# Nested comment record.
ADDRESS = _struct(("line1", S), ("line2", S), ("city", S), ("state", S), ("zip", S), ("country", S))
SUBMITTER = _struct(("name", S), ("organization", S), ("representative", S), ("address", ADDRESS))
ATTACHMENT = _struct(("title", S), ("url", S))
DATES = _struct(("received", S), ("posted", S))

RECORD_FIELDS = [
    "id",
    "tracking_number",
    "title",
    "agency",
    "dates",
    "submitter",
    "content",
    "attachments",
    "document_subtype",
]

RECORD = _struct(
    ("id", S),
    ("tracking_number", S),
    ("title", S),
    ("agency", S),
    ("dates", DATES),
    ("submitter", SUBMITTER),
    ("content", S),
    ("attachments", T.ArrayType(ATTACHMENT)),
    ("document_subtype", S),
)

LISTING_ROW = ["listing_id", "seq", "id", "title", "url", "agency", "posted_date"]
