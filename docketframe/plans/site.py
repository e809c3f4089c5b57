"""Where the comment site keeps each field: every selector and label in one place.

Extraction is a chain of projections over a shredded page (the ``doc``
column). Each stage finds elements and keeps them as columns; the next stage
reads those columns. An element found once is therefore reused by every
lookup below it instead of being searched for again inside each expression,
and the chain still runs as one fused, shuffle-free stage per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.functions.select import Page, all_of, attr, attr_equals, has_attr, has_classes, id_is, tag_is
from docketframe.functions.text import after_label, collapse_whitespace, remove_label, strip_text

PAGE = Page("doc")

# Labels of the detail page's document-details list.
SUBTYPE_LABEL, RECEIVED_LABEL, POSTED_LABEL = "Document Subtype", "Received Date", "Posted Date"
DETAIL_LABELS = (("document_subtype", SUBTYPE_LABEL), ("received_date", RECEIVED_LABEL), ("posted_date", POSTED_LABEL))

# Labels of the submitter list: the submitter's own fields, then the address.
SUBMITTER_LABELS = (
    ("name", "Submitter Name"),
    ("organization", "Organization Name"),
    ("representative", "Submitter's Representative"),
)
ADDRESS_LABELS = (
    ("line1", "Mailing Address"),
    ("line2", "Mailing Address 2"),
    ("city", "City"),
    ("state", "State or Province"),
    ("zip", "ZIP/Postal Code"),
    ("country", "Country"),
)

# Card labels on listing pages, in the order they are validated.
CARD_LABELS = (("id", "ID"), ("agency", "Agency"), ("posted_date", "Posted"))

TRACKING_LABEL = "Tracking Number"
NEXT_PAGE_LABEL = "Go to next page"
TOTAL_PATTERN = r"of (\d+) results"

is_card = all_of(tag_is("div"), has_classes("card", "card-type-comment"))
is_main = id_is("mainContent")
is_next_button = all_of(tag_is("button"), attr_equals("aria-label", NEXT_PAGE_LABEL))
is_block = all_of(tag_is("div"), has_classes("card-block"))
is_value = all_of(tag_is("p"), has_classes("mb-0"))
is_attachment_title = all_of(tag_is("h3"), has_classes("h5"))
is_card_title = all_of(tag_is("h3"), has_classes("card-title"))


def _stage(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def _li_with(label: str, within: Column) -> Column:
    return PAGE.first(all_of(tag_is("li"), PAGE.contains_text(label)), within=within)


def _exact_items(scope: Column) -> Column:
    """Every ``li`` in ``scope`` that holds a value, as the text before the value and the value."""
    p = PAGE
    items = F.transform(
        F.filter(scope, tag_is("li")),
        lambda li: F.struct(li["ts"].alias("start"), p.first(is_value, within=p.inside(li)).alias("value")),
    )
    return F.transform(
        F.filter(items, lambda x: x["value"].isNotNull()),
        lambda x: F.struct(
            strip_text(p.text.substr(x["start"] + 1, x["value"]["ts"] - x["start"])).alias("label"), x["value"].alias("value")
        ),
    )


def _exact_value(items: str, label: str) -> Column:
    return F.get(F.filter(items, lambda x: x["label"] == label), F.lit(0))["value"]


# -- readiness -------------------------------------------------------------
def has_main(page: Page = PAGE) -> Column:
    return page.exists(is_main)


def has_cards(page: Page = PAGE) -> Column:
    return page.exists(is_card)


def has_next(page: Page = PAGE) -> Column:
    return page.exists(is_next_button)


def download_links(page: Page = PAGE, within: Column | None = None) -> Column:
    """Array of download-link elements in document order."""
    return page.all(page.is_download_link(), within=within)


# -- detail pages ------------------------------------------------------------
DETAIL_COLUMNS = [
    "tracking_number",
    "title",
    "agency",
    "received_date",
    "posted_date",
    "document_subtype",
    "submitter",
    "content",
    "attachments",
]


def with_detail_fields(df: DataFrame, exact_labels: bool = False) -> DataFrame:
    """Add every field a detail page supplies on its own, then drop ``doc``.

    tracking_number: first ``p.mb-0`` in the first ``div.card-block`` whose
    text contains 'Tracking Number'. title, agency, content: first
    ``h1.document-title``, ``div.agency-name``, ``div.px-2``. Labelled fields
    come from ``#tab-document-details`` and ``#tab-submitter-info``: the first
    ``li`` whose text contains the label, then its first ``p.mb-0``. The
    submitter and address structs exist even without their tab. Attachments:
    every ``div.card-block`` whose first ``h3.h5`` has text, with its first
    download link or ''. With ``exact_labels`` an ``li`` counts only when the text
    before its value is the label and nothing else.
    """
    p = PAGE
    keep = [c for c in df.columns if c != "doc"]
    df = _stage(
        df,
        {
            "_trk": p.first(all_of(is_block, p.contains_text(TRACKING_LABEL))),
            "_det": p.first(id_is("tab-document-details")),
            "_sub": p.first(id_is("tab-submitter-info")),
            "_title": p.first(all_of(tag_is("h1"), has_classes("document-title"))),
            "_agency": p.first(all_of(tag_is("div"), has_classes("agency-name"))),
            "_body": p.first(all_of(tag_is("div"), has_classes("px-2"))),
            "_blocks": p.all(is_block),
        },
    )
    df = _stage(
        df,
        {
            "_trk_v": p.first(is_value, within=p.inside(F.col("_trk"))),
            "_det_s": p.subtree(F.col("_det")),
            "_sub_s": p.subtree(F.col("_sub")),
            "_atts": F.transform(
                "_blocks",
                lambda b: F.struct(
                    p.first(is_attachment_title, within=p.inside(b)).alias("h"),
                    p.first(p.is_download_link(), within=p.inside(b)).alias("a"),
                ),
            ),
        },
    )
    labelled = [(n, lb, "_det_s") for n, lb in DETAIL_LABELS]
    labelled += [(n, lb, "_sub_s") for n, lb in SUBMITTER_LABELS + ADDRESS_LABELS]
    if exact_labels:
        df = _stage(df, {f"{scope}_items": _exact_items(F.col(scope)) for scope in ("_det_s", "_sub_s")})
        df = _stage(df, {f"_v_{n}": _exact_value(f"{scope}_items", lb) for n, lb, scope in labelled})
    else:
        df = _stage(df, {f"_i_{n}": _li_with(lb, F.col(scope)) for n, lb, scope in labelled})
        df = _stage(df, {f"_v_{n}": p.first(is_value, within=p.inside(F.col(f"_i_{n}"))) for n, _, _ in labelled})

    def value(n: str) -> Column:
        return p.text_of(F.col(f"_v_{n}")).alias(n)

    attachments = F.filter(
        F.transform(
            "_atts",
            lambda x: F.struct(
                p.text_of(x["h"]).alias("title"), F.coalesce(attr(x["a"], "href"), F.lit("")).alias("url")
            ),
        ),
        lambda a: F.coalesce(F.length(a["title"]) > 0, F.lit(False)),
    )
    submitter = F.struct(
        *[value(n) for n, _ in SUBMITTER_LABELS],
        F.struct(*[value(n) for n, _ in ADDRESS_LABELS]).alias("address"),
    )
    return df.select(
        *keep,
        p.text_of(F.col("_trk_v")).alias("tracking_number"),
        p.text_of(F.col("_title")).alias("title"),
        p.text_of(F.col("_agency")).alias("agency"),
        value("received_date"),
        value("posted_date"),
        value("document_subtype"),
        submitter.alias("submitter"),
        p.text_of(F.col("_body")).alias("content"),
        attachments.alias("attachments"),
    )


# -- listing pages -------------------------------------------------------------
def with_listing_fields(df: DataFrame, exact_labels: bool = False) -> DataFrame:
    """Add ``cards`` (each card's flat fields and first failed check, in
    document order), ``has_next`` and ``banner``, then drop ``doc``.

    A card is a ``div.card.card-type-comment``. title and url come from the
    first ``a`` inside an ``h3.card-title``; id, agency and posted_date from
    the first ``li`` whose text contains 'ID', 'Agency', 'Posted', with every
    occurrence of the label deleted. The banner is the first ``p`` inside a
    ``.pagination-container``, whitespace runs collapsed. With ``exact_labels`` the
    ``li`` must start with the label and white space, and only that label goes.
    """
    p = PAGE
    keep = [c for c in df.columns if c != "doc"]
    df = _stage(
        df,
        {
            "_cards": p.all(is_card),
            "_pg": p.all(has_classes("pagination-container")),
            "has_next": has_next(p),
        },
    )

    def starting_with(label: str, within: Column) -> Column:
        return p.first(all_of(tag_is("li"), lambda li: after_label(p.raw_text(li), label).isNotNull()), within=within)

    find, value_of = (starting_with, after_label) if exact_labels else (_li_with, remove_label)

    def locate(c: Column) -> Column:
        inner = p.inside(c)
        found = [find(label, inner).alias(name) for name, label in CARD_LABELS]
        anchor = p.first_inside_any(p.all(is_card_title, within=inner), tag_is("a"))
        return F.struct(*found, anchor.alias("anchor"))

    df = _stage(df, {"_c": F.transform("_cards", locate), "_banner": p.first_inside_any(F.col("_pg"), tag_is("p"))})

    def card(x: Column) -> Column:
        anchor = x["anchor"]
        reason = (
            F.when(x["id"].isNull(), F.lit("missing_id"))
            .when(x["agency"].isNull(), F.lit("missing_agency"))
            .when(x["posted_date"].isNull(), F.lit("missing_posted"))
            .when(anchor.isNull(), F.lit("missing_anchor"))
            .when(~F.coalesce(has_attr("href")(anchor), F.lit(False)), F.lit("missing_href"))
        )
        fields = [p.text_of(anchor).alias("title"), attr(anchor, "href").alias("url")]
        fields += [value_of(p.text_of(x[name]), label).alias(name) for name, label in CARD_LABELS]
        return F.struct(*fields, reason.alias("reason"))

    return df.select(
        *keep,
        F.transform("_c", card).alias("cards"),
        "has_next",
        collapse_whitespace(p.text_of(F.col("_banner"))).alias("banner"),
    )
