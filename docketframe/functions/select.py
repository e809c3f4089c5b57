"""Element selection over a shredded page, as native Column expressions.

A page is the ``doc`` struct made by ``docketframe.operators.shred``. Every
selector form the harvest needs is a predicate on one element (tag, classes,
attributes) combined with containment, which is an index interval: the
descendants of ``a`` are the array slice just after ``a`` up to ``a.end``.

Lambdas here only ever refer to their own variables, to the page's ``text``
and ``elements`` fields and to literals, so each lookup stays linear in the
page size (Spark would otherwise re-evaluate an outer expression once per
array element).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketframe.functions.text import strip_text

Pred = Callable[[Column], Column]


# -- element predicates ---------------------------------------------------
def tag_is(tag: str) -> Pred:
    return lambda e: e["tag"] == F.lit(tag)


def has_classes(*classes: str) -> Pred:
    return lambda e: reduce(lambda a, b: a & b, [F.array_contains(e["classes"], F.lit(c)) for c in classes])


def has_attr(name: str) -> Pred:
    return lambda e: F.map_contains_key(e["attrs"], F.lit(name))


def attr_equals(name: str, value: str) -> Pred:
    return lambda e: F.coalesce(e["attrs"][name] == F.lit(value), F.lit(False))


def id_is(value: str) -> Pred:
    return attr_equals("id", value)


def all_of(*preds: Pred) -> Pred:
    return lambda e: reduce(lambda a, b: a & b, [p(e) for p in preds])


def any_of(*preds: Pred) -> Pred:
    return lambda e: reduce(lambda a, b: a | b, [p(e) for p in preds])


def attr(e: Column, name: str) -> Column:
    """Attribute value, null when absent."""
    return e["attrs"][name]


class Page:
    """Selectors over the page held in a ``doc`` column."""

    def __init__(self, doc: str = "doc") -> None:
        self.doc = doc

    @property
    def text(self) -> Column:
        return F.col(f"{self.doc}.text")

    @property
    def elements(self) -> Column:
        return F.col(f"{self.doc}.elements")

    # -- text -------------------------------------------------------------
    def raw_text(self, e: Column) -> Column:
        """Descendant text of ``e`` joined with no separator."""
        return self.text.substr(e["ts"] + 1, e["tl"])

    def text_of(self, e: Column) -> Column:
        """Descendant text, stripped; null when ``e`` is null."""
        return strip_text(self.raw_text(e))

    def contains_text(self, label: str) -> Pred:
        return lambda e: self.raw_text(e).contains(F.lit(label))

    # -- structure --------------------------------------------------------
    def inside(self, a: Column) -> Column:
        """Descendants of ``a`` in document order; null when ``a`` is null."""
        return F.slice(self.elements, a["idx"] + 2, a["end"] - a["idx"])

    def subtree(self, a: Column) -> Column:
        """``a`` followed by its descendants."""
        return F.slice(self.elements, a["idx"] + 1, a["end"] - a["idx"] + 1)

    def all(self, pred: Pred, within: Column | None = None) -> Column:
        return F.filter(self.elements if within is None else within, pred)

    def first(self, pred: Pred, within: Column | None = None) -> Column:
        """First matching element in document order, else null."""
        return F.get(self.all(pred, within), 0)

    def exists(self, pred: Pred, within: Column | None = None) -> Column:
        return F.coalesce(F.exists(self.elements if within is None else within, pred), F.lit(False))

    def count(self, pred: Pred, within: Column | None = None) -> Column:
        return F.coalesce(F.size(self.all(pred, within)), F.lit(0))

    def first_inside_any(self, containers: Column, pred: Pred) -> Column:
        """First element matching ``pred`` that lies inside any of ``containers``
        (the CSS descendant combinator ``container target``)."""
        hits = F.flatten(
            F.transform(containers, lambda c: F.transform(F.filter(self.inside(c), pred), lambda e: e["idx"]))
        )
        return F.get(self.elements, F.array_min(hits))

    # -- labelled fields -------------------------------------------------------
    def labelled_field(self, scope: Column, label: str, value_pred: Pred | None = None) -> Column:
        """Value of the first ``li`` within ``scope`` whose whole text contains
        ``label`` (case-sensitive substring, value included): the text of its
        first ``p.mb-0``. Null when the scope, the item or the value is missing."""
        value_pred = value_pred or all_of(tag_is("p"), has_classes("mb-0"))
        item = self.first(all_of(tag_is("li"), self.contains_text(label)), within=scope)
        return self.text_of(self.first(value_pred, within=self.inside(item)))

    def is_download_link(self) -> Pred:
        """An ``a[href]`` with the whole class token ``download``, or holding a
        ``span`` whose sole content is exactly 'Download'."""
        span_download = all_of(tag_is("span"), lambda s: F.coalesce(s["only"] == F.lit("Download"), F.lit(False)))
        return all_of(
            tag_is("a"),
            has_attr("href"),
            lambda a: F.array_contains(a["classes"], F.lit("download"))
            | F.exists(self.inside(a), span_download),
        )
