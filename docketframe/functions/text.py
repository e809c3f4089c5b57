"""Scalar string helpers, all native Spark expressions."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: the set "Unicode whitespace"
# means for stripping extracted text (plain trim only removes spaces).
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where a lambda reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_text(c: Column | str) -> Column:
    """Trim Unicode whitespace at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of Unicode whitespace by one space."""
    return F.regexp_replace(_col(c), _WS_CLASS + "+", " ")


def remove_label(c: Column | str, label: str) -> Column:
    """Delete every occurrence of ``label``, then strip."""
    return strip_text(F.replace(_col(c), F.lit(label), F.lit("")))


def after_label(c: Column | str, label: str) -> Column:
    """What follows ``label`` and white space at the start of the text, stripped; null when it starts otherwise."""
    text = strip_text(c)
    starts = text.rlike(f"^{regex_escape(label)}{_WS_CLASS}")
    return F.when(starts, strip_text(text.substr(F.lit(len(label) + 1), F.length(text))))


def id_from_url(c: Column | str) -> Column:
    """Text after the last '/'; URLs are not parsed, so query and fragment stay."""
    return F.substring_index(_col(c), "/", -1)


def absolute_url(base: str, c: Column | str) -> Column:
    """Site base followed by a path, with no normalisation."""
    return F.concat(F.lit(base), _col(c))


def parse_count(c: Column | str, pattern: str = r"of (\d+) results") -> Column:
    """Integer captured by ``pattern`` (first match), else 0."""
    digits = F.regexp_extract(_col(c), pattern, 1)
    return F.coalesce(F.when(digits != "", digits).try_cast("long"), F.lit(0).cast("long"))


def tokens(c: Column | str) -> Column:
    """Maximal runs of ASCII letters and digits, lower-cased; [] for null text."""
    runs = F.regexp_extract_all(_col(c), F.lit("[A-Za-z0-9]+"), 0)
    return F.coalesce(F.transform(runs, F.lower), F.array().cast("array<string>"))


def normalise_name(c: Column | str) -> Column:
    """Lower-case (Unicode), trim and collapse inner whitespace runs."""
    return collapse_whitespace(strip_text(F.lower(_col(c))))


def parse_display_date(c: Column | str) -> Column:
    """Parse a displayed date 'MMM d, yyyy' (English month abbreviation); else null."""
    s = _col(c)
    ok = s.rlike(r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4}$")
    return F.when(ok, F.try_to_date(s, "MMM d, yyyy"))


def regex_escape(s: str) -> str:
    """Escape a literal for a Java regular expression."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", s)
