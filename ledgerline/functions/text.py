"""Text cleaners: trimming, names, phone numbers and unknown labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that replace missing dimension attributes in reports.
UNKNOWN_LABELS = {
    "category": "Unknown Category",
    "sub_category": "Unknown Sub Category",
    "product_name": "Unknown Product Name",
    "customer_name": "Unknown Customer Name",
    "country": "Unknown Country",
}

# Values that count as missing: null, empty text and the exact word NULL.
MISSING_TOKENS = (None, "", "NULL")

# Everything except ASCII letters and white space (space, tab, newline,
# carriage return, form feed, vertical tab).
_NOT_LETTER_OR_SPACE = "[^A-Za-z \\t\\n\\r\\f\\x0B]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.trim(_c(col))


def clean_phone(col: Column | str) -> Column:
    """Keep ASCII digits only; null stays null, no digits gives ''."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def clean_name(col: Column | str) -> Column:
    """Keep ASCII letters and white space, then capitalise each word.

    A word starts at the beginning of the text or right after a space, so
    ``Br1sa`` gives ``Brsa`` and ``NULL`` gives ``Null``.
    """
    return F.initcap(F.regexp_replace(_c(col), _NOT_LETTER_OR_SPACE, ""))


def fill_unknown(
    col: Column | str, label: str, tokens: Iterable[str | None] = MISSING_TOKENS
) -> Column:
    """Replace null (when listed) and the listed exact texts by ``label``."""
    c = _c(col)
    tokens = list(tokens)
    texts = [t for t in tokens if t is not None]
    missing = c.isin(texts) if texts else F.lit(False)
    if None in tokens:
        missing = c.isNull() | missing
    return F.when(missing, F.lit(label)).otherwise(c)
