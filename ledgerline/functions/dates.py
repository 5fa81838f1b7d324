"""Date parsing and time-zone-independent calendar helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numbers import SPACE_AND_TAB, strip_edges

# day/month/four-digit year, day and month with one or two digits.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Strict two-digit form.
PADDED_DAY_MONTH_YEAR = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

MICROS_PER_DAY = 86_400_000_000


def parse_day_month_year(col: Column | str, padded_only: bool = False) -> Column:
    """Parse ``d/M/yyyy`` text into a date.

    Surrounding spaces and tabs are ignored.  Text of another shape, ISO
    dates, empty text and impossible dates (``30/2/2021``) give null.  With
    ``padded_only`` the strict ``dd/MM/yyyy`` form is required.
    """
    s = strip_edges(col, SPACE_AND_TAB)
    shape = PADDED_DAY_MONTH_YEAR if padded_only else DAY_MONTH_YEAR
    return F.when(s.rlike(shape), F.try_to_date(s, "d/M/yyyy"))


def parse_date(col: Column | str, *patterns: str) -> Column:
    """Parse text by the first of ``patterns`` that fits all of it and names an
    existing day: a struct of ``date`` and ``pattern``, or null.

    ``dd`` and ``MM`` stand for two digits, ``d`` and ``M`` for one or two,
    ``yyyy`` for four.  Surrounding spaces and tabs are ignored.  Without
    patterns ``dd/MM/yyyy`` applies.
    """
    text = strip_edges(col, SPACE_AND_TAB)
    digits = {"dd": "[0-9]{2}", "MM": "[0-9]{2}", "d": "[0-9]{1,2}", "M": "[0-9]{1,2}", "yyyy": "[0-9]{4}"}

    def parsed(pattern: str) -> Column:
        parts = re.findall(r"[A-Za-z]+|[^A-Za-z]+", pattern)
        shape = "".join(digits[p] if p in digits else re.escape(p) for p in parts)
        day = F.when(text.rlike(rf"\A{shape}\z"), F.try_to_date(text, pattern))
        return F.when(day.isNotNull(), F.struct(day.alias("date"), F.lit(pattern).alias("pattern")))

    return F.coalesce(*map(parsed, patterns or ("dd/MM/yyyy",)))


def utc_day_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch at the start of the UTC day of ``ts``."""
    m = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return m - F.pmod(m, F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date((utc_day_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
