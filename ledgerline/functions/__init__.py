"""Column-level helpers built only from ``pyspark.sql.functions``.

Every helper maps ``Column -> Column`` so it stays inside whole-stage codegen.
"""

from ledgerline.functions.dates import parse_day_month_year, utc_date, utc_day_micros
from ledgerline.functions.numbers import (
    parse_decimal,
    parse_whole_int,
    is_plain_numeral,
    strip_edges,
    round_half_up,
)
from ledgerline.functions.text import (
    clean_name,
    clean_phone,
    fill_unknown,
    trim_spaces,
    UNKNOWN_LABELS,
    MISSING_TOKENS,
)

__all__ = [
    "parse_day_month_year",
    "utc_date",
    "utc_day_micros",
    "parse_decimal",
    "parse_whole_int",
    "is_plain_numeral",
    "strip_edges",
    "round_half_up",
    "clean_name",
    "clean_phone",
    "fill_unknown",
    "trim_spaces",
    "UNKNOWN_LABELS",
    "MISSING_TOKENS",
]
