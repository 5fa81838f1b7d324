"""Exact numeral parsing.

Amounts arrive as text such as ``"1,234.50"``, ``"20%"``, ``"$5"`` or
``"#VALUE!"``.  Only a *plain numeral* -- an optional minus sign, ASCII
digits and an optional point followed by digits -- is accepted; everything
else becomes null.  Values are parsed straight into ``DecimalType`` so money
never passes through binary floating point, and Spark's decimal rounding is
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain numeral: optional minus, digits, optional fraction.
PLAIN_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Characters ignored around numbers and dates.
SPACE_AND_TAB = " \t"
WHITE_SPACE = " \t\n\r\f\u000b"


# A plain numeral whose value is whole: no fraction, or only zeros after the point.
WHOLE_NUMERAL = r"^-?[0-9]+(\.0+)?\z"


def strip_edges(col: Column | str, chars: str = SPACE_AND_TAB) -> Column:
    """Remove any of ``chars`` from both ends of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(chars))


def is_plain_numeral(col: Column | str, chars: str = SPACE_AND_TAB) -> Column:
    """True when the text, stripped of ``chars``, is a plain numeral."""
    return strip_edges(col, chars).rlike(PLAIN_NUMERAL)


def parse_decimal(
    col: Column | str,
    scale: int,
    precision: int = 18,
    chars: str = SPACE_AND_TAB,
) -> Column:
    """Parse a plain numeral into ``decimal(precision, scale)``.

    Extra fraction digits are rounded half away from zero; anything that is
    not a plain numeral, or does not fit, gives null.
    """
    s = strip_edges(col, chars)
    return F.when(s.rlike(PLAIN_NUMERAL), s.try_cast(DecimalType(precision, scale)))


def parse_whole_int(col: Column | str, chars: str = SPACE_AND_TAB) -> Column:
    """Parse a numeral whose value is whole (``3``, ``3.0``, ``-2``) as int.

    Fractions, words, empty text and values outside the int range give null.
    """
    s = strip_edges(col, chars)
    return F.when(s.rlike(WHOLE_NUMERAL), F.substring_index(s, ".", 1).try_cast("int"))


def round_half_up(col: Column | str, scale: int, precision: int = 18) -> Column:
    """Round a decimal column half away from zero and fix its type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(DecimalType(precision, scale))
