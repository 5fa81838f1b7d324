"""De-duplication by key: keep the first whole row, or merge rows by rules.

"First" is always defined by an ordering the caller gives, never by the
physical layout, so the result does not depend on partitioning.  Both
operators reduce each key inside every map task before the shuffle -- a
partial window group limit for :func:`keep_first`, partial aggregation of
``min_by`` / ``max_by`` over an ordering struct for :func:`merge_by_rules` --
so a key holding a third of all rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
)

from ledgerline.functions.numbers import WHITE_SPACE, parse_decimal


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def distinct_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of every distinct row of ``df`` (rows equal in every column
    count once).

    Rows are told apart by a 128-bit hash of all their columns, so only the
    hash and ``columns`` are held in memory and shuffled, not whole rows.
    """
    values = [F.col(_q(c)) for c in df.columns]
    values += [v.isNull() for v in values]  # a hash passes over nulls
    hashes = [F.xxhash64(*values).alias("_hash_a"), F.xxhash64(F.lit(1), *values).alias("_hash_b")]
    return df.select(*hashes, *columns).distinct().drop("_hash_a", "_hash_b")


def _orderable(df: DataFrame, name: str) -> bool:
    return not isinstance(df.schema[name].dataType, MapType)


def _order_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], unique_order: bool = False
) -> list[str]:
    """The caller's order columns, then every other orderable column as a
    tie-break, so that the first row is fully determined.  When the caller's
    order already tells rows apart (``unique_order``), or ties only occur
    between identical rows, the tie-break is left out."""
    if unique_order and order_by:
        return list(order_by)
    rest = [
        c
        for c in df.columns
        if c not in keys and c not in order_by and _orderable(df, c)
        and not isinstance(df.schema[c].dataType, ArrayType)
    ]
    return list(order_by) + rest


def _ordering(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], unique_order: bool = False
) -> Column:
    cols = _order_columns(df, keys, order_by, unique_order)
    return F.struct(*[F.col(_q(c)).alias(f"o{i}") for i, c in enumerate(cols)])


def _check_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("the key column list must not be empty")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not found: {missing}")
    return keys


_RANK = "__first_rank"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    drop: Sequence[str] = (),
    unique_order: bool = False,
) -> DataFrame:
    """One row per key value: the whole first row by ``order_by``.

    Keys may be composite; null key values form one group.  Remaining ties
    are broken on the other columns, unless ``unique_order`` says rows that
    tie on ``order_by`` are identical.  Columns listed in ``drop`` (typically
    the ordering's helper columns) are removed from the result; the others
    keep their order and types.

    Planned as ``row_number() == 1`` over the key: Spark keeps only the first
    row per key inside each map task (a partial window group limit) before
    the shuffle, so a hot key sends at most one row per task.
    """
    keys = _check_keys(df, keys)
    cols = _order_columns(df, keys, order_by, unique_order)
    order = [F.col(_q(c)).asc_nulls_first() for c in cols] or [F.lit(0)]
    w = Window.partitionBy(*[F.col(_q(k)) for k in keys]).orderBy(*order)
    ranked = df.withColumn(_RANK, F.row_number().over(w))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK, *drop)


RULES = ("first", "last", "max", "min", "sum", "avg", "count")


def merge_by_rules(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, str] | None = None,
    order_by: Sequence[str] = (),
    drop: Sequence[str] = (),
    sum_scale: int = 4,
    avg_scale: int = 6,
    numeral_chars: str = WHITE_SPACE,
    unique_order: bool = False,
) -> DataFrame:
    """One row per key, each other column reduced by its rule.

    Rules: ``first`` / ``last`` -- the value on the first / last row by
    ``order_by`` (null included); ``max`` / ``min`` -- of non-null values
    (text by code point); ``sum`` / ``avg`` -- of non-null values, text being
    parsed as plain numerals (surrounding white space ignored, anything else
    null; ``numeral_chars`` are the characters ignored around a numeral),
    rounded half away from zero to ``sum_scale`` / ``avg_scale`` places; ``count`` -- number of non-null values.  Columns without a rule
    take ``first``.  Keys come first and names are kept.  No rules at all
    means :func:`keep_first`; unknown rules or columns are errors.
    """
    keys = _check_keys(df, keys)
    if not rules:
        return keep_first(df, keys, order_by, drop, unique_order)
    bad_rules = {c: r for c, r in rules.items() if r not in RULES}
    if bad_rules:
        raise ValueError(f"unknown rules: {bad_rules}")
    bad_cols = [c for c in rules if c not in df.columns or c in keys or c in drop]
    if bad_cols:
        raise ValueError(f"rules name unknown or key columns: {bad_cols}")

    ordering = _ordering(df, keys, order_by, unique_order)
    aggs = []
    for c in df.columns:
        if c in keys or c in drop:
            continue
        rule = rules.get(c, "first")
        col = F.col(_q(c))
        dtype = df.schema[c].dataType
        if rule == "first":
            e = F.min_by(col, ordering)
        elif rule == "last":
            e = F.max_by(col, ordering)
        elif rule == "max":
            e = F.max(col)
        elif rule == "min":
            e = F.min(col)
        elif rule == "count":
            e = F.count(col)
        else:
            if isinstance(dtype, StringType):
                val = parse_decimal(col, scale=10, precision=28, chars=numeral_chars)
            elif isinstance(dtype, NumericType):
                val = col
            else:
                raise ValueError(f"rule {rule!r} needs a numeric or text column, not {c!r}")
            if rule == "sum":
                e = F.sum(val)
                if isinstance(dtype, (StringType, DecimalType)):
                    e = F.round(e, sum_scale).cast(DecimalType(28, sum_scale))
            else:
                e = F.avg(val)
                if isinstance(dtype, (StringType, DecimalType)):
                    e = F.round(e, avg_scale).cast(DecimalType(18, avg_scale))
        aggs.append(e.alias(c))
    return df.groupBy(*[F.col(_q(k)) for k in keys]).agg(*aggs)
