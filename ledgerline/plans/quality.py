"""Data-quality profiling, validation and audit reports on the raw inputs.

Profiles are single aggregations with one conditional count per column and
measure, so each table is scanned once and nothing is multiplied by the
column count before the map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.dates import parse_day_month_year, utc_date
from ledgerline.functions.numbers import parse_decimal, parse_whole_int
from ledgerline.operators.duplicates import distinct_rows
from ledgerline.sources.tables import POSITION_COLUMNS, read_table, read_with_position

RAW_TABLES = ("order_lines", "product_rows", "customer_rows")



def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- profiles

PROFILE_MEASURES = ("null_count", "empty_count", "null_token_count", "blank_count", "padded_count")


_WS_CHARS = " \t\n\r"


def _measures(c: Column) -> dict[str, Column]:
    core = F.btrim(c, F.lit(_WS_CHARS))
    return {
        "null_count": c.isNull(),
        "empty_count": c == "",
        "null_token_count": c == "NULL",
        "blank_count": (c != "") & (core == ""),
        "padded_count": (core != "") & (core != c),
    }


def text_profile(df: DataFrame, table: str) -> DataFrame:
    """Missing and suspicious value counts for every string column of ``df``.

    One row per column: row_count, null_count, empty_count (exactly ''),
    null_token_count (exactly ``NULL``), blank_count (only white space) and
    padded_count (text with white space at an end).
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        for m, cond in _measures(F.col(_q(c))).items():
            aggs.append(F.count(F.when(cond, 1)).alias(f"{m}_{i}"))
    wide = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(table).alias("source_table"),
            F.lit(c).alias("column_name"),
            F.col("row_count"),
            *[F.col(f"{m}_{i}").alias(m) for m in PROFILE_MEASURES],
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*per_column)).alias("p")).select("p.*")


def null_token_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [text_profile(read_table(spark, data_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- keys

def unmatched_keys(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, kind: str) -> DataFrame:
    """Fact key values (trimmed) that no dimension row carries, with their
    line counts.  Facts are counted per key first, so the anti-join sees one
    row per distinct key, however skewed the facts are."""
    counts = facts.groupBy(F.trim(F.col(fact_key)).alias("key_value")).agg(
        F.count(F.lit(1)).alias("line_count")
    )
    known = dim.select(F.trim(F.col(dim_key)).alias("key_value")).distinct()
    return counts.join(known, "key_value", "left_anti").select(
        F.lit(kind).alias("key_kind"), "key_value", "line_count"
    )


def unmatched_dimension_keys_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "order_lines")
    return unmatched_keys(
        lines, "customer_id", read_table(spark, data_dir, "customer_rows"), "customer_id", "customer"
    ).unionByName(
        unmatched_keys(
            lines, "product_id", read_table(spark, data_dir, "product_rows"), "product_id", "product"
        )
    )


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values held by two or more rows, with how many distinct whole rows."""
    whole = F.struct(*[F.col(_q(c)) for c in df.columns])
    return (
        df.groupBy(F.col(_q(key)).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(whole).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .select(F.lit(table).alias("source_table"), "key_value", "row_count", "distinct_rows")
    )


def duplicate_key_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            duplicate_keys(read_table(spark, data_dir, "customer_rows"), "customer_id", "customer_rows"),
            duplicate_keys(read_table(spark, data_dir, "product_rows"), "product_id", "product_rows"),
            duplicate_keys(read_table(spark, data_dir, "order_lines"), "row_id", "order_lines"),
        ],
    )


# ---------------------------------------------------------------- arrivals and corrections

def late_line_report(order_lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC load month: distinct lines, dated lines, lines landing more
    than ``late_after_days`` after their order date, and the largest lag."""
    loaded = utc_date("loaded_at")
    lag = F.datediff(loaded, parse_day_month_year("order_date"))
    return (
        distinct_rows(
            order_lines, F.year(loaded).alias("load_year"), F.month(loaded).alias("load_month"), lag.alias("lag")
        )
        .groupBy("load_year", "load_month")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count("lag").alias("dated_lines"),
            F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_lines"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def late_line_report_at(spark, data_dir):
    return late_line_report(read_table(spark, data_dir, "order_lines"))


def order_line_corrections(order_lines: DataFrame) -> DataFrame:
    """Line ids delivered in two or more different versions: the first and
    latest version's load time, quantity and profit."""
    columns = ("row_id", "loaded_at", "source_file", "quantity", "profit")
    rows = distinct_rows(order_lines, *[F.col(c) for c in columns])
    order = F.struct("loaded_at", "source_file")
    version = F.struct("loaded_at", "quantity", "profit")
    per = rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(version, order).alias("first"),
        F.max_by(version, order).alias("last"),
    )
    change = parse_decimal("last.profit", 2) - parse_decimal("first.profit", 2)
    return per.where(F.col("versions") >= 2).select(
        "row_id", "versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.quantity").alias("first_quantity"),
        F.col("last.quantity").alias("last_quantity"),
        F.col("first.profit").alias("first_profit"),
        F.col("last.profit").alias("last_profit"),
        change.cast("decimal(18,2)").alias("profit_change"),
    )


def order_line_corrections_at(spark, data_dir):
    return order_line_corrections(read_table(spark, data_dir, "order_lines"))


def copy_changes(rows: DataFrame, key: str, name_col: str) -> DataFrame:
    """For keys with several rows (ordered by file position), the sorted names
    of columns whose value differs between the first and last copy."""
    cols = [c for c in rows.columns if c not in POSITION_COLUMNS and c != key]
    order = F.struct(*[F.col(c) for c in POSITION_COLUMNS])
    whole = F.struct(*[F.col(_q(c)) for c in cols])
    per = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(whole, order).alias("first"),
        F.max_by(whole, order).alias("last"),
    )
    flags = [
        F.when(~F.col("first").getField(c).eqNullSafe(F.col("last").getField(c)), F.lit(c))
        for c in sorted(cols)
    ]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return per.where(F.col("copies") >= 2).select(
        key, "copies", changed.alias("changed"),
        F.col("first").getField(name_col).alias("first_name"),
        F.col("last").getField(name_col).alias("last_name"),
    )


def customer_copy_changes_at(spark, data_dir):
    rows = read_with_position(spark, data_dir, "customer_rows")
    return copy_changes(rows, "customer_id", "customer_name")


def price_spread(product_rows: DataFrame) -> DataFrame:
    """Per product id with two or more sheet rows: how far unit prices differ
    between the listed states (3 places, exact)."""
    rows = product_rows.select(
        F.trim("product_id").alias("product_id"),
        parse_decimal("price_per_product", 3).alias("price"),
        F.trim("state").alias("state"),
    )
    return (
        rows.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("price").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.countDistinct("state").alias("state_count"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "product_id", "row_count", "price_count",
            F.col("min_price").cast("decimal(18,3)").alias("min_price"),
            F.col("max_price").cast("decimal(18,3)").alias("max_price"),
            (F.col("max_price") - F.col("min_price")).cast("decimal(18,3)").alias("spread"),
            "state_count",
        )
    )


def product_price_spread_at(spark, data_dir):
    return price_spread(read_table(spark, data_dir, "product_rows"))


# ---------------------------------------------------------------- validation

def _missing(c: str) -> Column:
    t = F.trim(F.col(c))
    return t.isNull() | t.isin("", "NULL")


def order_line_checks(order_lines: DataFrame) -> DataFrame:
    """Every raw line with ``reasons`` (failed checks, in a fixed order) and
    ``is_valid``.  Ids are not checked against other tables."""
    checks = [
        ("missing_order_id", _missing("order_id")),
        ("missing_customer_id", _missing("customer_id")),
        ("missing_product_id", _missing("product_id")),
        ("bad_order_date", parse_day_month_year("order_date").isNull()),
        ("bad_ship_date", F.col("ship_date").isNotNull() & parse_day_month_year("ship_date").isNull()),
        ("bad_quantity", parse_whole_int("quantity").isNull()),
        ("bad_price", parse_decimal("price", 2).isNull()),
        ("bad_discount", parse_decimal("discount", 2).isNull()),
        ("bad_profit", parse_decimal("profit", 2).isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return order_lines.withColumn("reasons", reasons).withColumn(
        "is_valid", F.size("reasons") == 0
    )


def split_valid_lines(spark: SparkSession, order_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted lines to ``<out_dir>/accepted`` and rejected ones,
    unchanged and with their reasons, to ``<out_dir>/quarantine``; return the
    verdict per line read back from both (accepted plus rejected equals the
    input)."""
    # Both writes read the checked lines; keeping them (memory, then disk)
    # avoids parsing every line twice.  A lost block is recomputed.
    checked = order_line_checks(order_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("is_valid").drop("reasons", "is_valid").write.mode("overwrite").parquet(
            f"{out_dir}/accepted"
        )
        checked.where("not is_valid").drop("is_valid").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine"
        )
    finally:
        checked.unpersist()
    accepted = spark.read.parquet(f"{out_dir}/accepted").select(
        "row_id", "source_file", F.lit(True).alias("is_valid"),
        F.array().cast("array<string>").alias("reasons"),
    )
    rejected = spark.read.parquet(f"{out_dir}/quarantine").select(
        "row_id", "source_file", F.lit(False).alias("is_valid"), "reasons"
    )
    return accepted.unionByName(rejected)


def validate_order_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerline.session import new_work_dir

    return split_valid_lines(
        spark, read_table(spark, data_dir, "order_lines"), new_work_dir(spark, "validated-lines")
    )
