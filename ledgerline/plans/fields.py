"""Field-level jobs: each applies one cleaning operator to a raw table.

They show every operator on the real inputs, one row per input row (or per
key for the de-duplication operators), next to the stored value where that
helps auditing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerline.functions.dates import parse_date, parse_day_month_year
from ledgerline.functions.numbers import parse_decimal, parse_whole_int
from ledgerline.functions.text import UNKNOWN_LABELS, clean_name, clean_phone, fill_unknown
from ledgerline.operators.duplicates import keep_first, merge_by_rules
from ledgerline.operators.headers import tidy_names
from ledgerline.operators.shaping import flatten_nested, trim_text_columns
from ledgerline.sources.tables import POSITION_COLUMNS, read_table, read_with_position

HEADER_MAP_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("position", IntegerType()),
        StructField("old_name", StringType()),
        StructField("new_name", StringType()),
    ]
)


def header_map(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its position, name and tidied name.

    Only the schemas are read; the mapping has one row per column.
    """
    rows = []
    for table, df in frames.items():
        for i, (old, new) in enumerate(zip(df.columns, tidy_names(df.columns)), start=1):
            rows.append((table, i, old, new))
    return spark.createDataFrame(rows, HEADER_MAP_SCHEMA)


def normalize_headers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_map(
        spark,
        {t: read_table(spark, data_dir, t) for t in ("customer_rows", "product_rows")},
    )


def trim_columns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_text_columns(read_table(spark, data_dir, "order_lines"))


def flatten_nested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_nested(read_table(spark, data_dir, "order_batches"))


def cast_order_amounts(order_lines: DataFrame, on_error: str = "null") -> DataFrame:
    """row_id, source_file and the parsed quantity, price, discount, profit."""
    exprs = {
        "quantity": parse_whole_int("quantity"),
        "price": parse_decimal("price", 2),
        "discount": parse_decimal("discount", 2),
        "profit": parse_decimal("profit", 2),
    }
    if on_error == "fail":
        exprs = {
            n: F.when(
                F.col(n).isNotNull() & e.isNull(),
                F.raise_error(F.concat(F.lit(f"unparseable {n}: "), F.col(n))),
            ).otherwise(e)
            for n, e in exprs.items()
        }
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    return order_lines.select("row_id", "source_file", *[e.alias(n) for n, e in exprs.items()])


def cast_columns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_order_amounts(read_table(spark, data_dir, "order_lines"))


def fill_unknown_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "product_rows")
    return rows.select(
        "product_id",
        *[fill_unknown(c, UNKNOWN_LABELS[c]).alias(c) for c in ("category", "sub_category", "product_name")],
    )


def clean_phone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "customer_rows")
    return rows.select("customer_id", "phone", clean_phone("phone").alias("phone_digits"))


def clean_name_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "customer_rows")
    return rows.select("customer_id", "customer_name", clean_name("customer_name").alias("clean_name"))


def parse_date_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "order_lines")
    return rows.select(
        "row_id", "source_file",
        parse_day_month_year("order_date").alias("order_date"),
        parse_day_month_year("ship_date").alias("ship_date"),
    )


def round_money_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "order_lines")
    return rows.select(
        "row_id", "source_file",
        parse_decimal("price", 2).alias("price_cents"),
        parse_decimal("profit", 2).alias("profit_cents"),
    )


def order_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "order_lines")
    return rows.select(
        "row_id", "source_file", F.year(parse_day_month_year("order_date")).alias("year")
    )


def dedup_keep_first_at(spark: SparkSession, data_dir: str, keys=("customer_id",)) -> DataFrame:
    rows = read_with_position(spark, data_dir, "customer_rows")
    return keep_first(rows, list(keys), order_by=POSITION_COLUMNS, drop=POSITION_COLUMNS, unique_order=True)


# Rules of the order line merge: how each column is reduced per row_id.
ORDER_LINE_MERGE_RULES = {
    "order_id": "first",
    "source_file": "last",
    "ship_mode": "max",
    "customer_id": "min",
    "quantity": "count",
    "price": "sum",
    "profit": "avg",
}


def merge_duplicates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "order_lines")
    return merge_by_rules(
        rows, ["row_id"], ORDER_LINE_MERGE_RULES, order_by=["loaded_at", "source_file"],
        sum_scale=4, avg_scale=6, unique_order=True,
    )


def parse_date_patterns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and ship dates read by the first fitting pattern, ISO dates
    included, with the pattern that fitted."""
    patterns = ("dd/MM/yyyy", "d/M/yyyy", "yyyy-MM-dd")
    parsed = read_table(spark, data_dir, "order_lines").select(
        "row_id", "source_file",
        parse_date("order_date", *patterns).alias("ordered"), parse_date("ship_date", *patterns).alias("shipped"),
    )
    return parsed.select(
        "row_id", "source_file",
        F.col("ordered.date").alias("order_date"), F.col("ordered.pattern").alias("order_pattern"),
        F.col("shipped.date").alias("ship_date"), F.col("shipped.pattern").alias("ship_pattern"),
    )
