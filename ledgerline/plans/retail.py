"""Cleaning, the order-level star join and the profit reports.

The functions here take and return DataFrames and stay lazy; the stage jobs in
:mod:`ledgerline.plans.stages` decide what gets written.  Functions ending in
``_at`` are ready-made jobs that read the source tables from a folder of
Parquet tables (``order_lines``, ``product_rows``, ``customer_rows``).

Money is exact: amounts are parsed from text straight into decimals, rounded
half away from zero per row, and summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.dates import parse_day_month_year
from ledgerline.functions.numbers import SPACE_AND_TAB, parse_decimal, parse_whole_int, round_half_up
from ledgerline.functions.text import UNKNOWN_LABELS, clean_name, clean_phone, fill_unknown
from ledgerline.operators.duplicates import keep_first, merge_by_rules
from ledgerline.operators.headers import normalize_headers
from ledgerline.operators.shaping import trim_text_columns
from ledgerline.sources.tables import (
    POSITION_COLUMNS,
    read_table,
    read_with_position,
)

MONEY = DecimalType(18, 2)
UNIT_PRICE = DecimalType(18, 6)

ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit", "loaded_at", "source_file",
]
ENRICHED_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "country", "product_id", "category", "sub_category", "product_name", "quantity",
    "price", "discount", "profit",
]


# ---------------------------------------------------------------- parsing

def parse_order_fields(df: DataFrame, on_error: str = "null") -> DataFrame:
    """Type the order fields of trimmed order text.

    ``order_date`` / ``ship_date``: ``d/M/yyyy`` dates; ``quantity``: a whole
    numeral as int; ``price`` / ``discount`` / ``profit``: plain numerals as
    ``decimal(18,2)``, rounded half away from zero.  Unparseable text becomes
    null, or with ``on_error="fail"`` makes the job fail.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    typed = {
        "order_date": parse_day_month_year("order_date"),
        "ship_date": parse_day_month_year("ship_date"),
        "quantity": parse_whole_int("quantity"),
        "price": parse_decimal("price", 2),
        "discount": parse_decimal("discount", 2),
        "profit": parse_decimal("profit", 2),
    }
    if on_error == "fail":
        typed = {
            name: F.when(
                F.col(name).isNotNull() & expr.isNull(),
                F.raise_error(F.concat(F.lit(f"unparseable {name}: "), F.col(name))),
            ).otherwise(expr)
            for name, expr in typed.items()
        }
    return df.withColumns(typed)


# ---------------------------------------------------------------- cleaning

def clean_orders(order_lines: DataFrame, key: str = "order_id", on_error: str = "null") -> DataFrame:
    """One cleaned line per ``key`` value (default: per order id).

    Text is trimmed of spaces first.  Within a key the line with the lowest
    ``row_id`` wins, then the earliest ``loaded_at``, then the smallest
    ``source_file``; null keys form one group.  Keyed on ``order_id`` this keeps
    a single line of a multi-line order -- use :func:`clean_order_lines` to
    keep every line.
    """
    trimmed = trim_text_columns(order_lines.select(*ORDER_COLUMNS))
    order = ["row_id", "loaded_at", "source_file"] if key != "row_id" else ["loaded_at", "source_file"]
    # Rows tying on (row_id, loaded_at, source_file) are copies of one line.
    first = keep_first(trimmed, [key], order_by=order, unique_order=True)
    return parse_order_fields(first, on_error).select(*ORDER_COLUMNS)


def clean_order_lines(order_lines: DataFrame, on_error: str = "null") -> DataFrame:
    """One cleaned line per ``row_id``: the earliest-loaded version
    (then smallest ``source_file``), parsed as in :func:`clean_orders`."""
    return clean_orders(order_lines, key="row_id", on_error=on_error)


def extract_view(rows: DataFrame) -> DataFrame:
    """Raw sheet rows as the extract stage stores them: headers tidied and
    text trimmed of spaces; position columns pass through."""
    return trim_text_columns(normalize_headers(rows, keep=tuple(POSITION_COLUMNS)))


def clean_products(product_rows: DataFrame) -> DataFrame:
    """One row per product id: the first row's attributes and the mean of the
    parseable unit prices (6 places, null when none parse).

    ``product_rows`` must carry position columns
    (:func:`~ledgerline.sources.tables.read_with_position`); first means the
    lowest position, files by sorted path.
    """
    rows = extract_view(product_rows)
    rules = {"price_per_product": "avg"} if "price_per_product" in rows.columns else {}
    merged = merge_by_rules(
        rows,
        ["product_id"],
        rules,
        order_by=POSITION_COLUMNS,
        drop=POSITION_COLUMNS,
        avg_scale=6,
        numeral_chars=SPACE_AND_TAB,
        unique_order=True,
    )
    if rules:
        merged = merged.withColumn("price_per_product", F.col("price_per_product").cast(UNIT_PRICE))
    return merged


def clean_customers(customer_rows: DataFrame) -> DataFrame:
    """The first workbook row per customer id, with name and phone cleaned."""
    rows = extract_view(customer_rows)
    first = keep_first(
        rows, ["customer_id"], order_by=POSITION_COLUMNS, drop=POSITION_COLUMNS, unique_order=True
    )
    cleaners = {"customer_name": clean_name, "phone": clean_phone}
    return first.withColumns({c: f(c) for c, f in cleaners.items() if c in first.columns})


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Customer dimension: id, cleaned name, country and phone, unlabelled."""
    return customers.select("customer_id", "customer_name", "country", "phone")


def product_dimension(products: DataFrame) -> DataFrame:
    """Product dimension: id, category, sub-category, name and unit price."""
    return products.select(
        "product_id", "category", "sub_category", "product_name", "price_per_product"
    )


# ---------------------------------------------------------------- star join

def label_unknowns(df: DataFrame, tokens=(None, "", "NULL")) -> DataFrame:
    """Label missing dimension attributes present in ``df``."""
    return df.withColumns(
        {c: fill_unknown(c, label, tokens) for c, label in UNKNOWN_LABELS.items() if c in df.columns}
    )


def attach_dimensions(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_columns=("customer_name", "country"),
    product_columns=("category", "sub_category", "product_name"),
) -> DataFrame:
    """Left-join facts to their customer and product rows by exact id.

    Null and unmatched ids keep the fact with null attributes.  Each dimension
    must hold one row per id (the cleaned tables do), so the fact's row count
    is unchanged.  No broadcast is forced: Spark broadcasts a dimension only
    when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise sort-merge joins, with adaptive execution splitting a
    skewed fact key.
    """
    cust = customers.select("customer_id", *customer_columns)
    prod = products.select("product_id", *product_columns)
    return facts.join(cust, "customer_id", "left").join(prod, "product_id", "left")


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned order with its customer and product attributes, labelled."""
    joined = attach_dimensions(orders, customers, products)
    return label_unknowns(joined).withColumn("profit", round_half_up("profit", 2)).select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- reports

def _total(col: str) -> F.Column:
    return F.round(F.sum(col), 2).cast(MONEY).alias("total_profit")


def profit_aggregates(enriched: DataFrame) -> DataFrame:
    """Profit by order year, category, sub-category, customer id and name."""
    return (
        enriched.withColumn("year", F.year("order_date"))
        .groupBy("year", "category", "sub_category", "customer_id", "customer_name")
        .agg(_total("profit"))
    )


def profit_by_year(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("year").agg(_total("total_profit"))


def profit_by_year_category(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("year", "category").agg(_total("total_profit"))


def profit_by_customer(aggregates: DataFrame) -> DataFrame:
    """Namesakes with different ids stay apart: the key is id and name."""
    return aggregates.groupBy("customer_id", "customer_name").agg(_total("total_profit"))


def profit_by_year_customer(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("year", "customer_id", "customer_name").agg(_total("total_profit"))


# ---------------------------------------------------------------- jobs over a folder

def dimension_inputs(
    spark: SparkSession,
    data_dir: str,
    customer_columns=("customer_name", "country"),
    product_columns=("category", "sub_category", "product_name"),
) -> tuple[DataFrame, DataFrame]:
    """Cleaned customers and products holding only the attributes a star
    join needs.  Keeping the whole first row per key means projecting before
    de-duplication gives the same values, while the scans read fewer
    columns and the aggregation carries smaller rows."""
    cust = read_with_position(spark, data_dir, "customer_rows").select(
        "customer_id", *customer_columns, *POSITION_COLUMNS
    )
    prod = read_with_position(spark, data_dir, "product_rows").select(
        "product_id", *product_columns, *POSITION_COLUMNS
    )
    return clean_customers(cust), clean_products(prod)


def load_cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned (orders, customers, products) from a folder of source tables,
    with the dimensions cut to the attributes the order star join uses."""
    orders = clean_orders(read_table(spark, data_dir, "order_lines"))
    customers, products = dimension_inputs(spark, data_dir)
    return orders, customers, products


def clean_orders_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(read_table(spark, data_dir, "order_lines"))


def clean_order_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_order_lines(read_table(spark, data_dir, "order_lines"))


def clean_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(read_with_position(spark, data_dir, "product_rows"))


def clean_customers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(read_with_position(spark, data_dir, "customer_rows"))


def customer_dimension_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_dimension(clean_customers_at(spark, data_dir))


def product_dimension_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dimension(clean_products_at(spark, data_dir))


def enrich_orders_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_orders(*load_cleaned(spark, data_dir))


def profit_aggregates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_aggregates(enrich_orders_at(spark, data_dir))


def profit_by_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_year(profit_aggregates_at(spark, data_dir))


def profit_by_year_category_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_year_category(profit_aggregates_at(spark, data_dir))


def profit_by_customer_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_customer(profit_aggregates_at(spark, data_dir))


def profit_by_year_customer_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_year_customer(profit_aggregates_at(spark, data_dir))
