"""The three stages of a full refresh, and the run that chains them.

1. :func:`ingest_extracts` -- read the product CSV, the customer workbook and
   the order JSON from one folder; tidy headers, flatten nested orders, trim
   text; write ``order_extracts``, ``product_extracts``, ``customer_extracts``.
2. :func:`curate_tables` -- clean and de-duplicate, project the dimensions,
   enrich orders, aggregate profit; write seven tables.
3. :func:`publish_reports` -- re-sum the stored profit aggregates four ways.

Every write replaces its table, so a re-run yields identical tables, and any
error reaches the caller.  Extracts keep two hidden position columns (source
path and row position) so that "first row in the file" stays defined after
the files are gone; the curate stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerline.operators.headers import normalize_headers
from ledgerline.operators.shaping import flatten_nested, trim_text_columns
from ledgerline.plans import retail
from ledgerline.sources.catalog import create_database, read_catalog_table, save_table
from ledgerline.sources.delimited import CORRUPT_RECORD, read_csv
from ledgerline.sources.documents import read_json
from ledgerline.sources.tables import POSITION_COLUMNS, SOURCE_PATH, SOURCE_ROW, read_with_position
from ledgerline.sources.workbooks import read_workbooks

# Input file names inside the source folder.
PRODUCTS_FILE = "Products.csv"
CUSTOMERS_FILE = "Customer.xlsx"
ORDERS_FILE = "Orders.json"

# The fourteen tables of a full refresh, in the order they are written.
EXTRACT_TABLES = ["order_extracts", "product_extracts", "customer_extracts"]
CURATED_TABLES = [
    "order_transformed", "product_transformed", "customer_transformed",
    "enriched_customers", "enriched_products", "enriched_orders", "profit_aggregates",
]
REPORTS = {
    "profit_by_year": retail.profit_by_year,
    "profit_by_year_category": retail.profit_by_year_category,
    "profit_by_customer": retail.profit_by_customer,
    "profit_by_year_customer": retail.profit_by_year_customer,
}
REPORT_TABLES = list(REPORTS)
ALL_TABLES = EXTRACT_TABLES + CURATED_TABLES + REPORT_TABLES


def _as_extract(df: DataFrame) -> DataFrame:
    """Extract-shaped rows: tidy headers, trimmed text, and the row number as
    text that sorts like the number."""
    numbered = df.withColumn(SOURCE_ROW, F.lpad(F.col(SOURCE_ROW).cast("long").cast("string"), 20, "0"))
    return trim_text_columns(normalize_headers(numbered, keep=tuple(POSITION_COLUMNS)))


# ---------------------------------------------------------------- stage 1

def read_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """The product sheet, as an extract."""
    return _as_extract(read_csv(spark, f"{input_dir}/{PRODUCTS_FILE}", with_position=True))


def read_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """The customer workbook, as an extract."""
    return _as_extract(read_workbooks(spark, f"{input_dir}/{CUSTOMERS_FILE}", with_position=True))


def read_orders(spark: SparkSession, paths: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Order documents, flattened, as an extract.

    Orders without lines have no rows, but malformed records stay visible.
    Without ``schema`` the documents' structure is inferred, which reads them
    once more; on large inputs pass the schema (text leaves) to skip that pass.
    """
    raw = read_json(spark, paths, schema=schema, as_text=True)
    if CORRUPT_RECORD in raw.columns and any(isinstance(f.dataType, (ArrayType, StructType)) for f in raw.schema):
        sound, malformed = raw.where(F.col(CORRUPT_RECORD).isNull()), raw.where(F.col(CORRUPT_RECORD).isNotNull())
        rows = flatten_nested(sound).unionByName(flatten_nested(malformed, keep_empty=True))
    else:
        rows = flatten_nested(raw)
    return _as_extract(rows.withColumns({SOURCE_PATH: F.input_file_name(), SOURCE_ROW: F.monotonically_increasing_id()}))


def read_sources(
    spark: SparkSession, input_dir: str, orders_schema: StructType | None = None
) -> dict[str, DataFrame]:
    """The three source files as extract-shaped DataFrames (all text)."""
    base = input_dir.rstrip("/")
    return {
        "order_extracts": read_orders(spark, f"{base}/{ORDERS_FILE}", orders_schema),
        "product_extracts": read_products(spark, base),
        "customer_extracts": read_customers(spark, base),
    }


def ingest_extracts(
    spark: SparkSession,
    input_dir: str,
    database: str,
    location: str | None = None,
    orders_schema: StructType | None = None,
) -> None:
    """Stage 1: write the three extract tables from the source folder."""
    create_database(spark, database, location)
    for name, df in read_sources(spark, input_dir, orders_schema).items():
        save_table(df, database, name)


def stage_extracts_from_tables(spark: SparkSession, data_dir: str, database: str, location: str | None = None) -> None:
    """Stage 1 for sources already landed as Parquet tables (``order_lines``,
    ``product_rows``, ``customer_rows``): same tidying, same extract tables."""
    create_database(spark, database, location)
    sources = {
        "order_extracts": read_with_position(spark, data_dir, "order_lines"),
        "product_extracts": read_with_position(spark, data_dir, "product_rows"),
        "customer_extracts": read_with_position(spark, data_dir, "customer_rows"),
    }
    for name, df in sources.items():
        save_table(_as_extract(df), database, name)


# ---------------------------------------------------------------- stage 2

def typed_orders(extract: DataFrame) -> DataFrame:
    """Order extracts as the cleaner expects them: text ids and amounts,
    ``row_id`` as a number and ``loaded_at`` as a timestamp.

    Malformed records stay behind in the extract.  Files without a load time or
    a source file have the record's place in the files instead, so that the
    first record of an order still wins."""
    if CORRUPT_RECORD in extract.columns:
        extract = extract.where(F.col(CORRUPT_RECORD).isNull())
    cols = {}
    if "loaded_at" not in extract.columns:
        cols["loaded_at"] = F.lit(None).cast("timestamp")
    if "source_file" not in extract.columns:
        cols["source_file"] = F.format_string("%s:%020d", SOURCE_PATH, F.col(SOURCE_ROW).cast("bigint"))
    if dict(extract.dtypes).get("row_id") == "string":
        cols["row_id"] = F.col("row_id").try_cast("bigint")
    if dict(extract.dtypes).get("loaded_at") == "string":
        cols["loaded_at"] = F.col("loaded_at").try_cast("timestamp")
    return extract.withColumns(cols) if cols else extract


def curate_tables(spark: SparkSession, database: str) -> None:
    """Stage 2: clean, de-duplicate, enrich and aggregate; write seven tables.

    The dimensions and the join read the stored cleaned tables, never the raw
    extracts, and each step re-reads what the previous one stored, which
    keeps every plan short.
    """
    def table(name: str) -> DataFrame:
        return read_catalog_table(spark, database, name)

    save_table(retail.clean_orders(typed_orders(table("order_extracts"))), database, "order_transformed")
    save_table(retail.clean_products(table("product_extracts")), database, "product_transformed")
    save_table(retail.clean_customers(table("customer_extracts")), database, "customer_transformed")
    enrich_tables(spark, database)


def enrich_tables(spark: SparkSession, database: str) -> None:
    """The second half of the curate stage: dimensions, enriched orders and
    profit aggregates from the stored cleaned tables."""
    def table(name: str) -> DataFrame:
        return read_catalog_table(spark, database, name)

    orders, products, customers = (
        table("order_transformed"), table("product_transformed"), table("customer_transformed")
    )
    save_table(retail.customer_dimension(customers), database, "enriched_customers")
    save_table(retail.product_dimension(products), database, "enriched_products")
    save_table(retail.enrich_orders(orders, customers, products), database, "enriched_orders")
    save_table(retail.profit_aggregates(table("enriched_orders")), database, "profit_aggregates")


# ---------------------------------------------------------------- stage 3

def publish_reports(spark: SparkSession, database: str) -> None:
    """Stage 3: the four dashboard reports from the stored profit aggregates."""
    agg = read_catalog_table(spark, database, "profit_aggregates")
    for table, report in REPORTS.items():
        save_table(report(agg), database, table)


# ---------------------------------------------------------------- runs

def table_counts(spark: SparkSession, database: str, tables: list[str] = ALL_TABLES) -> DataFrame:
    """(table_name, row_count) for each written table, in one job."""
    from functools import reduce

    parts = [
        read_catalog_table(spark, database, t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    database: str,
    location: str | None = None,
    orders_schema: StructType | None = None,
) -> DataFrame:
    """Rebuild all fourteen tables from one input folder; returns the row
    count of each.  A failing stage fails the run."""
    if not database or not input_dir:
        raise ValueError("both the database name and the input folder are required")
    ingest_extracts(spark, input_dir, database, location, orders_schema)
    curate_tables(spark, database)
    publish_reports(spark, database)
    return table_counts(spark, database)


def _fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from ledgerline.session import new_work_dir

    where = new_work_dir(spark, purpose)
    name = "ledgerline_" + where.rsplit("-", 1)[-1]
    return name, f"{where}/{name}.db"


def curate_tables_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 1 and 2 over landed Parquet tables, in a fresh database;
    returns the stored profit aggregates."""
    db, location = _fresh_database(spark, "curate")
    stage_extracts_from_tables(spark, data_dir, db, location)
    curate_tables(spark, db)
    return read_catalog_table(spark, db, "profit_aggregates")


def publish_reports_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stages over landed Parquet tables; returns profit_by_year."""
    db, location = _fresh_database(spark, "publish")
    stage_extracts_from_tables(spark, data_dir, db, location)
    curate_tables(spark, db)
    publish_reports(spark, db)
    return read_catalog_table(spark, db, "profit_by_year")


def fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new database name and its storage folder under the checkpoint root."""
    return _fresh_database(spark, purpose)
