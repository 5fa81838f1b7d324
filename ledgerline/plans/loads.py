"""Loading order lines into stored tables: upserts, incremental file loads,
and the unified order table across the three feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.dates import parse_day_month_year, utc_date
from ledgerline.functions.numbers import parse_decimal, parse_whole_int
from ledgerline.plans import feeds
from ledgerline.operators.shaping import trim_text_columns
from ledgerline.session import materialize, new_work_dir
from ledgerline.sources.catalog import append_table, create_database, read_catalog_table, table_name
from ledgerline.sources.tables import read_table

MONTH, LOAD, ROUND = "_month", "_load", "_round"


# ---------------------------------------------------------------- upserts

def latest_versions(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per key: the greatest (loaded_at, source_file).  Rows tying on
    both are copies of one line."""
    w = Window.partitionBy(key).orderBy(F.col("loaded_at").desc(), F.col("source_file").desc())
    return (
        rows.withColumn("_latest", F.row_number().over(w))
        .where(F.col("_latest") == 1)
        .drop("_latest")
    )


def upsert_batch(rows: DataFrame, target_dir: str) -> None:
    """Merge a batch, of one load day or many, into the stored line table at
    ``target_dir``.

    Nothing stored is read or written again: rows are added by load month, and
    :func:`current_lines` picks the version of each line that counts.  Copies of
    a version don't matter, so a batch that stopped part-way, or came twice, is
    simply applied again.
    """
    staged = rows.withColumn(MONTH, F.date_format(utc_date("loaded_at"), "yyyy-MM"))
    staged.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(target_dir)


def current_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored line table: the latest version of every ``row_id``."""
    return latest_versions(spark.read.parquet(target_dir).drop(MONTH))


def upsert_order_lines_latest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landing history, all load days at once, to a line table."""
    lines = read_table(spark, data_dir, "order_lines")
    target = new_work_dir(spark, "lines-latest")
    upsert_batch(lines, target)
    return current_lines(spark, target).select(*lines.columns)


# ---------------------------------------------------------------- incremental file loads

def load_new_files(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Append the distinct rows of every source file not loaded before.

    Loaded files are recorded in ``<table>_files``, after their rows are
    complete.  Rows carry the number of their load, and :func:`loaded_rows`
    shows recorded loads only, so what a stopped run left behind is never seen
    and its files are loaded again.
    """
    files = f"{table}_files"
    if spark.catalog.tableExists(table_name(database, files)):
        loaded = read_catalog_table(spark, database, files)
        given = rows.select("source_file").distinct()
        again = materialize(given.join(loaded, given["source_file"].eqNullSafe(loaded["source_file"]), "left_semi"))
        if not again.isEmpty():  # else whole rows need not be shuffled to find out
            rows = rows.join(again, rows["source_file"].eqNullSafe(again["source_file"]), "left_anti")
    load = uuid.uuid4().hex
    append_table(rows.distinct().withColumn(LOAD, F.lit(load)), database, table)
    written = read_catalog_table(spark, database, table).where(F.col(LOAD) == load)
    append_table(written.select("source_file", LOAD).distinct(), database, files)


def loaded_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The rows of all complete loads."""
    loads = read_catalog_table(spark, database, f"{table}_files").select(LOAD).distinct()
    return read_catalog_table(spark, database, table).join(F.broadcast(loads), LOAD, "left_semi").drop(LOAD)  # one row per load


def incremental_load_orders_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files in six rounds, in the order of the load day of each
    file's first row, then run the last round again."""
    from ledgerline.plans.stages import fresh_database

    lines = read_table(spark, data_dir, "order_lines")
    db, location = fresh_database(spark, "incremental")
    create_database(spark, db, location)
    # One partially aggregated row per file, joined back, so a file holding a
    # large share of all rows is never gathered into one task.
    # Stored as Parquet, which tells Spark when the files are few enough to broadcast.
    found = new_work_dir(spark, "landing-files")
    lines.groupBy("source_file").agg(F.unix_date(utc_date(F.min("loaded_at"))).alias("_day")).write.parquet(found)
    first_days = spark.read.parquet(found)
    cuts = first_days.agg(F.percentile_approx("_day", [i / 6 for i in range(1, 6)])).first()[0] or []
    cuts = sorted(set(cuts))
    # Lines are dealt to their rounds in one pass, so that a round reads its own lines only.
    due = sum(((F.col("_day") > cut).cast("int") for cut in cuts), F.lit(0))
    arrivals = new_work_dir(spark, "arrivals")
    lines.join(first_days.select("source_file", due.alias(ROUND)), "source_file").write.partitionBy(ROUND).parquet(arrivals)
    for number in [*range(len(cuts) + 1), len(cuts)]:
        arrived = spark.read.parquet(arrivals).where(F.col(ROUND) == number)
        load_new_files(spark, db, "order_extracts", arrived.select(lines.columns))
    return loaded_rows(spark, db, "order_extracts")


# ---------------------------------------------------------------- unified orders

UNIFIED_COLUMNS = [
    "source", "row_id", "order_id", "customer_id", "product_id", "order_date", "quantity",
    "price", "profit",
]


def _money(col) -> F.Column:
    return F.round(col, 2).cast(DecimalType(18, 2))


def unify_order_sources(landing: DataFrame, batches: DataFrame, messages: DataFrame) -> DataFrame:
    """One current line table over the three feeds, with each row's source.

    * landing -- the latest version of each line id, text trimmed;
    * batch   -- the lines of each order's latest batch, as ingested (text
      amounts), parsed like the landing lines;
    * message -- the lines of each live order's governing message.
    """
    land = trim_text_columns(landing).select(
        F.lit("landing").alias("source"), "row_id", "order_id", "customer_id", "product_id",
        parse_day_month_year("order_date").alias("order_date"),
        parse_whole_int("quantity").alias("quantity"),
        parse_decimal("price", 2).alias("price"),
        parse_decimal("profit", 2).alias("profit"),
    )
    b = feeds.batch_lines(batches).select(
        F.lit("batch").alias("source"), "row_id", "order_id", "customer_id", "product_id",
        parse_day_month_year("order_date").alias("order_date"),
        parse_whole_int("quantity").alias("quantity"),
        parse_decimal("price", 2).alias("price"),
        parse_decimal("profit", 2).alias("profit"),
    )
    parsed = feeds.parse_messages(messages)
    gov = feeds.governing_messages(parsed).where(~F.col("msg.status").eqNullSafe("cancelled"))
    m = gov.select("order_id", "msg", F.explode("msg.lines").alias("l")).select(
        F.lit("message").alias("source"),
        F.col("l.row_id").alias("row_id"), "order_id",
        F.col("msg.customer_id").alias("customer_id"),
        F.col("l.product_id").alias("product_id"),
        parse_day_month_year(F.col("msg.order_date")).alias("order_date"),
        F.col("l.quantity").try_cast("int").alias("quantity"),
        _money(F.col("l.price")).alias("price"),
        _money(F.col("l.profit")).alias("profit"),
    )
    return land.unionByName(b).unionByName(m).select(*UNIFIED_COLUMNS)


def unify_order_sources_at(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = latest_versions(read_table(spark, data_dir, "order_lines"))
    unified = unify_order_sources(
        landing,
        read_table(spark, data_dir, "order_batches"),
        read_table(spark, data_dir, "order_messages"),
    )
    path = new_work_dir(spark, "unified-orders")
    unified.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
