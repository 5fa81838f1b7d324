"""What changed over time: months restated by late loads, the dated history of
customers, and the orders that differ between two refreshes."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import MICROS_PER_DAY, parse_day_month_year, utc_date
from ledgerline.functions.numbers import parse_decimal, strip_edges
from ledgerline.operators.duplicates import keep_first
from ledgerline.plans import retail
from ledgerline.plans.lines import clean_lines_at, money_sum, money_sum_or_zero
from ledgerline.plans.stages import fresh_database
from ledgerline.sources.catalog import create_database, read_catalog_table, save_table
from ledgerline.sources.tables import read_table

#: A month closes at the start of this day of the next month (UTC).
CLOSING_DAY = 6


def _day_start(day: Column) -> Column:
    """Microseconds since the epoch at the start of a date in UTC."""
    return F.unix_date(day).cast("bigint") * MICROS_PER_DAY


# ---------------------------------------------------------------- restated months

def restate_monthly_profit(order_lines: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Lines and profit of each month when it closed, and now.

    At any time a line counts with the latest version loaded before it, in the
    month of that version's order date.  Copies of a version don't count twice:
    all but the last of them have been replaced by the time they are loaded.
    """
    loaded = F.unix_micros("loaded_at")
    versions = order_lines.select(
        "row_id", "source_file", loaded.alias("loaded"),
        F.trunc(parse_day_month_year("order_date"), "month").alias("month"),
        parse_decimal("profit", 2).alias("profit"),
    )
    w = Window.partitionBy("row_id").orderBy("loaded", "source_file")
    versions = versions.withColumn("replaced", F.lead("loaded").over(w)).where("month is not null")
    close = _day_start(F.date_add(F.add_months("month", 1), closing_day - 1))
    now = F.col("replaced").isNull()
    at_close = (F.col("loaded") < close) & (now | (F.col("replaced") >= close))
    months = versions.select(
        "month", at_close.alias("at_close"), now.alias("now"),
        F.when(at_close, F.col("profit")).alias("closed"), F.when(now, F.col("profit")).alias("current"),
    )
    out = months.where("at_close or now").groupBy("month").agg(
        F.count_if("at_close").alias("closed_lines"),
        F.count_if("now").alias("current_lines"),
        money_sum_or_zero("closed").alias("closed_profit"),
        money_sum_or_zero("current").alias("current_profit"),
    )
    return out.withColumn("profit_change", (F.col("current_profit") - F.col("closed_profit")).cast(retail.MONEY))


def restate_monthly_profit_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return restate_monthly_profit(read_table(spark, data_dir, "order_lines"))


# ---------------------------------------------------------------- customer history

def _periods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbouring rows of equal name and segment within ``keys``, in
    the order of ``since``, and number the periods from 1."""
    w = Window.partitionBy(*keys).orderBy("since")
    same = F.lit(True)
    for c in ("customer_name", "segment"):
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = F.when((F.row_number().over(w) > 1) & same, 0).otherwise(1)
    numbered = rows.withColumn("_starts", starts).withColumn("version", F.sum("_starts").over(w).cast("int"))
    return numbered.groupBy(*keys, "version", "customer_name", "segment").agg(
        F.min("since").alias("since"), F.sum("batch_count").alias("batch_count")
    )


def customer_history(batches: DataFrame) -> DataFrame:
    """Periods of unchanged name and segment per customer, as the first
    delivery of each order reported them.

    Each customer's days are merged on their own first, so a customer with a
    large share of all batches is spread over many tasks; the second merge only
    sees a row for each day and change.
    """
    known = batches.select(
        "order_id", "received_at", "batch_id",
        F.trim("customer.customer_id").alias("customer_id"),
        strip_edges(F.col("customer.customer_name")).alias("customer_name"),
        strip_edges(F.col("customer.segment")).alias("segment"),
    ).where("customer_id is not null")
    first = keep_first(known, ["order_id"], order_by=["received_at", "batch_id"], unique_order=True)
    reports = first.select(
        "customer_id", "customer_name", "segment", utc_date("received_at").alias("day"),
        F.struct("received_at", "batch_id").alias("since"), F.lit(1).cast("bigint").alias("batch_count"),
    )
    daily = _periods(reports, ["customer_id", "day"]).drop("version", "day")
    periods = _periods(daily, ["customer_id"]).withColumn("valid_from", F.col("since.received_at"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    return periods.select(
        "customer_id", "version", "valid_from", following.alias("valid_to"), "customer_name", "segment", "batch_count"
    )


def customer_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored history table and read it back."""
    db, location = fresh_database(spark, "history")
    create_database(spark, db, location)
    save_table(customer_history(read_table(spark, data_dir, "order_batches")), db, "customer_history")
    return read_catalog_table(spark, db, "customer_history")


def profit_by_segment_at_order(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Profit by order year and the segment each customer had on the order's day.

    Lines are added up by customer and day first, so the search for the period
    in force sees at most one row for each day of a customer.
    """
    daily = lines.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("line_count"), money_sum("profit").alias("profit")
    )
    # A period counts from the moment it begins, so at equal times the day's end (version 0) comes first.
    ends = daily.select("*", _day_start(F.date_add("order_date", 1)).alias("at"), F.lit(0).alias("version"))
    starts = history.select(
        "customer_id", F.unix_micros("valid_from").alias("at"), "version", F.struct("segment").alias("period")
    )
    w = Window.partitionBy("customer_id").orderBy("at", "version").rowsBetween(Window.unboundedPreceding, 0)
    placed = ends.unionByName(starts, allowMissingColumns=True).withColumn(
        "in_force", F.last("period", ignorenulls=True).over(w)
    )
    return placed.where("version = 0").groupBy(
        F.year("order_date").alias("year"), F.col("in_force.segment").alias("segment")
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        money_sum("profit").alias("total_profit"),
    )


def profit_by_segment_at_order_at(spark: SparkSession, data_dir: str) -> DataFrame:
    history = customer_history(read_table(spark, data_dir, "order_batches"))
    return profit_by_segment_at_order(clean_lines_at(spark, data_dir), history)


# ---------------------------------------------------------------- two refreshes

def compare_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Enriched orders that were added, removed or changed from ``before`` to
    ``after``.  Both hold one row per order id; a null id matches a null one."""
    columns = sorted(c for c in before.columns if c != "order_id")
    old = before.select("order_id", F.struct(*columns).alias("old"))
    new = after.select(F.col("order_id").alias("new_id"), F.struct(*columns).alias("new"))
    both = old.join(new, old["order_id"].eqNullSafe(new["new_id"]), "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("order_id", "new_id").alias("order_id"),
        change.alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"),
        F.col("old.profit").alias("profit_before"),
        F.col("new.profit").alias("profit_after"),
    )


#: The earlier of the compared refreshes saw what had landed before this time.
EARLIER_REFRESH = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def compare_refresh_runs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a refresh of the lines landed before 2024 with one of all lines."""
    lines = read_table(spark, data_dir, "order_lines")
    dimensions = retail.dimension_inputs(spark, data_dir)
    earlier = lines.where(F.col("loaded_at") < F.lit(EARLIER_REFRESH))
    before, after = (retail.enrich_orders(retail.clean_orders(part), *dimensions) for part in (earlier, lines))
    return compare_orders(before, after)
