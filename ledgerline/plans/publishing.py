"""Publishing results: catalog tables, reconciliation and partitioned folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import retail
from ledgerline.plans.lines import enriched_lines_at
from ledgerline.plans.stages import REPORTS, fresh_database
from ledgerline.session import materialize, new_work_dir
from ledgerline.sources.catalog import append_table, create_database, read_catalog_table, save_table
from ledgerline.sources.tables import read_table


def sink_overwrite_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned orders twice in replace mode, then read the table:
    exactly one copy remains."""
    db, location = fresh_database(spark, "overwrite")
    create_database(spark, db, location)
    cleaned = retail.clean_orders(read_table(spark, data_dir, "order_lines"))
    save_table(cleaned, db, "order_transformed")
    save_table(cleaned, db, "order_transformed")
    # Replacing a table from a read of itself keeps every row.
    save_table(read_catalog_table(spark, db, "order_transformed"), db, "order_transformed")
    return read_catalog_table(spark, db, "order_transformed")


def sink_append_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order lines twice, the second time with reversed columns;
    columns are matched by name, so every row appears twice."""
    db, location = fresh_database(spark, "append")
    create_database(spark, db, location)
    lines = read_table(spark, data_dir, "order_lines")
    append_table(lines, db, "order_lines_log")
    append_table(lines.select(*reversed(lines.columns)), db, "order_lines_log")
    return read_catalog_table(spark, db, "order_lines_log")


def publish_enriched_partitioned(enriched: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the enriched lines partitioned by order year and
    return the rows per year partition, read back from the folder.  Rows are
    rebalanced by year first, so each year gets a few right-sized files."""
    by_year = enriched.withColumn("year", F.year("order_date")).hint("rebalance", "year")
    by_year.write.mode("overwrite").partitionBy("year").parquet(path)
    back = enriched.sparkSession.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def publish_enriched_partitioned_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_enriched_partitioned(
        enriched_lines_at(spark, data_dir), new_work_dir(spark, "enriched-by-year")
    )


class ReconciliationError(AssertionError):
    """A published report does not add up to the profit aggregates."""


def profit_reconciliation(aggregates: DataFrame) -> DataFrame:
    """Grand total and group count of the aggregates and each report, and
    whether each total equals the aggregates' exactly.  Raises
    :class:`ReconciliationError` when any does not.

    The aggregates are checkpointed once (cutting their lineage) so the four
    reports re-sum stored rows instead of recomputing the star join.
    """
    agg = materialize(aggregates)
    frames = {"profit_aggregates": agg, **{n: f(agg) for n, f in REPORTS.items()}}
    parts = [
        df.agg(F.sum("total_profit").cast("decimal(18,2)").alias("grand_total"),
               F.count(F.lit(1)).alias("group_count"))
        .select(F.lit(name).alias("report"), "grand_total", "group_count")
        for name, df in frames.items()
    ]
    totals = reduce(DataFrame.unionByName, parts)
    base = agg.select(F.sum("total_profit").cast("decimal(18,2)")).scalar()
    out = materialize(totals.select(
        "report", "grand_total", "group_count",
        F.col("grand_total").eqNullSafe(base).alias("matches"),
    ))
    bad = [r.report for r in out.where(~F.col("matches")).select("report").collect()]
    if bad:
        raise ReconciliationError(f"reports do not add up to the profit aggregates: {bad}")
    return out


def profit_reconciliation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_reconciliation(retail.profit_aggregates_at(spark, data_dir))
