"""How many customers a year, country or category reaches.

Distinct counts can't be added up, but sketches of them can be united.  One
sketch is stored for each year, country and category, and every subtotal comes
from the stored ones without reading order lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.lines import enriched_lines_at
from ledgerline.session import new_work_dir

LEVELS = ["year", "country", "category"]
#: 2**14 registers: a standard error of about 0.8 percent.
REGISTERS = 14


def customer_sketches(enriched: DataFrame) -> DataFrame:
    """(year, country, category, customers, line_count): a sketch of the distinct
    customers of dated lines with a customer."""
    # Sketches pass over empty text, so every id gets a first character.
    lines = enriched.where("customer_id is not null and order_date is not null")
    return lines.groupBy(F.year("order_date").alias("year"), "country", "category").agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "customer_id"), REGISTERS).alias("customers"), F.count("*").alias("line_count")
    )


def reach_by_level(sketches: DataFrame) -> DataFrame:
    """Approximate customers and exact lines for every combination of the levels
    and every subtotal; a level summed over is null."""
    return sketches.cube(*LEVELS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"),
        F.sum("line_count").alias("line_count"),
    )


def customer_reach_by_level_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sketches of all landed lines and answer from them."""
    stored = new_work_dir(spark, "customer-sketches")
    customer_sketches(enriched_lines_at(spark, data_dir)).write.parquet(stored)
    return reach_by_level(spark.read.parquet(stored))
