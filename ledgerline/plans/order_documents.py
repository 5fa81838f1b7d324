"""Whole order documents from the message topic, kept for later questions.

Messages are parsed with a fixed schema elsewhere, which passes over fields that
it doesn't know.  Here every document is stored as it came, as ``VARIANT``, so a
field that the feed adds later can be asked for without ingesting anything again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import feeds
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table


def order_documents(messages: DataFrame) -> DataFrame:
    """(order_id, message_id, received_at, document) of every well-formed message."""
    sound = feeds.parse_messages(messages).where("not is_corrupt")
    return sound.select(F.col("msg.order_id").alias("order_id"), "message_id", "received_at", F.parse_json("payload").alias("document"))


def current_documents(documents: DataFrame) -> DataFrame:
    """(order_id, document): each order's latest document (ties: larger message
    id), without cancelled orders."""
    latest = F.max_by("document", F.struct(F.unix_micros("received_at"), "message_id")).alias("document")
    orders = documents.groupBy("order_id").agg(latest)
    return orders.where(feeds.is_live(F.try_variant_get("document", "$.status", "string")))


def text_at(document: str, path: str) -> Column:
    """The text at a path of a document; null if there is none or no text."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(document, path, "string"))


def _sum_of(lines: str, field: str) -> Column:
    """The sum of a field over an array of lines, each value rounded to cents."""
    def cents(line: Column) -> Column:
        exact = F.try_variant_get(line, f"$.{field}", "string").try_cast("decimal(38,18)")
        return F.coalesce(F.round(exact, 2), F.lit(0)).cast("decimal(18,2)")

    zero = F.lit(0).cast("decimal(18,2)")
    return F.aggregate(lines, zero, lambda total, line: (total + cents(line)).cast("decimal(18,2)"))


def coupon_results(documents: DataFrame) -> DataFrame:
    """Orders, lines, revenue and profit by the code of the coupon that an order
    carries; null for orders without one."""
    lines = F.coalesce(F.try_variant_get("document", "$.lines", "array<variant>"), F.array().cast("array<variant>"))
    orders = current_documents(documents).select(text_at("document", "$.coupon.code").alias("coupon_code"), lines.alias("lines"))
    return orders.groupBy("coupon_code").agg(
        F.count("*").alias("order_count"),
        F.sum(F.size("lines")).alias("line_count"),
        F.sum(_sum_of("lines", "price")).cast("decimal(18,2)").alias("revenue"),
        F.sum(_sum_of("lines", "profit")).cast("decimal(18,2)").alias("total_profit"),
    )


def coupon_results_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents of all landed messages and answer from them."""
    stored = new_work_dir(spark, "order-documents")
    order_documents(read_table(spark, data_dir, "order_messages")).write.parquet(stored)
    return coupon_results(spark.read.parquet(stored))
