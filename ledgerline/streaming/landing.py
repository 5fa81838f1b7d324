"""Streaming profit per load day from the order line landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_day_month_year, utc_date
from ledgerline.functions.numbers import parse_decimal
from ledgerline.streaming.sources import run_to_end, table_stream


def start_profit_by_load_day(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Profit per UTC load day of distinct landed rows (equal in every column
    count once).

    A micro-batch stores what the report needs of its distinct rows, with a
    128-bit hash of all columns, in a folder of its own, which a repeated batch
    replaces.  :func:`profit_by_load_day` drops copies across batches and adds
    up; no streaming state is kept, and no row is ever too late.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        day = utc_date("loaded_at")
        columns = [F.col(c) for c in batch.columns]
        columns += [c.isNull() for c in columns]  # a hash passes over nulls
        rows = batch.select(
            F.xxhash64(*columns).alias("hash_a"),
            F.xxhash64(F.lit(1), *columns).alias("hash_b"),
            day.alias("load_day"),
            parse_decimal("profit", 2).alias("profit"),
            (F.datediff(day, parse_day_month_year("order_date")) > 30).alias("late"),
        )
        rows.dropDuplicates(["hash_a", "hash_b"]).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def profit_by_load_day(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(out_dir).dropDuplicates(["hash_a", "hash_b"])
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("profit").cast("decimal(18,2)").alias("total_profit"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
    )


def stream_profit_by_load_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerline.session import new_work_dir

    work = new_work_dir(spark, "load-days")
    q = start_profit_by_load_day(table_stream(spark, f"{data_dir}/order_lines.parquet"), f"{work}/days", f"{work}/_checkpoint")
    run_to_end(q)
    return profit_by_load_day(spark, f"{work}/days")
