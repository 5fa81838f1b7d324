"""Source tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Hidden columns recording where a row sits in its source: file path and
# 0-based row number inside that file.  "First row" rules order by them.
SOURCE_PATH = "_source_path"
SOURCE_ROW = "_source_row"
POSITION_COLUMNS = [SOURCE_PATH, SOURCE_ROW]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and record each row's file path and row number.

    The position comes from the Parquet file's own row index, so it does not
    depend on how Spark splits the file into tasks.
    """
    df = read_table(spark, data_dir, name)
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_metadata.file_path").alias(SOURCE_PATH),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*POSITION_COLUMNS)


# Raw order lines as delivered: ids, dates and amounts as text.
ORDER_LINE_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [
        StructField(c, StringType())
        for c in ("order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                  "product_id", "quantity", "price", "discount", "profit")
    ]
    + [StructField("loaded_at", TimestampType()), StructField("source_file", StringType())]
)
