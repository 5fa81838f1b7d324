"""The cleaned customer table, kept current from arriving workbooks.

Workbooks are read as a stream of files, each one once; the stream's checkpoint
remembers which are done.  The stored table holds the first row of every
customer: by workbook path, then by place in the sheet.  Merging the same
workbook again changes nothing, so a micro-batch that stopped is simply merged
again, and the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.duplicates import keep_first
from ledgerline.plans import retail
from ledgerline.sources.catalog import read_catalog_table, save_table, table_name
from ledgerline.sources.tables import POSITION_COLUMNS
from ledgerline.sources.workbooks import decode_workbooks, workbook_stream


def merge_customers(rows: DataFrame, database: str, table: str) -> None:
    """Merge workbook rows with their position into the stored table."""
    spark, rows = rows.sparkSession, retail.extract_view(rows)
    if spark.catalog.tableExists(table_name(database, table)):
        rows = read_catalog_table(spark, database, table).unionByName(rows)
    save_table(keep_first(rows, ["customer_id"], order_by=POSITION_COLUMNS, unique_order=True), database, table)


def start_customer_master(
    spark: SparkSession,
    inbox: str,
    columns: list[str],
    database: str,
    table: str,
    checkpoint: str,
    workbooks_per_trigger: int = 1000,
    trigger: dict | None = None,
):
    """Merge the workbooks that arrive in ``inbox`` into a catalog table."""

    def sink(batch: DataFrame, epoch: int) -> None:
        merge_customers(batch, database, table)

    return (
        decode_workbooks(workbook_stream(spark, inbox, workbooks_per_trigger), columns)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_customers(spark: SparkSession, database: str, table: str) -> DataFrame:
    """One cleaned row for every customer of all merged workbooks."""
    return retail.clean_customers(read_catalog_table(spark, database, table))
