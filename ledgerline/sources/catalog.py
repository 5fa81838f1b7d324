"""Catalog databases and tables.

Names are passed separately and always quoted, so upper case, digits and
dots are part of a name rather than separators.

A table that gets replaced is a view of its current version.  Each version is
stored in full in a folder of its own before one catalog change puts it in the
view, so a reader sees the old rows or the new ones, and a run that stops
anywhere leaves one of them.  Versions take turns in ``VERSIONS`` folders: a
reader that is still busy with the version before is not disturbed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

#: Folders that the versions of a table take turns in.
VERSIONS = 3


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it does not exist yet."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote(database)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a stored table by name; a missing table raises."""
    return spark.table(table_name(database, table))


def version_name(table: str, number: int) -> str:
    """The stored table that holds version ``number`` of ``table``."""
    return f"{table}__{number % VERSIONS}"


def shown_version(spark: SparkSession, database: str, table: str) -> int | None:
    """The place of the version that readers see (None: there is no table yet)."""
    name = table_name(database, table)
    if not spark.catalog.tableExists(name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").collect()
    found = re.search(r"__(\d+)`$", described[0].data_type) if described else None
    if not found:
        raise ValueError(f"{name} is not a table that save_table made")
    return int(found[1])


def write_version(
    df: DataFrame, database: str, table: str, number: int, location: str | None = None, partition_by: list[str] | None = None
) -> None:
    """Store ``df`` as version ``number`` of ``table``, which readers don't see
    yet.  It takes the place of the version ``VERSIONS`` before it."""
    stored = version_name(table, number)
    folder = (location or df.sparkSession.catalog.getDatabase(quote(database)).locationUri).rstrip("/")
    writer = df.write.mode("overwrite").option("path", f"{folder}/{stored}")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table_name(database, stored))


def show_version(
    spark: SparkSession, database: str, table: str, number: int, stored: str | None = None, columns: list[str] | None = None
) -> None:
    """Let readers of ``table`` see version ``number``, or ``columns`` of that
    version of the table ``stored``."""
    name = table_name(database, table)
    change = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    shown = ", ".join(map(quote, columns)) if columns else "*"
    spark.sql(f"{change} VIEW {name} AS SELECT {shown} FROM {table_name(database, version_name(stored or table, number))}")


def save_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Create or replace a table with the rows of ``df``, which may read the
    very table it replaces.  Versions are stored under ``location``, or in the
    database's folder.  If this fails or stops, the old rows stay."""
    spark = df.sparkSession
    shown = shown_version(spark, database, table)
    number = 0 if shown is None else shown + 1
    write_version(df, database, table, number, location, partition_by)
    show_version(spark, database, table, number)


def forget_versions(spark: SparkSession, database: str, table: str, location: str | None = None) -> None:
    """Empty the stored versions that readers of ``table`` no longer see."""
    shown = shown_version(spark, database, table)
    for number in range(shown + 1, shown + VERSIONS):
        if spark.catalog.tableExists(table_name(database, version_name(table, number))):
            write_version(read_catalog_table(spark, database, table).limit(0), database, table, number, location)


def append_table(df: DataFrame, database: str, table: str, location: str | None = None) -> None:
    """Append rows, keeping duplicates; the table is created when missing.

    Columns are matched by name; a column the table lacks is an error.
    """
    w = df.write.mode("append")
    if location:
        w = w.option("path", location)
    w.saveAsTable(table_name(database, table))


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Replace the Parquet folder ``path`` with ``df`` split into one
    sub-folder per value of ``column`` (null in its own sub-folder)."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)
