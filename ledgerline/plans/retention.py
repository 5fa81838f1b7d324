"""Removing personal data of customers who no longer order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import retail, stages
from ledgerline.sources.catalog import forget_versions, read_catalog_table, save_table

#: Columns that identify a person.
PERSONAL = ["customer_name", "email", "phone", "address", "postal_code"]


def flag_expired(customers: DataFrame, lines: DataFrame, since: datetime.date) -> DataFrame:
    """``customers`` with ``is_expired``: no line of theirs was ordered on or
    after ``since``."""
    active = lines.where(F.col("order_date") >= F.lit(since)).select("customer_id").distinct()
    flagged = customers.join(active.withColumn("_active", F.lit(True)), "customer_id", "left")
    return flagged.withColumn("is_expired", F.col("_active").isNull()).drop("_active")


def expire_personal_data(spark: SparkSession, database: str, since: datetime.date) -> DataFrame:
    """Clear the personal data of expired customers in every stored table.

    The stored customer extract is cleared first, every copy of a customer
    included, and the tables made from it follow: enriched orders and reports
    then show the unknown label instead of a name, with the same ids, rows and
    profit.  Stored versions that readers no longer see are emptied.  Running it again, also after a stop, changes nothing more.
    Returns the cleaned customers with ``is_expired``.
    """
    def table(name: str) -> DataFrame:
        return read_catalog_table(spark, database, name)

    lines = retail.clean_order_lines(stages.typed_orders(table("order_extracts")))
    extract = table("customer_extracts")
    cleared = flag_expired(extract, lines, since).withColumns(
        {c: F.when(~F.col("is_expired"), F.col(c)) for c in PERSONAL if c in extract.columns}
    )
    save_table(cleared.select(*extract.columns), database, "customer_extracts")
    save_table(retail.clean_customers(table("customer_extracts")), database, "customer_transformed")
    stages.enrich_tables(spark, database)
    stages.publish_reports(spark, database)
    for name in stages.ALL_TABLES:
        if name not in ("order_extracts", "order_transformed", "product_extracts", "product_transformed"):
            forget_versions(spark, database, name)
    return flag_expired(table("customer_transformed"), lines, since)


def expire_personal_data_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables, then expire customers without an order since 2024."""
    db, location = stages.fresh_database(spark, "retention")
    stages.stage_extracts_from_tables(spark, data_dir, db, location)
    stages.curate_tables(spark, db)
    stages.publish_reports(spark, db)
    return expire_personal_data(spark, db, datetime.date(2024, 1, 1)).select(
        "customer_id", "is_expired", "customer_name", "email", "phone", "address", "segment", "country", "city",
        "state", "postal_code", "region",
    )
