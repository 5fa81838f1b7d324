"""Customer entity resolution: customer ids that are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_phone
from ledgerline.operators.components import connected_components
from ledgerline.sources.tables import read_table

MIN_PHONE_DIGITS = 7


def contact_keys(customer_rows: DataFrame) -> DataFrame:
    """(customer_id, key) for each row's email and phone keys.

    Email key: the address trimmed of white space and lower-cased; phone key:
    its ASCII digits when there are at least seven.
    """
    email = F.lower(F.regexp_replace("email", r"^[ \t\n\r\f\u000b]+|[ \t\n\r\f\u000b]+$", ""))
    digits = clean_phone("phone")
    keys = customer_rows.select(
        "customer_id",
        F.when(email != "", F.concat(F.lit("email:"), email)).alias("email_key"),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), digits)).alias("phone_key"),
    )
    return keys.select("customer_id", F.explode(F.array("email_key", "phone_key")).alias("key")).where(
        F.col("key").isNotNull()
    )


def resolve_customers(customer_rows: DataFrame) -> DataFrame:
    """One row per customer id: its entity (smallest id of its group) and the
    number of ids in the group."""
    ids = customer_rows.select("customer_id").distinct()
    comp = connected_components(contact_keys(customer_rows), node="customer_id", key="key")
    labelled = ids.join(comp, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("entity_id")
    )
    sizes = labelled.groupBy("entity_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "entity_id").select("customer_id", "entity_id", "group_size")


def customer_entity_resolution_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_customers(read_table(spark, data_dir, "customer_rows"))
