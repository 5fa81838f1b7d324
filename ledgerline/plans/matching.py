"""Finding the workbook customer that a feed customer probably is, by name.

Names are compared by their three-character sequences.  To be alike enough, two
names must share one of the rarest few sequences of both, so names meet through
those alone and are never compared all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_name, trim_spaces
from ledgerline.plans.retail import clean_customers
from ledgerline.sources.tables import POSITION_COLUMNS, read_table, read_with_position

#: Least similarity of a suggestion, in percent.
LEAST = 50


def compared_name(name: Column | str) -> Column:
    """A name as it is compared: cleaned, in lower case, single spaces."""
    return F.btrim(F.regexp_replace(F.lower(clean_name(name)), r"[ \t\n\r\f\x0B]+", " "))


def sequences(name: str) -> Column:
    """The distinct three-character sequences of a column's text."""
    starts = F.sequence(F.lit(1), F.length(name) - 2)
    found = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(3))))
    return F.when(F.length(name) >= 3, found).otherwise(F.array().cast("array<string>"))


def _rarest(names: DataFrame, frequency: DataFrame, least: int) -> DataFrame:
    """(name, sequence): for each name the rarest sequences, so many that a name
    alike by ``least`` percent must have one of them, too."""
    known = names.select("name", F.size("sequences").alias("size"), F.explode("sequences").alias("sequence"))
    ranked = known.join(frequency, "sequence", "left").groupBy("name", "size").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "sequence"))).alias("ranked")
    )
    needed = F.ceil(F.col("size") * least / 100).cast("int")
    return ranked.select("name", F.explode(F.slice("ranked", F.lit(1), F.col("size") - needed + 1)).alias("r")).select("name", "r.sequence")


def most_similar(names: DataFrame, others: DataFrame, least: int = LEAST) -> DataFrame:
    """(name, other, similarity) with the most similar of ``others`` for each of
    ``names`` that has one alike by at least ``least`` percent.

    Both hold distinct values in column ``name``.  Similarity is the number of
    sequences in both names over the number in either; ties go to the first
    name in code-point order.
    """
    names, others = (d.select("name", sequences("name").alias("sequences")).where(F.size("sequences") > 0) for d in (names, others))
    frequency = others.select(F.explode("sequences").alias("sequence")).groupBy("sequence").agg(F.count("*").alias("names"))
    met = _rarest(names, frequency, least).join(
        _rarest(others, frequency, least).withColumnRenamed("name", "other"), "sequence"
    ).select("name", "other").distinct()
    pairs = met.join(names, "name").join(others.toDF("other", "other_sequences"), "other")
    common = F.size(F.array_intersect("sequences", "other_sequences"))
    pairs = pairs.withColumn("common", common).withColumn("either", F.size("sequences") + F.size("other_sequences") - common)
    similarity = (F.col("common") / F.col("either")).alias("similarity")
    best = F.min_by(F.struct("other", "common", "either"), F.struct(-similarity, "other")).alias("best")
    return pairs.where(100 * F.col("common") >= least * F.col("either")).groupBy("name").agg(best).select("name", "best.*")


def feed_customers(batches: DataFrame) -> DataFrame:
    """(customer_id, feed_name) of the batch feed, with the name that came last."""
    rows = batches.select(
        trim_spaces("customer.customer_id").alias("customer_id"), F.col("customer.customer_name").alias("name"),
        F.unix_micros("received_at").alias("at"), "batch_id",
    ).where("customer_id is not null")
    latest = F.max_by("name", F.when(F.col("name").isNotNull(), F.struct("at", "batch_id")))
    return rows.groupBy("customer_id").agg(latest.alias("feed_name"))


def match_feed_customers(batches: DataFrame, customers: DataFrame) -> DataFrame:
    """Each feed customer that ``customers`` (cleaned) lacks, with the compared
    name most like theirs and how many customers have it."""
    missing = feed_customers(batches).join(customers.select("customer_id"), "customer_id", "left_anti")
    missing = missing.withColumn("name", compared_name("feed_name"))
    book = customers.select(compared_name("customer_name").alias("name")).where("name is not null")
    book = book.groupBy("name").agg(F.count("*").alias("customer_count"))
    found = most_similar(missing.select("name").where("name is not null").distinct(), book)
    found = found.join(book.withColumnRenamed("name", "other"), "other")
    ratio = F.round(F.col("common").cast("decimal(10,0)") / F.col("either").cast("decimal(10,0)"), 4).cast("decimal(10,4)")
    return missing.join(found, "name", "left").select(
        "customer_id", "feed_name", F.col("other").alias("matched_name"), ratio.alias("similarity"), "customer_count"
    )


def match_feed_customers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for the landed feed and workbook customers."""
    customers = read_with_position(spark, data_dir, "customer_rows").select("customer_id", "customer_name", *POSITION_COLUMNS)
    return match_feed_customers(read_table(spark, data_dir, "order_batches"), clean_customers(customers))
