"""Reports that count people, and what was known of them at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import MISSING_TOKENS
from ledgerline.plans import retail
from ledgerline.plans.entities import resolve_customers
from ledgerline.plans.lines import clean_lines_at, money_sum_or_zero, product_lines_at
from ledgerline.plans.stages import fresh_database
from ledgerline.session import materialize
from ledgerline.sources.catalog import create_database, read_catalog_table, save_table
from ledgerline.sources.tables import read_table

ATTRIBUTES = ["customer_name", "email", "phone", "segment", "country"]


def merge_customer_records(members: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for every person, with the orders and profit of all their ids.

    ``members`` maps each customer_id to its ``entity_id``.  Every attribute is
    that of the first id with a usable value, so a record may combine several.
    """
    def first(column: str):
        usable = F.col(column).isNotNull() & ~F.col(column).isin([t for t in MISSING_TOKENS if t is not None])
        return F.min_by(column, F.when(usable, F.col("customer_id"))).alias(column)

    members = members.select("customer_id", "entity_id")
    people = members.join(customers.select("customer_id", *ATTRIBUTES), "customer_id", "left").groupBy("entity_id").agg(
        F.count("*").alias("customer_count"), *map(first, ATTRIBUTES)
    )
    bought = lines.select("customer_id", "order_id", "profit").join(members, "customer_id").groupBy("entity_id").agg(
        F.countDistinct("order_id").alias("order_count"), F.count("*").alias("line_count"), money_sum_or_zero("profit").alias("total_profit")
    )
    joined = people.join(bought, "entity_id", "left")
    return joined.withColumns({c: F.coalesce(c, F.lit(0).cast(bought.schema[c].dataType)) for c in ("order_count", "line_count", "total_profit")})


def merge_customer_records_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which ids are one person, then the merged records."""
    db, location = fresh_database(spark, "people")
    create_database(spark, db, location)
    rows = read_table(spark, data_dir, "customer_rows").withColumn("customer_id", F.trim("customer_id"))
    save_table(resolve_customers(rows), db, "customer_entities")
    merged = merge_customer_records(
        read_catalog_table(spark, db, "customer_entities"), retail.clean_customers_at(spark, data_dir), clean_lines_at(spark, data_dir)
    )
    save_table(merged, db, "people")
    return read_catalog_table(spark, db, "people")


def customer_state_at_order(lines: DataFrame, days: int = 90) -> DataFrame:
    """Each line with its customer's history from before that day.

    Histories are added up by customer and day first, so windows see one row a
    day, however many lines a customer has.
    """
    lines = lines.where("customer_id is not null and order_date is not null")
    by_day = lines.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("profit"), F.lit(0)).alias("profit"), F.coalesce(F.sum("price"), F.lit(0)).alias("price")
    ).withColumn("day", F.unix_date("order_date"))
    order = Window.partitionBy("customer_id").orderBy("day")
    earlier, recent = order.rowsBetween(Window.unboundedPreceding, -1), order.rangeBetween(-days, -1)
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(retail.MONEY)
    states = by_day.select(
        "customer_id", "order_date",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("prior_lines"),
        amount(F.sum("profit").over(earlier)).alias("prior_profit"),
        (F.col("day") - F.lag("day").over(order)).alias("days_since_previous"),
        amount(F.sum("price").over(recent)).alias("spend_90_days"),
    )
    first_bought = lines.where("product_id is not null").groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first_bought"))
    return (
        lines.select("row_id", "customer_id", "order_date", "product_id")
        .join(states, ["customer_id", "order_date"]).join(first_bought, ["customer_id", "product_id"], "left")
        .select(
            "row_id", "customer_id", "order_date", "prior_lines", "prior_profit", "days_since_previous", "spend_90_days",
            F.coalesce(F.col("first_bought") < F.col("order_date"), F.lit(False)).alias("bought_before"),
        )
    )


def customer_state_at_order_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_state_at_order(materialize(clean_lines_at(spark, data_dir).select("row_id", "customer_id", "order_date", "product_id", "price", "profit")))


def revenue_change_drivers(enriched: DataFrame) -> DataFrame:
    """What each category's yearly revenue change is made of: new and dropped
    products, quantity, and price.  The parts add up to the change exactly."""
    sold = enriched.where("product_id is not null and order_date is not null and price is not null and quantity > 0")
    sold = sold.groupBy("category", "product_id", F.year("order_date").alias("year")).agg(
        F.sum("price").cast("decimal(18,2)").alias("revenue"), F.sum("quantity").cast("decimal(10,0)").alias("units")
    )
    # Every product-year is the later year of one comparison and the earlier year of the next.
    sides = F.array(
        F.struct("year", "revenue", "units", *[F.lit(None).cast(t).alias(c) for c, t in (("before", "decimal(18,2)"), ("units_before", "decimal(10,0)"))]),
        F.struct(
            (F.col("year") + 1).alias("year"), F.lit(None).cast("decimal(18,2)").alias("revenue"), F.lit(None).cast("decimal(10,0)").alias("units"),
            F.col("revenue").alias("before"), F.col("units").alias("units_before"),
        ),
    )
    both = sold.select("category", "product_id", F.explode(sides).alias("side")).select("category", "product_id", "side.*")
    both = both.groupBy("category", "product_id", "year").agg(*[F.max(c).alias(c) for c in ("revenue", "units", "before", "units_before")])
    stayed = F.col("revenue").isNotNull() & F.col("before").isNotNull()
    effect = F.round((F.col("units") - F.col("units_before")) * F.col("before") / F.col("units_before"), 2).cast("decimal(18,2)")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(retail.MONEY)
    return both.groupBy("category", "year").agg(
        F.count("before").alias("_before"), F.count("revenue").alias("_now"),
        total(F.col("before")).alias("revenue_before"), total(F.col("revenue")).alias("revenue"),
        total(F.when(F.col("before").isNull(), F.col("revenue"))).alias("new_products"),
        total(F.when(F.col("revenue").isNull(), -F.col("before"))).alias("dropped_products"),
        total(F.when(stayed, effect)).alias("quantity_effect"),
        total(F.when(stayed, F.col("revenue") - F.col("before") - effect)).alias("price_effect"),
    ).where("_before > 0 and _now > 0").drop("_before", "_now")


def revenue_change_drivers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_change_drivers(product_lines_at(spark, data_dir))
