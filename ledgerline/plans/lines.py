"""Line-level analytics.

:func:`enrich_order_lines` is the line-level star join: every cleaned order
line (one per ``row_id``) with its customer and product attributes, labelled,
so no line's profit is lost.  The reports below all read it (or the cleaned
lines) and are plain group-bys, rollups and windows:

* aggregations are partial/final, so a customer holding a large share of the
  lines is combined inside each map task before any shuffle;
* windows only run over already-aggregated, bounded data (years, months,
  calendar days, categories), never over raw lines of one hot key;
* distinct counts use Spark's two-level distinct aggregation, which shuffles
  on (key, value) before (key).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.numbers import strip_edges
from ledgerline.plans.retail import (
    MONEY,
    attach_dimensions,
    clean_order_lines,
    dimension_inputs,
    label_unknowns,
)
from ledgerline.session import materialize
from ledgerline.sources.tables import read_table

RATIO = DecimalType(10, 4)

ENRICHED_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "country", "segment", "product_id", "category", "sub_category",
    "product_name", "quantity", "price", "discount", "profit",
]


def enrich_order_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned line with customer (name, country, segment) and product
    (category, sub-category, name) attributes; missing ones labelled, except
    the segment.  Row count equals the cleaned lines'."""
    joined = attach_dimensions(
        lines, customers, products, customer_columns=("customer_name", "country", "segment")
    )
    return label_unknowns(joined).select(*ENRICHED_LINE_COLUMNS)


def enriched_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = clean_order_lines(read_table(spark, data_dir, "order_lines"))
    customers, products = dimension_inputs(
        spark, data_dir, customer_columns=("customer_name", "country", "segment")
    )
    return enrich_order_lines(lines, customers, products)


def product_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with labelled product attributes only, for reports that
    don't look at customers."""
    _, products = dimension_inputs(spark, data_dir)
    return with_names(clean_lines_at(spark, data_dir), products, "product_id", "category", "sub_category", "product_name")


def customer_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with labelled customer attributes only, for reports that
    don't look at products."""
    names = ("customer_name", "country", "segment")
    customers, _ = dimension_inputs(spark, data_dir, customer_columns=names)
    return with_names(clean_lines_at(spark, data_dir), customers, "customer_id", *names)


def clean_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_order_lines(read_table(spark, data_dir, "order_lines"))


def customer_names_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_inputs(spark, data_dir, customer_columns=("customer_name",))[0]


# ---------------------------------------------------------------- helpers

def money_sum(col: str) -> Column:
    """Sum of non-null amounts, null when there are none."""
    return F.sum(col).cast(MONEY)


def money_sum_or_zero(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def ratio(num: Column, den: Column, scale: int = 4, precision: int = 10, input_scale: int = 2) -> Column:
    """num / den rounded half away from zero, null when den is 0 or null.

    Both sides are cast to ``decimal(20, input_scale)`` first: Spark sizes a
    decimal quotient from its inputs' precision, and these narrower inputs
    leave 18 fractional digits before the final rounding (two ``decimal(38,
    18)`` inputs would leave only 6, and rounding twice could move the last
    digit).
    """
    q = num.cast(DecimalType(20, input_scale)) / den.cast(DecimalType(20, input_scale))
    return F.when(den != 0, F.round(q, scale).cast(DecimalType(precision, scale)))


def exact_mean(col: Column, scale: int = 4, precision: int = 12) -> Column:
    """Mean of whole numbers, computed in decimal and rounded half away."""
    s = F.sum(col.cast(DecimalType(28, 0)))
    n = F.count(col)
    return ratio(s, n, scale, precision)


# ---------------------------------------------------------------- profit cubes

def profit_rollup_year_category(enriched: DataFrame) -> DataFrame:
    """Profit by (year, category) with year subtotals and a grand total.

    ``level`` tells a subtotal apart from a null year or category in the data.
    """
    g = (
        enriched.withColumn("year", F.year("order_date"))
        .rollup("year", "category")
        .agg(
            money_sum("profit").alias("total_profit"),
            F.count(F.lit(1)).alias("line_count"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "year_category")
        .when(F.col("_gid") == 1, "year")
        .otherwise("total")
    )
    return g.select(level.alias("level"), "year", "category", "total_profit", "line_count")


def profit_pivot_year_category(enriched: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """One row per order year, one profit column per category.

    Without an explicit ``categories`` list the distinct labels, however many,
    become the columns; they come from the totals, not from the lines again.
    """
    totals = enriched.groupBy(F.year("order_date").alias("year"), "category").agg(money_sum("profit").alias("profit"))
    if categories is None:
        totals = materialize(totals)
        categories = [r.category for r in totals.select("category").distinct().orderBy("category").collect()]
    out = totals.groupBy("year").pivot("category", categories).agg(money_sum("profit"))
    # Files can't hold columns that differ in case only, so later ones are numbered.
    names = [c.lower() for c in out.columns]
    names = [c if (n := names[:i].count(c.lower())) == 0 else f"{c} ({n + 1})" for i, c in enumerate(out.columns)]
    return out.toDF(*names).orderBy("year")


def with_names(per_id: DataFrame, dimension: DataFrame, key: str, *names: str) -> DataFrame:
    """Attach labelled attributes to measures already added up by ``key``, so
    the join sees one row per id instead of every line."""
    return label_unknowns(per_id.join(dimension.select(key, *names), key, "left"))


def top_customers_per_year(lines: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customers of each order year.

    Ties go to the smaller customer id; ranks have no gaps.  Spark applies the
    rank limit inside each map task before the shuffle.
    """
    per = (
        lines.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .withColumn("year", F.year("order_date"))
        .groupBy("year", "customer_id")
        .agg(money_sum_or_zero("profit").alias("total_profit"))
    )
    w = Window.partitionBy("year").orderBy(F.col("total_profit").desc(), F.col("customer_id"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return with_names(top, customers, "customer_id", "customer_name").select(
        "year", "rank", "customer_id", "customer_name", "total_profit"
    )


def top_products_by_profit(lines: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest total profit (a distributed top-k)."""
    per = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_sum_or_zero("profit").alias("total_profit"), F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    order = [F.col("total_profit").desc(), F.col("product_id")]
    top = per.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so numbering them in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return with_names(ranked, products, "product_id", "product_name", "category").select(
        "rank", "product_id", "product_name", "category", "total_profit", "total_quantity"
    )


def loss_making_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose lines lose money in total."""
    per = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            money_sum("price").alias("revenue"),
            money_sum("profit").alias("total_profit"),
            ratio(F.sum("discount"), F.count("discount")).alias("avg_discount"),
        )
    )
    return with_names(per.where(F.col("total_profit") < 0), products, "product_id", "category").select(
        "product_id", "category", "line_count", "revenue", "total_profit", "avg_discount"
    )


def monthly_profit_running_total(enriched: DataFrame) -> DataFrame:
    """Monthly profit with a year-to-date running total."""
    monthly = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("line_count"), money_sum_or_zero("profit").alias("month_profit"))
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "line_count", "month_profit",
        F.sum("month_profit").over(w).cast(MONEY).alias("ytd_profit"),
    )


def category_profit_yoy(enriched: DataFrame) -> DataFrame:
    """Each category's yearly profit next to the year before's."""
    yearly = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("year"))
        .agg(money_sum_or_zero("profit").alias("profit"))
    )
    w = Window.partitionBy("category").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("profit").over(w))
    return (
        yearly.withColumn("prev_profit", prev.cast(MONEY))
        .withColumn("change", (F.col("profit") - F.col("prev_profit")).cast(MONEY))
        .select("category", "year", "profit", "prev_profit", "change")
    )


# ---------------------------------------------------------------- customers

REFERENCE_DATE = datetime.date(2025, 1, 1)


def rfm_measures(lines: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """Recency (days to ``as_of``), frequency (distinct orders) and monetary
    value (sum of prices) per customer."""
    lines = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return (
        lines.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.countDistinct("order_id").alias("frequency"),
            money_sum("price").alias("monetary"),
        )
        .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_order_date")))
    )


def customer_rfm(lines: DataFrame, customers: DataFrame, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """:func:`rfm_measures` with the customers' names."""
    return with_names(rfm_measures(lines, as_of), customers, "customer_id", "customer_name").select(
        "customer_id", "customer_name", "last_order_date", "recency_days", "frequency", "monetary"
    )


def customer_order_history(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last order date, orders, lines and lifetime profit per customer."""
    per = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.countDistinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            money_sum("profit").alias("lifetime_profit"),
        )
    )
    return with_names(per, customers, "customer_id", "customer_name").select(
        "customer_id", "customer_name", "first_order_date", "last_order_date", "order_count", "line_count", "lifetime_profit"
    )


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Customers by first order year, and how many of each cohort order in
    each later year.  Works on distinct (customer, year) pairs, so a customer
    with many lines weighs no more than one with a single line."""
    active = (
        enriched.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.year("order_date").alias("order_year"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_year", F.min("order_year").over(Window.partitionBy("customer_id"))
    )
    counts = with_cohort.groupBy("cohort_year", "order_year").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("order_year") == F.col("cohort_year")).select(
        "cohort_year", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_year").select(
        "cohort_year", "order_year", "cohort_size", "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_gaps(enriched: DataFrame) -> DataFrame:
    """Average and largest day gap between a customer's consecutive orders.

    An order's date is the least date of its lines and its customer that of
    its lowest ``row_id`` line.  The sum of consecutive gaps telescopes to
    last date minus first date, so the mean needs no ordering; the largest
    gap only needs each customer's distinct order days, which are bounded by
    the calendar however many orders one customer places.
    """
    return _order_gaps(enriched).drop("last_order_date")


def _order_gaps(enriched: DataFrame) -> DataFrame:
    orders = (
        enriched.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min_by("customer_id", "row_id").alias("customer_id"),
        )
        .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    )
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn(
        "gap", F.when(F.col("n") > 1, F.lit(0))
    ).withColumn("step", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("order_count"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.greatest(F.max("step"), F.max("gap")).alias("max_gap_days"),
    )
    return per.where(F.col("order_count") >= 2).select(
        "customer_id",
        F.col("last").alias("last_order_date"),
        "order_count",
        ratio(F.datediff("last", "first"), F.col("order_count") - 1, 4, 12).alias("avg_gap_days"),
        F.coalesce(F.col("max_gap_days"), F.lit(0)).cast("int").alias("max_gap_days"),
    )


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Cleaned names carried by two or more customer ids, with the sorted ids."""
    named = customers.where(F.col("customer_name").isNotNull() & (F.col("customer_name") != ""))
    return (
        named.groupBy("customer_name")
        .agg(
            F.countDistinct("customer_id").alias("id_count"),
            F.sort_array(F.collect_set("customer_id")).alias("ids"),
        )
        .where(F.col("id_count") >= 2)
    )


def category_mix_by_segment(enriched: DataFrame) -> DataFrame:
    """What each customer segment buys: per (year, segment, category) the
    lines, quantity and profit, and the category's share of the segment's
    yearly profit."""
    per = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "segment", "category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_sum_or_zero("profit").alias("total_profit"),
        )
    )
    seg_total = F.sum("total_profit").over(Window.partitionBy("year", "segment"))
    return per.withColumn("profit_share", ratio(F.col("total_profit"), seg_total))


def customer_churn_flags(enriched: DataFrame, as_of: datetime.date = REFERENCE_DATE, factor: float = 2.0) -> DataFrame:
    """Customers with two or more orders whose last order is older, as of
    ``as_of``, than ``factor`` times their own average gap between orders."""
    out = _order_gaps(enriched).withColumn(
        "days_since_last", F.datediff(F.lit(as_of), F.col("last_order_date"))
    )
    return out.select(
        "customer_id", "order_count", "last_order_date", "days_since_last", "avg_gap_days",
        (F.col("days_since_last") > F.col("avg_gap_days") * F.lit(factor)).alias("at_risk"),
    )


# ---------------------------------------------------------------- geography, segments

def profit_by_country(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("country", F.year("order_date").alias("year"))
        .agg(money_sum("profit").alias("total_profit"), F.countDistinct("order_id").alias("order_count"))
    )


def segment_profit_share(enriched: DataFrame) -> DataFrame:
    """Each segment's share of its year's profit."""
    per = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "segment")
        .agg(money_sum_or_zero("profit").alias("segment_profit"))
    )
    year_total = F.sum("segment_profit").over(Window.partitionBy("year"))
    return per.select(
        "year", "segment", "segment_profit", ratio(F.col("segment_profit"), year_total).alias("share")
    )


# ---------------------------------------------------------------- cleaned-line reports

def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode."""
    dated = lines.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()).withColumn(
        "delay", F.datediff("ship_date", "order_date")
    )
    return dated.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_mean(F.col("delay"), 4, 10).alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("delay") > 7, 1)).alias("late_lines"),
    )


#: Days from order to shipment that each ship mode promises.
PROMISED_DAYS = {"Same Day": 0, "First Class": 2, "Second Class": 4, "Standard Class": 6}


def shipping_sla_by_region(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines shipped later than their mode promises, per customer region and
    ship mode.  A line is judged if its mode is known and it has both dates.

    Lines are counted by customer before the regions are attached, so the join
    sees a few rows for each customer.
    """
    text = F.lower(strip_edges("ship_mode"))
    mode, promised = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, days in PROMISED_DAYS.items():
        mode = F.when(text == name.lower(), name).otherwise(mode)
        promised = F.when(text == name.lower(), days).otherwise(promised)
    days_late = F.datediff("ship_date", "order_date") - promised
    measures = ["line_count", "judged_lines", "late_lines"]
    by_customer = lines.groupBy("customer_id", mode.alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count(days_late).alias("judged_lines"), F.count_if(days_late > 0).alias("late_lines")
    )
    placed = by_customer.join(customers.select("customer_id", "region"), "customer_id", "left")
    totals = placed.groupBy("region", "ship_mode").agg(*[F.sum(c).alias(c) for c in measures])
    return totals.withColumn("late_share", ratio(F.col("late_lines"), F.col("judged_lines")))


def discount_band(col: str = "discount") -> Column:
    d = F.col(col)
    return (
        F.when(d.isNull() | (d < 0), "unknown")
        .when(d == 0, "none")
        .when(d <= 0.2, "low")
        .when(d <= 0.5, "mid")
        .otherwise("high")
    )


def discount_band_profit(lines: DataFrame) -> DataFrame:
    """Profit and margin by discount band."""
    g = lines.groupBy(discount_band().alias("band")).agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum("price").alias("revenue"),
        money_sum("profit").alias("total_profit"),
    )
    return g.withColumn("margin", ratio(F.col("total_profit"), F.col("revenue")))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: lines, quantity, revenue, profit and order date."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_sum("price").alias("revenue"),
            money_sum("profit").alias("total_profit"),
        )
    )


def product_pair_orders(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of different products found together in at least ``min_orders``
    orders.

    Products in fewer than ``min_orders`` orders cannot be part of such a pair
    and are pruned before the self-join on order id (the a-priori rule).
    """
    basket = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    frequent = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_orders
    )
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )


def daily_revenue_moving_average(enriched: DataFrame) -> DataFrame:
    """Daily revenue over every calendar day of the order range, with a
    trailing seven-day mean.

    The calendar is generated from the first and last date, so it is bounded
    by the date range, not by the data volume; the window over it therefore
    runs on a few thousand rows.
    """
    dated = enriched.where(F.col("order_date").isNotNull())
    daily = dated.groupBy(F.col("order_date").alias("day")).agg(F.sum("price").alias("revenue"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "revenue", F.round(F.avg("revenue").over(w), 2).cast(MONEY).alias("avg_7d"))


# ---------------------------------------------------------------- approximate

def approx_distinct_customers_by_month(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active customers per order month."""
    lines = enriched.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_profit_quantiles_by_category(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line profit per category, each
    within a rank error of n / ``accuracy``."""
    q = F.percentile_approx(F.col("profit").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.where(F.col("profit").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select(
            "category", "line_count",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def top_products_by_lines(order_lines: DataFrame, share: float = 0.0075) -> DataFrame:
    """Products whose line count reaches ``share`` of all lines.

    One scan with map-side partial counts; the grand total is a scalar
    subquery over the same aggregate, whose shuffle Spark reuses.  The counts
    are exact, so every product at or above the share is reported and none
    below it.
    """
    counts = (
        order_lines.select(F.trim("product_id").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = counts.select(F.sum("lines")).scalar()
    return counts.where(
        F.col("product_id").isNotNull() & (F.col("lines") >= total * F.lit(share))
    ).select("product_id", F.col("lines").cast("double").alias("approx_lines"))


# ---------------------------------------------------------------- jobs over a folder

def enrich_order_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_lines_at(spark, data_dir)


def profit_rollup_year_category_at(spark, data_dir):
    return profit_rollup_year_category(product_lines_at(spark, data_dir))


def profit_pivot_year_category_at(spark, data_dir):
    return profit_pivot_year_category(product_lines_at(spark, data_dir))


def top_customers_per_year_at(spark, data_dir):
    return top_customers_per_year(clean_lines_at(spark, data_dir), customer_names_at(spark, data_dir))


def top_products_by_profit_at(spark, data_dir):
    _, products = dimension_inputs(spark, data_dir, product_columns=("product_name", "category"))
    return top_products_by_profit(clean_lines_at(spark, data_dir), products)


def loss_making_products_at(spark, data_dir):
    _, products = dimension_inputs(spark, data_dir, product_columns=("category",))
    return loss_making_products(clean_lines_at(spark, data_dir), products)


def monthly_profit_running_total_at(spark, data_dir):
    return monthly_profit_running_total(clean_lines_at(spark, data_dir))


def category_profit_yoy_at(spark, data_dir):
    return category_profit_yoy(product_lines_at(spark, data_dir))


def customer_rfm_at(spark, data_dir):
    return customer_rfm(clean_lines_at(spark, data_dir), customer_names_at(spark, data_dir))


def customer_order_history_at(spark, data_dir):
    return customer_order_history(clean_lines_at(spark, data_dir), customer_names_at(spark, data_dir))


def cohort_retention_at(spark, data_dir):
    return cohort_retention(clean_lines_at(spark, data_dir))


def repeat_purchase_gaps_at(spark, data_dir):
    return repeat_purchase_gaps(clean_lines_at(spark, data_dir))


def namesake_customers_at(spark, data_dir):
    return namesake_customers(customer_names_at(spark, data_dir))


def profit_by_country_at(spark, data_dir):
    return profit_by_country(customer_lines_at(spark, data_dir))


def segment_profit_share_at(spark, data_dir):
    return segment_profit_share(customer_lines_at(spark, data_dir))


def ship_delay_by_mode_at(spark, data_dir):
    return ship_delay_by_mode(clean_lines_at(spark, data_dir))


def shipping_sla_by_region_at(spark, data_dir):
    customers, _ = dimension_inputs(spark, data_dir, customer_columns=("region",))
    return shipping_sla_by_region(clean_lines_at(spark, data_dir), customers)


def discount_band_profit_at(spark, data_dir):
    return discount_band_profit(clean_lines_at(spark, data_dir))


def order_totals_at(spark, data_dir):
    return order_totals(clean_lines_at(spark, data_dir))


def product_pair_orders_at(spark, data_dir):
    return product_pair_orders(clean_lines_at(spark, data_dir))


def daily_revenue_moving_average_at(spark, data_dir):
    return daily_revenue_moving_average(clean_lines_at(spark, data_dir))


def approx_distinct_customers_by_month_at(spark, data_dir):
    return approx_distinct_customers_by_month(clean_lines_at(spark, data_dir))


def approx_profit_quantiles_by_category_at(spark, data_dir):
    return approx_profit_quantiles_by_category(product_lines_at(spark, data_dir))


def approx_top_products_at(spark, data_dir):
    return top_products_by_lines(read_table(spark, data_dir, "order_lines"))


def category_mix_by_segment_at(spark, data_dir):
    return category_mix_by_segment(enriched_lines_at(spark, data_dir))


def customer_churn_flags_at(spark, data_dir):
    return customer_churn_flags(clean_lines_at(spark, data_dir))
