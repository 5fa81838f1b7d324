"""How many orders each customer will place next year.

A linear model learns from the year before: from what was known of customers at
its start to the orders they placed in it.  It sees only how many orders a
customer has placed and when the last one was, so customers with equal histories
count as one weighted row, and get equal forecasts.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.lines import clean_lines_at
from ledgerline.session import materialize

FEATURES = ["yearly", "recency", "fading"]


def dated_orders(lines: DataFrame) -> DataFrame:
    """(customer_id, order_id, ordered): each order with the date of its earliest line."""
    known = lines.where("customer_id is not null and order_id is not null and order_date is not null")
    return known.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("ordered"))


def histories(orders: DataFrame, start: datetime.date) -> DataFrame:
    """(customer_id, orders, first, last, before, after) at the start of a year:
    orders so far, and those in the year before and after ``start``."""
    day, one_year = F.col("ordered"), F.make_interval(years=F.lit(1))
    at = F.lit(start)
    before = F.col("ordered") < at
    return orders.groupBy("customer_id").agg(
        F.count(F.when(before, 1)).alias("orders"),
        F.min(F.when(before, day)).alias("first"), F.max(F.when(before, day)).alias("last"),
        F.count(F.when(before & (day >= at - one_year), 1)).alias("before"),
        F.count(F.when(~before & (day < at + one_year), 1)).alias("after"),
    ).where("orders > 0")


def _features(known: DataFrame, start: datetime.date, opened: datetime.date) -> DataFrame:
    """Numbers that describe a history (orders, last).  Orders count per
    year since the business ``opened``, so that they mean the same every year."""
    years = max((start - opened).days, 1) / 365.25
    recency = F.datediff(F.lit(start), "last") / 365.25
    described = known.withColumn("yearly", F.col("orders") / years).withColumn("recency", recency)
    described = described.withColumn("fading", F.col("yearly") * F.exp(-F.col("recency")))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)


def expected_orders(orders: DataFrame, start: datetime.date) -> DataFrame:
    """(customer_id, past_orders, last_year_orders, expected_orders,
    actual_orders) for the year from ``start`` on.  Orders from then on don't
    influence the forecast."""
    known = materialize(histories(orders, start))
    earlier = start.replace(year=start.year - 1)
    past = histories(orders.where(F.col("ordered") < F.lit(start)), earlier)
    past = past.groupBy("orders", "last").agg(F.avg("after").alias("label"), F.count("*").cast("double").alias("weight"))
    opened = known.agg(F.min("first")).first()[0] or start
    past = materialize(_features(past, earlier, opened).select("features", "label", "weight"))
    if past.isEmpty():  # no customer is old enough to learn from
        forecast = known.withColumn("prediction", F.col("before").cast("double"))
    else:
        model = LinearRegression(weightCol="weight", regParam=0.01).fit(past)
        forecast = model.transform(_features(known, start, opened))
    return forecast.select(
        "customer_id", F.col("orders").alias("past_orders"), F.col("before").alias("last_year_orders"),
        F.greatest("prediction", F.lit(0.0)).alias("expected_orders"), F.col("after").alias("actual_orders"),
    )


def expected_customer_orders_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for 2024 from all landed lines."""
    orders = materialize(dated_orders(clean_lines_at(spark, data_dir)))
    return expected_orders(orders, datetime.date(2024, 1, 1))
