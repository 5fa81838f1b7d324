"""Line-level analytics against DuckDB reference SQL, and the approximate
reports against exact counts."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import lines, lines_sql
from tests.oracle import assert_matches

CASES = [
    ("enrich_order_lines_at", "ENRICH_ORDER_LINES_SQL"),
    ("profit_rollup_year_category_at", "PROFIT_ROLLUP_YEAR_CATEGORY_SQL"),
    ("top_customers_per_year_at", "TOP_CUSTOMERS_PER_YEAR_SQL"),
    ("top_products_by_profit_at", "TOP_PRODUCTS_BY_PROFIT_SQL"),
    ("loss_making_products_at", "LOSS_MAKING_PRODUCTS_SQL"),
    ("monthly_profit_running_total_at", "MONTHLY_PROFIT_RUNNING_TOTAL_SQL"),
    ("category_profit_yoy_at", "CATEGORY_PROFIT_YOY_SQL"),
    ("customer_rfm_at", "CUSTOMER_RFM_SQL"),
    ("customer_order_history_at", "CUSTOMER_ORDER_HISTORY_SQL"),
    ("cohort_retention_at", "COHORT_RETENTION_SQL"),
    ("repeat_purchase_gaps_at", "REPEAT_PURCHASE_GAPS_SQL"),
    ("namesake_customers_at", "NAMESAKE_CUSTOMERS_SQL"),
    ("profit_by_country_at", "PROFIT_BY_COUNTRY_SQL"),
    ("segment_profit_share_at", "SEGMENT_PROFIT_SHARE_SQL"),
    ("ship_delay_by_mode_at", "SHIP_DELAY_BY_MODE_SQL"),
    ("shipping_sla_by_region_at", "SHIPPING_SLA_BY_REGION_SQL"),
    ("discount_band_profit_at", "DISCOUNT_BAND_PROFIT_SQL"),
    ("order_totals_at", "ORDER_TOTALS_SQL"),
    ("product_pair_orders_at", "PRODUCT_PAIR_ORDERS_SQL"),
    ("daily_revenue_moving_average_at", "DAILY_REVENUE_MOVING_AVERAGE_SQL"),
    ("category_mix_by_segment_at", "CATEGORY_MIX_BY_SEGMENT_SQL"),
    ("customer_churn_flags_at", "CUSTOMER_CHURN_FLAGS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    df = getattr(lines, job)(spark, sf_mid)
    assert_matches(df, getattr(lines_sql, sql), sf_mid)


def test_distinct_customers_within_five_percent(spark, sf_mid):
    e = lines.enriched_lines_at(spark, sf_mid)
    approx = lines.approx_distinct_customers_by_month(e)
    exact = (
        e.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    rows = approx.join(exact, ["year", "month"]).collect()
    assert rows
    assert all(abs(r.approx_customers - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_one_percent_of_rank(spark, sf_mid):
    e = lines.enriched_lines_at(spark, sf_mid)
    got = {r.category: r for r in lines.approx_profit_quantiles_by_category(e).collect()}
    profits = {}
    for r in e.where(F.col("profit").isNotNull()).select("category", "profit").collect():
        profits.setdefault(r.category, []).append(float(r.profit))
    for cat, values in profits.items():
        values.sort()
        n = len(values)
        assert got[cat].line_count == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (cat, q)


def test_heavy_products_reported(spark, sf_mid):
    from ledgerline.sources.tables import read_table

    raw = read_table(spark, sf_mid, "order_lines")
    n = raw.count()
    exact = {
        r.product_id: r["count"]
        for r in raw.select(F.trim("product_id").alias("product_id")).groupBy("product_id").count().collect()
        if r.product_id is not None
    }
    got = {r.product_id: r.approx_lines for r in lines.top_products_by_lines(raw).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, v in got.items():
        assert abs(v - exact[p]) <= 0.001 * n


def test_pivot_has_a_column_per_category(spark, sf_small):
    df = lines.profit_pivot_year_category_at(spark, sf_small)
    cats = {r.category for r in lines.enriched_lines_at(spark, sf_small).select("category").distinct().collect()}
    assert set(df.columns) == {"year"} | cats


def test_pivot_of_categories_that_differ_in_case_can_be_written(spark):
    from ledgerline.session import new_work_dir

    rows = [("Home", 1), ("home", 2), ("Home", 4), (None, 8)]
    frame = spark.createDataFrame(rows, "category string, profit int").select(
        "category", F.col("profit").cast("decimal(18,2)").alias("profit"), F.to_date(F.lit("2024-01-02")).alias("order_date")
    )
    path = new_work_dir(spark, "pivot")
    lines.profit_pivot_year_category(frame).write.parquet(path)
    row = spark.read.parquet(path).first().asDict()
    assert [int(row[c]) for c in ("Home", "home (2)")] == [5, 2]
