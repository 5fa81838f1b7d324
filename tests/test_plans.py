"""Physical plan checks: the lazy jobs stay on the JVM (no Python
evaluation), never plan a Cartesian or nested-loop join, and limit each key
to its first row before the shuffle."""

import contextlib
import io

import pytest

from ledgerline.plans import fields, lines, quality, retail

LAZY_JOBS = [
    retail.clean_orders_at, retail.clean_order_lines_at, retail.clean_products_at,
    retail.clean_customers_at, retail.enrich_orders_at, retail.profit_aggregates_at,
    retail.profit_by_year_category_at, fields.trim_columns_at, fields.flatten_nested_at,
    fields.cast_columns_at, fields.merge_duplicates_at, fields.dedup_keep_first_at,
    lines.enrich_order_lines_at, lines.profit_rollup_year_category_at,
    lines.top_customers_per_year_at, lines.top_products_by_profit_at,
    lines.customer_rfm_at, lines.cohort_retention_at, lines.repeat_purchase_gaps_at,
    lines.product_pair_orders_at, lines.daily_revenue_moving_average_at,
    lines.approx_top_products_at, lines.category_mix_by_segment_at,
    quality.null_token_profile_at, quality.unmatched_dimension_keys_at,
    quality.duplicate_key_report_at, quality.order_line_corrections_at,
    quality.customer_copy_changes_at,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_stays_on_the_jvm_without_pair_joins(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_first_row_is_limited_before_the_shuffle(spark, sf_small):
    plan = plan_text(retail.clean_orders_at(spark, sf_small))
    tree = plan.split("\n\n")[0]
    # Partial limit below the exchange, final limit above it.
    assert "row_number(), 1, Partial" in plan and "row_number(), 1, Final" in plan
    lines = tree.splitlines()
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    assert min(limits) < first_exchange < max(limits)


def test_reports_join_only_the_dimension_they_use(spark, sf_small):
    by_product = [
        lines.profit_rollup_year_category_at, lines.category_profit_yoy_at, lines.approx_profit_quantiles_by_category_at,
    ]
    for jobs, unused in ((by_product, "customer_rows"), ([lines.profit_by_country_at, lines.segment_profit_share_at], "product_rows")):
        for job in jobs:
            assert not any(unused in file for file in job(spark, sf_small).inputFiles())


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(retail.profit_by_year_category_at(spark, sf_small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    order_schema = [s for s in schemas if "row_id" in s][0]
    assert "ship_mode" not in order_schema and "quantity" not in order_schema
    customer_schema = [s for s in schemas if "customer_name" in s]
    assert not customer_schema or "email" not in customer_schema[0]
