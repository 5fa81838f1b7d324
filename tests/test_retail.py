"""The cleaning jobs, the order-level star join and the profit reports,
checked row for row against the DuckDB reference SQL."""

import pytest

from ledgerline.plans import retail, retail_sql
from tests.oracle import assert_matches

CASES = [
    ("clean_orders_at", "CLEAN_ORDERS_SQL"),
    ("clean_order_lines_at", "CLEAN_ORDER_LINES_SQL"),
    ("clean_products_at", "CLEAN_PRODUCTS_SQL"),
    ("clean_customers_at", "CLEAN_CUSTOMERS_SQL"),
    ("customer_dimension_at", "CUSTOMER_DIMENSION_SQL"),
    ("product_dimension_at", "PRODUCT_DIMENSION_SQL"),
    ("enrich_orders_at", "ENRICH_ORDERS_SQL"),
    ("profit_aggregates_at", "PROFIT_AGGREGATES_SQL"),
    ("profit_by_year_at", "PROFIT_BY_YEAR_SQL"),
    ("profit_by_year_category_at", "PROFIT_BY_YEAR_CATEGORY_SQL"),
    ("profit_by_customer_at", "PROFIT_BY_CUSTOMER_SQL"),
    ("profit_by_year_customer_at", "PROFIT_BY_YEAR_CUSTOMER_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    df = getattr(retail, job)(spark, sf_mid)
    assert_matches(df, getattr(retail_sql, sql), sf_mid)


def test_reports_add_up(spark, sf_small):
    agg = retail.profit_aggregates_at(spark, sf_small)
    total = agg.agg({"total_profit": "sum"}).first()[0]
    for report in (retail.profit_by_year, retail.profit_by_year_category,
                   retail.profit_by_customer, retail.profit_by_year_customer):
        assert report(agg).agg({"total_profit": "sum"}).first()[0] == total


def test_enrichment_keeps_every_order(spark, sf_small):
    assert retail.enrich_orders_at(spark, sf_small).count() == retail.clean_orders_at(spark, sf_small).count()
