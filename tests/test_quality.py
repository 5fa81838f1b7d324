"""Profiling, validation and audit reports against DuckDB reference SQL."""

import pytest

from ledgerline.plans import quality, quality_sql
from tests.oracle import assert_matches

CASES = [
    ("null_token_profile_at", "NULL_TOKEN_PROFILE_SQL"),
    ("unmatched_dimension_keys_at", "UNMATCHED_DIMENSION_KEYS_SQL"),
    ("duplicate_key_report_at", "DUPLICATE_KEY_REPORT_SQL"),
    ("late_line_report_at", "LATE_LINE_REPORT_SQL"),
    ("order_line_corrections_at", "ORDER_LINE_CORRECTIONS_SQL"),
    ("product_price_spread_at", "PRODUCT_PRICE_SPREAD_SQL"),
    ("validate_order_lines_at", "VALIDATE_ORDER_LINES_SQL"),
    ("customer_copy_changes_at", "CUSTOMER_COPY_CHANGES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    df = getattr(quality, job)(spark, sf_mid)
    assert_matches(df, getattr(quality_sql, sql), sf_mid)


def test_odd_tables_profile(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(quality.null_token_profile_at(spark, odd), quality_sql.NULL_TOKEN_PROFILE_SQL, odd)
