"""Reports of what changed over time, against reference SQL."""

import os

import pytest

from ledgerline.plans import changes, changes_sql
from tests.oracle import assert_matches

CASES = [
    ("restate_monthly_profit_at", "RESTATE_MONTHLY_PROFIT_SQL"),
    ("customer_history_at", "CUSTOMER_HISTORY_SQL"),
    ("profit_by_segment_at_order_at", "PROFIT_BY_SEGMENT_AT_ORDER_SQL"),
    ("compare_refresh_runs_at", "COMPARE_REFRESH_RUNS_SQL"),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_matches(getattr(changes, job)(spark, folder), getattr(changes_sql, sql), folder)


def test_swapped_refreshes_swap_the_changes(spark):
    a = spark.createDataFrame([("1", 1, 5), ("2", 1, 5), (None, 1, 5)], "order_id string, quantity int, profit int")
    b = spark.createDataFrame([("1", 2, 5), ("3", None, None), (None, 1, 5)], "order_id string, quantity int, profit int")
    assert {tuple(r) for r in changes.compare_orders(a, b).withColumn("changed_columns", changes.F.concat_ws(",", "changed_columns")).collect()} == {
        ("1", "changed", "quantity", 5, 5), ("2", "removed", "", 5, None), ("3", "added", "", None, None)
    }
    swapped = {(r.order_id, r.change) for r in changes.compare_orders(b, a).collect()}
    assert swapped == {("1", "changed"), ("2", "added"), ("3", "removed")}
