"""Reference SQL (DuckDB dialect) for :mod:`ledgerline.plans.loads`."""

UPSERT_ORDER_LINES_LATEST_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, source_file DESC) = 1
"""

INCREMENTAL_LOAD_ORDERS_SQL = "SELECT DISTINCT * FROM order_lines"
