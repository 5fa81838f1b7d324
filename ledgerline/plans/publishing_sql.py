"""Reference SQL (DuckDB dialect) for :mod:`ledgerline.plans.publishing`."""

from ledgerline.plans.lines_sql import ENRICH_ORDER_LINES_SQL
from ledgerline.plans.retail_sql import (
    PROFIT_AGGREGATES_SQL,
    PROFIT_BY_CUSTOMER_SQL,
    PROFIT_BY_YEAR_CATEGORY_SQL,
    PROFIT_BY_YEAR_CUSTOMER_SQL,
    PROFIT_BY_YEAR_SQL,
)

PUBLISH_ENRICHED_PARTITIONED_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS row_count
FROM ({ENRICH_ORDER_LINES_SQL}) GROUP BY 1
"""


def _totals(name: str, sql: str) -> str:
    return (
        f"SELECT '{name}' AS report, CAST(sum(total_profit) AS DECIMAL(18,2)) AS grand_total, "
        f"count(*) AS group_count FROM ({sql})"
    )


PROFIT_RECONCILIATION_SQL = f"""
WITH t AS (
  {_totals('profit_aggregates', PROFIT_AGGREGATES_SQL)}
  UNION ALL {_totals('profit_by_year', PROFIT_BY_YEAR_SQL)}
  UNION ALL {_totals('profit_by_year_category', PROFIT_BY_YEAR_CATEGORY_SQL)}
  UNION ALL {_totals('profit_by_customer', PROFIT_BY_CUSTOMER_SQL)}
  UNION ALL {_totals('profit_by_year_customer', PROFIT_BY_YEAR_CUSTOMER_SQL)})
SELECT report, grand_total, group_count,
       grand_total IS NOT DISTINCT FROM (SELECT grand_total FROM t WHERE report = 'profit_aggregates')
         AS matches
FROM t
"""
