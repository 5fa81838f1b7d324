"""Reference SQL (DuckDB dialect) for :mod:`ledgerline.plans.retention`."""

from ledgerline.plans.retail_sql import CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_LINES_SQL

_PERSONAL = ", ".join(
    f"CASE WHEN NOT is_expired THEN {c} END AS {c}" for c in ["customer_name", "email", "phone", "address"]
)

EXPIRE_PERSONAL_DATA_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}),
c AS (SELECT *, NOT EXISTS (SELECT 1 FROM l WHERE l.customer_id = c.customer_id AND order_date >= DATE '2024-01-01')
             AS is_expired FROM ({CLEAN_CUSTOMERS_SQL}) c)
SELECT customer_id, is_expired, {_PERSONAL}, segment, country, city, state,
       CASE WHEN NOT is_expired THEN postal_code END AS postal_code, region
FROM c
"""
