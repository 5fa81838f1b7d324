"""Reference SQL (DuckDB dialect) for the stage jobs of :mod:`ledgerline.plans.stages`:
the rows each stage writes, stated over the landed source tables."""

from ledgerline.plans.retail_sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PRODUCTS_SQL,
    CUSTOMER_DIMENSION_SQL,
    ENRICH_ORDERS_SQL,
    PRODUCT_DIMENSION_SQL,
    PROFIT_AGGREGATES_SQL,
    PROFIT_BY_CUSTOMER_SQL,
    PROFIT_BY_YEAR_CATEGORY_SQL,
    PROFIT_BY_YEAR_CUSTOMER_SQL,
    PROFIT_BY_YEAR_SQL,
)

_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "segment",
                     "country", "city", "state", "postal_code", "region"]

# A workbook stores empty text as a blank cell, which reads back as null.
CUSTOMER_EXTRACT_SQL = "SELECT " + ", ".join(
    f"trim(NULLIF({c}, ''), ' ') AS {c}" for c in _CUSTOMER_COLUMNS
) + " FROM customer_rows"

_TABLES = [
    ("order_extracts", "SELECT * FROM order_lines"),
    ("product_extracts", "SELECT * FROM product_rows"),
    ("customer_extracts", "SELECT * FROM customer_rows"),
    ("order_transformed", CLEAN_ORDERS_SQL),
    ("product_transformed", CLEAN_PRODUCTS_SQL),
    ("customer_transformed", CLEAN_CUSTOMERS_SQL),
    ("enriched_customers", CUSTOMER_DIMENSION_SQL),
    ("enriched_products", PRODUCT_DIMENSION_SQL),
    ("enriched_orders", ENRICH_ORDERS_SQL),
    ("profit_aggregates", PROFIT_AGGREGATES_SQL),
    ("profit_by_year", PROFIT_BY_YEAR_SQL),
    ("profit_by_year_category", PROFIT_BY_YEAR_CATEGORY_SQL),
    ("profit_by_customer", PROFIT_BY_CUSTOMER_SQL),
    ("profit_by_year_customer", PROFIT_BY_YEAR_CUSTOMER_SQL),
]

FULL_REFRESH_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _TABLES
)
