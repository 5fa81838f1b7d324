"""Reference SQL (DuckDB dialect): what reading the written source files
gives back, stated over the source tables they were written from."""

PRODUCT_ROWS_SQL = "SELECT * FROM product_rows"

ORDER_LINES_SQL = "SELECT * FROM order_lines"

# Workbooks: empty text is a blank cell (null); in the first workbook of
# 5,000 rows, plain-number phones are numeric cells and lose a ".0" suffix.
CUSTOMER_WORKBOOK_ROWS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS pos FROM customer_rows)
SELECT NULLIF(customer_id, '') AS customer_id, NULLIF(customer_name, '') AS customer_name,
       NULLIF(email, '') AS email,
       CASE WHEN pos <= 5000 AND regexp_full_match(phone, '[1-9][0-9]{0,14}(\\.0)?')
            THEN regexp_replace(phone, '\\.0$', '') ELSE NULLIF(phone, '') END AS phone,
       NULLIF(address, '') AS address, NULLIF(segment, '') AS segment,
       NULLIF(country, '') AS country, NULLIF(city, '') AS city, NULLIF(state, '') AS state,
       NULLIF(postal_code, '') AS postal_code, NULLIF(region, '') AS region
FROM r
"""
