"""Reference SQL (DuckDB dialect) for the reports of :mod:`ledgerline.plans.quality`."""

from ledgerline.plans.retail_sql import dmy_date, numeral, whole_int

_TEXT_COLUMNS = {
    "order_lines": ["order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                    "product_id", "quantity", "price", "discount", "profit", "source_file"],
    "product_rows": ["product_id", "category", "sub_category", "product_name", "state",
                     "price_per_product"],
    "customer_rows": ["customer_id", "customer_name", "email", "phone", "address", "segment",
                      "country", "city", "state", "postal_code", "region"],
}


def _profile(table: str, col: str) -> str:
    ws = "[ \\t\\n\\r]"
    return f"""SELECT '{table}' AS source_table, '{col}' AS column_name, count(*) AS row_count,
  count(*) FILTER (WHERE {col} IS NULL) AS null_count,
  count(*) FILTER (WHERE {col} = '') AS empty_count,
  count(*) FILTER (WHERE {col} = 'NULL') AS null_token_count,
  count(*) FILTER (WHERE regexp_full_match({col}, '{ws}+')) AS blank_count,
  count(*) FILTER (WHERE regexp_matches({col}, '[^ \\t\\n\\r]')
                   AND regexp_matches({col}, '^{ws}|{ws}$')) AS padded_count
FROM {table}"""


NULL_TOKEN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, c) for t, cols in _TEXT_COLUMNS.items() for c in cols
)

UNMATCHED_DIMENSION_KEYS_SQL = """
SELECT 'customer' AS key_kind, trim(customer_id, ' ') AS key_value, count(*) AS line_count
FROM order_lines
WHERE trim(customer_id, ' ') IS NULL
   OR trim(customer_id, ' ') NOT IN (SELECT trim(customer_id, ' ') FROM customer_rows
                                     WHERE customer_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product', trim(product_id, ' '), count(*)
FROM order_lines
WHERE trim(product_id, ' ') IS NULL
   OR trim(product_id, ' ') NOT IN (SELECT trim(product_id, ' ') FROM product_rows
                                    WHERE product_id IS NOT NULL)
GROUP BY 2
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'customer_rows' AS source_table, customer_id AS key_value, count(*) AS row_count,
       count(DISTINCT c) AS distinct_rows
FROM (SELECT customer_id, customer_rows AS c FROM customer_rows) GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'product_rows', product_id, count(*), count(DISTINCT p)
FROM (SELECT product_id, product_rows AS p FROM product_rows) GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines', CAST(row_id AS VARCHAR), count(*), count(DISTINCT o)
FROM (SELECT row_id, order_lines AS o FROM order_lines) GROUP BY 2 HAVING count(*) >= 2
"""

LATE_LINE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
l AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
             {dmy_date('order_date')} AS od FROM d)
SELECT CAST(year(load_day) AS INTEGER) AS load_year, CAST(month(load_day) AS INTEGER) AS load_month,
       count(*) AS line_count, count(od) AS dated_lines,
       count(*) FILTER (WHERE load_day - od > 30) AS late_lines,
       CAST(max(load_day - od) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
"""

ORDER_LINE_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT row_id, count(*) AS versions,
             first(loaded_at ORDER BY loaded_at, source_file) AS first_loaded_at,
             last(loaded_at ORDER BY loaded_at, source_file) AS last_loaded_at,
             first(quantity ORDER BY loaded_at, source_file) AS first_quantity,
             last(quantity ORDER BY loaded_at, source_file) AS last_quantity,
             first(profit ORDER BY loaded_at, source_file) AS first_profit,
             last(profit ORDER BY loaded_at, source_file) AS last_profit
      FROM d GROUP BY row_id HAVING count(*) >= 2)
SELECT *, CAST({numeral('last_profit', 2)} - {numeral('first_profit', 2)} AS DECIMAL(18,2))
          AS profit_change
FROM g
"""

PRODUCT_PRICE_SPREAD_SQL = f"""
WITH r AS (SELECT trim(product_id, ' ') AS product_id, {numeral('price_per_product', 3)} AS price,
                  trim(state, ' ') AS state FROM product_rows)
SELECT product_id, count(*) AS row_count, count(price) AS price_count,
       CAST(min(price) AS DECIMAL(18,3)) AS min_price, CAST(max(price) AS DECIMAL(18,3)) AS max_price,
       CAST(max(price) - min(price) AS DECIMAL(18,3)) AS spread,
       count(DISTINCT state) AS state_count
FROM r GROUP BY product_id HAVING count(*) >= 2
"""


def _missing(c: str) -> str:
    return f"(trim({c}, ' ') IS NULL OR trim({c}, ' ') IN ('', 'NULL'))"


VALIDATE_ORDER_LINES_SQL = f"""
WITH r AS (
  SELECT row_id, source_file, list_filter([
    CASE WHEN {_missing('order_id')} THEN 'missing_order_id' END,
    CASE WHEN {_missing('customer_id')} THEN 'missing_customer_id' END,
    CASE WHEN {_missing('product_id')} THEN 'missing_product_id' END,
    CASE WHEN {dmy_date('order_date')} IS NULL THEN 'bad_order_date' END,
    CASE WHEN ship_date IS NOT NULL AND {dmy_date('ship_date')} IS NULL THEN 'bad_ship_date' END,
    CASE WHEN {whole_int('quantity')} IS NULL THEN 'bad_quantity' END,
    CASE WHEN {numeral('price', 2)} IS NULL THEN 'bad_price' END,
    CASE WHEN {numeral('discount', 2)} IS NULL THEN 'bad_discount' END,
    CASE WHEN {numeral('profit', 2)} IS NULL THEN 'bad_profit' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines)
SELECT row_id, source_file, len(reasons) = 0 AS is_valid, reasons FROM r
"""

CUSTOMER_COPY_CHANGES_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS pos FROM customer_rows),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos DESC) = 1),
n AS (SELECT customer_id, count(*) AS copies FROM customer_rows GROUP BY 1 HAVING count(*) >= 2)
SELECT n.customer_id, n.copies,
  list_filter([
    CASE WHEN f.address IS DISTINCT FROM l.address THEN 'address' END,
    CASE WHEN f.city IS DISTINCT FROM l.city THEN 'city' END,
    CASE WHEN f.country IS DISTINCT FROM l.country THEN 'country' END,
    CASE WHEN f.customer_name IS DISTINCT FROM l.customer_name THEN 'customer_name' END,
    CASE WHEN f.email IS DISTINCT FROM l.email THEN 'email' END,
    CASE WHEN f.phone IS DISTINCT FROM l.phone THEN 'phone' END,
    CASE WHEN f.postal_code IS DISTINCT FROM l.postal_code THEN 'postal_code' END,
    CASE WHEN f.region IS DISTINCT FROM l.region THEN 'region' END,
    CASE WHEN f.segment IS DISTINCT FROM l.segment THEN 'segment' END,
    CASE WHEN f.state IS DISTINCT FROM l.state THEN 'state' END], lambda x: x IS NOT NULL) AS changed,
  f.customer_name AS first_name, l.customer_name AS last_name
FROM n JOIN f USING (customer_id) JOIN l USING (customer_id)
"""
