"""Reference SQL (DuckDB dialect) for the field-level jobs of
:mod:`ledgerline.plans.fields`."""

from ledgerline.plans.retail_sql import dmy_date, label, name_case, numeral, strip_edges, whole_int

TRIM_COLUMNS_SQL = """
SELECT row_id, trim(order_id, ' ') AS order_id, trim(order_date, ' ') AS order_date,
       trim(ship_date, ' ') AS ship_date, trim(ship_mode, ' ') AS ship_mode,
       trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
       trim(quantity, ' ') AS quantity, trim(price, ' ') AS price,
       trim(discount, ' ') AS discount, trim(profit, ' ') AS profit, loaded_at,
       trim(source_file, ' ') AS source_file
FROM order_lines
"""

FLATTEN_NESTED_SQL = """
WITH a AS (SELECT *, unnest(lines) AS line FROM order_batches),
b AS (SELECT *, unnest(tags) AS tag FROM a)
SELECT batch_id, received_at, channel, order_id, order_date, tag AS tags,
       customer.customer_id AS customer_customer_id,
       customer.customer_name AS customer_customer_name,
       customer.segment AS customer_segment,
       shipping.ship_mode AS shipping_ship_mode, shipping.ship_date AS shipping_ship_date,
       line.row_id AS lines_row_id, line.product_id AS lines_product_id,
       line.quantity AS lines_quantity, line.price AS lines_price,
       line.discount AS lines_discount, line.profit AS lines_profit,
       shipping.address.city AS shipping_address_city,
       shipping.address.state AS shipping_address_state,
       shipping.address.postal_code AS shipping_address_postal_code
FROM b
"""

CAST_COLUMNS_SQL = f"""
SELECT row_id, source_file, {whole_int('quantity')} AS quantity,
       {numeral('price', 2)} AS price, {numeral('discount', 2)} AS discount,
       {numeral('profit', 2)} AS profit
FROM order_lines
"""

FILL_UNKNOWN_SQL = f"""
SELECT product_id, {label('category', 'Unknown Category')} AS category,
       {label('sub_category', 'Unknown Sub Category')} AS sub_category,
       {label('product_name', 'Unknown Product Name')} AS product_name
FROM product_rows
"""

CLEAN_PHONE_SQL = """
SELECT customer_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
FROM customer_rows
"""

CLEAN_NAME_SQL = f"""
SELECT customer_id, customer_name, {name_case('customer_name')} AS clean_name
FROM customer_rows
"""

PARSE_DATE_SQL = f"""
SELECT row_id, source_file, {dmy_date('order_date')} AS order_date,
       {dmy_date('ship_date')} AS ship_date
FROM order_lines
"""

ROUND_MONEY_SQL = f"""
SELECT row_id, source_file, {numeral('price', 2)} AS price_cents,
       {numeral('profit', 2)} AS profit_cents
FROM order_lines
"""

ORDER_YEAR_SQL = f"""
SELECT row_id, source_file, CAST(year({dmy_date('order_date')}) AS INTEGER) AS year
FROM order_lines
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT customer_id, customer_name, email, phone, address, segment, country, city, state,
       postal_code, region
FROM (SELECT *, row_number() OVER () AS pos FROM customer_rows)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1
"""


def _ws_numeral(x: str) -> str:
    s = f"regexp_replace({x}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DECIMAL(28,10)) END)"
    )


MERGE_DUPLICATES_SQL = f"""
SELECT row_id,
       first(order_id ORDER BY loaded_at, source_file) AS order_id,
       first(order_date ORDER BY loaded_at, source_file) AS order_date,
       first(ship_date ORDER BY loaded_at, source_file) AS ship_date,
       max(ship_mode) AS ship_mode,
       min(customer_id) AS customer_id,
       first(product_id ORDER BY loaded_at, source_file) AS product_id,
       count(quantity) AS quantity,
       CAST(round(sum({_ws_numeral('price')}), 4) AS DECIMAL(28,4)) AS price,
       first(discount ORDER BY loaded_at, source_file) AS discount,
       CAST(round(sum({_ws_numeral('profit')})::DOUBLE / count({_ws_numeral('profit')}), 6)
            AS DECIMAL(18,6)) AS profit,
       min(loaded_at) AS loaded_at,
       last(source_file ORDER BY loaded_at, source_file) AS source_file
FROM order_lines
GROUP BY row_id
"""


def _tidy(x: str) -> str:
    """The header rule: strip, non-word characters to _, one pass of __ -> _,
    drop one leading digit, lower-case."""
    step = f"replace(regexp_replace(trim({x}), '[^A-Za-z0-9_]', '_', 'g'), '__', '_')"
    return f"lower(CASE WHEN regexp_matches({step}, '^[0-9]') THEN substr({step}, 2) ELSE {step} END)"


NORMALIZE_HEADERS_SQL = f"""
SELECT table_name AS source_table, CAST(ordinal_position AS INTEGER) AS position,
       column_name AS old_name, {_tidy('column_name')} AS new_name
FROM information_schema.columns
WHERE table_name IN ('customer_rows', 'product_rows')
"""


def _by_pattern(x: str, result: str) -> str:
    """``result`` ('day' or 'pattern') of the first pattern that fits ``x``."""
    tried = [
        ("dd/MM/yyyy", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
        ("d/M/yyyy", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
        ("yyyy-MM-dd", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ]
    text = strip_edges(x)
    cases = ""
    for pattern, shape, form in tried:
        day = f"CAST(try_strptime({text}, '{form}') AS DATE)"
        found = day if result == "day" else f"'{pattern}'"
        cases += f" WHEN regexp_full_match({text}, '{shape}') AND {day} IS NOT NULL THEN {found}"
    return f"(CASE{cases} END)"


PARSE_DATE_PATTERNS_SQL = f"""
SELECT row_id, source_file, {_by_pattern('order_date', 'day')} AS order_date, {_by_pattern('order_date', 'pattern')} AS order_pattern,
       {_by_pattern('ship_date', 'day')} AS ship_date, {_by_pattern('ship_date', 'pattern')} AS ship_pattern
FROM order_lines
"""
