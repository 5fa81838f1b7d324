"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant is one query over views named after the source tables
(``order_lines``, ``product_rows``, ``customer_rows``).  The test suite runs
them with DuckDB and compares the rows with the Spark jobs of
:mod:`ledgerline.plans.retail`.  The small helpers below only spell out the
shared parsing rules once.
"""

from __future__ import annotations


def strip_edges(x: str) -> str:
    """Text without surrounding spaces and tabs."""
    return f"regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def numeral(x: str, scale: int, precision: int = 18) -> str:
    """Plain numeral as an exact decimal, else null."""
    s = strip_edges(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DECIMAL({precision},{scale})) END)"
    )


def whole_int(x: str) -> str:
    d = numeral(x, 18, 38)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def dmy_date(x: str) -> str:
    s = strip_edges(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END)"
    )


def name_case(x: str) -> str:
    letters = f"regexp_replace({x}, '[^A-Za-z \\t\\n\\r\\f\\v]', '', 'g')"
    return (
        f"array_to_string(list_transform(string_split({letters}, ' '), "
        f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"
    )


def label(x: str, text: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ('', 'NULL') THEN '{text}' ELSE {x} END)"


ORDER_TEXT = ", ".join(
    f"trim({c}, ' ') AS {c}"
    for c in ["order_id", "order_date", "ship_date", "ship_mode", "customer_id",
              "product_id", "quantity", "price", "discount", "profit", "source_file"]
)

CLEAN_ORDERS_SQL = f"""
WITH t AS (SELECT row_id, loaded_at, {ORDER_TEXT} FROM order_lines),
f AS (SELECT * FROM t QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY row_id, loaded_at, source_file) = 1)
SELECT row_id, order_id, {dmy_date('order_date')} AS order_date,
       {dmy_date('ship_date')} AS ship_date, ship_mode, customer_id, product_id,
       {whole_int('quantity')} AS quantity, {numeral('price', 2)} AS price,
       {numeral('discount', 2)} AS discount, {numeral('profit', 2)} AS profit,
       loaded_at, source_file
FROM f
"""

CLEAN_ORDER_LINES_SQL = CLEAN_ORDERS_SQL.replace(
    "PARTITION BY order_id ORDER BY row_id, loaded_at, source_file",
    "PARTITION BY row_id ORDER BY loaded_at, source_file",
)

CUSTOMER_TEXT = ", ".join(
    f"trim({c}, ' ') AS {c}"
    for c in ["customer_id", "customer_name", "email", "phone", "address", "segment",
              "country", "city", "state", "postal_code", "region"]
)

CLEAN_CUSTOMERS_SQL = f"""
WITH t AS (SELECT {CUSTOMER_TEXT}, row_number() OVER () AS pos FROM customer_rows),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1)
SELECT customer_id, {name_case('customer_name')} AS customer_name, email,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone, address, segment, country,
       city, state, postal_code, region
FROM f
"""

PRODUCT_TEXT = ", ".join(
    f"trim({c}, ' ') AS {c}"
    for c in ["product_id", "category", "sub_category", "product_name", "state",
              "price_per_product"]
)

CLEAN_PRODUCTS_SQL = f"""
WITH t AS (SELECT {PRODUCT_TEXT}, row_number() OVER () AS pos FROM product_rows),
p AS (SELECT product_id,
             CAST(round(sum({numeral('price_per_product', 10, 28)})::DOUBLE
                   / count({numeral('price_per_product', 10, 28)}), 6) AS DECIMAL(18,6)) AS price
      FROM t GROUP BY product_id),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1)
SELECT f.product_id, f.category, f.sub_category, f.product_name, f.state,
       p.price AS price_per_product
FROM f JOIN p ON f.product_id IS NOT DISTINCT FROM p.product_id
"""

CUSTOMER_DIMENSION_SQL = f"""
SELECT customer_id, customer_name, country, phone FROM ({CLEAN_CUSTOMERS_SQL})
"""

PRODUCT_DIMENSION_SQL = f"""
SELECT product_id, category, sub_category, product_name, price_per_product
FROM ({CLEAN_PRODUCTS_SQL})
"""

ENRICH_ORDERS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}), c AS ({CLEAN_CUSTOMERS_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT o.order_id, o.order_date, o.ship_date, o.ship_mode, o.customer_id,
       {label('c.customer_name', 'Unknown Customer Name')} AS customer_name,
       {label('c.country', 'Unknown Country')} AS country,
       o.product_id,
       {label('p.category', 'Unknown Category')} AS category,
       {label('p.sub_category', 'Unknown Sub Category')} AS sub_category,
       {label('p.product_name', 'Unknown Product Name')} AS product_name,
       o.quantity, o.price, o.discount, o.profit
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
       LEFT JOIN p ON o.product_id = p.product_id
"""

PROFIT_AGGREGATES_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, category, sub_category, customer_id,
       customer_name, CAST(round(sum(profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM ({ENRICH_ORDERS_SQL})
GROUP BY ALL
"""


def _report(keys: str) -> str:
    return f"""
SELECT {keys}, CAST(round(sum(total_profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM ({PROFIT_AGGREGATES_SQL})
GROUP BY ALL
"""


PROFIT_BY_YEAR_SQL = _report("year")
PROFIT_BY_YEAR_CATEGORY_SQL = _report("year, category")
PROFIT_BY_CUSTOMER_SQL = _report("customer_id, customer_name")
PROFIT_BY_YEAR_CUSTOMER_SQL = _report("year, customer_id, customer_name")


def exact_ratio(num: str, den: str, places: int = 4, precision: int = 10, input_scale: int = 2) -> str:
    """num / den rounded half away from zero with integer arithmetic; null
    when den is 0 or null."""
    unit = 10 ** input_scale
    a = f"CAST(round(({num}) * {unit}) AS HUGEINT)"
    b = f"CAST(round(({den}) * {unit}) AS HUGEINT)"
    q = f"((2 * abs({a}) * {10 ** places} + abs({b})) // (2 * abs({b})))"
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({a}) * sign({b}) * {q} AS DECIMAL(38,0)) "
        f"* CAST(1 AS DECIMAL(38,{places})) / {10 ** places} AS DECIMAL({precision},{places})) END)"
    )
