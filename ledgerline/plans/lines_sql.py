"""Reference SQL (DuckDB dialect) for the line-level analytics of
:mod:`ledgerline.plans.lines`."""

from ledgerline.plans.retail_sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDER_LINES_SQL,
    CLEAN_PRODUCTS_SQL,
    exact_ratio,
    label,
)

ENRICH_ORDER_LINES_SQL = f"""
WITH o AS ({CLEAN_ORDER_LINES_SQL}), c AS ({CLEAN_CUSTOMERS_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT o.row_id, o.order_id, o.order_date, o.ship_date, o.ship_mode, o.customer_id,
       {label('c.customer_name', 'Unknown Customer Name')} AS customer_name,
       {label('c.country', 'Unknown Country')} AS country, c.segment,
       o.product_id,
       {label('p.category', 'Unknown Category')} AS category,
       {label('p.sub_category', 'Unknown Sub Category')} AS sub_category,
       {label('p.product_name', 'Unknown Product Name')} AS product_name,
       o.quantity, o.price, o.discount, o.profit
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
       LEFT JOIN p ON o.product_id = p.product_id
"""

_E = f"WITH e AS ({ENRICH_ORDER_LINES_SQL})"
_L = f"WITH l AS ({CLEAN_ORDER_LINES_SQL})"


def _money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


PROFIT_ROLLUP_YEAR_CATEGORY_SQL = f"""{_E}
SELECT CASE grouping(year(order_date), category) WHEN 0 THEN 'year_category'
            WHEN 1 THEN 'year' ELSE 'total' END AS level,
       CAST(year(order_date) AS INTEGER) AS year, category,
       {_money('sum(profit)')} AS total_profit, count(*) AS line_count
FROM e GROUP BY ROLLUP (year(order_date), category)
"""

TOP_CUSTOMERS_PER_YEAR_SQL = f"""{_E},
g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id,
             max(customer_name) AS customer_name,
             {_money('coalesce(sum(profit), 0)')} AS total_profit
      FROM e WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year
              ORDER BY total_profit DESC, customer_id) AS INTEGER) AS rank FROM g)
SELECT year, rank, customer_id, customer_name, total_profit FROM r WHERE rank <= 10
"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""{_E},
g AS (SELECT product_id, max(product_name) AS product_name, max(category) AS category,
             {_money('coalesce(sum(profit), 0)')} AS total_profit,
             CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM e WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_profit DESC, product_id) AS INTEGER) AS rank
      FROM g)
SELECT rank, product_id, product_name, category, total_profit, total_quantity
FROM r WHERE rank <= 20
"""

LOSS_MAKING_PRODUCTS_SQL = f"""{_E}
SELECT product_id, max(category) AS category, count(*) AS line_count,
       {_money('sum(price)')} AS revenue, {_money('sum(profit)')} AS total_profit,
       {exact_ratio('sum(discount)', 'count(discount)')} AS avg_discount
FROM e WHERE product_id IS NOT NULL
GROUP BY product_id HAVING sum(profit) < 0
"""

MONTHLY_PROFIT_RUNNING_TOTAL_SQL = f"""{_E},
m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             count(*) AS line_count, {_money('coalesce(sum(profit), 0)')} AS month_profit
      FROM e WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, line_count, month_profit,
       {_money('sum(month_profit) OVER (PARTITION BY year ORDER BY month)')} AS ytd_profit
FROM m
"""

CATEGORY_PROFIT_YOY_SQL = f"""{_E},
y AS (SELECT category, CAST(year(order_date) AS INTEGER) AS year,
             {_money('coalesce(sum(profit), 0)')} AS profit
      FROM e WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.year, y.profit, p.profit AS prev_profit,
       {_money('y.profit - p.profit')} AS change
FROM y LEFT JOIN y p ON p.category = y.category AND p.year = y.year - 1
"""

CUSTOMER_RFM_SQL = f"""{_E}
SELECT customer_id, max(customer_name) AS customer_name, max(order_date) AS last_order_date,
       CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, {_money('sum(price)')} AS monetary
FROM e WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""{_E}
SELECT customer_id, max(customer_name) AS customer_name, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, {_money('sum(profit)')} AS lifetime_profit
FROM e WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

COHORT_RETENTION_SQL = f"""{_E},
a AS (SELECT DISTINCT customer_id, CAST(year(order_date) AS INTEGER) AS order_year
      FROM e WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(order_year) AS cohort_year FROM a GROUP BY customer_id),
s AS (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY cohort_year)
SELECT c.cohort_year, a.order_year, s.cohort_size, count(*) AS active_customers,
       {exact_ratio('count(*)', 's.cohort_size')} AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_year)
GROUP BY c.cohort_year, a.order_year, s.cohort_size
"""

REPEAT_PURCHASE_GAPS_SQL = f"""{_E},
o AS (SELECT order_id, min(order_date) AS order_date, first(customer_id ORDER BY row_id) AS customer_id
      FROM e WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (SELECT customer_id, order_id, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_id
                                                ORDER BY order_date, order_id) AS gap
      FROM o WHERE order_date IS NOT NULL AND customer_id IS NOT NULL)
SELECT customer_id, count(*) AS order_count,
       {exact_ratio('sum(gap)', 'count(gap)', 4, 12)} AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM d GROUP BY customer_id HAVING count(*) >= 2
"""

NAMESAKE_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT customer_name, count(DISTINCT customer_id) AS id_count,
       list_sort(list_distinct(list(customer_id))) AS ids
FROM c WHERE customer_name IS NOT NULL AND customer_name <> ''
GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
"""

PROFIT_BY_COUNTRY_SQL = f"""{_E}
SELECT country, CAST(year(order_date) AS INTEGER) AS year, {_money('sum(profit)')} AS total_profit,
       count(DISTINCT order_id) AS order_count
FROM e GROUP BY 1, 2
"""

SEGMENT_PROFIT_SHARE_SQL = f"""{_E},
s AS (SELECT CAST(year(order_date) AS INTEGER) AS year, segment,
             {_money('coalesce(sum(profit), 0)')} AS segment_profit
      FROM e WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, segment, segment_profit,
       {exact_ratio('segment_profit', 'sum(segment_profit) OVER (PARTITION BY year)')} AS share
FROM s
"""

SHIP_DELAY_BY_MODE_SQL = f"""{_L},
d AS (SELECT ship_mode, ship_date - order_date AS delay FROM l
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL)
SELECT ship_mode, count(*) AS line_count,
       {exact_ratio('sum(delay)', 'count(*)')} AS avg_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days, count(*) FILTER (WHERE delay > 7) AS late_lines
FROM d GROUP BY ship_mode
"""

DISCOUNT_BAND_PROFIT_SQL = f"""{_L},
b AS (SELECT *, CASE WHEN discount IS NULL OR discount < 0 THEN 'unknown'
                     WHEN discount = 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
                     WHEN discount <= 0.5 THEN 'mid' ELSE 'high' END AS band FROM l)
SELECT band, count(*) AS line_count, {_money('sum(price)')} AS revenue,
       {_money('sum(profit)')} AS total_profit,
       {exact_ratio('sum(profit)', 'sum(price)')} AS margin
FROM b GROUP BY band
"""

ORDER_TOTALS_SQL = f"""{_L}
SELECT order_id, min(order_date) AS order_date, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, {_money('sum(price)')} AS revenue,
       {_money('sum(profit)')} AS total_profit
FROM l WHERE order_id IS NOT NULL GROUP BY order_id
"""

PRODUCT_PAIR_ORDERS_SQL = f"""{_L},
b AS (SELECT DISTINCT order_id, product_id FROM l
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""{_E},
d AS (SELECT order_date AS day, sum(price) AS revenue FROM e
      WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT c.day, {_money('coalesce(d.revenue, 0)')} AS revenue FROM c LEFT JOIN d USING (day))
SELECT day, revenue,
       {_money('round(sum(revenue) OVER w / count(*) OVER w, 2)')} AS avg_7d
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CATEGORY_MIX_BY_SEGMENT_SQL = f"""{_E},
g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, segment, category, count(*) AS line_count,
             CAST(sum(quantity) AS BIGINT) AS total_quantity,
             {_money('coalesce(sum(profit), 0)')} AS total_profit
      FROM e WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, {exact_ratio('total_profit', 'sum(total_profit) OVER (PARTITION BY year, segment)')} AS profit_share
FROM g
"""

CUSTOMER_CHURN_FLAGS_SQL = f"""
WITH g AS ({REPEAT_PURCHASE_GAPS_SQL}),
e AS ({ENRICH_ORDER_LINES_SQL}),
o AS (SELECT order_id, min(order_date) AS order_date, first(customer_id ORDER BY row_id) AS customer_id
      FROM e WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT customer_id, max(order_date) AS last_order_date FROM o GROUP BY 1)
SELECT g.customer_id, g.order_count, l.last_order_date,
       CAST(DATE '2025-01-01' - l.last_order_date AS INTEGER) AS days_since_last, g.avg_gap_days,
       (DATE '2025-01-01' - l.last_order_date) > g.avg_gap_days * 2 AS at_risk
FROM g JOIN l USING (customer_id)
"""

_DAYS = "(ship_date - order_date)"
_MODE = "regexp_replace(lower(ship_mode), '^[ \\t]+|[ \\t]+$', '', 'g')"

SHIPPING_SLA_BY_REGION_SQL = f"""
WITH p(ship_mode, days) AS (VALUES ('Same Day', 0), ('First Class', 2), ('Second Class', 4), ('Standard Class', 6)),
l AS (SELECT customer_id, order_date, ship_date, {_MODE} AS mode FROM ({CLEAN_ORDER_LINES_SQL})),
c AS (SELECT customer_id, region FROM ({CLEAN_CUSTOMERS_SQL})),
j AS (SELECT c.region, p.ship_mode, {_DAYS} - p.days AS late
      FROM l LEFT JOIN c ON l.customer_id = c.customer_id LEFT JOIN p ON lower(p.ship_mode) = l.mode),
g AS (SELECT region, ship_mode, count(*) AS line_count, count(late) AS judged_lines,
             count(*) FILTER (late > 0) AS late_lines FROM j GROUP BY region, ship_mode)
SELECT *, {exact_ratio('late_lines', 'judged_lines')} AS late_share FROM g
"""
