"""Reference SQL (DuckDB dialect) for :mod:`ledgerline.plans.changes`."""

from ledgerline.plans.retail_sql import CLEAN_ORDER_LINES_SQL, ENRICH_ORDERS_SQL, dmy_date, numeral, strip_edges

RESTATE_MONTHLY_PROFIT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT DISTINCT date_trunc('month', {dmy_date('order_date')})::DATE AS month FROM v),
c AS (SELECT month, (month + INTERVAL 1 MONTH + INTERVAL 5 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS close
      FROM m WHERE month IS NOT NULL),
t AS (SELECT row_id, loaded_at, source_file, {numeral('profit', 2)} AS profit,
             date_trunc('month', {dmy_date('order_date')})::DATE AS line_month FROM v),
closed AS (SELECT month, row_id, arg_max(line_month, (loaded_at, source_file)) AS line_month,
                  max((loaded_at, source_file)) AS version
           FROM c JOIN t ON loaded_at < close GROUP BY month, row_id),
current AS (SELECT * FROM t QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY loaded_at DESC, source_file DESC) = 1),
a AS (SELECT closed.month, count(*) AS n, coalesce(sum(profit), 0) AS p
      FROM closed JOIN t ON t.row_id = closed.row_id AND (t.loaded_at, t.source_file) = closed.version
      WHERE t.line_month = closed.month GROUP BY closed.month),
b AS (SELECT line_month AS month, count(*) AS n, coalesce(sum(profit), 0) AS p
      FROM current WHERE line_month IS NOT NULL GROUP BY line_month)
SELECT coalesce(a.month, b.month) AS month, coalesce(a.n, 0) AS closed_lines, coalesce(b.n, 0) AS current_lines,
       CAST(coalesce(a.p, 0) AS DECIMAL(18,2)) AS closed_profit, CAST(coalesce(b.p, 0) AS DECIMAL(18,2)) AS current_profit,
       CAST(coalesce(b.p, 0) - coalesce(a.p, 0) AS DECIMAL(18,2)) AS profit_change
FROM a FULL JOIN b ON a.month = b.month
"""

CUSTOMER_HISTORY_SQL = f"""
WITH f AS (SELECT trim(customer.customer_id, ' ') AS customer_id, {strip_edges('customer.customer_name')} AS customer_name,
                  {strip_edges('customer.segment')} AS segment, received_at, batch_id
           FROM order_batches WHERE customer.customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, batch_id) = 1),
g AS (SELECT *, row_number() OVER w = 1 OR lag(customer_name) OVER w IS DISTINCT FROM customer_name
                OR lag(segment) OVER w IS DISTINCT FROM segment AS starts
      FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY received_at, batch_id)),
v AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY customer_id ORDER BY received_at, batch_id)::INTEGER AS version FROM g),
p AS (SELECT customer_id, version, min(received_at) AS valid_from, any_value(customer_name) AS customer_name,
             any_value(segment) AS segment, count(*) AS batch_count
      FROM v GROUP BY customer_id, version)
SELECT customer_id, version, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, customer_name, segment, batch_count
FROM p
"""

PROFIT_BY_SEGMENT_AT_ORDER_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}), l AS ({CLEAN_ORDER_LINES_SQL}),
s AS (SELECT l.row_id, arg_max(struct_pack(s := h.segment), h.version).s AS segment
      FROM l JOIN h ON l.customer_id = h.customer_id
       AND h.valid_from < (l.order_date + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
      GROUP BY l.row_id)
SELECT CAST(year(order_date) AS INTEGER) AS year, segment, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit
FROM l LEFT JOIN s ON l.row_id = s.row_id GROUP BY ALL
"""

_EARLIER_ORDERS = ENRICH_ORDERS_SQL.replace(
    "FROM order_lines", "FROM (SELECT * FROM order_lines WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"
)
_COMPARED = [
    "category", "country", "customer_id", "customer_name", "discount", "order_date", "price", "product_id",
    "product_name", "profit", "quantity", "ship_date", "ship_mode", "sub_category",
]
_DIFFERING = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)

COMPARE_REFRESH_RUNS_SQL = f"""
WITH a AS (SELECT *, 1 AS here FROM ({_EARLIER_ORDERS})), b AS (SELECT *, 1 AS here FROM ({ENRICH_ORDERS_SQL})),
j AS (SELECT coalesce(a.order_id, b.order_id) AS order_id, a.here AS old, b.here AS new,
             list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS differing,
             a.profit AS profit_before, b.profit AS profit_after
      FROM a FULL JOIN b ON a.order_id IS NOT DISTINCT FROM b.order_id)
SELECT order_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN old = 1 AND new = 1 THEN differing END AS changed_columns, profit_before, profit_after
FROM j WHERE old IS NULL OR new IS NULL OR len(differing) > 0
"""
