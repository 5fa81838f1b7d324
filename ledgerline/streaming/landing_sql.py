"""Reference SQL (DuckDB dialect) for the final table of
:mod:`ledgerline.streaming.landing`."""

from ledgerline.plans.retail_sql import dmy_date, numeral

PROFIT_BY_LOAD_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
l AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
             {numeral('profit', 2)} AS profit, {dmy_date('order_date')} AS order_day
      FROM d)
SELECT load_day, count(*) AS line_count, CAST(sum(profit) AS DECIMAL(18,2)) AS total_profit,
       count(*) FILTER (WHERE load_day - order_day > 30) AS late_lines
FROM l GROUP BY load_day
"""
