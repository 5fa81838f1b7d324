"""Reference SQL (DuckDB dialect) for :mod:`ledgerline.plans.feeds`."""


def _text(x: str, places: int) -> str:
    return (
        f"CAST(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {places}) "
        f"AS DECIMAL(38,{places})) AS VARCHAR)"
    )


INGEST_ORDER_BATCHES_SQL = f"""
WITH b AS (SELECT * FROM order_batches
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, batch_id DESC) = 1),
l AS (SELECT *, unnest(lines) AS l FROM b)
SELECT l.row_id AS row_id, order_id, order_date, shipping.ship_date AS ship_date,
       shipping.ship_mode AS ship_mode, customer.customer_id AS customer_id,
       l.product_id AS product_id, CAST(l.quantity AS VARCHAR) AS quantity,
       {_text('l.price', 2)} AS price, {_text('l.discount', 2)} AS discount,
       {_text('l.profit', 4)} AS profit, batch_id
FROM l
"""
