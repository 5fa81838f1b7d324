"""Name matching, reach, coupons, profit levels and forecasts against
brute-force versions and held-out data."""

import datetime
import itertools
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from ledgerline.plans import forecasts, levels, lines, matching, reach
from ledgerline.sources.tables import read_table


def compared(name):
    if name is None:
        return None
    kept = re.sub(r"[^A-Za-z \t\n\r\f\v]", "", name).lower()
    return re.sub(r"[ \t\n\r\f\v]+", " ", kept).strip(" ")


def test_names_match_brute_force(spark, sf_mid):
    found = {r.customer_id: (r.matched_name, r.similarity, r.customer_count) for r in matching.match_feed_customers_at(spark, sf_mid).collect()}
    first, last = {}, {}
    for r in read_table(spark, sf_mid, "customer_rows").select("customer_id", "customer_name").collect():
        first.setdefault(r.customer_id.strip(" "), r.customer_name and r.customer_name.strip(" "))
    for r in read_table(spark, sf_mid, "order_batches").collect():
        if r.customer and r.customer.customer_id is not None:
            known = last.setdefault(r.customer.customer_id.strip(" "), ((datetime.datetime.min, 0), None))
            if r.customer.customer_name is not None and (r.received_at, r.batch_id) > known[0]:
                last[r.customer.customer_id.strip(" ")] = ((r.received_at, r.batch_id), r.customer.customer_name)
    book = defaultdict(int)
    for name in first.values():
        if name is not None:
            book[compared(name)] += 1
    grams = lambda name: {name[i : i + 3] for i in range(len(name) - 2)}
    sets = {name: grams(name) for name in book}
    want = {}
    for customer, (_, name) in last.items():
        if customer in first:
            continue
        own, best = grams(compared(name) or ""), (0, None)
        for other, theirs in sets.items():
            common = len(own & theirs)
            if common and 2 * common >= len(own | theirs):
                best = min(best, (-common / len(own | theirs), other))
        share = Decimal(-best[0]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        want[customer] = (best[1], share, book[best[1]]) if best[1] is not None else (None, None, None)
    assert found == want and any(v[0] for v in want.values())


def test_reach_is_near_the_exact_count_at_every_level(spark, sf_mid):
    found = {(r.year, r.country, r.category): r for r in reach.customer_reach_by_level_at(spark, sf_mid).collect()}
    enriched = lines.enriched_lines_at(spark, sf_mid).where("customer_id is not null and order_date is not null")
    exact = enriched.withColumn("year", F.year("order_date")).cube(*reach.LEVELS).agg(
        F.countDistinct("customer_id").alias("customers"), F.count("*").alias("line_count")
    ).collect()
    assert len(found) == len(exact)
    for r in exact:
        row = found[r.year, r.country, r.category]
        assert row.line_count == r.line_count and abs(row.approx_customers - r.customers) <= 0.05 * r.customers


def test_periods_have_the_least_cost():
    rng = np.random.default_rng(3)

    def cost(values, starts):
        parts = zip(starts, starts[1:] + [len(values)])
        apart = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in parts)
        return apart + 3 * math.log(len(values)) * values.var() * (len(starts) - 1)

    for n in (3, 9, 14, 15):
        values = rng.normal(size=n) + 6 * (np.arange(n) > n // 2)
        cuts = [[0, *c] for k in range(n // 4) for c in itertools.combinations(range(4, n - 3), k) if all(b - a >= 4 for a, b in itertools.pairwise((0, *c, n)))] or [[0]]
        assert levels.cut_series(values, least=4) == min(cuts, key=lambda c: cost(values, c))
    steady = rng.normal(100, 5, 1500)
    assert levels.cut_series(steady) == [0]
    steady[400:700] -= 20
    assert [0, 400, 700] == [round(s, -1) for s in levels.cut_series(steady)]


def test_periods_hold_every_day_once(spark):
    days = [("Home", datetime.date(2023, 1, 1) + datetime.timedelta(i), Decimal(1 if i < 50 else 90)) for i in range(100)]
    days += [("Office", datetime.date(2023, 5, 1), Decimal(3)), ("Office", None, Decimal(3)), ("Office", datetime.date(2023, 5, 1), None)]
    frame = spark.createDataFrame(days, "category string, order_date date, profit decimal(18,2)")
    got = sorted(tuple(r) for r in levels.profit_levels(frame).collect())
    change = datetime.date(2023, 1, 1) + datetime.timedelta(50)
    assert got == [
        ("Home", datetime.date(2023, 1, 1), change - datetime.timedelta(1), 50, 1.0),
        ("Home", change, datetime.date(2023, 4, 10), 50, 90.0),
        ("Office", datetime.date(2023, 5, 1), datetime.date(2023, 5, 1), 1, 3.0),
    ]
    assert levels.profit_levels(frame.limit(0)).count() == 0


def test_forecasts_beat_last_year_and_ignore_the_future(spark, sf_mid):
    orders = forecasts.dated_orders(lines.clean_lines_at(spark, sf_mid)).cache()
    start = datetime.date(2024, 1, 1)
    rows = {r.customer_id: r for r in forecasts.expected_orders(orders, start).collect()}
    missed = lambda column: sum((r[column] - r.actual_orders) ** 2 for r in rows.values())
    assert missed("expected_orders") < 0.9 * missed("last_year_orders")
    assert all(r.expected_orders >= 0 and math.isfinite(r.expected_orders) for r in rows.values())
    past = forecasts.expected_orders(orders.where(F.col("ordered") < F.lit(start)), start).collect()
    assert len(past) == len(rows) and all(abs(r.expected_orders - rows[r.customer_id].expected_orders) < 1e-9 for r in past)
