"""Merged records, customer histories, revenue drivers and repairs against
brute-force versions."""

import datetime
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.plans import lines, people, quality, repairs
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import ORDER_LINE_SCHEMA, read_table

CENT = Decimal("0.01")


def test_people_have_all_their_ids_lines(spark, sf_mid):
    merged = people.merge_customer_records_at(spark, sf_mid).cache()
    known = read_table(spark, sf_mid, "customer_rows").select(F.trim("customer_id").alias("customer_id")).distinct()
    counted = merged.agg(F.sum("customer_count"), F.sum("line_count"), F.sum("total_profit")).first()
    cleaned = lines.clean_lines_at(spark, sf_mid).join(known, "customer_id")
    assert counted[0] == known.count() and tuple(counted[1:]) == tuple(cleaned.agg(F.count("*"), F.sum("profit")).first())
    members = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "customer_id string, entity_id string")
    customers = spark.createDataFrame(
        [("b", "Bea", "x@example.org", "", None, "NULL"), ("a", None, "y@example.org", "7", None, "Peru"), ("c", "Cy", None, None, "S", None)],
        "customer_id string, customer_name string, email string, phone string, segment string, country string",
    )
    bought = spark.createDataFrame([("a", "1", 5), ("b", "1", None), ("b", None, 2), ("z", "3", 9)], "customer_id string, order_id string, profit int")
    got = sorted(map(tuple, people.merge_customer_records(members, customers, bought).collect()))
    assert got == [("a", 2, "Bea", "y@example.org", "7", None, "Peru", 1, 3, 7), ("c", 1, "Cy", None, None, "S", None, 0, 0, 0)]


def test_histories_match_brute_force(spark, sf_small):
    rows = lines.clean_lines_at(spark, sf_small).where("customer_id is not null and order_date is not null").collect()
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r.customer_id].append(r)
    want = {}
    for r in rows:
        earlier = [x for x in by_customer[r.customer_id] if x.order_date < r.order_date]
        recent = [x.price or 0 for x in earlier if (r.order_date - x.order_date).days <= 90]
        last = max((x.order_date for x in earlier), default=None)
        want[r.row_id] = (
            len(earlier), sum((x.profit or 0 for x in earlier), Decimal(0)), last and (r.order_date - last).days, sum(recent, Decimal(0)),
            r.product_id is not None and any(x.product_id == r.product_id for x in earlier),
        )
    got = {r.row_id: tuple(r)[3:] for r in people.customer_state_at_order_at(spark, sf_small).collect()}
    assert got == want


def test_revenue_drivers_match_brute_force(spark, sf_mid):
    sums = defaultdict(lambda: [Decimal(0), 0])
    for r in lines.enriched_lines_at(spark, sf_mid).where("product_id is not null and order_date is not null and price is not null and quantity > 0").collect():
        total = sums[r.category, r.order_date.year, r.product_id]
        total[0] += r.price
        total[1] += r.quantity
    products = defaultdict(dict)
    for (category, year, product), total in sums.items():
        products[category, year][product] = total
    want = {}
    for (category, year), now in products.items():
        before = products.get((category, year - 1))
        if before:
            stayed = now.keys() & before.keys()
            quantity = sum(((now[p][1] - before[p][1]) * before[p][0] / before[p][1]).quantize(CENT, ROUND_HALF_UP) for p in stayed)
            want[category, year] = (
                sum(t[0] for t in before.values()), sum(t[0] for t in now.values()), sum(now[p][0] for p in now.keys() - before.keys()),
                -sum(before[p][0] for p in before.keys() - now.keys()), quantity, sum(now[p][0] - before[p][0] for p in stayed) - quantity,
            )
    got = {(r.category, r.year): tuple(r)[2:] for r in people.revenue_change_drivers_at(spark, sf_mid).collect()}
    assert got == want and all(sum(v[2:]) == v[1] - v[0] for v in got.values())


def test_known_faults_are_repaired_and_loaded_once(spark, sf_small):
    # Order lines made up for the test.
    good = dict(order_id="O", order_date="1/2/2020", ship_date=None, ship_mode="x", customer_id="C", product_id="P", quantity="1", price="1", discount="0", profit="1")
    faults = [
        {"order_date": " 2020-2-30 "}, {"order_date": "\t2020-2-9"}, {"ship_date": "2021-12-01", "price": "-1,234.50"}, {"price": "1,23.5"},
        {"discount": "12.5% "}, {"discount": "%", "price": "12,345"}, {"discount": "20 %"}, {"order_id": None, "discount": "20%"}, {},
    ]
    at = datetime.datetime(2020, 3, 1, tzinfo=datetime.timezone.utc)
    rows = [{**good, **fault, "row_id": i, "loaded_at": at, "source_file": "f"} for i, fault in enumerate(faults)]
    folder = new_work_dir(spark, "repairs")
    quality.split_valid_lines(spark, spark.createDataFrame(rows, ORDER_LINE_SCHEMA), folder)
    for _ in range(2):
        got = {r.row_id: r for r in repairs.repair_quarantine(spark, folder).collect()}
        assert repairs.accepted_lines(spark, folder).count() == 4
    assert {i: (r.repaired_columns, r.reasons) for i, r in got.items()} == {
        0: ([], ["bad_order_date"]), 1: (["order_date"], []), 2: (["ship_date", "price"], []), 3: ([], ["bad_price"]), 4: (["discount"], []),
        5: (["price"], ["bad_discount"]), 6: ([], ["bad_discount"]), 7: (["discount"], ["missing_order_id"]),
    }
    assert (got[1].order_date, got[2].price, got[4].discount, got[7].discount) == (datetime.date(2020, 2, 9), Decimal("-1234.50"), Decimal("0.13"), Decimal("0.20"))
    landed = repairs.repair_quarantined_lines_at(spark, sf_small)
    assert landed.count() == quality.validate_order_lines_at(spark, sf_small).where("not is_valid").count()
