"""The four dashboard reports on a small aggregate table built by the test
(names and amounts made up for the test)."""

import decimal

from ledgerline.plans import retail

D = decimal.Decimal

ROWS = [
    (2019, "Office", "Paper", "C-1", "Ada Moss", "100.10"),
    (2019, "Office", "Paper", "C-2", "Ada Moss", "0.05"),
    (2019, "Garden", "Hoses", "C-3", "Ben Ortiz", "-20.00"),
    (2020, "Garden", "Seeds", "C-3", "Ben Ortiz", "5.55"),
    (2020, "Garden", "Seeds", "C-3", "Ben Ortiz", "5.55"),
    (None, "Unknown Category", "Unknown Sub Category", "C-4", "Cy Park", None),
]


def aggregates(spark):
    df = spark.createDataFrame(
        ROWS, "year int, category string, sub_category string, customer_id string, customer_name string, total_profit string"
    )
    return df.withColumn("total_profit", df.total_profit.cast("decimal(18,2)"))


def test_by_year(spark):
    got = {r.year: r.total_profit for r in retail.profit_by_year(aggregates(spark)).collect()}
    assert got == {2019: D("80.15"), 2020: D("11.10"), None: None}


def test_by_year_and_category(spark):
    got = {(r.year, r.category): r.total_profit for r in retail.profit_by_year_category(aggregates(spark)).collect()}
    assert got == {
        (2019, "Office"): D("100.15"), (2019, "Garden"): D("-20.00"), (2020, "Garden"): D("11.10"),
        (None, "Unknown Category"): None,
    }


def test_by_customer_keeps_namesakes_apart(spark):
    got = {(r.customer_id, r.customer_name): r.total_profit
           for r in retail.profit_by_customer(aggregates(spark)).collect()}
    assert got[("C-1", "Ada Moss")] == D("100.10") and got[("C-2", "Ada Moss")] == D("0.05")
    assert got[("C-3", "Ben Ortiz")] == D("-8.90")
    assert len(got) == 4


def test_by_year_and_customer(spark):
    got = {(r.year, r.customer_id): r.total_profit
           for r in retail.profit_by_year_customer(aggregates(spark)).collect()}
    assert got[(2020, "C-3")] == D("11.10") and got[(2019, "C-3")] == D("-20.00")
    assert len(got) == 5
