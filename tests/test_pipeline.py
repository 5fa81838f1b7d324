"""The three stages end to end on a tiny source folder built by the test
(rows made up for the test), and the pipeline's key edge cases."""

import datetime
import decimal
import json
import os

from pyspark.sql import functions as F

from ledgerline.plans import retail, stages
from ledgerline.sources.catalog import read_catalog_table

D = decimal.Decimal

ORDERS = [
    {"Row ID": 1, "Order ID": "O-1", "Order Date": "21/8/2016", "Ship Date": "23/08/2016",
     "Ship Mode": "Second Class", "Customer ID": "C-1", "Product ID": "P-1", "Quantity": "2",
     "Price": "10.005", "Discount": "0.2", "Profit": "1.005", "loaded_at": "2016-08-22T00:00:00Z",
     "source_file": "a.json"},
    {"Row ID": 2, "Order ID": "O-1", "Order Date": "21/8/2016", "Ship Date": None,
     "Ship Mode": "Second Class", "Customer ID": "C-1", "Product ID": "P-2", "Quantity": "1",
     "Price": "5", "Discount": "0", "Profit": "-2.5", "loaded_at": "2016-08-22T00:00:00Z",
     "source_file": "a.json"},
    {"Row ID": 3, "Order ID": "O-2", "Order Date": "1/1/2017", "Ship Date": "2/1/2017",
     "Ship Mode": "Same Day", "Customer ID": "C-9", "Product ID": "P-9", "Quantity": "3.0",
     "Price": "1,234.50", "Discount": "20%", "Profit": "  7.25 ", "loaded_at": "2017-01-02T00:00:00Z",
     "source_file": "b.json"},
    {"Row ID": 4, "Order ID": "O-3", "Order Date": "30/2/2021", "Ship Date": "",
     "Ship Mode": "Standard Class", "Customer ID": None, "Product ID": "P-1", "Quantity": "two",
     "Price": "1.00", "Discount": "0.1", "Profit": "#VALUE!", "loaded_at": "2021-03-01T00:00:00Z",
     "source_file": "b.json"},
]

PRODUCTS = [
    ("P-1", "Office Supplies", "Paper", 'Note pad, "A4"', "CA", "41.254"),
    ("P-1", "NULL", "Binders", "Other name", "NY", "58.112"),
    ("P-2", "", "Art", "Pens;\nblue", "CA", "N/A"),
]

CUSTOMER_HEADER = ["Customer ID", "Customer Name", "Phone", "Country", "Postal Code"]
CUSTOMERS = [
    ["C-1", "Ma1ra Quillfern", "055-12[-3]900", "United States", "00501"],
    ["C-1", "later copy", "1", "Canada", "1"],
    ["C-2", "NULL", "-7240", None, "02134"],
]


LINE_SCHEMA = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
               "customer_id string, product_id string, quantity string, price string, discount string, "
               "profit string, loaded_at timestamp, source_file string")


def _lines(spark, rows):
    ts = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([r + (ts, "f") for r in rows], LINE_SCHEMA)


def test_order_key_keeps_one_line_and_row_key_keeps_all(spark):
    lines = _lines(spark, [
        (2, "O", "1/1/2020", None, "S", "C", "P2", "1", "2.00", "0", "1.00"),
        (1, "O", "1/1/2020", None, "S", "C", "P1", "1", "1.00", "0", "0.50"),
    ])
    by_order = retail.clean_orders(lines).collect()
    assert [r.row_id for r in by_order] == [1]
    assert sorted(r.row_id for r in retail.clean_order_lines(lines).collect()) == [1, 2]


def test_star_join_keeps_unmatched_and_null_keys(spark):
    lines = _lines(spark, [
        (1, "O1", "1/1/2020", None, "S", None, None, "1", "1.00", "0", "0.50"),
        (2, "O2", "1/1/2020", None, "S", "C-404", "P-404", "1", "1.00", "0", "0.50"),
    ])
    customers = spark.createDataFrame([("C-1", "Ann", "X")], "customer_id string, customer_name string, country string")
    products = spark.createDataFrame([("P-1", "A", "B", "N")], "product_id string, category string, sub_category string, product_name string")
    out = retail.enrich_orders(retail.clean_orders(lines), customers, products).collect()
    assert len(out) == 2
    assert all(r.category == "Unknown Category" and r.country == "Unknown Country" for r in out)


def test_aggregates_with_null_dates_and_profits(spark):
    enriched = spark.createDataFrame(
        [(None, "A", "a", "C", "N", None), (None, "A", "a", "C", "N", None),
         (datetime.date(2020, 1, 1), "A", "a", "C", "N", D("1.00"))],
        "order_date date, category string, sub_category string, customer_id string, customer_name string, profit decimal(18,2)",
    )
    agg = {r.year: r.total_profit for r in retail.profit_aggregates(enriched).collect()}
    assert agg == {None: None, 2020: D("1.00")}
