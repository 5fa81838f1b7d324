"""Stage, load, feed and publishing jobs against DuckDB reference SQL, plus
their failure and re-run behaviour on rows the tests build."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import (
    loads,
    publishing,
    stages,
)
from ledgerline.session import new_work_dir
from tests.oracle import normalized


def test_reconciliation_fails_on_mismatch(spark):
    agg = spark.createDataFrame(
        [(2020, "A", "a", "c1", "N", "1.00"), (2021, "A", "a", "c2", "M", None)],
        "year int, category string, sub_category string, customer_id string, customer_name string, total_profit string",
    ).withColumn("total_profit", F.col("total_profit").cast("decimal(18,2)"))
    assert all(r.matches for r in publishing.profit_reconciliation(agg).collect())

    original = publishing.REPORTS["profit_by_year"]
    publishing.REPORTS["profit_by_year"] = lambda a: original(a).withColumn(
        "total_profit", F.col("total_profit") + F.lit(1)
    )
    try:
        with pytest.raises(publishing.ReconciliationError):
            publishing.profit_reconciliation(agg)
    finally:
        publishing.REPORTS["profit_by_year"] = original


def _line(row_id, loaded, source, qty):
    """An order line made up for the test."""
    return (row_id, "O", "1/1/2020", None, "S", "C", "P", qty, "1.00", "0", "0.5",
            datetime.datetime(2020, 1, loaded, tzinfo=datetime.timezone.utc), source)


LINE_SCHEMA = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
               "customer_id string, product_id string, quantity string, price string, discount string, "
               "profit string, loaded_at timestamp, source_file string")


def test_upsert_keeps_latest_and_reapplying_changes_nothing(spark):
    target = new_work_dir(spark, "upsert-test")
    day1 = spark.createDataFrame([_line(1, 1, "a", "1"), _line(2, 1, "a", "1")], LINE_SCHEMA)
    day2 = spark.createDataFrame([_line(1, 2, "b", "5"), _line(3, 2, "b", "1"), _line(2, 1, "0", "9")], LINE_SCHEMA)
    loads.upsert_batch(day1, target)
    loads.upsert_batch(day2, target)
    first = normalized(loads.current_lines(spark, target).collect())
    loads.upsert_batch(day2, target)
    loads.upsert_batch(day1, target)
    again = normalized(loads.current_lines(spark, target).collect())
    assert first == again
    got = {r.row_id: r.quantity for r in loads.current_lines(spark, target).collect()}
    assert got == {1: "5", 2: "1", 3: "1"}


def test_incremental_load_skips_loaded_files(spark):
    db, location = stages.fresh_database(spark, "incr-test")
    from ledgerline.sources.catalog import create_database

    create_database(spark, db, location)
    r1 = spark.createDataFrame([_line(1, 1, "a", "1"), _line(1, 1, "a", "1")], LINE_SCHEMA)
    r2 = r1.unionByName(spark.createDataFrame([_line(1, 2, "b", "2")], LINE_SCHEMA))
    loads.load_new_files(spark, db, "t", r1)
    loads.load_new_files(spark, db, "t", r1)
    loads.load_new_files(spark, db, "t", r2)
    loads.load_new_files(spark, db, "t", r2)
    rows = loads.loaded_rows(spark, db, "t").collect()
    # What a load leaves behind that stopped before it was recorded.
    from ledgerline.sources.catalog import append_table

    stopped = spark.createDataFrame([_line(1, 3, "c", "3")], LINE_SCHEMA)
    append_table(stopped.withColumn("_load", F.lit("stopped")), db, "t")
    loads.load_new_files(spark, db, "t", stopped)
    assert loads.loaded_rows(spark, db, "t").where("source_file = 'c'").count() == 1
    assert sorted((r.source_file, r.quantity) for r in rows) == [("a", "1"), ("b", "2")]


def test_full_refresh_reports_a_missing_input(spark):
    empty = new_work_dir(spark, "empty-inbox")
    with pytest.raises(Exception):
        stages.full_refresh(spark, empty, "ledgerline_missing").collect()
    with pytest.raises(ValueError):
        stages.full_refresh(spark, "", "db")
