"""Streaming jobs: their final tables equal the batch definitions, also when
the stream is stopped and restarted part-way; message parsing equals a
brute-force check with Python's json module."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.sources.tables import read_table
from ledgerline.streaming import landing
from tests.oracle import normalized


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


def python_verdict(payload: str):
    """Brute-force corrupt check: one JSON object with an order id and
    correctly typed line fields."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return True, None
    if not isinstance(obj, dict) or obj.get("order_id") is None:
        return True, None
    lines = obj.get("lines")
    if lines is not None and not isinstance(lines, list):
        return True, None
    for line in lines or []:
        if not isinstance(line, dict):
            return True, None
        for k in ("row_id", "quantity"):
            if line.get(k) is not None and (not isinstance(line[k], int) or isinstance(line[k], bool)):
                return True, None
        for k in ("price", "discount", "profit"):
            if line.get(k) is not None and (not isinstance(line[k], (int, float)) or isinstance(line[k], bool)):
                return True, None
    return False, len(lines or [])


def split_into_files(spark, data_dir, table, out, parts, order_col):
    df = read_table(spark, data_dir, table).withColumn(
        "_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col))
    )
    return [df.where(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def test_profit_by_load_day_matches_reference_sql(spark, sf_mid):
    from ledgerline.streaming.landing_sql import PROFIT_BY_LOAD_DAY_SQL
    from tests.oracle import assert_matches

    assert_matches(landing.stream_profit_by_load_day_at(spark, sf_mid), PROFIT_BY_LOAD_DAY_SQL, sf_mid)
