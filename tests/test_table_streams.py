"""Streams over tables that are stored as folders of several Parquet files."""

import datetime

import pytest

from ledgerline.session import new_work_dir
from ledgerline.streaming import landing

AT = datetime.datetime(2024, 5, 1, 10, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """Two orders of one line each, made up for the test, every row in a file of
    its own."""
    folder = new_work_dir(spark, "folder-tables")
    line = '{"order_id": "%s", "status": "new", "customer_id": "C", "lines": [{"row_id": 1, "product_id": "P", "profit": 2.5}]}'
    landed = [(1, "A", "1/4/2024", "2.5", AT), (2, "B", "30/4/2024", "1.5", AT)]
    stored = {
        "order_messages": ("message_id long, received_at timestamp, message_key string, payload string",
                           [(1, AT, "A", line % "A"), (2, AT, "B", line % "B")]),
        "order_lines": ("row_id long, order_id string, order_date string, profit string, loaded_at timestamp", landed),
        "customer_rows": ("customer_id string, customer_name string, country string", [("C", "Ann", "Peru"), ("D", "Bo", "Chad")]),
        "product_rows": ("product_id string, category string", [("P", "Office"), ("Q", "Garden")]),
    }
    for name, (schema, rows) in stored.items():
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_profit_by_load_day_of_a_folder(spark, tables):
    (day,) = landing.stream_profit_by_load_day_at(spark, tables).collect()
    assert (day.line_count, str(day.total_profit), day.late_lines) == (2, "4.00", 0)
