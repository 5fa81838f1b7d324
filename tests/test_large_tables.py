"""Steps whose cost must not outgrow large tables."""

import datetime

from pyspark.sql import functions as F

from ledgerline.operators.duplicates import distinct_rows
from ledgerline.plans import loads
from ledgerline.session import new_work_dir


def test_distinct_rows_tells_nulls_and_columns_apart(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("a", "", 1), (None, None, 1), (None, None, 1)]
    found = distinct_rows(spark.createDataFrame(rows, "x string, y string, n int"), F.col("n"))
    assert [tuple(r) for r in found.collect()] == [(1,)] * 4


def test_a_round_reads_only_its_own_lines(spark, monkeypatch, capsys):
    at = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)
    rows = [(i, at + datetime.timedelta(i // 2), f"f{i // 2}") for i in range(24)]
    folder, rounds, load = new_work_dir(spark, "landed"), [], loads.load_new_files
    spark.createDataFrame(rows, "row_id long, loaded_at timestamp, source_file string").write.parquet(f"{folder}/order_lines.parquet")

    def watched(spark, database, table, rows):
        capsys.readouterr()
        rows.explain()
        rounds.append(capsys.readouterr().out)
        load(spark, database, table, rows)

    monkeypatch.setattr(loads, "load_new_files", watched)
    assert sorted(r.row_id for r in loads.incremental_load_orders_at(spark, folder).collect()) == list(range(24))
    assert len(rounds) == 7 and not any("Join" in plan for plan in rounds)
