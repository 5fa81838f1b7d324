"""Edge cases of the column functions and table operators, on small rows the
tests build (odd rows included)."""

import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_name,
    clean_phone,
    fill_unknown,
    parse_day_month_year,
    parse_decimal,
    parse_whole_int,
    trim_spaces,
)
from ledgerline.functions.dates import parse_date
from ledgerline.operators.duplicates import keep_first, merge_by_rules
from ledgerline.operators.headers import normalize_headers, tidy_name
from ledgerline.operators.shaping import flatten_nested, trim_text_columns
from ledgerline.plans.retail import parse_order_fields


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_tidy_names():
    assert tidy_name("Sub-Category") == "sub_category"
    assert tidy_name("a.b") == "a_b"
    assert tidy_name("a - b") == "a__b"
    assert tidy_name("2019 Sales") == "019_sales"
    assert tidy_name(" first Name ") == "first_name"


def test_header_collisions_and_blanks(spark):
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A B` int, a_b int"))
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1,)], "` ` int"))
    out = normalize_headers(spark.createDataFrame([(1, 2)], "`a.b` int, `Postal Code` int"))
    assert out.columns == ["a_b", "postal_code"]


def test_trim_spaces_only(spark):
    df = spark.createDataFrame([("  a  ", "\tb\t", 3)], "s string, t string, n int")
    row = trim_text_columns(df).first()
    assert (row.s, row.t, row.n) == ("a", "\tb\t", 3)
    assert trim_text_columns(trim_text_columns(df)).first() == row


def test_numerals(spark):
    vals = ["1.005", "-1.005", "1234567.89", " -22.3834\t", "1,234.50", "20%", "$5", "n/a", "#VALUE!", "", None, "7."]
    got = [r[0] for r in one_col(spark, vals).select(parse_decimal("v", 2)).collect()]
    D = decimal.Decimal
    assert got == [D("1.01"), D("-1.01"), D("1234567.89"), D("-22.38")] + [None] * 8


def test_whole_numbers(spark):
    vals = ["3", "3.0", "-2", "3.5", "two", "", None, " 4 "]
    got = [r[0] for r in one_col(spark, vals).select(parse_whole_int("v")).collect()]
    assert got == [3, 3, -2, None, None, None, None, 4]


def test_dates(spark):
    import datetime

    vals = ["21/8/2016", "21/08/2016", "30/2/2021", "2021-03-04", "", None, " 1/1/2020\t", "1/1/20"]
    got = [r[0] for r in one_col(spark, vals).select(parse_day_month_year("v")).collect()]
    d = datetime.date
    assert got == [d(2016, 8, 21), d(2016, 8, 21), None, None, None, None, d(2020, 1, 1), None]
    padded = [r[0] for r in one_col(spark, ["21/8/2016", "21/08/2016"]).select(
        parse_day_month_year("v", padded_only=True)).collect()]
    assert padded == [None, d(2016, 8, 21)]


def test_fail_mode_raises(spark):
    df = spark.createDataFrame([("x", "1/1/2020", None, "1", "1", "1")],
                               "quantity string, order_date string, ship_date string, price string, discount string, profit string")
    assert parse_order_fields(df).first().quantity is None
    with pytest.raises(Exception):
        parse_order_fields(df, on_error="fail").collect()


def test_phone_and_name(spark):
    phones = ["055-12[-3]900", "-7240", "7005558730.0", "n/a", None, "00123-555-0001x45"]
    got = [r[0] for r in one_col(spark, phones).select(clean_phone("v")).collect()]
    assert got == ["055123900", "7240", "70055587300", "", None, "00123555000145"]
    names = ["o'neil-ray", "José", "123", "Br1sa Oakhurst!!", "NULL", "a  b", "a\tb", None]
    got = [r[0] for r in one_col(spark, names).select(clean_name("v")).collect()]
    assert got == ["Oneilray", "Jos", "", "Brsa Oakhurst", "Null", "A  B", "A\tb", None]


def test_fill_unknown_tokens(spark):
    vals = [None, "", "NULL", "null", " ", " NULL", "Office"]
    got = [r[0] for r in one_col(spark, vals).select(fill_unknown("v", "Unknown")).collect()]
    assert got == ["Unknown", "Unknown", "Unknown", "null", " ", " NULL", "Office"]
    got = [r[0] for r in one_col(spark, vals).select(fill_unknown("v", "U", tokens=("null",))).collect()]
    assert got == [None, "", "NULL", "U", " ", " NULL", "Office"]


def test_trim_spaces_function(spark):
    assert one_col(spark, [" a  "]).select(trim_spaces("v")).first()[0] == "a "


DUPES = [
    (1, "b", "2020", 10, 2),
    (1, "a", "2021", 20, 1),
    (2, None, "2022", None, 1),
    (None, "n1", "2020", 5, 2),
    (None, "n2", "2021", 7, 1),
    (3, "c", None, 1, 1),
]
SCHEMA = "id int, name string, date string, value int, pos int"


def test_keep_first_follows_order_not_layout(spark):
    df = spark.createDataFrame(DUPES, SCHEMA)
    expect = {(1, "a"), (2, None), (None, "n2"), (3, "c")}
    for parts in (1, 3, 7):
        out = keep_first(df.repartition(parts), ["id"], order_by=["pos"])
        assert {(r.id, r.name) for r in out.collect()} == expect
    once = keep_first(df, ["id"], order_by=["pos"])
    assert sorted(map(tuple, keep_first(once, ["id"], order_by=["pos"]).collect()), key=repr) == sorted(
        map(tuple, once.collect()), key=repr
    )
    assert once.columns == df.columns


def test_keep_first_composite_and_empty_keys(spark):
    df = spark.createDataFrame(DUPES, SCHEMA)
    assert keep_first(df, ["id", "date"], order_by=["pos"]).count() == 6
    with pytest.raises(ValueError):
        keep_first(df, [])


def test_merge_rules(spark):
    df = spark.createDataFrame(DUPES, SCHEMA).withColumn("amount", F.col("value").cast("string"))
    out = {
        r.id: r
        for r in merge_by_rules(
            df, ["id"], {"name": "last", "date": "max", "value": "sum", "amount": "avg", "pos": "count"},
            order_by=["pos"],
        ).collect()
    }
    assert out[1].name == "b" and out[1].date == "2021" and out[1].value == 30
    assert out[1].amount == decimal.Decimal("15.000000") and out[1].pos == 2
    assert out[2].value is None and out[2].amount is None
    assert out[None].name == "n1"
    with pytest.raises(ValueError):
        merge_by_rules(df, ["id"], {"name": "median"})
    with pytest.raises(ValueError):
        merge_by_rules(df, ["id"], {"missing": "sum"})
    fallback = merge_by_rules(df, ["id"], None, order_by=["pos"])
    assert fallback.count() == 4 and fallback.columns == df.columns


def test_first_keeps_null_value(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "x", 2)], "id int, v string, pos int")
    assert merge_by_rules(df, ["id"], {"v": "first"}, order_by=["pos"]).first().v is None


def test_flatten_sibling_arrays_and_empties(spark):
    schema = "id int, s struct<a: int, b: struct<c: string>>, xs array<int>, ys array<string>"
    rows = [(1, (1, ("c",)), [1, 2], ["p", "q", "r"]), (2, None, [], ["p"]), (3, (2, None), None, ["z"])]
    df = spark.createDataFrame(rows, schema)
    flat = flatten_nested(df)
    assert flat.columns == ["id", "xs", "ys", "s_a", "s_b_c"]
    assert flat.count() == 6
    kept = flatten_nested(df, keep_empty=True)
    assert kept.count() == 8
    assert kept.where("id = 2").first().s_a is None
    clash = spark.createDataFrame([(1, (2,))], "s_a int, s struct<a: int>")
    with pytest.raises(ValueError):
        flatten_nested(clash)


def test_numerals_and_dates_end_with_the_text(spark):
    from ledgerline.functions.numbers import parse_decimal, parse_whole_int

    row = one_col(spark, ["3\n"]).select(parse_decimal("v", 2), parse_whole_int("v"), parse_day_month_year("v")).first()
    assert tuple(row) == (None, None, None)


def test_dates_by_the_first_pattern_that_fits(spark):
    texts = [" 21/08/2016\t", "1/8/2016", "2021-03-04", "30/2/2021", "", None, "21/08/2016x"]
    found = one_col(spark, texts).select(parse_date("v", "dd/MM/yyyy", "d/M/yyyy", "yyyy-MM-dd").alias("d")).collect()
    got = [r.d and (str(r.d.date), r.d.pattern) for r in found]
    assert got == [("2016-08-21", "dd/MM/yyyy"), ("2016-08-01", "d/M/yyyy"), ("2021-03-04", "yyyy-MM-dd"), None, None, None, None]
    assert one_col(spark, ["1/8/2016"]).select(parse_date("v")).first()[0] is None


def test_failed_replacement_keeps_the_table(spark):
    from ledgerline.plans.stages import fresh_database
    from ledgerline.session import new_work_dir
    from ledgerline.sources.catalog import create_database, read_catalog_table, save_table

    database, place = fresh_database(spark, "replace")
    create_database(spark, database, place)
    bad = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    for table, location in (("managed", None), ("external", new_work_dir(spark, "external"))):
        save_table(spark.range(3), database, table, location)
        with pytest.raises(Exception):
            save_table(bad, database, table, location)
        assert read_catalog_table(spark, database, table).count() == 3
        save_table(read_catalog_table(spark, database, table).where("id > 0"), database, table, location)
        assert read_catalog_table(spark, database, table).count() == 2
