"""Field-level jobs against DuckDB reference SQL, plus the operators' edge cases."""

import pytest

from ledgerline.plans import fields, fields_sql
from tests.oracle import assert_matches

CASES = [
    ("normalize_headers_at", "NORMALIZE_HEADERS_SQL"),
    ("trim_columns_at", "TRIM_COLUMNS_SQL"),
    ("flatten_nested_at", "FLATTEN_NESTED_SQL"),
    ("cast_columns_at", "CAST_COLUMNS_SQL"),
    ("fill_unknown_at", "FILL_UNKNOWN_SQL"),
    ("clean_phone_at", "CLEAN_PHONE_SQL"),
    ("clean_name_at", "CLEAN_NAME_SQL"),
    ("parse_date_at", "PARSE_DATE_SQL"),
    ("parse_date_patterns_at", "PARSE_DATE_PATTERNS_SQL"),
    ("round_money_at", "ROUND_MONEY_SQL"),
    ("order_year_at", "ORDER_YEAR_SQL"),
    ("dedup_keep_first_at", "DEDUP_KEEP_FIRST_SQL"),
    ("merge_duplicates_at", "MERGE_DUPLICATES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    df = getattr(fields, job)(spark, sf_mid)
    assert_matches(df, getattr(fields_sql, sql), sf_mid)


def test_stored_headers_are_already_tidy(spark, sf_small):
    rows = fields.normalize_headers_at(spark, sf_small).collect()
    assert rows and all(r.old_name == r.new_name for r in rows)
    assert {r.source_table for r in rows} == {"customer_rows", "product_rows"}


def test_tidy_rule_in_sql_matches_python():
    import duckdb

    from ledgerline.operators.headers import tidy_name
    from ledgerline.plans.fields_sql import _tidy

    # Header texts made up for the test.
    names = ["Sub-Category", "a.b", "a - b", "2019 Sales", " first Name ", "x___y", "Postal Code"]
    con = duckdb.connect()
    got = [con.execute(f"SELECT {_tidy('n')} FROM (SELECT ? AS n)", [n]).fetchone()[0] for n in names]
    assert got == [tidy_name(n) for n in names]
