"""Expiry of personal data, in the result and in every stored table."""

import datetime

from pyspark.sql import functions as F

from ledgerline.plans import retention, retention_sql, stages
from ledgerline.sources.catalog import read_catalog_table
from tests.oracle import assert_matches


def test_matches_reference_sql(spark, sf_mid):
    assert_matches(retention.expire_personal_data_at(spark, sf_mid), retention_sql.EXPIRE_PERSONAL_DATA_SQL, sf_mid)


def test_stored_tables_lose_names_but_no_rows_or_profit(spark, sf_small):
    db, location = stages.fresh_database(spark, "retention-test")
    stages.stage_extracts_from_tables(spark, sf_small, db, location)
    stages.curate_tables(spark, db)
    stages.publish_reports(spark, db)

    def totals():
        counts = {r.table_name: r.row_count for r in stages.table_counts(spark, db).collect()}
        return counts, read_catalog_table(spark, db, "profit_by_customer").agg(F.sum("total_profit")).first()[0]

    before = totals()
    for _ in range(2):
        result = retention.expire_personal_data(spark, db, datetime.date(2024, 1, 1))
        expired = [r.customer_id for r in result.where("is_expired").collect()]
        assert expired and totals() == before
        for table in ("customer_extracts", "customer_transformed", "enriched_customers"):
            rows = read_catalog_table(spark, db, table).where(F.col("customer_id").isin(expired))
            assert rows.where("customer_name is not null or phone is not null").isEmpty()
        for table in ("enriched_orders", "profit_aggregates", "profit_by_customer", "profit_by_year_customer"):
            rows = read_catalog_table(spark, db, table).where(F.col("customer_id").isin(expired))
            assert rows.where("customer_name <> 'Unknown Customer Name'").isEmpty()
