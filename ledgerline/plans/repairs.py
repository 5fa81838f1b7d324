"""Repairing order lines that validation rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_day_month_year
from ledgerline.functions.numbers import parse_decimal
from ledgerline.plans.quality import order_line_checks, split_valid_lines
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table

REPAIRED = ["order_date", "ship_date", "price", "discount"]
_YEAR_FIRST = r"^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t]*$"
_GROUPED = r"^[ \t]*-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?[ \t]*$"
_PERCENT = r"^([^%]*[0-9.])%[ \t]*$"


def _repair(name: str) -> Column:
    """The repaired text of a column; null where no known fault can be mended."""
    value = F.col(name)
    if name.endswith("_date"):
        turned = F.regexp_replace(value, _YEAR_FIRST, "$3/$2/$1")
        return F.when(value.rlike(_YEAR_FIRST) & parse_day_month_year(turned).isNotNull(), turned)
    if name == "price":
        return F.when(value.rlike(_GROUPED), F.replace(value, F.lit(","), F.lit("")))
    share = parse_decimal(F.regexp_extract(value, _PERCENT, 1), 10, 28)
    return F.when(value.rlike(_PERCENT), (share / 100).cast("decimal(28,12)").cast("string"))


def repair_lines(rejected: DataFrame) -> DataFrame:
    """``rejected`` lines with known faults mended, ``repaired_columns``, the
    ``reasons`` that remain and ``is_repaired`` (none does).

    Dates written year first, prices with commas between thousands and discounts
    in percent are mended; nothing else is.
    """
    mended = rejected.withColumns({f"_{c}": _repair(c) for c in REPAIRED})
    names = F.filter(F.array(*[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in REPAIRED]), lambda c: c.isNotNull())
    mended = mended.withColumn("repaired_columns", names).withColumns({c: F.coalesce(f"_{c}", c) for c in REPAIRED})
    return order_line_checks(mended.drop(*[f"_{c}" for c in REPAIRED])).withColumnRenamed("is_valid", "is_repaired")


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the quarantined lines of a validation in ``folder``.

    Repaired lines join the accepted ones under ``<folder>/repaired``, and the
    others stay under ``<folder>/remaining`` with the reasons that are left.
    Both are written as a whole, so another run loads nothing twice.
    """
    repaired = repair_lines(spark.read.parquet(f"{folder}/quarantine").drop("reasons"))
    for name, rows in (("repaired", repaired.where("is_repaired")), ("remaining", repaired.where("not is_repaired"))):
        rows.drop("is_repaired").write.mode("overwrite").parquet(f"{folder}/{name}")
    stored = [spark.read.parquet(f"{folder}/{name}").withColumn("is_repaired", F.lit(name == "repaired")) for name in ("repaired", "remaining")]
    return stored[0].unionByName(stored[1]).select(
        "row_id", "source_file", "repaired_columns", "reasons", "is_repaired",
        parse_day_month_year("order_date").alias("order_date"), parse_day_month_year("ship_date").alias("ship_date"),
        parse_decimal("price", 2).cast("decimal(18,2)").alias("price"), parse_decimal("discount", 2).cast("decimal(18,2)").alias("discount"),
    )


def accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean line table: accepted lines and repaired ones."""
    return spark.read.parquet(f"{folder}/accepted").unionByName(spark.read.parquet(f"{folder}/repaired").drop("repaired_columns", "reasons"))


def repair_quarantined_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed lines, then repair what was rejected."""
    folder = new_work_dir(spark, "repaired-lines")
    split_valid_lines(spark, read_table(spark, data_dir, "order_lines"), folder)
    return repair_quarantine(spark, folder)
