"""Column types found from all values of a text table, such as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import PLAIN_NUMERAL, strip_edges
from ledgerline.sources.delimited import CORRUPT_RECORD, read_csv

#: What a value of each type looks like; the first type that fits all values of a column is taken.
SHAPES = {
    "int": r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]+\z",
    "double": PLAIN_NUMERAL,
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z",
    "boolean": r"^(?i:true|false)\z",
}


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _as_type(column: Column, kind: str) -> Column:
    text = strip_edges(column)
    return F.when(text.rlike(SHAPES[kind]), text.try_cast(kind))


def infer_types(table: DataFrame) -> DataFrame:
    """(column_name, value_count, inferred_type) for every column of a text
    table, in one pass over all rows.

    Null and empty text are no values; a column without values, or with values
    of no common type, is text.  Surrounding spaces and tabs are ignored.
    """
    found = []
    for name in table.columns:
        value = F.when(_quoted(name) != "", _quoted(name))
        fits = [F.count(_as_type(value, kind)).alias(kind) for kind in SHAPES]
        found.append(F.struct(F.lit(name).alias("column_name"), F.count(value).alias("value_count"), *fits))
    columns = table.agg(F.array(*found).alias("columns")).select(F.inline("columns"))
    whole = [F.when((F.col("value_count") > 0) & (F.col(kind) == F.col("value_count")), kind) for kind in SHAPES]
    return columns.select("column_name", "value_count", F.coalesce(*whole, F.lit("string")).alias("inferred_type"))


def with_types(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows of a text table with its columns in the given types."""
    return table.select(*[
        (_as_type(_quoted(c), types[c]) if types.get(c, "string") != "string" else _quoted(c)).alias(c) for c in table.columns
    ])


def read_typed_csv(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read CSV files with a header, in the types that all their values fit.

    This reads the files twice; pass a schema to ``read_csv`` to read them once.
    Rows that don't fit the header keep their raw line in the corrupt-record column.
    """
    table = read_csv(spark, path, delimiter)
    types = {r.column_name: r.inferred_type for r in infer_types(table.drop(CORRUPT_RECORD)).collect()}
    return with_types(table, types)
