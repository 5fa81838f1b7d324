"""Row-preserving reshaping: trimming text columns and flattening nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ledgerline.functions.text import trim_spaces


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trim_text_columns(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Trim U+0020 from both ends of every string column, in one projection.

    Other types keep their type and value; column order is unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        if isinstance(f.dataType, StringType) and f.name not in skip:
            c = trim_spaces(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def flatten_nested(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten arrays and structs until nothing nested remains.

    Each pass turns every array column into one row per element, in place,
    and every struct column into ``parent_child`` columns appended after the
    others in schema order (one nesting level per pass).  Sibling arrays
    multiply.  A null or empty array drops the row unless ``keep_empty``.
    A null struct gives nulls in all of its columns.  A new name that already
    exists is an error.
    """
    explode = F.explode_outer if keep_empty else F.explode
    while True:
        fields = df.schema.fields
        arrays = [f.name for f in fields if isinstance(f.dataType, ArrayType)]
        structs = [f for f in fields if isinstance(f.dataType, StructType)]
        if not arrays and not structs:
            return df
        kept = [f.name for f in fields if not isinstance(f.dataType, StructType)]
        taken = set(kept)
        appended = []
        for s in structs:
            for child in s.dataType.fields:
                name = f"{s.name}_{child.name}"
                if name in taken:
                    raise ValueError(f"flattening {s.name!r} would overwrite column {name!r}")
                taken.add(name)
                appended.append(F.col(_q(s.name)).getField(child.name).alias(name))
        df = df.select(*[F.col(_q(n)) for n in kept], *appended)
        for a in arrays:
            df = df.withColumn(a, explode(F.col(_q(a))))
