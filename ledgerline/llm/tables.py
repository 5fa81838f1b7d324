"""Reading landed tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_work_dir

#: Bytes of text that one vectorised step looks at together.
SLICE_BYTES = 1 << 20


def landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landed Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so later
    steps neither repeat its work nor depend on the executors that did it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each (a
    longer text stands alone), which bounds a vectorised step's memory."""
    lengths = batch.column(batch.schema.get_field_index(text)).fill_null("")
    lengths = pa.compute.binary_length(lengths).to_pylist()
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield batch.slice(start)


def by_row(make: Callable, schema: pa.Schema) -> Callable:
    """A ``mapInArrow`` function that turns every input row (a tuple of Python
    values) into one output row (a tuple), slice by slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [make(*row) for row in zip(*(c.to_pylist() for c in part.columns))]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
                )

    return run
