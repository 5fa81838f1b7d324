"""Exact nearest vectors by inner product.

Vectors are packed into blocks, one row per block.  A task multiplies a block
of queries with a block of candidates as matrices and keeps each query's best
few of that tile.  These short lists are merged in a tree: lists of
neighbouring tiles first, then lists of those, so that no task gets the lists
of all tiles at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.quantizing import floored_vectors
from ledgerline.llm.tables import landed, stored

#: Rows of a block of queries and of candidates.  Every block of queries meets
#: every block of candidates, so large blocks mean few copies.
QUERY_BLOCK, SHARD = 8192, 16384
#: Queries that are scored together, which bounds a task's memory.
STEP = 256
#: Tiles whose lists meet in one merge.
FAN_IN = 64


def scaled_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with ``floor(scale * x)`` of every component; see
    :func:`~ledgerline.llm.quantizing.floored_vectors` for what is left out."""
    return floored_vectors(vectors, scale, others=())


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors packed into ``count`` blocks by a hash of their id: (block, ids,
    width, values)."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        width = max(map(len, group["vector"]))
        values = np.zeros((len(group), width), "<i8")  # a shorter vector is filled up with zeros
        for row, vector in zip(values, group["vector"]):
            row[: len(vector)] = vector
        size = next((t for t in ("<i2", "<i4") if (values == values.astype(t)).all()), "<i8")
        return pd.DataFrame(
            {
                "block": group["block"].iloc[:1].to_numpy(),
                "ids": [group["vec_id"].to_numpy("<i8").tobytes()],
                "width": [width],
                "values": [values.astype(size).tobytes()],  # in as few bytes as they need
            }
        )

    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        .groupBy("block")
        .applyInPandas(pack, "block long, ids binary, width int, values binary")
    )


def _matrix(ids: bytes, width: int, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    size = len(values) // (len(ids) * width) if width else 8
    return ids, np.frombuffer(values, f"<i{size}").astype(np.int64).reshape(len(ids), width)


def _products(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point (fast) where no sum can leave its
    exact range, else in integers.  Products beyond a long become the last value
    inside."""
    width = min(queries.shape[1], others.shape[1])
    a, b = queries[:, :width], others[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    for kind, exact in ((np.float32, 2.0**24), (np.float64, 2.0**53)):
        if largest < exact:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    if largest < 2.0**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, others: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's best ``k`` candidates of one tile, whose ids ascend."""
    scores = _products(queries, others)
    lowest = np.iinfo(np.int64).min
    scores[query_ids[:, None] == ids[None, :]] = lowest  # a query's own row
    # The k-th greatest of the maxima of many runs of candidates: at least k scores reach it, and few more.
    least = np.full(len(scores), lowest + 1)
    if len(ids) > k:
        tops = np.maximum.reduceat(scores, np.arange(0, len(ids), max(1, len(ids) // (16 * k))), axis=1)
        least = np.maximum(least, np.partition(tops, -k, axis=1)[:, -k])
    at, columns = np.nonzero(scores >= least[:, None])
    order = np.lexsort((columns, -scores[at, columns], at))
    order = order[np.arange(len(at)) - np.searchsorted(at, at) < k]  # ``at`` ascends before and after sorting
    at, columns = at[order], columns[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[at]), pa.array(ids[columns]), pa.array(scores[at, columns])], ["query_id", "vec_id", "score"]
    )


def nearest(queries: DataFrame, others: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``others`` with the greatest inner product for every
    row of ``queries``: (query_id, rank, vec_id, score), ties to the smaller
    vec_id, fewer rows where there are fewer others.

    Both tables hold (vec_id, vector of longs).  Rows with the query's own id
    don't count.  Vectors of different lengths compare by their common part.
    """
    shards = max(1, -(-others.count() // SHARD))
    query_blocks = _blocks(queries, max(1, -(-queries.count() // QUERY_BLOCK)))
    tiles = query_blocks.select(
        *[F.col(c).alias(f"query_{c}") for c in ("ids", "width", "values")],
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("block"),
    ).join(_blocks(others, shards).hint("merge"), "block")  # the copies of all queries don't fit the driver

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tile = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                sides = [_matrix(*(tile[side + c] for c in ("ids", "width", "values"))) for side in ("query_", "")]
                for at in range(0, len(sides[0][0]), STEP):
                    best = _best(*[x[at : at + STEP] for x in sides[0]], *sides[1], k)
                    yield best.append_column("list", pa.array(np.full(best.num_rows, tile["block"])))

    lists = tiles.mapInArrow(run, "query_id long, vec_id long, score long, list long")
    order = (F.desc("score"), F.asc("vec_id"))
    while shards > FAN_IN:
        lists = lists.withColumn("list", F.floor(F.col("list") / FAN_IN))
        place = F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*order))
        lists = lists.withColumn("rank", place).where(F.col("rank") <= k).drop("rank")
        shards = -(-shards // FAN_IN)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return lists.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_at(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every landed embedding whose id is divisible by
    50, by the inner product of components in 256ths."""
    vectors = stored(scaled_integers(landed(spark, folder, "embeddings")), "vectors")
    return nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)
