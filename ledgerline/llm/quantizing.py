"""Product quantisation: vectors as short codes.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook.  Codebooks are learned in rounds of
assigning all parts and averaging what each entry got.  Everything is computed
in integers, so results don't depend on how rows are dealt to tasks.

Nearest entries are found by memoised grid cells.  A part lies in a cell of a
coarse grid.  For a cell seen for the first time, the least and the greatest
distance of each entry to the cell's box are worked out, and entries that are
further away at best than another one is at worst are ruled out for the whole
cell.  A task remembers what remains, and evaluates only that exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import landed, stored

#: Cells that a task remembers for each part before it starts anew.
CELLS = 1 << 16
#: Vectors looked at together.
STEP = 4096
#: Components stop here, and distances are computed in 64 bits up to the other bound.
LARGEST, FAST = 2**60, 2**24


def floored_vectors(table: DataFrame, scale: int = 256, others: tuple[str, ...] = ("label",)) -> DataFrame:
    """(vec_id, other columns, vector) with ``floor(scale * x)`` of every
    component as a long.  Vectors that are null or hold a null or non-finite
    component are left out.  Components beyond 2**60 after scaling become 2**60."""
    # NaN is greater than every other value here.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def floor(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))

    return table.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), *others, F.transform("embedding", floor).alias("vector")
    )


class Grid:
    """The nearest codebook entry of parts, by memoised cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int(entries.max() - entries.min()) if entries.size else 0
        self.bits = max(0, spread.bit_length() - 4)  # about ten cells along each side
        self.cells: dict[bytes, int] = {}
        self.lists = np.empty((0, len(entries)), np.uint8)
        self.sizes = np.empty(0, np.int64)

    def _remember(self, names: list[bytes], cells: np.ndarray) -> None:
        """List, for each cell, the entries that are nearest somewhere in its
        box, or tie.  Lists are filled up with their first entry."""
        low = (cells << self.bits)[:, None, :]
        high = low + ((1 << self.bits) - 1)
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(high - self.entries, self.entries - low) ** 2).sum(axis=2)
        stay = least <= most.min(axis=1)[:, None]
        lists, sizes = np.argsort(~stay, axis=1, kind="stable"), stay.sum(axis=1)
        lists = np.where(np.arange(lists.shape[1]) < sizes[:, None], lists, lists[:, :1])
        self.cells.update(zip(names, range(len(self.sizes), len(self.sizes) + len(names))))
        self.lists, self.sizes = np.concatenate([self.lists, lists.astype(np.uint8)]), np.append(self.sizes, sizes)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each part; ties go to the lower entry."""
        cells = np.ascontiguousarray(parts >> self.bits)
        keys = cells.view(np.dtype((np.void, cells.dtype.itemsize * cells.shape[1]))).ravel()
        distinct, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in distinct]
        if len(self.cells) > CELLS:
            self.cells, self.lists, self.sizes = {}, self.lists[:0], self.sizes[:0]
        new = [i for i, name in enumerate(names) if name not in self.cells]
        if new:
            self._remember([names[i] for i in new], cells[first[new]])
        cell = np.array([self.cells[name] for name in names])[cell]
        candidates = self.lists[cell, : self.sizes[cell].max()]
        distances = ((parts[:, None, :] - self.entries[candidates]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        rows = np.arange(len(parts))
        return candidates[rows, best].astype(np.int64), distances[rows, best]


def _exact(entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for components of any size, in Python's integers."""
    distances = ((parts.astype(object)[:, None, :] - entries.astype(object)) ** 2).sum(axis=2)
    best = np.array([min(range(len(row)), key=row.__getitem__) for row in distances], np.int64)
    return best, distances[np.arange(len(parts)), best]


class Quantizer:
    """Codebooks (part, entry, component) and their grids."""

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        self.grids = [Grid(book) for book in codebooks]
        self.small = np.abs(codebooks).max(initial=0) < FAST

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as rows of parts; shorter ones are filled up with zeros."""
        parts, _, width = self.codebooks.shape
        rows = np.zeros((len(vectors), parts * width), np.int64)
        lengths = np.diff(vectors.offsets.to_numpy())
        rows[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
        return rows.reshape(len(vectors), parts, width)

    def assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entries, squared distances), a column for each part."""
        fast = self.small and np.abs(rows).max(initial=0) < FAST and rows[0].size < 2**12
        nearest = [
            self.grids[i].nearest(rows[:, i]) if fast and rows.shape[2] else _exact(self.codebooks[i], rows[:, i])
            for i in range(rows.shape[1])
        ]
        entries, distances = zip(*nearest)
        return np.stack(entries, axis=1), np.stack(distances, axis=1)


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """That part of the ``entries`` vectors of the smallest ids, for each part."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    first = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    width = -(-width // parts)
    rows = np.array([v + [0] * (width * parts - len(v)) for v in first], np.int64)
    return rows.reshape(len(first), parts, width).transpose(1, 0, 2)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry replaced by the mean of its parts,
    rounded down.  Tasks add up their own parts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = Quantizer(codebooks)
        sums, counts = np.zeros(codebooks.shape, object), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                rows = quantizer.matrix(batch.column(0).slice(start, STEP))
                entries, _ = quantizer.assign(rows)
                for part in range(rows.shape[1]):
                    values = rows[:, part] if np.abs(rows[:, part]).max(initial=0) < 2**50 else rows[:, part].astype(object)
                    added = np.zeros(codebooks.shape[1:], values.dtype)
                    np.add.at(added, entries[:, part], values)
                    sums[part] += added
                    counts[part] += np.bincount(entries[:, part], minlength=codebooks.shape[1])
        part, entry, place = np.indices(codebooks.shape).reshape(3, -1)
        used = counts[part, entry] > 0
        total = [Decimal(int(x)) for x in sums[part, entry, place][used]]
        columns = [pa.array(x[used]) for x in (part, entry, place)] + [pa.array(total, pa.decimal128(38, 0)), pa.array(counts[part, entry][used])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "place", "total", "count"])

    sums = vectors.select("vector").mapInArrow(run, "part long, entry long, place long, total decimal(38,0), count long")
    better = codebooks.copy()
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
        better[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["count"]
    return better


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, component) for (vec_id, vector of longs), learned
    from all rows.  They start as the vectors of the smallest ids."""
    codebooks = _first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks.shape[1] else 0):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part's entry, and
    the squared distance to what the code stands for (null beyond a long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = Quantizer(codebooks)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                entries, distances = quantizer.assign(quantizer.matrix(part.column(2)))
                codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
                errors = [e if e < 2**63 else None for e in distances.sum(axis=1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                    ["vec_id", "label", "code", "error"],
                )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def quantized(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable row
    of ``table`` (vec_id, embedding, label); see :func:`floored_vectors` for
    which these are.

    ``label_error`` adds up the errors of all rows with the same label (null is
    a label, too).  ``codebooks_sha256`` tells codebooks apart.  Vectors whose
    length isn't a multiple of ``parts``, or that are shorter than others, are
    filled up with zeros.  With fewer rows than ``entries`` (256 at most),
    codebooks are smaller.  Repeated rows count as often as they are there.
    """
    vectors = stored(floored_vectors(table), "floored-vectors")
    codebooks = learn_codebooks(vectors, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    if not codebooks.shape[1]:
        return vectors.select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")], F.lit(digest).alias("codebooks_sha256"))
    codes = stored(encode_vectors(vectors, codebooks), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def quantized_embeddings_at(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all landed embeddings: 16 parts, 64 entries each, two rounds."""
    return quantized(landed(spark, folder, "embeddings"))
