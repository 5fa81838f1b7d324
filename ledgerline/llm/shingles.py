"""Texts as sets of shingles (runs of words), and comparing them in full."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.members import Members
from ledgerline.llm.tables import slices
from ledgerline.llm.words import Words, mixed, runs
from ledgerline.operators.components import connected_components


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z being lower-cased.
    A text of fewer than ``length`` words is one shingle as a whole; a text
    without words, or null, has none."""
    words = Words(texts, lower=True)
    n = len(words.hashes)
    all_runs = runs(words.hashes, np.arange(max(0, n - length + 1)), np.arange(length, n + 1))
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= length:
            sets.append(np.unique(all_runs[start : end - length + 1]))
        else:
            sets.append(runs(words.hashes[start:end], np.array([0]), np.array([end - start])) if end > start else all_runs[:0])
    return sets


def set_marks(sets: list[np.ndarray]) -> list[pa.Array]:
    """Two numbers for each set that only equal sets share."""
    marks = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets], np.uint64).reshape(-1, 2)
    return [pa.array(np.ascontiguousarray(column).view(np.int64)) for column in marks.T]


def ordered_pair(one: Column, other: Column) -> list[Column]:
    """``a`` and ``b``, the smaller one first."""
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def joined_by(links: DataFrame) -> DataFrame:
    """(doc_id, component): the smallest doc_id that links (a, b) lead to."""
    ends = F.array(*[F.struct(F.col(end).alias("doc_id"), F.col("a").alias("key")) for end in "ab"])
    return connected_components(links.select(F.explode(ends).alias("end")).select("end.*"), node="doc_id", key="key")


def _packed(docs: DataFrame, wanted: Members) -> DataFrame:
    """(doc_id, text) with compressed texts (null: empty) of the wanted
    documents and few others, so that only these are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.holds(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))))
            for part in slices(batch, "text"):
                packed = [zlib.compress((text.as_py() or "").encode(), 1) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, text binary")


def confirmed(docs: DataFrame, pairs: DataFrame, length: int, like: int) -> DataFrame:
    """The (a, b) of the stored table ``pairs`` whose texts' full shingle sets
    have at least ``like`` percent of their union in common."""
    wanted = Members(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    texts = _packed(docs, wanted)
    both = pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b").join(
        texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a"
    )

    def set_of(packed: pa.Scalar) -> np.ndarray:
        return shingle_sets(pa.array([zlib.decompress(packed.as_py()).decode()], pa.string()), length)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ours = None, None  # rows mostly come sorted by `a`, which many pairs share
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(*(batch.column(i) for i in (0, 2, 3))):
                if a.as_py() != last:
                    last, ours = a.as_py(), set_of(text_a)
                theirs = set_of(text_b)
                common = len(np.intersect1d(ours, theirs, assume_unique=True))
                keep.append(100 * common >= like * (len(ours) + len(theirs) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")
