"""Passages repeated across documents, by relative Lempel-Ziv parsing.

The reference is cut into blocks.  A block surrounds an anchor, the run of
``ANCHOR`` words with the least hash in a window of ``WINDOW`` words, and spans
all windows with that anchor.  Equal text has equal anchors wherever it stands,
so an index from anchor to blocks finds every block that can share a window,
and no document has to be held against all others.

Blocks are looked up in the index by their content.  Where a factor may end, a
shorter repeat can still lie, so blocks whose anchor leads to a different block
are compared window by window.  Each document is then parsed from left to right:
matched blocks and windows that follow one another join into the longest factor,
which ends where the next word belongs to none.  Every factor is at least
``WINDOW`` words long and is removed as a duplicate span.

The result is exact, up to collisions of 64-bit hashes: a word is removed if it
lies in a window that also stands in a document with a smaller doc_id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import by_row, landed, slices, stored
from ledgerline.llm.words import Words, mixed, runs

WINDOW, ANCHOR = 50, 10
#: Stands for a null doc_id, which comes before all others.
_NO_ID = -(2**63)


def _anchor_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the window that starts at each word, the hash and the place of its
    anchor, the leftmost of the least."""
    value = runs(hashes, np.arange(len(hashes) - ANCHOR + 1), np.arange(ANCHOR, len(hashes) + 1))
    place, width, span = np.arange(len(value)), 1, WINDOW - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        right = value[step:] < value[:-step]
        value, place = np.where(right, value[step:], value[:-step]), np.where(right, place[step:], place[:-step])
        width += step
    return value, place


def _blocks_of(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Blocks of a slice of texts: the text's number, the anchor, the content's
    hash, the first word in its text and the number of words."""
    words = Words(texts)
    if len(words.hashes) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    value, place = _anchor_places(words.hashes)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[: len(value)]
    whole = np.flatnonzero(np.arange(len(value)) + WINDOW <= words.bounds[text + 1])  # windows within one text
    text, place = text[whole], place[whole]
    new = (np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(whole)) - 1
    start, end = whole[first], whole[last] + WINDOW
    anchor, text, offset = value[start], text[first], (place[first] - start).astype(np.uint64)
    content = mixed(runs(words.hashes, start, end) ^ mixed(anchor + offset))
    return text, anchor.view(np.int64), content.view(np.int64), start - words.bounds[text], end - start


def _blocks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, *columns = _blocks_of(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), *(pa.array(c, pa.int64()) for c in columns[:2]), *(pa.array(c, pa.int32()) for c in columns[2:])],
                    ["id", "anchor", "content", "start", "size"],
                )

    return docs.mapInArrow(run, "id long, anchor long, content long, start int, size int")


def _windows(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """(window, id, start): every window of the given blocks, read from the texts."""
    wanted = blocks.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes = Words(batch.column(1).slice(i, 1)).hashes
                starts = [np.arange(b["start"], b["start"] + b["size"] - WINDOW + 1) for b in batch.column(2)[i].as_py()]
                starts = np.unique(np.concatenate(starts))
                window = runs(hashes, starts, starts + WINDOW).view(np.int64)
                ids = np.full(len(starts), batch.column(0)[i].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(ids), pa.array(starts, pa.int32())], ["window", "id", "start"])

    return docs.join(wanted, "id").mapInArrow(run, "window long, id long, start int")


def duplicate_spans(docs: DataFrame) -> DataFrame:
    """(id, start, size): spans of words that an earlier document also has.
    ``docs`` holds (id, text), ids unique and not null.  Spans may overlap."""
    blocks = stored(_blocks(docs), "blocks")
    met = blocks.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    blocks = stored(blocks.join(met.select("anchor"), "anchor"), "shared-blocks")
    # `content` covers the anchor, so rows are dealt by it alone: a passage that
    # stands in many different surroundings doesn't gather in one task.
    reference = blocks.groupBy("content").agg(F.min("id").alias("first"), F.min("anchor").alias("anchor"))
    differing = reference.groupBy("anchor").agg((F.count("*") > 1).alias("differs"))
    reference = stored(reference.join(differing, "anchor").select("content", "first", "differs"), "reference")
    factored = stored(blocks.select("content", "id", "start", "size").join(reference, "content"), "factored")
    factors = factored.where("id > first").select("id", "start", "size")

    windows = _windows(docs, factored.where("id = first and differs"))
    earliest = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    repeated = windows.join(earliest, "window").where("id > low").select("id", "start", F.lit(WINDOW).alias("size"))
    return factors.unionByName(repeated)


def parse(matches: list[dict]) -> Iterator[tuple[int, int]]:
    """The factors of a document, from left to right: the first word of each and
    the one after its last.  ``matches`` (start, size) come in order."""
    start = end = -1
    for match in matches:
        if match["start"] > end:
            if end > 0:
                yield start, end
            start = match["start"]
        end = max(end, match["start"] + match["size"])
    if end > 0:
        yield start, end


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove repeated passages: (doc_id, n_words, n_removed, kept_sha256), and
    the kept words as ``text`` with ``keep_text``.

    Kept words are joined by single spaces.  A null text has no words.  doc_id
    must be unique; a null one counts as the smallest.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    spans = duplicate_spans(texts).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"))
    fields = [("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    kinds = "id long, n_words long, n_removed long, kept_sha256 string"
    if keep_text:
        fields, kinds = [*fields, ("text", pa.string())], kinds + ", text string"

    def cut(doc_id: int, text: str | None, spans: list[dict] | None) -> tuple:
        words = (text or "").encode().split()  # bytes are split at ASCII white space only
        kept, at = [], 0
        for start, end in parse(spans or []):
            kept += words[at:start]
            at = end
        kept = b" ".join(kept + words[at:]) if spans else b" ".join(words)
        left = kept.count(b" ") + 1 if kept else 0
        row = doc_id, len(words), len(words) - left, hashlib.sha256(kept).hexdigest()
        return (*row, kept.decode()) if keep_text else row

    result = texts.join(spans, "id", "left").mapInArrow(by_row(cut, pa.schema(fields)), kinds)
    return result.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), *result.columns[1:])


def remove_repeats_at(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every landed document without repeated passages."""
    return remove_repeats(landed(spark, folder, "documents"))
