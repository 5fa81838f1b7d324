"""Document fingerprints from closed syncmers.

Of all runs of ``K`` bytes, a closed syncmer is one whose least inner run of
``S`` bytes (by hash) lies at its start or its end.  Whether a run is chosen
depends on nothing outside it, so an edit changes only the anchors it touches,
and at least one anchor begins in every ``K - S`` bytes.

A fingerprint keeps the anchors with the smallest hashes, each with its place
in the text.  Two texts are compared by the anchors that both keep, counting
those that moved by the same distance: text that was shifted as a whole still
matches, the same phrases in another order don't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import landed

K, S = 16, 8
#: Anchors that a fingerprint keeps, and bytes of text looked at together.
KEPT, STEP = 64, 1 << 20
#: How far matched anchors may drift from the common shift: bytes, and share of the text.
DRIFT, DRIFT_SHARE = 64, 0.05
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _inner(data: np.ndarray) -> np.ndarray:
    """A hash of the S = 8 bytes that start at each position."""
    value = data[: len(data) - S + 1].astype(np.uint64)
    for i in range(1, S):
        value |= data[i : len(data) - S + 1 + i].astype(np.uint64) << np.uint64(8 * i)
    return _mixed(value)


def _anchors(data: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and places of the closed syncmers of ``data``."""
    inner = _inner(data)
    span = K - S + 1  # inner runs of a run of K bytes
    least, width = inner, 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first, last = inner[: len(least)], inner[span - 1 :]
    at = np.flatnonzero((first == least) | (last == least))
    value = _mixed(first[at] ^ (last[at] << np.uint64(1)) ^ inner[at + S]) >> np.uint64(32)
    return value, at + offset


def fingerprint(text: str) -> str:
    """Up to ``KEPT`` anchors as ``hash.place`` in hex, in the order of their
    hashes, after the text's length.  A short text is led by zeros, so that its
    first characters are anchors too; the empty text has none."""
    data = np.frombuffer(text.encode(), np.uint8)
    if 0 < len(data) < 4 * K:
        data = np.concatenate([np.zeros(K - 3, np.uint8), data])
    values, places = np.empty(0, np.uint64), np.empty(0, np.int64)
    for start in range(0, max(1, len(data) - K + 1), STEP):
        part = data[start : start + STEP + K - 1]
        if len(part) >= K:
            found = _anchors(part, start)
            values, places = np.append(values, found[0]), np.append(places, found[1])
            values, first = np.unique(values, return_index=True)  # the earliest place of each
            values, places = values[:KEPT], places[first[:KEPT]]
    if not len(values) and len(data):  # under three bytes
        values, places = [int.from_bytes(hashlib.sha256(data).digest()[:4], "big")], [0]
    return " ".join([f"{len(data):x}", *(f"{v:x}.{p:x}" for v, p in zip(values, places))])


def likeness(one: str, other: str) -> float:
    """The share of two fingerprinted texts that is alike, from 0 to 1, judged
    by the smallest anchors of both: twice those that both have at a common
    shift, over the anchors of either side added up.  Equal texts give 1."""
    if one == other:
        return 1.0
    (size, *a), (other_size, *b) = one.split(" "), other.split(" ")
    left, right = ({int(v, 16): int(p, 16) for v, p in (x.split(".") for x in side)} for side in (a, b))
    # A full fingerprint knows the anchors of its text up to its greatest only.
    known = min([max(side) for side in (left, right) if len(side) == KEPT], default=1 << 32)
    together = [v for v in {*left, *right} if v <= known]
    shifts = np.sort([right[v] - left[v] for v in together if v in left and v in right])
    if not len(shifts):
        return 0.0
    drift = DRIFT + DRIFT_SHARE * max(int(size, 16), int(other_size, 16))
    most = (np.searchsorted(shifts, shifts + drift, side="right") - np.arange(len(shifts))).max()
    return 2.0 * float(most) / (len(together) + float(most))


def with_tail_of(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + other[:cut]


def fingerprint_documents(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of all texts, and how they hold up to an edit.

    The next document is the one with the next smaller doc_id (after the
    smallest, the greatest); the edit replaces a text's last third by the start
    of the next document.  Returns (doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next).  Null texts count
    as empty; rows that repeat a doc_id follow each other in any order.  Rows
    without a doc_id come after the smallest; with nothing else in the table, the
    last of them is its own next document.

    Rows are dealt by ranges of doc_id.  The last row of each range also goes
    to the following one, so no task needs another's rows.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    cuts, greatest = rows.agg(F.percentile_approx("doc_id", shares, max(10_000, 5 * ranges)), F.max("doc_id")).first()
    cuts = sorted(set((cuts or [])[:-1]))  # ids of the table, which stay whole numbers
    cuts = [c for c in cuts if greatest is None or c < greatest]
    above = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    in_cuts = F.col("doc_id").isin(cuts) if cuts else F.lit(False)
    following = F.when(in_cuts, above + 1).when(F.col("doc_id") == F.lit(greatest), 0)
    dealt = rows.select(
        "doc_id", "text", F.explode(F.array(F.struct(above.alias("part"), F.lit(False).alias("lent")), F.struct(following.alias("part"), F.lit(True).alias("lent")))).alias("to")
    ).select("doc_id", "text", "to.*").where("part is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[int, tuple[str, str]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                out = []
                for doc_id, text, part, lent in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    own = fingerprint(text)
                    if not lent:
                        other, next_print = before.get(part, (text, own))
                        edited = with_tail_of(text, other)
                        changed = own if edited == text else fingerprint(edited)
                        digest = hashlib.sha256(edited.encode()).hexdigest()
                        out.append((doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, next_print)))
                    before = {part: (text, own)}
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
        + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    # A range starts with the row it was lent, which has the smallest doc_id
    # there except in the first range, where it has the greatest.
    return (
        dealt.repartitionById(len(cuts) + 1, F.col("part"))
        .sortWithinPartitions("part", F.col("lent").desc(), "doc_id")
        .mapInArrow(
            run,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def fingerprint_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every landed document."""
    return fingerprint_documents(landed(spark, folder, "documents"))
