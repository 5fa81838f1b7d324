"""Groups of near-duplicate texts, found with b-bit MinHash.

A text is the set of its distinct runs of ``SHINGLE`` words.  Texts are linked
where the sets have at least ``LIKE`` percent of their union in common, and
linked texts form a group.

1.  Each set gets ``ROWS * BANDS`` minima under different hash functions.
    Texts that agree in all minima of a band are candidates: at the threshold,
    a pair is missed with a chance of about 5 in a million.
2.  Of every minimum two low bits are kept, packed into a few numbers.
    Counting equal pairs of bits, less what agrees by accident, estimates how
    alike two sets are, and drops candidates that are five standard deviations
    below the threshold.
3.  The rest are confirmed on their full sets.

Texts with equal sets are one candidate.  The texts of a band are not paired
with each other: each is compared with the first and the last of them, which
joins a large group of copies by as many pairs as it has texts.  Where texts of
a band are still apart then, signature trees rule out what can't be alike.  Each
text meets its most promising partners of other groups first, and only pairs
that remain possible and apart after that are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shingles import confirmed, joined_by, ordered_pair, set_marks, shingle_sets
from ledgerline.llm.signature_trees import candidates, signatures
from ledgerline.llm.tables import landed, slices, stored
from ledgerline.llm.words import mixed

SHINGLE, LIKE = 5, 75
ROWS, BANDS = 4, 32
#: An estimate below this can't belong to a pair at the threshold, but for a chance of about 3 in ten million.
LEAST_ESTIMATE = 0.52
_FACTORS = mixed(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima of non-empty sets."""
    shingles, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    minima = np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS], axis=1)
    bands = mixed(np.arange(BANDS, dtype=np.uint64))[None, :]
    for row in range(ROWS):
        bands = mixed(bands ^ minima[:, row::ROWS])
    low = (minima >> np.uint64(32)) & np.uint64(3)
    packed = np.bitwise_or.reduce(low.reshape(len(sets), -1, 32) << np.arange(0, 64, 2, dtype=np.uint64), axis=2)
    return bands.view(np.int64), packed.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, bits, signature) of every text;
    equal sets have equal ``set_a`` and ``set_b``.  Empty sets have no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column(1), SHINGLE)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands, bits = [None] * len(sets), [None] * len(sets)
                if full:
                    for i, band, packed in zip(full, *_sketch([sets[i] for i in full])):
                        bands[i], bits[i] = band, packed
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *set_marks(sets),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(bits, pa.list_(pa.int64())),
                        signatures(sets),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>, signature binary"
    )


def estimate(bits: Column, other: Column) -> Column:
    """Estimated likeness of two sets from their packed low bits."""

    def different(place: int) -> Column:
        changed = F.get(bits, F.lit(place)).bitwiseXOR(F.get(other, F.lit(place)))
        either = changed.bitwiseOR(F.shiftrightunsigned(changed, 1)).bitwiseAND(F.lit(0x5555555555555555))
        return F.bit_count(either)

    agreeing = 1 - sum((different(i) for i in range(1, ROWS * BANDS // 32)), different(0)) / float(ROWS * BANDS)
    return (agreeing - 0.25) / 0.75  # two unequal minima agree in two bits one time in four


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id of the document's group, and
    ``kept`` marks that document.  A document without words is alone.  doc_id
    must be unique.  An empty table gives an empty result.
    """
    known = stored(sketches(docs), "sketches")
    sets = known.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    attached = known.select(F.col("doc_id").alias("first"), "n_shingles", "bands", "bits", "signature")
    first = stored(sets.join(attached, "first").withColumnRenamed("first", "doc_id"), "sets")
    bits = first.select("doc_id", "bits")
    members = first.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stored(members.join(shared, "band"), "bands")

    hubs = members.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).where("doc_id <> hub")
    pairs = hubs.select(*ordered_pair(F.col("doc_id"), F.col("hub"))).distinct()

    def likely(pairs: DataFrame) -> DataFrame:
        """The (a, b) whose estimate doesn't rule them out."""
        for end in "ab":
            pairs = pairs.join(bits.toDF(end, f"bits_{end}"), end)
        return stored(pairs.where(estimate(F.col("bits_a"), F.col("bits_b")) >= LEAST_ESTIMATE).select("a", "b"), "likely")

    links = stored(confirmed(docs, likely(pairs), SHINGLE, LIKE), "links")
    groups = joined_by(links)
    for best in (True, False):
        placed = members.select("doc_id", "band").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        described = first.select("doc_id", F.col("n_shingles").alias("size"), "signature")
        apart = stored(placed.join(split.select("band"), "band").join(described, "doc_id"), "apart")
        more = likely(candidates(apart, LIKE, best))
        if more.isEmpty():
            break
        links = links.unionByName(stored(confirmed(docs, more, SHINGLE, LIKE), "more-links"))
        groups = joined_by(links)

    grouped = sets.join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return known.select("doc_id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all landed documents."""
    return near_duplicate_groups(landed(spark, folder, "documents"))
