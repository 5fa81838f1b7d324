"""Joining documents whose word n-grams are nearly the same.

A document is the set of its distinct runs of ``SHINGLE`` words, and documents
are linked where ``LIKE`` percent of both sets' union are common to them.

Documents are dealt into groups first: those that agree in the least members of
their sets under a few hash functions meet.  A pair at the threshold misses all
groups with a chance of less than one in a billion.  Within a group, signature
trees (:mod:`ledgerline.llm.signature_trees`) find the pairs that can be alike,
and full sets decide.

Equal sets are one document throughout.  A group of copies is joined through
its first and last document, by as many pairs as it has documents.  What is
still apart is joined to its most promising partners, and only the pairs that
remain possible after that are compared one by one.  No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shingles import confirmed, joined_by, ordered_pair, set_marks, shingle_sets
from ledgerline.llm.signature_trees import candidates, signatures
from ledgerline.llm.tables import landed, slices, stored
from ledgerline.llm.words import mixed

SHINGLE, LIKE = 3, 90
#: Groups of every document, and the least members that it takes to meet in one.
GROUPS, MINIMA = 20, 4
_FACTORS = mixed(np.arange(1001, 1001 + GROUPS * MINIMA, dtype=np.uint64)) | np.uint64(1)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """The groups of each non-empty set."""
    members, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    minima = np.stack([np.minimum.reduceat(members * factor, starts) for factor in _FACTORS], axis=1)
    bands = mixed(np.arange(GROUPS, dtype=np.uint64))[None, :]
    for i in range(MINIMA):
        bands = mixed(bands ^ minima[:, i::MINIMA])
    return bands.view(np.int64)


def described(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, size, set_a, set_b, bands, signature) of every text; equal sets
    have equal ``set_a`` and ``set_b``, and empty ones no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column(1), shingle)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands = [None] * len(sets)
                for i, band in zip(full, _bands([sets[i] for i in full]) if full else ()):
                    bands[i] = band
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), sizes, *set_marks(sets), pa.array(bands, pa.list_(pa.int64())), signatures(sets)],
                    ["doc_id", "size", "set_a", "set_b", "bands", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, size long, set_a long, set_b long, bands array<long>, signature binary"
    )


def join_similar(docs: DataFrame, shingle: int = SHINGLE, like: int = LIKE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to.  Texts are
    compared with A-Z in lower case; one of fewer than ``shingle`` words is a
    single n-gram, and one without words, or null, is linked with nothing.
    Rows that repeat a doc_id must repeat its text; they come out as often as
    they are there.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = stored(described(docs, shingle), "described")
    sets = known.where("size > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    first = sets.join(known.withColumnRenamed("doc_id", "first").drop("set_a", "set_b").dropDuplicates(["first"]), "first")
    first = stored(first.withColumnRenamed("first", "doc_id"), "distinct-sets")

    in_bands = first.select("doc_id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stored(in_bands.join(shared, "band"), "groups")

    # Everybody with the first and the last document of the group.
    hubs = members.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).where("doc_id <> hub")
    pairs = hubs.select(*ordered_pair(F.col("doc_id"), F.col("hub"))).distinct()
    sizes = first.select("doc_id", "size")
    pairs = pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    near = 100 * F.least("size_a", "size_b") >= like * F.greatest("size_a", "size_b")
    links = stored(confirmed(docs, stored(pairs.where(near).select("a", "b"), "pairs"), shingle, like), "links")
    groups = joined_by(links)

    for best in (True, False):
        placed = members.select("doc_id", "band").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        apart = placed.join(split.select("band"), "band").join(first.select("doc_id", "size", "signature"), "doc_id")
        more = stored(candidates(stored(apart, "apart"), like, best), "candidates")
        if more.isEmpty():
            break
        links = links.unionByName(stored(confirmed(docs, more, shingle, like), "more-links"))
        groups = joined_by(links)

    grouped = sets.join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    return known.select("doc_id", "size", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def join_similar_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all landed documents that have 90% of their three-word runs in common."""
    return join_similar(landed(spark, folder, "documents"))
