"""Phrases whose words stand together far more often than by chance.

Every shard of texts counts its phrases and stores them, sorted, as a weighted
acyclic automaton.  Automata are cut by ranges of their first two words; those
of one range are united, adding up their counts, and phrases that are too rare
are dropped.  The counts of a phrase's parts come from composing the parts with
the automata of their ranges.

A phrase is never more frequent than a part of it.  So words are counted first,
then pairs of frequent words, then longer phrases of frequent pairs, and what a
shard counts stays small.  Words are told apart by 64-bit labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.members import Members
from ledgerline.llm.tables import landed, slices, stored
from ledgerline.llm.transducers import Transducer, summed, union
from ledgerline.llm.words import Words

#: Bytes that end a piece of text, and bytes between words.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\v\f\r"]] = True
BETWEEN = ENDS.copy()
BETWEEN[[0x20, 0x09]] = True
#: Bytes of text per vectorised step, phrases per automaton of a shard, and words of the corpus per range.
STEP, SHARD, RANGE_WORDS = 4 << 20, 4_000_000, 4_000_000
LEAST_RANGES = 64
_U = np.uint64


def _code(lang: str) -> int:
    return zlib.crc32(lang.encode())


def _joined(key: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The key of a phrase with one more word."""
    return ((key << _U(21)) | (key >> _U(43))) ^ label


def _key(lang: Column, labels: Column) -> Column:
    """The same key of a whole phrase in Spark."""
    turned = lambda key: F.shiftleft(key, 21).bitwiseOR(F.shiftrightunsigned(key, 43))
    return F.aggregate(labels, F.crc32(lang.cast("binary")), lambda key, label: turned(key).bitwiseXOR(label))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")


class _Slice:
    """Words of a slice of (lang, text): lower-cased, with their language's
    place in ``langs`` and the number of the piece they stand in."""

    def __init__(self, part: pa.RecordBatch):
        self.words = Words(part.column(1), lower=True, space=BETWEEN)
        langs = part.column(0).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        text = np.repeat(np.arange(part.num_rows), np.diff(self.words.bounds))
        self.lang = langs.indices.to_numpy()[text].astype(np.int64)
        ends = np.cumsum(ENDS[self.words.data], dtype=np.int32)[self.words.starts]
        starts_piece = np.zeros(len(text), bool)
        starts_piece[1:] = (np.diff(text) != 0) | (np.diff(ends) != 0)
        self.piece = np.cumsum(starts_piece)
        self.codes = np.array([_code(lang) for lang in self.langs] or [0], _U)


def _gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased texts of words."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    found = data[at]
    upper = (found >= 65) & (found <= 90)
    found = np.where(upper, found + 32, found).astype(np.uint8)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(found.tobytes()))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, label, count) of all words; a row without a word counts all
    word occurrences of its language."""
    names = ["lang", "word", "label", "count"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", STEP):
                here = _Slice(part)
                _, first, counts = np.unique(_joined(here.codes[here.lang], here.words.hashes), return_index=True, return_counts=True)
                langs = pa.array(here.langs, pa.string())
                texts = _gathered(here.words.data, here.words.starts[first], here.words.ends[first])
                labels = here.words.hashes[first].view(np.int64)
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(here.lang[first])), texts, pa.array(labels), pa.array(counts)], names)
                n = len(here.langs)
                totals = pa.array(np.bincount(here.lang, minlength=n))
                yield pa.RecordBatch.from_arrays([langs, pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()), totals], names)

    rows = _texts(docs).mapInArrow(run, "lang string, word string, label long, count long")
    return rows.groupBy("lang", "word", "label").agg(F.sum("count").alias("count"))


def phrase_counts(docs: DataFrame, frequent: Members, known: int, lengths: range, ranges: int, least: int) -> DataFrame:
    """(lang, labels, count) of the phrases of ``lengths`` words that occur at
    least ``least`` times and whose parts of ``known`` words are all frequent."""
    width = max(lengths)

    def shard(langs: list[str], found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        phrases, lang = (np.concatenate(x) for x in zip(*found))
        part = _joined(phrases[:, 0], phrases[:, 1]) % _U(ranges)
        phrases, counts, group = summed(phrases, np.ones(len(phrases), np.int64), lang * ranges + part.astype(np.int64))
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        cuts = zip(starts, np.append(starts[1:], len(group)))
        automata = [Transducer(phrases[a:b], counts[a:b]).dump() for a, b in cuts]
        named = [langs[i] for i in (group[starts] // ranges).tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(named, pa.string()), pa.array(group[starts] % ranges), pa.array(automata, pa.binary())], ["lang", "range", "automaton"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, found, size = {}, [], 0
        for batch in batches:
            for part in slices(batch, "text", STEP):
                here = _Slice(part)
                labels, piece, n = here.words.hashes, here.piece, len(here.piece)
                if n < lengths[0]:
                    continue
                key = here.codes[here.lang]
                for i in range(known):
                    key = _joined(key[: n - i], labels[i:])
                ok = frequent.holds(key)  # of the part that starts at each word
                places = np.array([langs.setdefault(lang, len(langs)) for lang in here.langs])
                for length in lengths:
                    starts = np.flatnonzero(
                        np.logical_and.reduce([ok[i : n - length + 1 + i] for i in range(length - known + 1)])
                        & (piece[: n - length + 1] == piece[length - 1 :])
                    ) if n >= length else np.empty(0, np.int64)
                    phrases = np.zeros((len(starts), width), _U)
                    for i in range(length):
                        phrases[:, i] = labels[starts + i]
                    found.append((phrases, places[here.lang[starts]]))
                    size += len(starts)
                if size >= SHARD:
                    yield from shard(list(langs), found)
                    found, size = [], 0
        if size:
            yield from shard(list(langs), found)

    def unite(automata: pa.Table) -> pa.Table:
        whole = union(Transducer.load(a.as_py()) for a in automata.column("automaton"))
        phrases, counts = whole.phrases()
        phrases, counts = phrases[counts >= least], counts[counts >= least]
        labels = [row[row != 0].view(np.int64) for row in phrases]
        lang = pa.array([automata.column("lang")[0].as_py()] * len(labels), pa.string())
        return pa.table([lang, pa.array(labels, pa.list_(pa.int64())), pa.array(counts)], ["lang", "labels", "count"])

    shards = _texts(docs).mapInArrow(count, "lang string, range long, automaton binary")
    return shards.groupBy("lang", "range").applyInArrow(unite, "lang string, labels array<long>, count long")


def part_counts(parts: DataFrame, phrases: DataFrame, ranges: int) -> DataFrame:
    """``parts`` (lang, part and other columns) with ``part_count``: the counts
    that ``phrases`` (lang, labels, count) hold for them."""
    schema = parts.schema.add("part_count", "long")

    def ranged(frame: DataFrame, labels: str) -> DataFrame:
        return frame.withColumn("range", F.pmod(F.xxhash64("lang", F.slice(labels, 1, 2)), F.lit(ranges)))

    def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
        rows = np.zeros((len(column), width), _U)
        for row, labels in zip(rows, column):
            labels = labels.values.to_numpy().view(_U)
            row[: len(labels)] = labels
        return rows

    def compose(wanted: pa.Table, known: pa.Table) -> pa.Table:
        if not wanted.num_rows:
            return pa.table({name: [] for name in schema.names}).cast(empty)
        width = max(pa.compute.max(pa.compute.list_value_length(c)).as_py() or 1 for c in (wanted["part"], known["labels"]))
        automaton = Transducer(*summed(matrix(known["labels"], width), known["count"].to_numpy()))
        found = automaton.compose(matrix(wanted["part"], width))
        return wanted.select(schema.names[:-1]).append_column("part_count", pa.array(found))

    empty = to_arrow_schema(schema)
    return (
        ranged(parts, "part").groupBy("lang", "range").cogroup(ranged(phrases, "labels").groupBy("lang", "range")).applyInArrow(compose, schema)
    )


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``best`` phrases of every language of ``docs`` (lang, text):
    (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases of
    2 to ``longest`` words within a piece count with all their occurrences, and
    take part from ``least`` occurrences (``a``).  A phrase cut in two scores
    ``1000 a n / (l r)``, rounded down: ``n`` words in the language, ``l`` and
    ``r`` occurrences of the parts.  Its lowest-scoring cut counts.  Phrases
    within a longer one that has ``absorbed`` percent of their occurrences are
    left out.  Ties go to the more frequent phrase, then to the smaller text.

    A null language is ``und``, a null text is empty, and repeated rows count
    as often as they are there.  Other columns are ignored.
    """
    docs = docs.select("lang", "text")
    everything = word_counts(docs)
    words = stored(everything.where((F.col("count") >= least) | F.col("word").isNull()), "word-counts")
    totals = words.where("word is null").select("lang", F.col("count").alias("n"))
    words = words.where("word is not null")
    ranges = max(LEAST_RANGES, (totals.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS)

    single = words.select("lang", F.array("label").alias("labels"), "count")
    frequent = lambda phrases: Members(phrases.select(_key(F.col("lang"), F.col("labels")).alias("key")), "key")
    phrases = stored(phrase_counts(docs, frequent(single), 1, range(2, 3), ranges, least), "pair-counts")
    if longest > 2:
        longer = phrase_counts(docs, frequent(phrases), 2, range(3, longest + 1), ranges, least)
        phrases = phrases.unionByName(stored(longer, "phrase-counts"))

    size = F.size("labels")
    cuts = phrases.select("lang", "labels", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(True).alias("left"), F.slice("labels", 1, F.col("k")).alias("part")),
                    F.struct(F.lit(False).alias("left"), F.slice("labels", F.col("k") + 1, size - F.col("k")).alias("part")))
    parts = cuts.select("*", F.explode(sides).alias("side")).select("lang", "labels", "a", "k", "side.*")
    # Single words join their counts: a frequent word is a part of too many phrases for one range.
    of_one = parts.where(F.size("part") == 1).withColumn("label", F.col("part")[0])
    of_one = of_one.join(words.select("lang", "label", F.col("count").alias("part_count")), ["lang", "label"]).select(*parts.columns, "part_count")
    counted = stored(part_counts(parts.where(F.size("part") > 1), phrases, ranges).unionByName(of_one), "part-counts")

    within = counted.where((F.size("part") == size - 1) & (F.size("part") > 1) & (100 * F.col("a") >= absorbed * F.col("part_count")))
    within = within.select("lang", F.col("part").alias("labels")).distinct()
    score = F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (
        counted.groupBy("lang", "labels", "a", "k")
        .agg(F.max(F.when(F.col("left"), F.col("part_count"))).alias("l"), F.max(F.when(~F.col("left"), F.col("part_count"))).alias("r"))
        .join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "labels", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .join(within, ["lang", "labels"], "left_anti")
    )
    spelled = (
        scored.select("lang", "labels", F.posexplode("labels").alias("place", "label"))
        .join(words.select("lang", "label", "word"), ["lang", "label"])
        .groupBy("lang", "labels").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", "labels", F.concat_ws(" ", "words.word").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (
        scored.join(spelled, ["lang", "labels"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations_at(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of every language of all landed documents."""
    return collocations(landed(spark, folder, "documents"))
