"""Abusive texts, found by a weighted finite-state pattern grammar.

Words alone say little: an insult may be denied or quoted, some insults are also
ordinary words, and a verb of harm is a threat only if somebody aims it at
someone.  Small machines read a clause word by word and rewrite what they
recognise: negation, reported speech, emphasis, targets, insults and threats.
Composed into one transition table, they give each match a reading, such as a
plain or a denied insult.  The clauses' weights are combined as independent
evidence.

A match weighs as much as its reading or its word, whichever is less.  Insults
differ between languages and communities, so the grammar also accepts word stems
learned from labelled texts: stems that many distinct abusive texts use and
almost no other.  Labelled texts also settle the weights of readings and words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.minhash import near_duplicate_groups
from ledgerline.llm.tables import by_row, landed, stored

INSULTS = """
    idiot moron stupid loser pathetic worthless disgusting scum imbecile
    dumm idioten trottel abschaum versager widerlich
    imbécile crétin connard abruti
    estúpido imbécil idiota asqueroso
""".split()
#: Insults that are mostly ordinary words.
ORDINARY = "trash clown ordure basura".split()
THREATS = "kill hurt beat shoot stab burn destroy töten umbringen schlagen tuer frapper matar golpear".split()
#: Whom a threat comes from, and whom an insult or a threat is aimed at.
AGENTS = "i i'll we we'll ich wir je nous yo nosotros".split()
TARGETS = "you he him she her they them du dich dir ihr euch sie tu toi te vous il elle tú usted ustedes él ella".split()
NEGATIONS = "not never no nobody isn't aren't nicht kein keine nie pas jamais ne nunca jamás".split()
REPORTS = "said says called wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
EMPHASIS = "such utter absolute".split()

#: How many words a negation reaches, and a threat's target may be away.
REACH = 3
#: Readings of a match and their weights before any labelled text is seen.
READINGS = {
    "aimed insult": 0.9, "insult": 0.8, "denied insult": 0.3, "reported insult": 0.4, "ordinary word": 0.3,
    "threat": 0.8, "denied threat": 0.2, "harm": 0.3,
}
#: One ordinary word never decides alone, whatever the labelled texts say.
ORDINARY_MOST = 0.6
#: The weight of a word of the lists above before any labelled text is seen.
WORD = 0.8
#: As many labelled texts as a weight set beforehand stands for.
PRIOR = 4
#: Stems are the first letters of words, in these numbers, or whole words.
STEM_LETTERS = (4, 5, 6)
#: A learned stem occurs in so many abusive texts at least, and in at most this share as many others.
STEM_TEXTS, STEM_OTHERS = 6, 0.05

TOKEN = re.compile(r"[^\W\d_]+(?:'(?:t|ll))?|[.!?;:\n]")
BREAKS = frozenset(".!?;:\n")

#: Symbols of words, and of what the machines make of them.
_SYMBOLS = {
    word: symbol
    for symbol, words in {
        "target": TARGETS, "agent": AGENTS, "not": NEGATIONS, "report": REPORTS, "such": EMPHASIS,
        "harm verb": THREATS, "ordinary word": ORDINARY, "insult": INSULTS,
    }.items()
    for word in words
}
#: A machine: (state, symbol) -> (next state, symbol that takes its place).  What isn't listed stays.
Machine = dict[tuple[int, str], tuple[int, str]]
ALPHABET = ["", *dict.fromkeys(_SYMBOLS.values()), *READINGS, "denied harm verb"]


def within(mark: str, changes: dict[str, str], reach: int = REACH) -> Machine:
    """Rewrites symbols by ``changes`` up to ``reach`` words after ``mark``.  Its
    state is the number of words left."""
    return {
        (left, symbol): (reach if symbol == mark else max(0, left - 1), changes.get(symbol, symbol) if left else symbol)
        for left in range(reach + 1)
        for symbol in ALPHABET
    }


def after(mark: str, changes: dict[str, str]) -> Machine:
    """Rewrites symbols by ``changes`` anywhere after ``mark``."""
    return {
        (seen, symbol): (int(seen or symbol == mark), changes.get(symbol, symbol) if seen else symbol)
        for seen in (0, 1)
        for symbol in ALPHABET
    }


def composed(machines: list[Machine]) -> list[dict[str, tuple[int, str]]]:
    """One table for machines that read each other's output: for each state and
    symbol the next state and what the last machine makes of it.  It starts in
    state 0 and holds the states that can be reached."""
    start = (0,) * len(machines)
    numbers, waiting, table = {start: 0}, [start], []
    while len(table) < len(waiting):
        row = {}
        for symbol in ALPHABET:
            read, following = symbol, []
            for machine, state in zip(machines, waiting[len(table)]):
                state, read = machine[state, read]
                following.append(state)
            following = tuple(following)
            if following not in numbers:
                numbers[following] = len(numbers)
                waiting.append(following)
            row[symbol] = numbers[following], read
        table.append(row)
    return table


TABLE = composed(
    [
        within("such", {"ordinary word": "insult"}, reach=1),
        within("not", {"insult": "denied insult", "harm verb": "denied harm verb"}),
        after("report", {"insult": "reported insult"}),
        within("harm verb", {"target": "harm"}),
        within("denied harm verb", {"target": "denied threat"}),
        after("agent", {"harm": "threat"}),
        within("target", {"insult": "aimed insult"}),
        within("insult", {"target": "aimed insult"}),
    ]
)


@dataclass
class Grammar:
    """The composed machines with learned insult stems and weights."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=lambda: dict(READINGS))
    words: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[str, float]] = {}

    def _meaning(self, word: str) -> tuple[str, float]:
        """The symbol of a word and its own weight."""
        symbol, weight = _SYMBOLS.get(word, ""), self.words.get(word, WORD)
        if not symbol:
            stems = [word, *(word[:n] for n in STEM_LETTERS if len(word) > n)]
            weight = max((self.stems[stem] for stem in stems if stem in self.stems), default=0.0)
            symbol = "insult" if weight else ""
        if len(self.known) > 100_000:
            self.known.clear()
        self.known[word] = symbol, weight
        return symbol, weight

    def matches(self, text: str) -> list[tuple[str, float]]:
        """The weightiest reading of every clause that has one, and its weight."""
        known, words = self.known, TOKEN.findall(text.lower())
        meanings = [known[w] if w in known else self._meaning(w) for w in words]
        if not any(symbol in ("insult", "harm verb", "ordinary word") for symbol, _ in meanings):
            return []
        found, best, state, last = [], None, 0, 0.0
        for word, (symbol, weight) in zip([*words, "."], [*meanings, ("", 0.0)]):
            if word in BREAKS:
                if best:
                    found.append(best)
                best, state = None, 0
                continue
            if symbol in ("insult", "harm verb", "ordinary word"):
                last = weight
            state, reading = TABLE[state][symbol]
            if reading in self.weights:
                match = reading, min(self.weights[reading], last)
                best = match if best is None else max(best, match, key=lambda m: m[1])
        return found

    def readings(self, text: str) -> list[str]:
        """The reading of every matched clause, in order."""
        return [reading for reading, _ in self.matches(text)]

    def score(self, text: str | None) -> float:
        """How likely a text is abusive, from 0 to 1 (empty or null: 0)."""
        clean = 1.0
        for _, weight in self.matches(text or ""):
            clean *= 1 - weight
        return 1 - clean


def _once(labelled: DataFrame) -> DataFrame:
    """``labelled`` (text, toxic) with near copies of the same label counted
    once: of each group, the text with the least hash stays."""
    keyed = labelled.select(F.xxhash64("text").alias("doc_id"), "text", "toxic")
    texts = stored(keyed.select("doc_id", "text").dropDuplicates(["doc_id"]), "labelled-texts")
    groups = near_duplicate_groups(texts).select("doc_id", "component_id")
    first = keyed.select("doc_id", "toxic").distinct().join(groups, "doc_id").groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return texts.join(first, "doc_id").select("text", "toxic")


def _evidence(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of stems that set the abusive ones of ``labelled`` (text, toxic)
    apart, and of the listed words that occur there."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    once = _once(labelled).select("toxic", words.alias("words"))

    def starts(letters: int) -> Column:
        longer = F.filter("words", lambda w: F.length(w) > letters)
        return F.transform(longer, lambda w: F.substring(w, 1, letters))

    whole = F.filter("words", lambda w: F.length(w) >= min(STEM_LETTERS))
    stems = F.array_distinct(F.concat(whole, *map(starts, STEM_LETTERS)))
    counts = once.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("abusive"), F.sum(1 - F.col("toxic")).alias("others")
    )
    chosen = (F.col("abusive") >= STEM_TEXTS) & (F.col("others") <= STEM_OTHERS * F.col("abusive"))
    stems, words = {}, {}
    for r in counts.where(chosen | F.col("stem").isin(list(_SYMBOLS))).collect():  # at most the stems of a bounded sample
        if r.stem in _SYMBOLS:
            words[r.stem] = (r.abusive + PRIOR * WORD) / (r.abusive + r.others + PRIOR)
        else:
            stems[r.stem] = r.abusive / (r.abusive + r.others)
    return stems, words


def learn_grammar(docs: DataFrame, labels: DataFrame, most_texts: int = 10_000) -> Grammar:
    """A grammar fitted to labelled texts.

    ``labels`` holds (doc_id, toxic), 0 or 1; rows with a null are ignored.  At
    most ``most_texts`` of them, chosen by a hash of doc_id, are used.  Without
    labelled texts the built-in words and weights stand.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    # The sample's ids are few by the bound above, whatever the corpus.
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").select("text", "toxic"), "labelled")
    stems, words = _evidence(labelled)
    grammar = Grammar(stems, words=words)

    schema = pa.schema([("toxic", pa.int32()), ("reading", pa.string())])

    def best(text: str, toxic: int) -> tuple:
        return toxic, max(grammar.readings(text), key=READINGS.get, default=None)

    seen = labelled.mapInArrow(by_row(best, schema), "toxic int, reading string").where("reading is not null")
    for row in seen.groupBy("reading").agg(F.sum("toxic").alias("abusive"), F.count("*").alias("texts")).collect():
        grammar.weights[row.reading] = (row.abusive + PRIOR * READINGS[row.reading]) / (row.texts + PRIOR)
    grammar.weights["ordinary word"] = min(ORDINARY_MOST, grammar.weights["ordinary word"])
    return grammar


def score_texts(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score) for every row; a null text scores as an empty one."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return by_row(lambda doc_id, text: (doc_id, grammar.score(text)), schema)(batches)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            keep = [grammar.score(text.as_py()) < threshold for text in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def landed_grammar(spark: SparkSession, docs: DataFrame, folder: str) -> Grammar:
    """A grammar learned from the landed labels that aren't held out."""
    labels = landed(spark, folder, "labels")
    return learn_grammar(docs, labels.where(~is_held_out(F.col("doc_id"))))


def score_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Score every landed document: (doc_id, held_out, score, predicted)."""
    docs = landed(spark, folder, "documents")
    return score_texts(docs, landed_grammar(spark, docs, folder)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
