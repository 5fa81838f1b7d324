"""Collocations against brute-force counts, and their automata."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import collocations, transducers

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, lang string, text string, word string, n int, label string"


def brute_force(rows, least, best=2000, absorbed=100):
    words, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            found[lang or "und"].update(tuple(run[i : i + k]) for k in range(1, 6) for i in range(len(run) - k + 1))
    ranked = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {
            phrase[i:j]
            for phrase, a in candidates.items()
            for i in range(len(phrase))
            for j in range(i + 2, len(phrase) + 1)
            if j - i < len(phrase) and 100 * a >= absorbed * counts[phrase[i:j]]
        }
        rows = []
        for phrase in candidates.keys() - inside:
            a, n = counts[phrase], words[lang]
            score, k = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]], n))
        rows = enumerate(sorted(rows)[:best], 1)
        ranked += [(lang, rank, text.decode(), -a, left, right, n, -score) for rank, (score, a, text, left, right, n) in rows]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = ["the", "The", "of", "a", "ÉA", "漢字", "x-y", "red", "tape"] + [f"w{i}" for i in range(30)]
    said = lambda n: "".join(rng.choice(vocabulary) + rng.choice(["  ", " ", " ", " ", "\t", ", ", ".", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), said(rng.randint(0, 300))) for _ in range(60)]
    rows += [("en", "once upon a time there was red tape"), ("en", None), ("en", ""), ("de", " \t.,"), (None, "a a a a a a")] * 12
    return rows + [("und", said(30_000)), ("fr", "w" * 100_000)]


def frame(spark, rows):
    return spark.createDataFrame([(i, lang, text, "x", 7, "y") for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(4)


@pytest.mark.parametrize("least,best,absorbed", [(10, 2000, 100), (3, 15, 60)])
def test_phrases_match_brute_force(spark, rows, monkeypatch, least, best, absorbed):
    monkeypatch.setattr(collocations, "SHARD", 2000)  # several automata for each task
    got = collocations.collocations(frame(spark, rows), least=least, best=best, absorbed=absorbed)
    want = brute_force(rows, least, best, absorbed)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 30


def test_nothing_to_find(spark, rows):
    assert collocations.collocations(frame(spark, [])).count() == 0
    assert collocations.collocations(frame(spark, rows[-1:])).count() == 0


def test_automata_hold_and_add_up_counts():
    rng = np.random.default_rng(4)
    shards, want = [], Counter()
    for _ in range(5):
        phrases = rng.integers(1, 6, (200, 4)).astype(np.uint64)
        phrases[np.arange(4) >= rng.integers(1, 5, 200)[:, None]] = 0
        want.update(map(tuple, phrases.tolist()))
        shards.append(transducers.Transducer(*transducers.summed(phrases, np.ones(200, np.int64))))
    whole = transducers.union(transducers.Transducer.load(shard.dump()) for shard in shards)
    phrases, counts = whole.phrases()
    assert dict(zip(map(tuple, phrases.tolist()), counts.tolist())) == want
    asked = np.indices((7,) * 4).reshape(4, -1).T.astype(np.uint64)
    asked = asked[[0 not in row[: np.count_nonzero(row)] and row.any() for row in asked]]
    assert whole.compose(asked).tolist() == [want[tuple(row)] for row in asked.tolist()]
