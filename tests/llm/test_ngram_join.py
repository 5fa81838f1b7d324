"""The n-gram join and its signature trees against brute force."""

import random
import re

import numpy as np
import pytest

from ledgerline.llm import ngram_join, signature_trees

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, size string, component int, band string"


def shingles(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
    return runs or ({tuple(words)} if words else set())


def brute_force(rows, like=90):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: {i} for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= like * len(sets[i] | sets[j]) and group[i] is not group[j]:
                group[i] |= group[j]
                for member in group[i]:
                    group[member] = group[i]
    return {i: (len(sets[i]), min(group[i])) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(prose(rng.randint(1, 150))) for _ in range(40)]
    for size in (25, 100, 400):  # families of copies on both sides of the threshold
        base = prose(size)
        for _ in range(25):
            changed = list(base)
            for at in rng.sample(range(size), rng.randint(0, max(1, size // 35))):
                changed[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    texts += [texts[50], texts[50].upper(), None, "", " \n", "one", "ONE", "one two", "one two three", "ha " * 900, "ha " * 901, " ".join(prose(20_000))]
    return [(i * 5 - 20, text) for i, text in enumerate(texts)]


def joined(spark, rows, **options):
    frame = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA).repartition(3)
    return ngram_join.join_similar(frame, **options).collect()


def test_groups_match_brute_force(spark, rows, monkeypatch):
    want = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in joined(spark, rows)} == want
    assert len({c for _, c in want.values()}) < len(want) - 30
    monkeypatch.setattr(signature_trees, "TREE_SETS", 5)  # groups of several trees
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in joined(spark, rows)} == want


def test_repeated_rows_and_no_rows(spark, rows):
    assert joined(spark, []) == []
    again = joined(spark, rows[:45] + rows[:45])
    assert len(again) == 90 and {r.doc_id: (r.n_shingles, r.component_id) for r in again} == brute_force(rows[:45])


def test_chains_are_one_group(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(i, " ".join(words[i * 8 : i * 8 + 200])) for i in (0, 5, 1, 6, 2, 7, 3, 8, 4, 9)]
    assert {r.component_id for r in joined(spark, rows)} == {0}


def test_trees_leave_out_no_pair_that_can_be_alike():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[: 200 - k], rng.integers(0, 2**63, k).astype(np.uint64)])) for k in rng.integers(0, 60, 90)]
    bitmaps = np.frombuffer(b"".join(signature_trees.signatures(sets).to_pylist()), np.uint64).reshape(len(sets), -1)
    component = np.sort(rng.integers(0, 30, len(sets)))
    nodes = signature_trees.Nodes.of_sets(bitmaps, np.array([len(s) for s in sets]), component)
    pairs = {(int(a), int(b)) for i, j in signature_trees.walk(nodes, None, 80) for a, b in zip(i, j)}
    alike = set()
    for i, one in enumerate(sets):
        for j in range(i + 1, len(sets)):
            common = len(np.intersect1d(one, sets[j]))
            if component[i] != component[j] and 100 * common >= 80 * (len(one) + len(sets[j]) - common):
                alike.add((i, j))
    assert alike and alike <= pairs and len(pairs) < 90 * 89 // 3
