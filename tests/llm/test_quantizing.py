"""Vector codes against a brute-force version in plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from ledgerline.llm import quantizing

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, code int, error string"


def brute_force(rows, parts, entries, rounds):
    usable = [
        (i, label, [max(-(2**60), min(2**60, math.floor(256 * x))) for x in vector])
        for i, vector, label in rows
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    width = -(-max(len(v) for _, _, v in usable) // parts)
    usable = sorted(((i, v + [0] * (width * parts - len(v)), label) for i, label, v in usable), key=lambda r: r[:2])
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [list(book) for book in zip(*(cut(v) for _, v, _ in usable[:entries]))]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for book, column in zip(books, zip(*(cut(v) for _, v, _ in usable))):
            members = {}
            for part in column:
                members.setdefault(nearest(part, book)[1], []).append(part)
            for i, group in members.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found, by_label = [], {}
    for i, v, label in usable:
        chosen = [nearest(part, book) for part, book in zip(cut(v), books)]
        error = sum(d for d, _ in chosen)
        by_label[label] = by_label.get(label, 0) + error
        found.append((i, "".join(f"{e:02x}" for _, e in chosen), error, label))
    long = lambda x: x if x < 2**63 else None
    return sorted(((i, code, long(e), long(by_label[label]), digest) for i, code, e, label in found), key=repr)


def table(spark, rows):
    # More columns, with the names of the result's.
    return spark.createDataFrame([(i, v, label, "x", 1, "y") for i, v, label in rows], SCHEMA).repartition(3)


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [(i * 7, [rng.gauss(0, 0.3) for _ in range(12)], rng.choice([1, 2, None])) for i in range(400)]
    rows += [rows[3], rows[3], (9000, None, 1), (9001, [1.0, None], 1), (9002, [float("nan")] * 12, 1), (9003, [float("-inf")] * 12, 2)]
    return rows + [(9004, [0.5] * 5, 2), (9005, [], 2), (9006, [-0.001] * 12, None), (9007, [-0.001] * 12, None)]


def test_codes_match_brute_force(spark, rows):
    assert found(quantizing.quantized(table(spark, rows), parts=4, entries=16)) == brute_force(rows, 4, 16, 2)
    assert found(quantizing.quantized(table(spark, rows[:5]), parts=5, entries=16)) == brute_force(rows[:5], 5, 16, 2)


def test_components_of_any_size(spark, rows):
    large = rows[:40] + [(-1, [3e5] * 12, 1), (-2, [2.0**50] * 12, 3), (-3, [1e300] * 12, 4), (5000, [-1e300] * 12, 4)]
    assert found(quantizing.quantized(table(spark, large), parts=4, entries=8)) == brute_force(large, 4, 8, 2)


def test_no_usable_vector(spark, rows):
    assert found(quantizing.quantized(table(spark, []))) == found(quantizing.quantized(table(spark, rows[402:406]))) == []


def test_cells_never_change_the_nearest_entry(monkeypatch):
    monkeypatch.setattr(quantizing, "CELLS", 50)  # tasks forget cells again and again
    rng = np.random.default_rng(2)
    for spread in (1, 40, 5000):
        entries = rng.integers(-spread, spread + 1, (64, 3))
        grid = quantizing.Grid(entries)
        for _ in range(3):
            parts = rng.integers(-2 * spread, 2 * spread + 1, (500, 3))
            distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
            best, least = grid.nearest(parts)
            assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
