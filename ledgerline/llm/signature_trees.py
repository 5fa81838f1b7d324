"""Signature trees: which sets can be alike at all.

A set's signature is a bitmap with a bit for every hash of its members, and its
``spare``, the number of members that share a bit with another one.  Two sets
have at most as many members in common as their bitmaps have bits, plus the
smaller spare.  A node of a tree holds the bitmaps of its sets combined by OR,
the range of their sizes and their greatest spare, so the same sum bounds what
any set below one node can have in common with any set below another.  Two
trees are walked together from their roots, and pairs of nodes whose sets can't
be alike, or are all joined already, are left with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1024
#: Children of a node, pairs of nodes opened together, sets in a tree, rows in a task's group.
FAN, OPENED, TREE_SETS, GROUP_ROWS = 16, 128, 4096, 50_000
#: Pairs of which the most promising are picked together.
PICKED = 1 << 17


def signatures(sets: list[np.ndarray]) -> pa.Array:
    """The bitmap of every set of 64-bit hashes."""
    sizes = [len(s) for s in sets]
    bits = np.zeros((len(sets), BITS), bool)
    if sum(sizes):
        places = np.concatenate(sets) >> np.uint64(64 - BITS.bit_length() + 1)
        bits[np.repeat(np.arange(len(sets)), sizes), places.astype(np.int64)] = True
    return pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())


class Nodes:
    """Sets, or nodes of sets: combined bitmaps, size ranges, greatest spares
    and the component that all belong to (-1: several)."""

    def __init__(self, bitmaps: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray, component: np.ndarray):
        self.bitmaps, self.low, self.high, self.spare, self.component = bitmaps, low, high, spare, component

    @classmethod
    def of_sets(cls, bitmaps: np.ndarray, sizes: np.ndarray, component: np.ndarray) -> Nodes:
        return cls(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64), component)

    def __len__(self) -> int:
        return len(self.low)

    def parents(self) -> Nodes:
        """Every ``FAN`` neighbours under one node."""
        at = np.arange(0, len(self), FAN)
        least, most = np.minimum.reduceat(self.component, at), np.maximum.reduceat(self.component, at)
        return Nodes(
            np.bitwise_or.reduceat(self.bitmaps, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.spare, at), np.where(least == most, least, -1),
        )

    def common(self, i: np.ndarray, other: Nodes, j: np.ndarray) -> np.ndarray:
        """The most that a set below ``i`` can share with one below ``j``."""
        bits = np.bitwise_count(self.bitmaps[i] & other.bitmaps[j]).sum(axis=1, dtype=np.int64)
        bits += np.minimum(self.spare[i], other.spare[j])
        return np.minimum(bits, np.minimum(self.high[i], other.high[j]))

    def possible(self, i: np.ndarray, other: Nodes, j: np.ndarray, like: int) -> np.ndarray:
        """Whether sets of different components below both can be alike."""
        apart = (self.component[i] != other.component[j]) | (self.component[i] < 0)
        # common >= like% of the union, where the union is both sizes less what is common
        return apart & ((100 + like) * self.common(i, other, j) >= like * (self.low[i] + other.low[j]))


def walk(ours: Nodes, theirs: Nodes | None, like: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of sets that can be alike: of ``ours`` with ``theirs``, or
    with each other."""
    levels = [(ours, ours if theirs is None else theirs)]
    while max(map(len, levels[-1])) > FAN:
        one, other = levels[-1]
        above = one.parents()
        levels.append((above, above if theirs is None else other.parents()))
    i, j = np.indices([len(x) for x in levels[-1]]).reshape(2, -1)
    waiting = [(len(levels) - 1, i, j)]
    steps = np.indices((FAN, FAN)).reshape(2, -1)
    while waiting:
        level, i, j = waiting.pop()
        one, other = levels[level]
        if theirs is None:
            keep = i <= j if level else i < j
            i, j = i[keep], j[keep]
        keep = one.possible(i, other, j, like)
        i, j = i[keep], j[keep]
        if not level:
            yield i, j
            continue
        below = levels[level - 1]
        for start in range(0, len(i), OPENED):
            x, y = ((side[start : start + OPENED, None] * FAN + step).ravel() for side, step in zip((i, j), steps))
            inside = (x < len(below[0])) & (y < len(below[1]))
            waiting.append((level - 1, x[inside], y[inside]))


def _best(nodes: tuple[Nodes, Nodes], pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs, the most promising one for each set on either side."""
    i, j = (np.concatenate(x) for x in zip(*pairs))
    promise = nodes[0].common(i, nodes[1], j) / (nodes[0].low[i] + nodes[1].low[j])
    order = np.argsort(-promise, kind="stable")
    chosen = np.union1d(*(order[np.unique(side[order], return_index=True)[1]] for side in (i, j)))
    return i[chosen], j[chosen]


def candidates(members: DataFrame, like: int, best: bool = False) -> DataFrame:
    """Distinct pairs (a, b) of doc_ids that share a ``band``, belong to different
    components and can be alike by ``like`` percent.

    ``members`` is a stored table (band, doc_id, component, size, signature).
    With ``best``, only the most promising partners of each document come out,
    so that the result grows with the documents even where all are alike.  Bands
    of more than ``TREE_SETS`` documents are dealt into trees of about that
    size, and every pair of trees is a piece of work of its own.
    """
    schema = "a long, b long"
    trees = members.groupBy("band").agg(F.ceil(F.count("*") / TREE_SETS).alias("trees"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("trees"))
    dealt = members.join(trees, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    work = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    groups = max(1, members.count() // GROUP_ROWS)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("work", "ascending"), ("own", "ascending"), ("component", "ascending"), ("size", "ascending")])
        ids, component, sizes, work, own = (rows[c].to_numpy() for c in ("doc_id", "component", "size", "work", "own"))
        bitmaps = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
        sets = Nodes.of_sets(bitmaps, sizes, component)
        starts = np.flatnonzero(np.diff(work, prepend=work[0] - 1))
        found = [np.empty((0, 2), np.int64)]

        def part(at: slice) -> Nodes:
            return Nodes(*(x[at] for x in (sets.bitmaps, sets.low, sets.high, sets.spare, sets.component)))

        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            cut = start + int(np.searchsorted(own[start:end], own[start], side="right"))
            one = part(slice(start, cut))
            other = None if cut == end else part(slice(cut, end))
            offsets, pairs = (start, start if other is None else cut), []
            for pair in walk(one, other, like):
                pairs.append(pair)
                if best and sum(len(i) for i, _ in pairs) > PICKED:
                    pairs = [_best((one, other or one), pairs)]
            if pairs:
                i, j = _best((one, other or one), pairs) if best else (np.concatenate(x) for x in zip(*pairs))
                found.append(np.stack([ids[i + offsets[0]], ids[j + offsets[1]]], axis=1))
        pairs = np.sort(np.concatenate(found), axis=1)
        pairs = np.unique(pairs, axis=0)
        return pa.table({"a": np.ascontiguousarray(pairs[:, 0]), "b": np.ascontiguousarray(pairs[:, 1])})

    dealt = dealt.select("doc_id", "component", "size", "signature", "own", work.alias("work"))
    return dealt.groupBy(F.pmod("work", F.lit(groups)).alias("group")).applyInArrow(compare, schema).distinct()
