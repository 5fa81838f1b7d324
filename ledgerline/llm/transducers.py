"""Weighted acyclic automata that map phrases to counts.

A phrase is a row of up to ``width`` 64-bit word labels, filled up with zeros.
Phrases with the same beginning share the states of that beginning, and every
state carries the count of the phrase that ends there (0: none does).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def summed(phrases: np.ndarray, counts: np.ndarray, group: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct phrases in order, with the sum of their counts.  With ``group``,
    phrases are told apart and ordered by their group first."""
    keys = [phrases[:, i] for i in reversed(range(phrases.shape[1]))] + ([] if group is None else [group])
    order = np.lexsort(keys)
    changed = np.zeros(len(order), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= np.diff(key[order]) != 0
    at = np.flatnonzero(changed)
    sums = np.add.reduceat(counts[order], at) if len(at) else counts[:0]
    first = order[at]
    return (phrases[first], sums) if group is None else (phrases[first], sums, group[first])


class Transducer:
    """Arcs by depth: the state each one leaves (by its place in the depth
    above), its label and the count of the phrase that ends with it.  Arcs are
    sorted by state and label."""

    def __init__(self, phrases: np.ndarray, counts: np.ndarray):
        """From sorted distinct phrases.  Each phrase adds only the states after
        the words that it has in common with the one before it."""
        self.depths: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        branches = np.zeros(len(phrases), bool)  # differs from the phrase before
        branches[:1] = True
        state = np.zeros(len(phrases), np.int64)
        lengths = np.count_nonzero(phrases, axis=1)
        for depth in range(phrases.shape[1]):
            labels = phrases[:, depth]
            branches[1:] |= np.diff(labels) != 0
            new = branches & (lengths > depth)
            reached = np.cumsum(new) - 1
            weights = np.zeros(int(new.sum()), np.int64)
            ends = lengths == depth + 1
            weights[reached[ends]] = counts[ends]
            self.depths.append((state[new], labels[new], weights))
            state = reached

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a count, and their counts."""
        width = len(self.depths)
        found, counts = [np.empty((0, width), np.uint64)], [np.empty(0, np.int64)]
        paths = np.zeros((1, width), np.uint64)
        for depth, (sources, labels, weights) in enumerate(self.depths):
            paths = paths[sources]
            paths[:, depth] = labels
            found.append(paths[weights > 0])
            counts.append(weights[weights > 0])
        return np.concatenate(found), np.concatenate(counts)

    def compose(self, phrases: np.ndarray) -> np.ndarray:
        """The counts of other phrases (0: unknown), found by following all of
        them through the automaton together, word by word."""
        found, state = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        alive, lengths = np.ones(len(phrases), bool), np.count_nonzero(phrases, axis=1)
        for depth, (sources, labels, weights) in enumerate(self.depths[: phrases.shape[1]]):
            if not len(labels):
                break
            known, rank = np.unique(labels, return_inverse=True)
            arcs = sources * len(known) + rank
            wanted = np.searchsorted(known, phrases[:, depth]).clip(max=len(known) - 1)
            alive &= known[wanted] == phrases[:, depth]
            wanted += state * len(known)
            state = np.searchsorted(arcs, wanted).clip(max=len(arcs) - 1)
            alive &= arcs[state] == wanted
            ends = alive & (lengths == depth + 1)
            found[ends] = weights[state[ends]]
        return found

    def dump(self) -> bytes:
        sizes = np.array([len(self.depths)] + [len(labels) for _, labels, _ in self.depths], "<i8")
        columns = zip(*self.depths)
        kinds = ("<i4", "<u8", "<i8")
        return sizes.tobytes() + b"".join(np.concatenate(c).astype(kind).tobytes() for c, kind in zip(columns, kinds))

    @classmethod
    def load(cls, data: bytes) -> Transducer:
        made = cls.__new__(cls)
        depths = int(np.frombuffer(data, "<i8", 1)[0])
        sizes = np.frombuffer(data, "<i8", depths, 8)
        total, at, columns = int(sizes.sum()), 8 * (depths + 1), []
        for kind, width in (("<i4", 4), ("<u8", 8), ("<i8", 8)):
            columns.append(np.split(np.frombuffer(data, kind, total, at), np.cumsum(sizes)[:-1]))
            at += total * width
        made.depths = list(zip(*columns))
        return made


def union(transducers: Iterable[Transducer]) -> Transducer:
    """One automaton for the phrases of all, adding up their counts."""
    phrases, counts = zip(*(t.phrases() for t in transducers))
    return Transducer(*summed(np.concatenate(phrases), np.concatenate(counts)))
