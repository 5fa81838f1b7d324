"""Words of many texts at once, as 64-bit hashes.

Words are what stands between ASCII white space.  A slice of an Arrow column is
one run of UTF-8 bytes, so its words are found and hashed with a few passes
over arrays instead of a loop over words.  Equal words have equal hashes in
every task; different ones differ but for a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Random but fixed values for the bytes, with and without A-Z as a-z.
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed together; longer runs are cut between words.
_STEP = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one to one)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Rolling:
    """Hashes of runs of an array, from sums weighted by powers."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, _powers(base, 1), _powers(base, 1)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values) + 1:
            self.up = _powers(self.base, len(values) + 1)
            self.down = _powers(pow(self.base, -1, 2**64), len(values) + 1)
        sums = np.zeros(len(values) + 1, _U)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


_bytes, _words = _Rolling(_BASE), _Rolling(0xD1342543DE82EF95)


class Words:
    """The words of a column of texts (null: none).

    ``hashes`` holds all words in order, ``starts`` and ``ends`` their places in
    ``data``, and the words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``.
    ``space`` marks the bytes that stand between words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, space: np.ndarray = SPACE):
        texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        whole = texts.buffers()[2]
        self.data = np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]] if whole is not None else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = ~space[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[offsets] = True
        before, after = np.append(False, inside[:-1])[: len(inside)], np.append(inside[1:], False)[: len(inside)]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        table = _LOWER if lower else _VALUES
        self.hashes = np.empty(len(self.starts), _U)
        first = 0
        while first < len(self.starts):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + _STEP, side="right")))
            at = self.starts[first]
            values = table[self.data[at : self.ends[last - 1]]]
            self.hashes[first:last] = _bytes(values, self.starts[first:last] - at, self.ends[first:last] - at)
            first = last


def runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``starts`` to ``ends`` (exclusive)."""
    return _words(hashes, starts, ends)
