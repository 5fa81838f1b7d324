"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is cut by the split pattern, and each piece is merged on its own:
while some pair of neighbouring tokens has a rank, the pair of the lowest
rank, leftmost first, becomes one token.

The queue of pairs has one bucket per rank, holding positions in a linked list
of tokens, and a bitmap over the buckets with a second bitmap over its words.
Finding the first set bit twice gives the next rank, whatever the length of
the piece, and entries whose pair has changed since are skipped.  Pieces of
any length are therefore merged in near-linear time.

Texts hold far more short pieces than long ones, so the short pieces that a run
of texts needs for the first time share one queue: a bucket then holds
positions of many pieces, and each visit merges one pair in every piece that
waits there.  Pieces don't interact, so their tokens are the same either way.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.tables import landed, slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_SHIFT, WORD_MASK = 8, 255  # 256 ranks to a word of the bitmap
#: Pieces remembered with their ids, and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Pieces handled together, which bounds the memory for a long text.
RUN = 1_000_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from a table with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, get = len(piece), ranks.get
    end = list(range(1, n + 1))  # of the token that starts here; its neighbour starts there
    before = list(range(-1, n))
    pair = [get(piece[at : at + 2]) for at in range(n)]  # rank of a token with its neighbour
    pair[n - 1 :] = [None]
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    summary = 0
    waiting = range(n)
    while True:
        for at in waiting:
            rank = pair[at]
            if rank is None:
                continue
            if rank in buckets:
                heapq.heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                word = rank >> WORD_SHIFT
                words[word] = words.get(word, 0) | 1 << (rank & WORD_MASK)
                summary |= 1 << word
        if not summary:
            break
        word = (summary & -summary).bit_length() - 1
        bits = words[word]
        rank = (word << WORD_SHIFT) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heapq.heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
        waiting = ()
        if pair[at] != rank:  # it has merged since, or its neighbour has
            continue
        gone = end[at]
        after = end[at] = end[gone]
        pair[gone] = None
        if after < n:
            before[after] = at
            pair[at] = get(piece[at : end[after]])
        else:
            pair[at] = None
        left = before[at]
        if left >= 0:
            pair[left] = get(piece[left:after])
            waiting = (left, at)
        else:
            waiting = (at,)
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : end[at]]])
        at = end[at]
    return out


class PairRanks:
    """Ranks of pairs of neighbouring tokens, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values(), default=0) + 1  # stands for "no token" and for "no rank"
        pairs = {
            ranks[token[:cut]] * (self.none + 1) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(self.keys)
        self.keys = np.append(self.keys[order], np.iinfo(np.int64).max)
        self.values = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], self.none)
        self.bytes = np.array([ranks.get(bytes([i]), self.none) for i in range(256)])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * (self.none + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.values[at], self.none)


def merge_together(pieces: list[bytes], ranks: PairRanks) -> list[bytes]:
    """The ids of each piece as little-endian unsigned 32-bit integers; one
    queue serves all pieces."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    n, none = len(data), ranks.none
    stops = np.cumsum([len(piece) for piece in pieces])
    owner = np.repeat(np.arange(len(pieces)), np.diff(stops, prepend=0))
    token = np.append(ranks.bytes[data], none)  # at n: beyond the end of a piece
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[stops - 1], before[np.append(0, stops[:-1])] = n, n
    pair = np.append(ranks(token[:n], token[after[:n]]), none)
    buckets: dict[int, list[np.ndarray]] = {}
    words: dict[int, int] = {}
    summary = 0
    waiting = np.flatnonzero(pair != none)
    while True:
        if len(waiting):
            rank = pair[waiting]
            order = np.argsort(rank, kind="stable")
            waiting, rank = waiting[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            for at, to, value in zip(cuts, cuts[1:] + [len(rank)], rank[cuts].tolist()):
                if value in buckets:
                    buckets[value].append(waiting[at:to])
                else:
                    buckets[value] = [waiting[at:to]]
                    word = value >> WORD_SHIFT
                    words[word] = words.get(word, 0) | 1 << (value & WORD_MASK)
                    summary |= 1 << word
        if not summary:
            break
        word = (summary & -summary).bit_length() - 1
        bits = words[word]
        rank = (word << WORD_SHIFT) + (bits & -bits).bit_length() - 1
        words[word] = bits = bits & (bits - 1)
        if not bits:
            summary &= summary - 1
        at = buckets.pop(rank)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[pair[at] == rank]  # the others have merged since, or their neighbours have
        if not len(at):
            waiting = at
            continue
        first = np.diff(owner[at], prepend=-1) != 0
        later, at = at[~first], at[first]  # leftmost first: a piece's other pairs of this rank wait
        gone = after[at]
        after[at] = right = after[gone]
        before[right] = at
        token[at], token[gone], pair[gone] = rank, none, none
        left = before[at]
        pair[at] = ranks(token[at], token[right])
        pair[left] = ranks(token[left], token[at])
        pair[n] = none
        waiting = np.concatenate([later, at, left])
        waiting = waiting[pair[waiting] != none]
    kept = token[:n] != none
    ids, stops = token[:n][kept].astype("<u4").tobytes(), (np.cumsum(kept)[stops - 1] * 4).tolist()
    return [ids[at:to] for at, to in zip([0, *stops], stops)]


class Codec:
    """Encodes and decodes texts.  The memory of pieces is bounded."""

    def __init__(self, lines: bytes, split: str = SPLIT):
        self.ranks = read_ranks(lines)
        self.pairs = PairRanks(self.ranks)
        self.tokens = np.empty(self.pairs.none, dtype=object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge the short pieces that aren't remembered, all together."""
        new = [p for p in {*pieces}.difference(self.known) if len(p) <= REMEMBERED_CHARS]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = [p for p in {*pieces} if len(p) <= REMEMBERED_CHARS]
        if new:
            self.known.update(zip(new, merge_together([p.encode() for p in new], self.pairs)))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, bytes]]:
        """The ids of texts as little-endian unsigned 32-bit integers: one or
        more runs for each text, each with the text's place in the list."""
        waiting, held = [], 0
        for i, text in enumerate(texts):
            pieces = iter(self.split.findall(text)) if len(text) <= RUN else (m.group() for m in self.split.finditer(text))
            while True:
                run = list(islice(pieces, RUN))
                waiting.append((i, run))
                held += len(run)
                if held >= RUN:
                    yield from self._flush(waiting)
                    waiting, held = [], 0
                if len(run) < RUN:
                    break
        yield from self._flush(waiting)

    def _flush(self, waiting: list[tuple[int, list[str]]]) -> Iterator[tuple[int, bytes]]:
        self.learn(piece for _, run in waiting for piece in run)
        known, ranks = self.known, self.ranks
        for i, run in waiting:
            yield i, b"".join([known.get(p) or np.array(merge(p.encode(), ranks), "<u4").tobytes() for p in run])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def encode_texts(docs: DataFrame, ranks: bytes, keep: str = "digests") -> DataFrame:
    """Encode every text and decode it again.

    ``ranks`` is the content of a rank table.  With ``keep="digests"`` the
    result is (doc_id, n_tokens, ids_sha256, decoded_sha256); with
    ``keep="ids"`` it is (doc_id, token_ids).  A null text counts as empty and
    has no tokens.  Other columns of ``docs`` are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: its size doesn't depend on the texts
    digests = keep == "digests"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(table.value)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                texts = part.column(1).fill_null("").to_pylist()
                if digests:
                    sums = [(hashlib.sha256(), hashlib.sha256()) for _ in texts]
                    counts = [0] * len(texts)
                    for i, ids in codec.encode(texts):
                        counts[i] += len(ids) // 4
                        sums[i][0].update(ids)
                        sums[i][1].update(codec.decode(ids))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(counts, pa.int64()), *(pa.array([x[k].hexdigest() for x in sums]) for k in (0, 1))],
                        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                    )
                else:
                    found = [[] for _ in texts]
                    for i, ids in codec.encode(texts):
                        found[i].append(ids)
                    lists = [np.frombuffer(b"".join(x), "<i4") for x in found]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    kinds = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "doc_id long, token_ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, kinds)


def rank_table(path: str | None = None) -> bytes:
    """The content of a rank table; by default the multilingual one of the
    folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every landed document."""
    return encode_texts(landed(spark, folder, "documents"), rank_table())
