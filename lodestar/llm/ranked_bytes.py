"""Byte-level encoding and decoding with a file of ranks, in two tiers.

Most words of a text are in the vocabulary as a whole. A minimal perfect hash finds them:
it sends every entry to a slot of its own in a table without gaps, so one look at one slot
tells whether a word is an entry. Words that are not are merged from their bytes: a heap
holds the neighbouring pairs that are entries, lowest rank first and leftmost on ties, and
links between the bytes tell what is next to what after each merge.

A rank file has a base64-coded byte string and its rank, which is its id, on each line.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from lodestar.llm.byte_pairs import WORD
from lodestar.llm.workers import map_batches

RANKS = "byte_bpe_multi_50k.tiktoken"
#: entries that share a displacement, on average
PER_BUCKET = 2
CACHED_WORDS = 400_000
#: texts are encoded together up to so many characters, so few are held in Python at once
SLICE_CHARS = 4_000_000
_FACTOR = 0x9E3779B97F4A7C15


def rank_path(path: str | None = None) -> str:
    """``path``, or the default rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: ``len(keys)`` slots, one key each.

    Keys fall into buckets. Each bucket, the fullest first, gets the first displacement
    that sends its keys to free slots; those with one key get the slots that are left.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(n // PER_BUCKET + 1)]
        for at, key in enumerate(keys):
            h = xxhash.xxh64_intdigest(key)
            buckets[h % len(buckets)].append((h, at))
        shifts, slots_of = [0] * len(buckets), [-1] * n
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        single = next((i for i, b in enumerate(order) if len(buckets[b]) < 2), len(order))
        for b in order[:single]:
            hashes, shift, slots = [h for h, _ in buckets[b]], 0, [0, 0]
            while len(set(slots)) < len(slots) or any(slots_of[s] >= 0 for s in slots):
                shift += 1
                slots = [self._slot(h, shift) for h in hashes]
            shifts[b] = shift
            for slot, (_, at) in zip(slots, buckets[b], strict=True):
                slots_of[slot] = at
        free = [slot for slot, at in enumerate(slots_of) if at < 0]
        for b, slot in zip((b for b in order[single:] if buckets[b]), free, strict=True):
            shifts[b] = -1 - slot
            slots_of[slot] = buckets[b][0][1]
        #: which key each slot holds
        self.keys, self.shifts = np.array(slots_of), np.array(shifts)

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ shift * _FACTOR) * _FACTOR % 2**64 >> 32) % self.size

    def find(self, words: list[bytes]) -> np.ndarray:
        """For each word, the place of the only key that may equal it."""
        h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        shift = self.shifts[h % np.uint64(len(self.shifts))]
        mixed = (h ^ shift.astype(np.uint64) * np.uint64(_FACTOR)) * np.uint64(_FACTOR) >> np.uint64(32)
        return self.keys[np.where(shift < 0, -1 - shift, (mixed % np.uint64(self.size)).astype(np.int64))]


class RankedBytes:
    """Encodes and decodes texts by a rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            found = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in f if line.strip())}
        self.ranks, self.pieces, self.id_list = found, list(found), list(found.values())
        self.by_id = {rank: piece for piece, rank in found.items()}
        self.decimal = {rank: str(rank) for rank in self.by_id}
        self.byte_pairs = np.array([found.get(bytes(divmod(i, 256)), -1) for i in range(2**16)])
        self.hash = PerfectHash(self.pieces)
        # the ids of words met; when there are too many, only those met again move on
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, word: bytes, joined: list[int]) -> tuple[int, ...]:
        """The ids of a word that is no entry itself.

        ``joined`` has the rank of each byte together with the next one, -1 for none.
        """
        n, ranks = len(word), self.ranks
        rank_of, places = ranks.get, n.bit_length()
        place = (1 << places) - 1
        # links from the start of each symbol to those of the next and the one before
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # a symbol's start stands in the low bits, below the rank
        heap = [rank << places | i for i, rank in enumerate(joined) if rank >= 0]
        heapify(heap)
        joined.append(-1)
        while heap:
            lowest = heappop(heap)
            i = lowest & place
            if joined[i] != lowest >> places:  # one of the two has changed since
                continue
            middle = after[i]
            end = after[middle]
            after[i], joined[middle], joined[i] = end, -1, -1
            if end < n:
                before[end] = i
                if (rank := rank_of(word[i:after[end]], -1)) >= 0:
                    joined[i] = rank
                    heappush(heap, rank << places | i)
            if i:
                start = before[i]
                joined[start] = rank = rank_of(word[start:end], -1)
                if rank >= 0:
                    heappush(heap, rank << places | start)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i:after[i]]])
            i = after[i]
        return tuple(ids)

    def _learn(self, words: list[str]) -> None:
        data = [w.encode() for w in words]
        signs = np.frombuffer(b"".join(data), dtype=np.uint8).astype(np.int64)
        joined, start = self.byte_pairs[signs[:-1] << 8 | signs[1:]], 0
        for word, b, at in zip(words, data, self.hash.find(data).tolist(), strict=True):
            whole = self.pieces[at] == b
            self.known[word] = (self.id_list[at],) if whole else self.merge(b, joined[start:start + len(b) - 1].tolist())
            start += len(b)

    def encode(self, texts: list[str], words: regex.Pattern = WORD) -> list[list[int]]:
        """The ids of each text, cut into words by a pattern first."""
        cut = [words.findall(t) for t in texts]
        needed = set().union(*cut)
        if len(self.known) + len(needed) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        missing = needed - self.known.keys()
        again = missing & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        if new := list(missing - again):
            self._learn(new)
        return [list(chain.from_iterable(map(self.known.__getitem__, ws))) for ws in cut]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ids."""
        return b"".join(map(self.by_id.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> RankedBytes:
    """The codec of a rank file, built once per Python process."""
    return RankedBytes(path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of a few rows at a time; null texts are empty."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for row, t in enumerate(batch.column(1), 1):
            texts.append(t.as_py() or "")
            size += len(texts[-1])
            if size > SLICE_CHARS or row == batch.num_rows:
                yield batch.column(0).slice(start, len(texts)), texts
                texts, start, size = [], row, 0


def encode_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", ranks: str | None = None, words: str = WORD.pattern) -> DataFrame:
    """``key`` and the ids of each text as ``ids``; an empty array for a null or empty text.

    ``words`` is the pattern that cuts texts before merging. Rows with null or repeated
    keys are encoded like all others.
    """
    path = rank_path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _slices(batches):
            yield pa.RecordBatch.from_arrays([keys, pa.array(codec(path).encode(texts, regex.compile(words)), pa.list_(pa.int32()))], [key, "ids"])

    return map_batches(docs.select(key, text), run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, *, key: str = "doc_id", ids: str = "ids", ranks: str | None = None) -> DataFrame:
    """``key`` and the decoded ``bytes`` of each array of ids; null for null ids."""
    path = rank_path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if (x := v.as_py()) is None else codec(path).decode(x) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], [key, "bytes"])

    return map_batches(tokens.select(key, ids), run, f"`{key}` {tokens.schema[key].dataType.simpleString()}, bytes binary")


def round_trip(docs: DataFrame, *, key: str = "doc_id", text: str = "text", ranks: str | None = None, words: str = WORD.pattern) -> DataFrame:
    """Encode and decode each text and return digests: ``key, n_tokens, ids_sha256, decoded_sha256``.

    The ids are hashed as decimal numbers with commas between them. A null text is empty.
    """
    path = rank_path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _slices(batches):
            coded = codec(path).encode(texts, regex.compile(words))
            digests = [[sha256(",".join(map(codec(path).decimal.__getitem__, ids)).encode()).hexdigest() for ids in coded], [sha256(codec(path).decode(ids)).hexdigest() for ids in coded]]
            yield pa.RecordBatch.from_arrays([keys, pa.array(map(len, coded), pa.int64()), *[pa.array(d, pa.string()) for d in digests]],
                                             [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select(key, text), run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
