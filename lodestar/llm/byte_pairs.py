"""Byte-pair encoding and decoding with a given vocabulary file.

The pairs of neighbouring symbols in a word are the leaves of a segment tree that holds
the lowest rank below each node, the leftmost one on ties. The root is the next merge.
A merge changes three leaves, each updated on its way up, so a word of n bytes takes
n log n steps even if it is a whole text without a space. Short words, nearly all there
are, go through the same steps many at a time as rows of NumPy arrays.

The vocabulary is a JSON file of byte-level pairs as the ``tokenizers`` library writes
it; encoded texts equal that library's, ``add_special_tokens=False``. A special token's
string within a text becomes that token.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lodestar.llm.workers import map_batches

VOCABULARY = "byte_bpe_50k.json"
#: how words are cut before merging: contractions, runs of letters, digits or other signs
#: with the blank before them, and white space
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = 1 << 62
CACHED_WORDS = 400_000
#: words of up to so many bytes are merged together
SHORT = 32


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is printable
    Latin-1, else the next one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs(dict):
    """Encodes and decodes texts. As a dict, it remembers the ids of words seen lately,
    as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        ids, letters = data["model"]["vocab"], _byte_letters()
        self.pieces = {i: bytes(letters[c] for c in piece) for piece, i in ids.items()}
        self.symbols = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.pieces |= {i: t.encode() for t, i in self.special.items()}
        self.update({t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()})
        keys = np.array([(a << 20) | b for a, b in self.ranks])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.fromiter(self.ranks.values(), dtype=np.int64)[order]
        self.merged_ids, self.byte_ids = np.array(self.merged), np.array(self.symbols)
        self.special_re = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.symbols[b] for b in word]
        n, ranks = len(symbols), self.ranks
        if n < 2:
            return symbols
        half = 1 << (n - 2).bit_length()
        # a leaf is rank * n + position, so the least one is the leftmost of the lowest rank
        tree = [NONE] * (2 * half)
        for i in range(n - 1):
            if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None:
                tree[half + i] = rank * n + i
        for i in range(half - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (least := tree[1]) != NONE:
            rank, i = divmod(least, n)
            gone = after[i]
            symbols[i], symbols[gone] = self.merged[rank], -1
            after[i] = right = after[gone]
            if right < n:
                before[right] = i
            left = before[i]
            changed = [(gone, NONE)] if gone < n - 1 else []
            for at, nxt in ((i, right), (left, i)):
                if at >= 0:
                    rank = ranks.get((symbols[at], symbols[nxt])) if nxt < n else None
                    changed.append((at, NONE if rank is None else rank * n + at))
            for at, value in changed:
                at += half
                if tree[at] == value:
                    continue
                tree[at] = value
                while at > 1:
                    other = tree[at ^ 1]
                    at >>= 1
                    value = other if other < value else value
                    if tree[at] == value:
                        break
                    tree[at] = value
        return [s for s in symbols if s >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of equal length, one step of all words at a time."""
        n, m = len(words[0]), len(words)
        half = max(2, 1 << (n - 1).bit_length())
        symbols = np.full((m, half + 1), -1)  # the last column stands for "no neighbour"
        symbols[:, :n] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)].reshape(m, n)
        place = np.arange(half)
        tree = np.full((m, 2 * half), NONE)
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, half:] = np.where(ranks == NONE, NONE, ranks * half + place)
        level = half
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, half + 2), half), (m, 1))
        before = np.tile(np.arange(-1, half), (m, 1))
        rows = np.arange(m)
        while len(rows := rows[tree[rows, 1] != NONE]):
            rank, i = np.divmod(tree[rows, 1], half)
            gone = after[rows, i]
            right, left = after[rows, gone], before[rows, i]
            symbols[rows, i], symbols[rows, gone] = self.merged_ids[rank], -1
            after[rows, i], before[rows, right] = right, i
            nodes = [half + i, half + np.where(left < 0, i, left), half + np.minimum(gone, half - 1)]
            tree[rows, nodes[2]] = NONE
            for at, a, b in ((left, left, i), (i, i, right)):
                rank = self._rank(symbols[rows, a], symbols[rows, b])
                tree[rows, half + np.where(at < 0, i, at)] = np.where(rank == NONE, NONE, rank * half + at)
            while nodes[0][0] > 1:
                nodes = [n >> 1 for n in nodes]
                for n in nodes:
                    tree[rows, n] = np.minimum(tree[rows, 2 * n], tree[rows, 2 * n + 1])
        flat, ends = symbols[symbols >= 0].astype("<u4").tobytes(), np.cumsum((symbols >= 0).sum(axis=1) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts = [self.special_re.split(t) if self.special_re else [t] for t in texts]
        cut = [[[p] if p in self.special else WORD.findall(p) for p in ps] for ps in parts]
        needed = {w for ps in cut for words in ps for w in words}
        if len(self) + len(needed) > CACHED_WORDS:
            self.clear()
            self.update({t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()})
        short: dict[int, dict[str, bytes]] = defaultdict(dict)
        for w in needed - self.keys():
            if len(b := w.encode()) <= SHORT:
                short[len(b)][w] = b
            else:
                self[w] = np.array(self.merge(b), dtype="<u4").tobytes()
        for group in short.values():
            self.update(zip(group, self.merge_short(list(group.values()))))
        return [np.frombuffer(b"".join([self[w] for words in ps for w in words]), dtype="<u4") for ps in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairs:
    """The codec of a vocabulary file, built once per Python process."""
    return BytePairs(path)


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so few texts are held in Python at once."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def encode_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``key`` and the ids of each text as ``ids`` (an empty array for a null text)."""
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = [x.astype(np.int32) for x in codec(path).encode([t or "" for t in part.column(1).to_pylist()])]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), run, f"`{key}` {kind}, ids array<int>")


def decode_ids(tokens: DataFrame, *, key: str = "doc_id", ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """``key`` and the decoded ``text`` of each array of ids; null ids give a null text."""
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (x := v.as_py()) is None else codec(path).decode(np.array(x, dtype=np.int64)) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    kind = tokens.schema[key].dataType.simpleString()
    return map_batches(tokens.select(key, ids), run, f"`{key}` {kind}, text string")


def round_trip(docs: DataFrame, *, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encode and decode each text and return digests: ``key, n_tokens, ids_sha256, decoded_sha256``.

    The ids are hashed as little-endian unsigned 32-bit integers, the text as UTF-8.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            ids = codec(path).encode([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array([sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                 pa.array([sha256(codec(path).decode(x).encode()).hexdigest() for x in ids], pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
