"""Document probabilities from all segmentations of their words into subwords.

A word, with the blank before it, is a lattice: every piece of an existing vocabulary
that fits somewhere in it is an edge. The forward recursion adds up, in log space, the
probabilities of all paths. The vocabulary file orders its pieces but has no
probabilities, so these start from that order and are fitted to the training words by
expectation maximisation.

Every training word is one more edge, over the whole word: it has its relative frequency
less a discount, and what the discounts free goes to the paths of pieces. With the end of
the text as a token, all texts together have at most probability one.

Lattices are evaluated once per distinct word, in Spark tasks; words then bring their
scores to the documents by a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.byte_pairs import codec, vocabulary_path
from lodestar.llm.text import lower_ascii, words
from lodestar.llm.workers import map_batches
from lodestar.session import write_table

FITTING_ROUNDS = 2
#: bytes from which on a word is worked on alone, all its places at once
LONG_WORD = 256
#: words that make up more than this share of all, so fewer than its inverse, are sent to all
#: executors; the others are joined
FREQUENT_SHARE = 1 / 200_000
#: stands for the end of a text; no word contains a blank
END = " "
_BASE = np.uint64(0x100000001B3)


def _path_sums(places: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log probability of all paths from place 0 to each place, over edges in any order."""
    order = np.argsort(ends, kind="stable")
    starts, weights = starts[order], weights[order]
    first = np.searchsorted(ends[order], np.arange(places + 1)).tolist()
    sums = np.zeros(places)
    for j in range(1, places):
        into = slice(first[j], first[j + 1])
        sums[j] = np.logaddexp.reduce(sums[starts[into]] + weights[into])
    return sums


class Lattice:
    """Pieces with their log probabilities."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        begun = {}  # what some piece begins with, and the number of the piece if it is one
        for n, p in enumerate(pieces):
            key = 0
            for b in p:
                key = (key * int(_BASE) + b + 1) % 2**64
                begun.setdefault(key, -1)
            begun[key] = n
        keys, ids = np.fromiter(begun.keys(), np.uint64, len(begun)), np.fromiter(begun.values(), np.int64, len(begun))
        order = np.argsort(keys)
        self.keys, self.ids, self.weights = keys[order], ids[order], weights
        self.longest = max(map(len, pieces))

    def _found(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece with each key (-1: none), and whether any piece begins with it."""
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        begun = self.keys[at] == key
        return np.where(begun, self.ids[at], -1), begun

    def edges(self, text: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """Per span of equally long words, one in each row: piece ids and log probabilities."""
        out = {}
        for i in range(text.shape[1]):
            key = np.zeros(len(text), dtype=np.uint64)
            for j in range(i + 1, min(text.shape[1], i + self.longest) + 1):
                key = key * _BASE + text[:, j - 1] + np.uint64(1)
                ids, begun = self._found(key)
                if not begun.any():
                    break
                if (ids >= 0).any():
                    out[i, j] = np.maximum(ids, 0), np.where(ids >= 0, self.weights[ids], -np.inf)
        return out

    def edges_of(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece id of every edge of one word, found at all places at once."""
        at, key, out = np.arange(len(word)), np.zeros(len(word), dtype=np.uint64), []
        for n in range(1, self.longest + 1):
            inside = at + n <= len(word)
            at, key = at[inside], key[inside]
            key = key * _BASE + word[at + n - 1] + np.uint64(1)
            ids, begun = self._found(key)
            out.append((at[ids >= 0], at[ids >= 0] + n, ids[ids >= 0]))
            at, key = at[begun], key[begun]
            if not len(at):
                break
        starts, ends, ids = map(np.concatenate, zip(*out))
        return starts, ends, ids

    def forward(self, text: np.ndarray, edges: dict | None = None) -> list[np.ndarray]:
        """Log probability of all paths to each place; the last is the word's."""
        edges = self.edges(text) if edges is None else edges
        sums = [np.zeros(len(text))]
        for j in range(1, text.shape[1] + 1):
            sums.append(np.logaddexp.reduce([sums[i] + edges[i, j][1] for i in range(max(0, j - self.longest), j) if (i, j) in edges], axis=0))
        return sums

    def score(self, text: np.ndarray) -> np.ndarray:
        """Log probability of equally long words, one in each row."""
        if text.shape[1] <= LONG_WORD:
            return self.forward(text)[-1]
        found = []
        for word in text:
            starts, ends, ids = self.edges_of(word)
            found.append(_path_sums(len(word) + 1, starts, ends, self.weights[ids])[-1])
        return np.array(found)

    def expected(self, text: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all words and their paths."""
        n, used = text.shape[1], np.zeros(len(self.weights))
        if n > LONG_WORD:
            for word in text:
                starts, ends, ids = self.edges_of(word)
                before = _path_sums(n + 1, starts, ends, self.weights[ids])
                after = _path_sums(n + 1, n - ends, n - starts, self.weights[ids])[::-1]
                used += np.bincount(ids, np.exp(before[starts] + self.weights[ids] + after[ends] - before[-1]), len(used))
            return used
        edges = self.edges(text)
        sums = self.forward(text, edges)
        after: list = [None] * n + [np.zeros(len(text))]
        for i in range(n - 1, -1, -1):
            ways = {j: edges[i, j][1] + after[j] for j in range(i + 1, min(n, i + self.longest) + 1) if (i, j) in edges}
            after[i] = np.logaddexp.reduce(list(ways.values()), axis=0)
            for j, way in ways.items():
                used += np.bincount(edges[i, j][0], np.exp(sums[i] + way - sums[-1]), len(used))
        return used


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[list[int], np.ndarray]]:
    """Row numbers and bytes of a batch's words, a blank before each, by length."""
    rows = defaultdict(list)
    texts = [b" " + w.encode() for w in batch.column(0).to_pylist()]
    for k, t in enumerate(texts):
        rows[len(t)].append(k)
    for n, ks in rows.items():
        yield ks, np.frombuffer(b"".join(texts[k] for k in ks), dtype=np.uint8).reshape(-1, n).astype(np.uint64)


def fit_pieces(vocabulary: DataFrame, path: str, rounds: int = FITTING_ROUNDS) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a vocabulary file and their log probabilities in the distinct words ``w``."""
    pieces = [p for _, p in sorted(codec(path).pieces.items())]
    uses = 1 / np.arange(2.0, len(pieces) + 2)
    for _ in range(rounds):
        weights = np.log(uses / uses.sum())

        def run(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            lattice, used = Lattice(pieces, weights), np.zeros(len(pieces))
            for batch in batches:
                for _, text in _by_length(batch):
                    used += lattice.expected(text)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used)), pa.array(used[used > 0])], ["piece", "uses"])

        sums = map_batches(vocabulary.select("w"), run, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        uses = np.full(len(pieces), 0.01)
        for r in sums.collect():  # a row per piece at most
            uses[r["piece"]] += r["uses"]
    return pieces, np.log(uses / uses.sum())


def score_texts(docs: DataFrame, training: Column, *, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per document: ``key, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which ``training`` holds. Tokens are words, A-Z in
    lower case, and the end of each text; ``n_known`` of them occur in training. ``score``
    is the log10 probability of the text, ``base_score`` that of single tokens with half a
    count added to each. A null text is empty. Keys should be unique.
    """
    path = vocabulary_path(vocabulary)
    tokens = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("train"), F.explode(F.array_append(words(F.col(text)), END)).alias("word"))
    raw = write_table(tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if("train").alias("c")).withColumn("w", lower_ascii(F.col("word"))), "lattice-words")
    counts = write_table(raw.groupBy("w").agg(F.sum("c").alias("c")), "lattice-counts")
    total, types, once, twice, ends = counts.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2),
                                                 F.sum(F.when(F.col("w") == END, F.col("c")))).first()
    total, ends = total or 0, ends or 0
    discount = once / (once + 2 * twice) if once and twice else 0.5
    free = discount * (types - (ends > 0)) / total if total > ends else 1.0

    pieces, weights = fit_pieces(counts.where((F.col("c") > 0) & (F.col("w") != END)), path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, weights)
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for rows, text in _by_length(batch):
                found[rows] = lattice.score(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], ["w", "c", "paths"])

    seen = F.greatest(F.col("c") - discount, F.lit(0.0)) / max(total, 1)
    score = (F.when(F.col("w") == END, F.log10(F.greatest(F.col("c"), F.lit(0.5)) / max(total, 1)))
             .when(F.col("c") > 0, F.log10(seen + free * F.exp("paths"))).otherwise(float(np.log10(free)) + F.col("paths") / float(np.log(10))))
    scored = map_batches(counts, run, "w string, c long, paths double").select(
        "w", F.col("c").alias("known"), score.alias("score"), F.log10((F.col("c") + 0.5) / (total + 0.5 * (types + 1))).alias("base"))
    table = write_table(raw.select("word", "w", "n").join(scored, "w").select("word", "n", (F.col("known") > 0).cast("long").alias("known"), "score", "base"), "lattice-scores")

    enough = (table.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    frequent = table.where(F.col("n") > enough).drop("n")
    each = tokens.select("key", "word").join(F.broadcast(frequent), "word", "left")
    rare = each.where(F.col("score").isNull()).select("key", "word").join(table.drop("n"), "word")
    sums = [F.count(F.lit(1)).alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score")]
    parts = each.where(F.col("score").isNotNull()).groupBy("key").agg(*sums).union(rare.groupBy("key").agg(*sums))
    return parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
