"""Removing every passage of ``LENGTH`` bytes or more that occurs twice in a corpus.

A window of ``LENGTH`` bytes is filed under the least hash of the half-length strings in
it. Equal windows have the same least hash, so only windows whose least hash occurs again
can repeat. Neighbouring windows mostly share theirs and form a run. Runs that are equal
as a whole are settled by counting one hash each; only the windows of the others, near the
ends of repeated passages, are counted one by one. All steps are counts and joins on
hashes: no task holds a group of equal strings, and Spark sorts and spills what is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.workers import map_batches
from lodestar.session import drop_tables, write_table

LENGTH = 200
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from minima up to and from block borders."""
    n = len(h) - width + 1
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(h)] = h
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1:width - 1 + n])


class Hashes:
    """Hashes of all substrings of a text, from one running sum."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        back = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
        powers[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(data * np.cumprod(powers)[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


ROW = "struct<k:long,p:long>"


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row, text``; rows that share a key, or have none, are told apart by their text."""
    return docs.select(F.struct(F.col(key).cast("long").alias("k"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("p")).alias("row"), F.col(text).alias("text"))


def _runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, t in enumerate(batch.column(1)):
                b = (t.as_py() or "").encode()
                if len(b) < LENGTH:
                    continue
                hashes, half = Hashes(b), np.arange(len(b) - LENGTH // 2 + 1)
                halves, reach = hashes.of(half, half + LENGTH // 2), LENGTH // 2 + 1
                least = _least(halves, reach)
                # places of least hashes: no window around them has all its hashes above theirs
                margin = np.full(reach - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
                placed, times = np.unique(halves[halves == ~_least(np.concatenate([margin, ~least, margin]), reach)], return_counts=True)
                start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                n = np.diff(np.append(start, len(least)))
                whole = hashes.of(start, start + n - 1 + LENGTH) ^ n.astype(np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(start), row))), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                                                  pa.array(least[start].view(np.int64)), pa.array(whole.view(np.int64)),
                                                  pa.array(np.isin(least[start], placed[times > 1]))], ["row", "start", "n", "least", "whole", "within"])

    return map_batches(docs, run, f"row {ROW}, start int, n int, least long, whole long, within boolean")


def _windows(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """A hash of each window in the given runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (t, starts, ns) in enumerate(zip(*batch.columns[1:], strict=True)):
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts.as_py(), ns.as_py(), strict=True)])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(at), row))), pa.array(at.astype(np.int32)),
                                                  pa.array(Hashes(t.as_py().encode()).of(at, at + LENGTH).view(np.int64))], ["row", "start", "hash"])

    per_text = runs.groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("r"))
    joined = docs.join(per_text, "row").select("row", "text", "r.start", "r.n")
    return map_batches(joined, run, f"row {ROW}, start int, hash long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``row, start, n`` from ``row, text``: from ``start`` on, ``n`` windows that each occur again somewhere."""
    runs = write_table(_runs(docs), "span-runs")
    # a least hash at two places of one run also repeats
    again = write_table(runs.groupBy("least").agg(F.count(F.lit(1)).alias("c"), F.max("within").alias("w")).where("c > 1 OR w").select("least"), "span-again")
    found = write_table(runs.drop("within").join(again, "least"), "span-candidates")
    drop_tables(runs, again)
    wholes = write_table(found.groupBy("whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start")).alias("first")), "span-wholes")
    counted = write_table(found.join(wholes, "whole").select("row", "start", "n", "least", "copies", (F.struct("row", "start") == F.col("first")).alias("first")), "span-counted")
    drop_tables(found, wholes)
    settled = counted.where("copies > 1").select("row", "start", "n")
    unsettled = counted.where("copies = 1").select("least").distinct()
    windows = write_table(_windows(docs, counted.where("first").join(unsettled, "least", "left_semi").select("row", "start", "n")), "span-windows")
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("hash")
    spans = write_table(settled.union(windows.join(twice, "hash").select("row", "start", F.lit(1).alias("n"))), "span-repeats")
    drop_tables(counted, windows)
    return spans


def remove_repeated_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key, n_bytes, n_removed, n_spans, kept`` (the bytes left, in order).

    Every byte in a string of ``LENGTH`` bytes that also starts elsewhere in the input is
    removed, in all places. Strings don't cross documents. A null text is empty. Keys are
    integers; rows with a null or repeated key are documents of their own.
    """
    rows = _rows(docs, key, text)
    spans = repeated_windows(rows).groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("s"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, starts, ns in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                b = np.frombuffer((t.as_py() or "").encode(), dtype=np.uint8)
                edges = np.zeros(len(b) + 1, dtype=np.int64)
                s, n = np.array(starts.as_py() or [], dtype=np.int64), np.array(ns.as_py() or [], dtype=np.int64)
                np.add.at(edges, s, 1)
                np.add.at(edges, s + n - 1 + LENGTH, -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((len(b), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), b[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.binary()])]],
                                             ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, "row", "left").select("row", "text", "s.start", "s.n")
    cut = map_batches(joined, run, f"row {ROW}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.col("row.k").alias(key), "n_bytes", "n_removed", "n_spans", "kept")
