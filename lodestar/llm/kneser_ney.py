"""Perplexity of documents under an interpolated modified Kneser-Ney model of trusted text.

The model counts runs of ``ORDER`` characters of any script as they are, so it grows with
the text it learns from. A character's chance after others comes from how often that run was
seen, less a discount; what discounts free goes to the chance after one character less, which
rests on how many different characters stood before (Chen and Goodman, 1999), and at last to
characters never seen, as one.

Counts stay in tables, one for each length, and meet the runs asked for in joins. The scores
of frequent runs, a bounded number, go to every task that reads documents; all other runs of
a document are joined with theirs. A document is kept if its perplexity is within what nearly
all trusted documents of its language have, measured on trusted documents that the model did
not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.workers import map_batches, sent_if_small
from lodestar.operators.spread import spread_join
from lodestar.session import drop_tables, write_table

ORDER = 4
TRUSTED_PART = 0.995
#: one in so many trusted documents sets limits instead of being learned from
HELD_OUT = 4
#: runs that make up more than this share of the trusted text, so fewer than its inverse, go to every task
FREQUENT_SHARE = 1 / 500_000
#: characters counted together before they are added up by run
COUNTED = 1_000_000
#: stands before each text
BEFORE = "\n" * (ORDER - 1)


def run_keys(text: str) -> np.ndarray:
    """A number for each run of ``ORDER`` characters in ``text``, in order."""
    signs = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    n = max(0, len(signs) - ORDER + 1)
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(ORDER):
        keys = (keys ^ signs[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def count_runs(texts: DataFrame, text: str = "text") -> DataFrame:
    """``run, n``: how often each run of ``ORDER`` characters occurs in all rows."""

    def counted(parts: list[str]) -> pa.RecordBatch:
        keys = [run_keys(p) for p in parts]
        starts = np.cumsum([0, *map(len, parts)])
        places = np.concatenate([s + np.arange(len(k)) for s, k in zip(starts, keys, strict=False)])
        _, first, n = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        whole = "".join(parts)
        return pa.RecordBatch.from_arrays([pa.array([whole[i:i + ORDER] for i in places[first].tolist()], pa.string()), pa.array(n)], ["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for t in batch.column(0):
                parts.append(BEFORE + (t.as_py() or ""))
                size += len(parts[-1])
                if size > COUNTED:
                    yield counted(parts)
                    parts, size = [], 0
        if parts:
            yield counted(parts)

    return map_batches(texts.select(text), count, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """What to take off a count of 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n = [max(1, x) for x in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()]
    y = n[0] / (n[0] + 2 * n[1])
    cuts = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])


class Model:
    """Tables of chances for runs of 1 to ``ORDER`` characters, from the counts ``run, n``."""

    def __init__(self, counts: DataFrame):
        self.levels, given = [], counts
        for length in range(ORDER, 0, -1):
            cut = _discount(counts)
            after = counts.groupBy(F.substring("run", 1, length - 1).alias("before")).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("free"))
            own = counts.select("run", F.substring("run", 1, length - 1).alias("before"), (F.col("n") - cut).alias("left")).join(after, "before")
            self.levels.insert(0, (write_table(own.select("run", (F.col("left") / F.col("total")).alias("own")), "run-chances"), write_table(after.select("before", "free"), "run-rests")))
            if length > 1:
                longer, counts = counts, write_table(counts.groupBy(F.substring("run", 2, length - 1).alias("run")).agg(F.count(F.lit(1)).alias("n")), "shorter-runs")
                if longer is not given:
                    drop_tables(longer)
        self.unseen = 1 / (counts.count() + 1)
        drop_tables(counts)

    def drop(self) -> None:
        """Delete the tables, once all scores made from them are written."""
        drop_tables(*(table for level in self.levels for table in level))

    def scores(self, asked: DataFrame) -> DataFrame:
        """Add ``score``, the log probability of a run's last character after the others."""
        found = asked.withColumn("chance", F.lit(self.unseen))
        for length, (own, rest) in enumerate(self.levels, 1):
            start = ORDER - length + 1
            found = (found.withColumn("_run", F.substring("run", start, length)).withColumn("_before", F.substring("run", start, length - 1))
                     .join(own.withColumnRenamed("run", "_run"), "_run", "left").join(rest.withColumnRenamed("before", "_before"), "_before", "left")
                     .select(*asked.columns, (F.coalesce("own", F.lit(0.0)) + F.coalesce("free", F.lit(1.0)) * F.col("chance")).alias("chance")))
        return found.select(*asked.columns, F.log("chance").alias("score"))


def perplexities(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``found, perplexity`` per distinct ``key`` of ``docs`` (``key, text``) by a model of
    ``counts``; null for an empty text."""
    model = Model(counts)
    enough = (counts.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    frequent = model.scores(counts.where(F.col("n") > enough).select("run")).toArrow()
    known = run_keys("".join(frequent["run"].to_pylist()))[::ORDER]
    order = np.argsort(known)
    # the last entry is met by no run but by rare chance
    known, table = np.append(known[order], np.uint64(2**64 - 1)), np.append(frequent["score"].to_numpy()[order], model.unseen)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes, others, uses = [], [], [], []
            for t in batch.column(1):
                text = BEFORE + (t.as_py() or "")
                keys = run_keys(text)
                at = np.searchsorted(known, keys)
                met = known[at] == keys
                sums.append(float(table[at[met]].sum()))
                sizes.append(len(keys))
                places = np.flatnonzero(~met)
                _, first, n = np.unique(keys[places], return_index=True, return_counts=True)
                others.append([text[i:i + ORDER] for i in places[first].tolist()])
                uses.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64()), pa.array(sizes, pa.int64()), pa.array(others, pa.list_(pa.string())), pa.array(uses, pa.list_(pa.int64()))],
                                             ["key", "score", "n", "others", "uses"])

    first = write_table(map_batches(docs.select("key", "text"), score, f"key {docs.schema['key'].dataType.simpleString()}, score double, n long, others array<string>, uses array<long>"), "frequent-runs")
    # each text has a run once, with its number of uses, so rows meet the scores in one shuffle
    sizes = write_table(first.select(F.explode("others").alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n")), "rare-runs")
    scores = write_table(model.scores(sizes.select("run")), "rare-scores")
    model.drop()
    rare = first.select("key", F.inline(F.arrays_zip(F.col("others").alias("run"), "uses")))
    joined = spread_join(rare, scores, "run", sizes=sizes)
    rest = write_table(joined.groupBy("key").agg(F.sum(F.col("score") * F.col("uses")).alias("score")), "rare-sums")
    drop_tables(scores, sizes)
    parts = first.select("key", "score", "n").union(rest.select("key", "score", F.lit(0).cast("long")))
    return parts.groupBy(F.col("key").alias("found")).agg(F.exp(F.try_divide(-F.sum("score"), F.sum("n"))).alias("perplexity"))


def judge(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", part: float = TRUSTED_PART) -> DataFrame:
    """Per document: ``key, lang, perplexity, most, kept``.

    ``trusted`` has the keys of trusted documents; one in ``HELD_OUT`` of them, by a hash of
    the key, only serves to set limits. ``most`` is the perplexity per character that the
    given part of these does not exceed in a language; a language without any is held to the
    highest of the others. Documents without text (perplexity null), or without any limit,
    are kept. Rows that share a key, a null one included, are scored as one text.
    """
    known = trusted.select(F.col(key).alias("key")).distinct()
    held_out = F.pmod(F.xxhash64(F.lit("limits"), "key"), F.lit(HELD_OUT)) == 0
    slim = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = write_table(count_runs(slim.join(sent_if_small(known.where(~held_out)), "key", "left_semi")), "trusted-runs")
    found = perplexities(slim, counts)
    scored = write_table(slim.drop("text").join(found, F.col("key").eqNullSafe(F.col("found")), "left").drop("found"), "perplexities")

    most = F.percentile_approx("perplexity", part, 10_000)
    limits = write_table(scored.join(known.where(held_out), "key", "left_semi").groupBy("lang").agg(most.alias("own")), "limits")
    by_lang = limits.where("own IS NOT NULL").select(F.col("lang").alias("l"), "own")
    highest = F.lit(limits.agg(F.max("own")).first()[0]).cast("double")
    joined = scored.join(by_lang, F.col("lang").eqNullSafe(F.col("l")), "left").withColumn("most", F.coalesce("own", highest))
    return joined.select(F.col("key").alias(key), "lang", "perplexity", "most", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(True)).alias("kept"))
