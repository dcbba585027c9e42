"""Mixing sources to target weights by Pareto order sampling.

Every document gets an expected number of copies: its source's target over its source's
size, times its own weight if there is one. The whole part is certain. The fraction is
the chance of one more copy, drawn by order sampling: documents are ranked by the odds
of a random number over the odds of their own chance (Rosen, 1997), and taken in that
order until the source has its words. The random number is a hash of the document's
key, so reruns agree.

No source is ranked in one task. Ranks are first counted in ``BINS`` bins per source;
only the bin in which a source reaches its target is put in order, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import write_table

SOURCE_WEIGHTS = (5, 2, 1)
BINS = 4096


def source_targets(sizes: DataFrame, *, total_share: float = 1.5, max_copies: float = 2.0,
                   weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all sizes. None gets more than ``max_copies`` times its size; what
    it would get beyond is shared among the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    # With limits met in order of limit over weight, a source is at its limit exactly if
    # the share per weight, were all before it at theirs, is at least that ratio.
    order = Window.orderBy((F.col("source_size") / F.col("w")), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = (sizes.withColumn("w", weight).withColumn("limit", max_copies * F.col("source_size"))
            .withColumn("rest", total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("rest_w", F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0)))
            .withColumn("level", F.col("rest") / F.col("rest_w"))
            .withColumn("full", F.col("level") * F.col("w") >= F.col("limit")))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("w"), F.col("level")))).over(everything)["level"]
    return rows.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("w"))).select(*sizes.columns, "target")


def mix_sources(docs: DataFrame, *, key: str = "doc_id", source: str = "source", size: Column, weight: Column | None = None,
                seed: int = 42, total_share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """How many copies of each document the mix takes: ``key, source, size, source_size, target, copies``.

    One row per row of ``docs``. ``size`` is the document's size in the unit of the
    targets (null: 0); documents of size 0 are not taken. ``weight`` (default: equal)
    raises or lowers a document's expected copies against others of its source. A source
    ends within one document of its target. Rows with equal keys share their draw.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                       (F.lit(1.0) if weight is None else F.coalesce(weight.cast("double"), F.lit(0.0))).alias("weight"))
    rows = write_table(slim, "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighted"))
    goals = write_table(source_targets(totals, total_share=total_share, max_copies=max_copies).withColumnRenamed("source", "s"), "mix-targets")

    copies = F.when(F.col("size") > 0, F.least(F.coalesce(F.col("target") / F.col("weighted") * F.col("weight"), F.lit(0.0)), F.lit(float(max_copies)))).otherwise(0.0)
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key")), 11) + 0.5) / float(2**53)
    drawn = (rows.join(goals, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("expected", copies)
             .withColumn("whole", F.floor("expected")).withColumn("chance", F.col("expected") - F.col("whole"))
             .withColumn("odds", F.when(F.col("chance") > 0, unit / (1 - unit) / (F.col("chance") / (1 - F.col("chance")))))
             .withColumn("bin", F.when(F.col("odds").isNotNull(), F.least(F.floor(F.col("odds") / (1 + F.col("odds")) * BINS), F.lit(BINS - 1)))))
    # words per bin up to its start; certain copies come first (bin null)
    bins = drawn.groupBy("source", "bin", "target").agg(
        F.sum(F.col("size") * F.col("whole")).alias("certain"), F.sum(F.when(F.col("bin").isNotNull(), F.col("size")).otherwise(0)).alias("words"))
    each = Window.partitionBy("source")
    starts = (bins.withColumn("left", F.col("target") - F.sum("certain").over(each)).where(F.col("bin").isNotNull())
              .withColumn("end", F.sum("words").over(each.orderBy("bin"))).withColumn("start", F.col("end") - F.col("words")))
    edge = write_table(starts.where((F.col("start") < F.col("left")) & (F.col("end") >= F.col("left")))
                       .groupBy(F.col("source").alias("s")).agg(F.min_by(F.struct("bin", F.col("left") - F.col("start")), "bin").alias("e"))
                       .select("s", F.col("e.bin").alias("edge"), F.col("e.col2").alias("room")), "mix-edges")
    placed = drawn.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    at_edge = placed.where(F.col("bin") == F.col("edge"))
    run = F.sum("size").over(each.orderBy("odds", "key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # the document that crosses the target is taken if that comes nearer to it
    inside = at_edge.withColumn("more", (run - F.col("size") / 2 <= F.col("room")).cast("int"))
    others = placed.where(~F.col("bin").eqNullSafe(F.col("edge")) | F.col("bin").isNull()).withColumn(
        "more", F.coalesce((F.col("edge").isNull() | (F.col("bin") < F.col("edge"))) & F.col("bin").isNotNull(), F.lit(False)).cast("int"))
    return others.unionByName(inside).select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                                             (F.col("whole") + F.col("more")).cast("int").alias("copies"))
