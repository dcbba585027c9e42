"""Exact running totals and gapless numbering that do not funnel a group into one task.

A window with no partition key (global numbering) or with one hot key (every strike
on one hub) runs in a single task. Here Spark deals the rows by ranges of their
(group, order) key, so a large group is cut into many pieces in order, and each row keeps
the number of its range. Each (group, range) computes local running totals; per
(group, range) totals become offsets by a cumulative sum over ranges - a table of at most
``groups + ranges`` rows - and each row adds its range's offset.

The dealt rows are written once, so a task that runs again after an executor loss finds
the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators._cols import as_col, as_list
from lodestar.session import write_table

# Inputs with at most this many rows (counted, so the bound is proven) are summed in
# one window per group without ranges: a task sorts that many rows easily, and the
# extra shuffle and the offset join are skipped.
SMALL_INPUT_ROWS = 1_000_000


def is_small(df: DataFrame, limit: int = SMALL_INPUT_ROWS) -> bool:
    """Whether ``df``, counted, has at most ``limit`` rows."""
    return df.count() <= limit


def busy_groups(sizes: DataFrame) -> DataFrame | None:
    """The groups of ``sizes``, with their row counts ``n``, that hold more than an even
    share of a shuffle partition: at most as many as there are partitions. None if there
    are none, or if all rows together are few enough for one task."""
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    if (total or 0) <= SMALL_INPUT_ROWS or largest * parts <= total:
        return None
    return sizes.where(F.col("n") * parts > total).drop("n")


def in_ranges(df: DataFrame, keys: list[str | Column], ranges: int | None = None, name: str = "_range") -> DataFrame:
    """``df`` dealt to tasks by ranges of the composite key ``keys``, with the number of
    the range as column ``name``: lower ranges hold lower keys, and a key prefix with
    many rows spreads over many ranges. ``ranges`` defaults to the shuffle partition count.
    """
    dealt = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    return dealt.withColumn(name, F.spark_partition_id())


def running_totals(df: DataFrame, order_by: list, values: dict[str, Column],
                   partition_by: list | str | None = None, ranges: int | None = None,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Inclusive running sums within ``partition_by`` groups, in ``order_by`` order, one
    ``bigint`` column for each of ``values``.

    ``order_by`` must be a total order within each group (end it with a unique key),
    nulls first; rows are then summed exactly and repeatably. Without an explicit
    ``ranges`` count, an input of at most ``SMALL_INPUT_ROWS`` rows is summed by a plain
    window per group, as it is with one range.

    ``sizes`` may give each group and its row count ``n``, where the caller has them. Then only
    the groups that are too large for an even share of a task are cut into ranges.
    """
    if sizes is not None:
        busy = busy_groups(sizes)
        if busy is None:
            return running_totals(df, order_by, values, partition_by, 1)
        few = F.broadcast(busy.toDF(*[f"_busy_{c}" for c in busy.columns]))
        same = [as_col(g).eqNullSafe(F.col(c)) for g, c in zip(as_list(partition_by), few.columns, strict=True)]
        return (running_totals(df.join(few, same, "left_anti"), order_by, values, partition_by, 1)
                .union(running_totals(df.join(few, same, "left_semi"), order_by, values, partition_by, 0)))
    group = [as_col(g) for g in as_list(partition_by)]
    order = [as_col(o) for o in order_by]
    values = {name: v.cast("bigint") for name, v in values.items()}
    if ranges == 1 or ranges is None and is_small(df):
        w = (Window.partitionBy(*group).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.select("*", *[F.sum(v).over(w).cast("bigint").alias(name) for name, v in values.items()])

    gnames = [f"_g{i}" for i in range(len(group))]
    onames = [f"_o{i}" for i in range(len(order))]
    vnames = [f"_v{i}" for i in range(len(values))]
    base = df.select("*", *[c.alias(n) for cs, ns in ((group, gnames), (order, onames), (values.values(), vnames))
                            for c, n in zip(cs, ns)])
    tagged = write_table(in_ranges(base, [*gnames, *onames], ranges, "_b"), "ranges")

    local_w = (Window.partitionBy(*gnames, "_b").orderBy(*onames)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.select("*", *[F.sum(v).over(local_w).alias(f"_local{v}") for v in vnames])

    # per-range totals read only the key columns and combine on every map task
    totals = tagged.groupBy(*gnames, "_b").agg(*[F.sum(v).alias(v) for v in vnames])
    before = (Window.partitionBy(*gnames).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(g).alias(f"_x{g}") for g in gnames], F.col("_b").alias("_xb"),
                            *[F.sum(v).over(before).alias(f"_before{v}") for v in vnames])
    cond = [F.col(g).eqNullSafe(F.col(f"_x{g}")) for g in gnames] + [F.col("_b") == F.col("_xb")]
    return local.join(offsets, cond, "inner").select(
        *df.columns, *[F.coalesce(F.col(f"_before{v}") + F.col(f"_local{v}"), f"_before{v}", f"_local{v}").cast("bigint").alias(name)
                       for name, v in zip(values, vnames)])  # a sum is null only while all its values are


def running_total(df: DataFrame, order_by: list, value: str | Column | None = None,
                  partition_by: list | str | None = None, name: str = "running",
                  ranges: int | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """``running_totals`` of one ``value``, or of 1 per row when ``None``."""
    return running_totals(df, order_by, {name: F.lit(1) if value is None else as_col(value)}, partition_by, ranges, sizes)


def sequence_number(df: DataFrame, order_by: list, name: str = "seq",
                    ranges: int | None = None) -> DataFrame:
    """Number all rows 1..n without gaps or repeats in ``order_by`` order (which must
    be a total order of non-null keys).

    The rows are sorted by ranges and written with their place in their range; a row's
    number is that place after all rows of lower ranges. ``ranges=0`` takes the shuffle
    partition count without counting the rows first, for a ``df`` that is costly to work
    out twice.
    """
    order = [as_col(o) for o in order_by]
    if ranges is None and is_small(df):
        return df.select("*", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name))
    place = F.monotonically_increasing_id() % 2**33  # the bits above hold the task's number
    placed = write_table(in_ranges(df, order, ranges, "_b").sortWithinPartitions(*order).withColumn("_place", place), "ranges")
    counts = placed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_b", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(offsets), "_b").select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(name))
