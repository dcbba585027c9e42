"""Joins that stay balanced when one key holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators._cols import as_list


def spread_join(rows: DataFrame, lookup: DataFrame, by: str | list[str], how: str = "inner", *,
                sizes: DataFrame | None = None, total: int | None = None) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has few rows per key, on the columns ``by``.

    A key with more rows than an even share of a shuffle partition is hot. Its rows are
    dealt over as many tasks as it has such shares, by a hash of their values, and its
    lookup rows are copied to each. There are at most as many hot keys as shuffle
    partitions, so they are sent to all executors. ``how`` is ``inner`` or ``left``.

    ``sizes`` may give the row count ``n`` per key, and ``total`` their sum, where the
    caller has them; otherwise ``rows`` are counted in a pass that reads only the keys.
    """
    by = as_list(by)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sizes is None:
        sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    every = sizes.agg(F.sum("n")).scalar() if total is None else F.lit(total)
    hot = F.broadcast(sizes.where(F.col("n") * parts > every).select(*by, F.ceil(F.col("n") * parts / every).alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = rows.join(hot, by, "left").withColumn("_share", F.pmod(F.xxhash64(*rows.columns), shares)).drop("_shares")
    copied = lookup.join(hot, by, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("_shares")
    return dealt.join(copied, [*by, "_share"], how).drop("_share")
