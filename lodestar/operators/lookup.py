"""Lookups: attributes from a band table by range, and one keyed row's value per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators._cols import as_list
from lodestar.operators.spread import spread_join

# Band tables with at most this many rows (counted) are broadcast; larger ones are
# joined on value bins, so the range join is never planned as a nested loop.
BROADCAST_BAND_LIMIT = 10_000


def _bin(value: str, level: Column) -> Column:
    return F.floor(F.col(value) / F.pow(F.lit(4.0), level)).cast("bigint")


def banded_bins(bands: DataFrame, lo: str, hi: str) -> DataFrame:
    """Each band once per bin it touches, as ``_level`` and ``_bin``.

    Bins of level n are 4^n wide. A band goes to the lowest level whose bins are as wide as
    the band, so it touches two at most. Bands that don't overlap are then few in each bin,
    however much their widths differ.
    """
    level = F.ceil(F.log(4.0, F.col(hi).cast("double") - F.col(lo) + 1)).cast("int")
    leveled = bands.where(F.col(lo) <= F.col(hi)).withColumn("_level", level)
    return leveled.withColumn("_bin", F.explode(F.sequence(_bin(lo, F.col("_level")), _bin(hi, F.col("_level")))))


def range_lookup(df: DataFrame, value: str, bands: DataFrame, lo: str = "lo", hi: str = "hi",
                 on: list[str] | str | None = None, take: dict[str, str] | None = None,
                 defaults: dict[str, object] | None = None, max_bands: int = BROADCAST_BAND_LIMIT) -> DataFrame:
    """Give each row of ``df`` the attributes of the band with ``lo <= value <= hi``.

    ``on`` names equality keys shared by ``df`` and ``bands`` (for instance the roster
    template); bands must not overlap within one key. ``take`` maps band columns to
    output names; ``defaults`` fills them when no band matches. Every row of ``df``
    is kept exactly once.

    The band table is broadcast only after checking it holds at most ``max_bands``
    rows. Of a larger one, the distinct values look up their band by equi-joins on bins,
    one for each magnitude of band width there is, and the rows then join their value.
    """
    on = as_list(on)
    take = take or {}
    defaults = defaults or {}
    n_bands = bands.limit(max_bands + 1).count()
    right = bands.select(*[F.col(k).alias(f"_band_{k}") for k in on],
                         F.col(lo).alias("_band_lo"), F.col(hi).alias("_band_hi"),
                         *[F.col(c).alias(f"_band_take_{c}") for c in take])
    cond = (F.col(value) >= F.col("_band_lo")) & (F.col(value) <= F.col("_band_hi"))
    for k in on:
        cond = cond & (F.col(k) == F.col(f"_band_{k}"))
    if n_bands <= max_bands:
        joined = df.join(F.broadcast(right), cond, "left")
    else:
        binned = banded_bins(right, "_band_lo", "_band_hi")
        levels = [r[0] for r in binned.select("_level").distinct().collect()]  # 32 for 64-bit numbers
        keys = list(dict.fromkeys([*on, value]))
        asked = df.select(*keys).distinct().withColumn("_asked", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
        met = asked.join(binned, cond & (F.col("_asked") == F.col("_level")) & (_bin(value, F.col("_asked")) == F.col("_bin")))
        joined = spread_join(df, met.select(*keys, *[f"_band_take_{c}" for c in take]), keys, "left")
    outs = []
    for c, out in take.items():
        col = F.col(f"_band_take_{c}")
        if out in defaults:
            col = F.coalesce(col, F.lit(defaults[out]))
        outs.append(col.alias(out))
    return joined.select(*df.columns, *outs)


def group_scalar(df: DataFrame, group: list[str] | str, where: Column, pick_order: list[Column],
                 values: dict[str, Column]) -> DataFrame:
    """One row per group: ``values`` of the first row (by ``pick_order``) matching ``where``.

    The arg-min is a min over a struct, which Spark aggregates partially on every map
    task, so a group holding a large share of the rows costs no more than any other.
    Groups without a matching row have no row.
    """
    group = as_list(group)
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(pick_order)],
                       *[v.alias(k) for k, v in values.items()])
    best = df.where(where).groupBy(*group).agg(F.min(ordered).alias("_best"))
    return best.select(*group, *[F.col(f"_best.{k}").alias(k) for k in values])


def scalar_lookup(df: DataFrame, source: DataFrame, where: Column, col: str,
                  default=0, name: str | None = None) -> DataFrame:
    """Attach to every row of ``df`` one attribute of the single row of ``source``
    matching ``where`` (``default`` when there is none).

    The scalar is a global aggregate evaluated once as a scalar subquery; its value
    is inlined into the projection, so no join is planned.
    """
    name = name or col
    scalar = source.where(where).agg(F.coalesce(F.max(col), F.lit(default)).alias(name))
    return df.withColumn(name, scalar.scalar())
