"""Drawing down balances in time order, where a fallen account takes no more part.

An event draws on its target only if neither side has fallen before, so whether it
counts depends on earlier events, and these on still earlier ones. Reading all events one
by one would be one task's work. Instead each account has an earliest and a latest
possible fall: the earliest if every event counts that is not ruled out yet, the latest if
only those count that are certain. An event before both sides' earliest falls is certain,
one after either side's latest is ruled out, and each round narrows the limits.

Accounts whose fall is open fall apart into groups that do not touch each other. Groups
with few events are replayed event by event, each in one task, which also ends long chains
of falls at once. Limits are worked out only for the accounts of the other groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.propagate import connected_components
from lodestar.operators.scan import running_totals
from lodestar.session import new_output_path, write_table

# A group of at most this many events is replayed by one task.
REPLAYED_EVENTS = 500_000


def _replay(events: pa.Table) -> pa.Table:
    """Falls within one group of events, read in order."""
    order = np.argsort(events.column("at").to_numpy(), kind="stable")
    left: dict[int, int] = {}
    fallen, found = set(), []
    rows = (events.column(c).to_numpy()[order].tolist() for c in ("at", "src", "dst", "amount", "balance"))
    for at, src, dst, amount, balance in zip(*rows, strict=True):
        if src in fallen or dst in fallen:
            continue
        left[dst] = left.get(dst, balance) - amount
        if left[dst] <= 0:
            fallen.add(dst)
            found.append((dst, at))
    return pa.table({"id": pa.array([f[0] for f in found], pa.int64()), "fell": pa.array([f[1] for f in found], pa.int64())})


def _limits(events: DataFrame) -> DataFrame:
    """``id, lo, hi``: when a target would fall if all its events count, or only the certain ones."""
    sums = running_totals(events, ["at"], {"all": F.col("amount"), "sure": F.when(F.col("certain"), F.col("amount")).otherwise(0)}, "dst")
    # even an account without balance falls only when something is drawn
    needed = F.greatest("balance", F.lit(1))
    first = [F.min(F.when(F.col(c) >= needed, F.col("at"))).alias(name) for c, name in (("all", "lo"), ("sure", "hi"))]
    return sums.groupBy(F.col("dst").alias("id")).agg(*first).where("lo IS NOT NULL")


def _replay_groups(events: DataFrame, replayed_events: int) -> tuple[DataFrame, DataFrame | None]:
    """Falls within the groups of at most ``replayed_events`` events, and the events of the
    other groups, if there are any."""
    pairs = write_table(events.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("drawn"), F.min("balance").alias("balance")), "replay-pairs")
    open_ids = pairs.groupBy("dst").agg(F.sum("drawn").alias("drawn"), F.min("balance").alias("balance")).where("drawn >= balance").select("dst")
    sources = open_ids.select(F.col("dst").alias("src"), F.lit(True).alias("src_open"))
    # a side that outlasts its events or is settled ties no groups together
    links = write_table(pairs.join(open_ids, "dst", "left_semi").join(sources, "src", "left")
                        .select(F.when(F.col("src_open"), F.col("src")).otherwise(F.col("dst")).alias("src"), "dst", "n"), "replay-links")
    groups = connected_components(events.sparkSession, links, new_output_path(events.sparkSession, "replay-groups"))[0].withColumnRenamed("id", "dst")
    sizes = links.join(groups, "dst").groupBy("component").agg(F.sum("n").alias("n"))
    labels = write_table(groups.join(sizes, "component"), "replay-labels")
    small = events.join(labels.where(F.col("n") <= replayed_events), "dst").select("component", "at", "src", "dst", "amount", "balance")
    falls = write_table(small.groupBy("component").applyInArrow(_replay, "id long, fell long"), "replay-falls")
    large = labels.where(F.col("n") > replayed_events).select("dst")
    return falls, None if large.isEmpty() else events.join(large, "dst", "left_semi")


def falls_in_order(balances: DataFrame, events: DataFrame, replayed_events: int = REPLAYED_EVENTS) -> DataFrame:
    """``id, fell`` for every account that falls: the ``at`` of the event that felled it.

    ``balances`` has ``id, balance`` of the accounts that take part, each once; one with a
    null balance never falls. ``events`` has a unique number ``at``, ``src``, ``dst`` and
    ``amount``. Events of amount 0 or less draw nothing, those of unknown accounts don't
    count. An account falls when its balance reaches 0 or less.
    """
    known = balances.select("id")
    drawn = events.where("amount > 0")
    # an account that outlasts all its events decides nothing
    totals = drawn.groupBy(F.col("dst").alias("id")).agg(F.sum("amount").alias("drawn"))
    mortal = balances.join(totals, "id").where("drawn >= balance").select(F.col("id").alias("dst"), F.col("balance").cast("long").alias("balance"))
    open_events = write_table(
        drawn.join(mortal, "dst").join(known.withColumnRenamed("id", "src"), "src", "left_semi")
        .select("at", "src", "dst", F.col("amount").cast("long").alias("amount"), "balance", F.lit(False).alias("certain")), "replay-events")
    settled, open_events = _replay_groups(open_events, replayed_events)
    told = False
    while open_events is not None:
        open_events = write_table(open_events, "replay-events")
        narrower = write_table(_limits(open_events), "replay-limits")
        settled = settled.union(narrower.where("lo = hi").select("id", F.col("lo").alias("fell")))
        # senders that are settled keep their limits
        limits = write_table(narrower.union(settled.select("id", "fell", F.col("fell").alias("hi")).join(narrower, "id", "left_anti")), "replay-limits")
        sides = [limits.select(*[F.col(c).alias(f"{side}_{c}") for c in ("id", "lo", "hi")]) for side in ("src", "dst")]
        # only events on accounts whose fall is still open decide anything
        judged = (open_events.join(sides[1].where("dst_hi IS NULL OR dst_lo < dst_hi"), F.col("dst") == F.col("dst_id"))
                  .join(sides[0], F.col("src") == F.col("src_id"), "left")
                  .where("(dst_hi IS NULL OR at <= dst_hi) AND (src_hi IS NULL OR at <= src_hi)"))
        certain = (F.col("at") <= F.col("dst_lo")) & (F.col("src_lo").isNull() | (F.col("at") <= F.col("src_lo")))
        open_events = judged.select("at", "src", "dst", "amount", "balance", certain.alias("certain"))
        if told:  # the first limits know of no certain events, so they split no group
            replayed, open_events = _replay_groups(write_table(open_events, "replay-events"), replayed_events)
            settled = settled.union(replayed)
        told = True
    return settled
