"""Minimax contiguous partition: shards of nearly equal bytes that never split a group.

Documents with equal texts form a group. Groups stand in the order of their texts'
hashes, cut into ``2 ** PLACE_BITS`` places of that order; a place holds whole groups
and is the atom of the partition. The smallest shard capacity that is enough is found
by binary search over capacities: one is enough if filling shard after shard greedily
needs no more shards than there are. Spark sums the bytes of each place; the search
sees one number per place, so it costs the same however many documents there are, and
its answer is within one place (about 1/16,000 of all bytes) of the best over groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import write_table

PLACE_BITS = 14
#: each shard's rows are numbered in so many independent parts
LANES = 256


def fill_shards(ends: list[int], shards: int, capacity: int) -> list[int] | None:
    """Where each shard ends if filled greedily, as indexes into ``ends`` (the running
    total of atom sizes, from 0); None if ``shards`` of ``capacity`` are not enough."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
    return cuts[1:] if ends[cuts[-1]] == ends[-1] else None


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Index of the first atom of shards 1, 2, ...: the largest shard is as small as can be.

    Where that leaves room, cuts stand as near as possible to equal shares, so one
    oversized atom does not leave other shards empty.
    """
    ends = list(accumulate(sizes, initial=0))
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        mid = (low + high) // 2
        if fill_shards(ends, shards, mid) is None:
            low = mid + 1
        else:
            high = mid
    latest = fill_shards(ends, shards, low)
    back = fill_shards(list(accumulate(reversed(sizes), initial=0)), shards, low)
    earliest = [len(sizes) - i for i in reversed(back[:-1])]
    cuts = [0]
    for k in range(1, shards):
        even = ends[cuts[-1]] + (ends[-1] - ends[cuts[-1]]) / (shards - k + 1)
        near = bisect_left(ends, even)
        if near and even - ends[near - 1] < ends[min(near, len(sizes))] - even:
            near -= 1
        most = bisect_right(ends, ends[cuts[-1]] + low) - 1
        cuts.append(min(max(near, earliest[k - 1], cuts[-1]), most, max(latest[k - 1], cuts[-1])))
    return cuts[1:]


def assign_shards(docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text", row_bytes: int = 8) -> DataFrame:
    """Put every row into a shard: ``key, size, text_crc32, shard, slot``.

    ``size`` is the text's length in UTF-8 bytes plus ``row_bytes``; a null text
    counts as an empty one. Slots number each shard's rows
    from 0 without gaps. Rows with equal keys and texts are interchangeable.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(t), 64 - PLACE_BITS).cast("int")
    rows = write_table(docs.select(
        F.col(key), (F.octet_length(t) + row_bytes).cast("long").alias("size"),
        F.crc32(t.cast("binary")).alias("text_crc32"), place.alias("place")), "shard-rows")
    totals = {r["place"]: r["size"] for r in rows.groupBy("place").agg(F.sum("size").alias("size")).collect()}
    cuts = minimax_cuts([totals.get(i, 0) for i in range(2**PLACE_BITS)], shards)
    shard = reduce(Column.__add__, [(F.col("place") >= c).cast("int") for c in cuts], F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("lane", F.pmod(F.xxhash64(key, "place"), F.lit(LANES)).cast("int"))

    lanes = placed.groupBy("shard", "lane").count()
    start = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col("count")
    # one row per shard and lane: a fixed number
    starts = F.broadcast(lanes.select("shard", "lane", start.alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy(key, "text_crc32")) - 1
    return (placed.withColumn("within", within).join(starts, ["shard", "lane"])
            .select(key, "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot")))
