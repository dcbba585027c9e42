"""Repairing conversations whose turns are out of shape, with as few edits as possible.

A sound conversation is a system turn or none, then pairs of a user's and an assistant's
turn. The edits of a damaged one form a lattice: a node is a number of turns read and the
role that was last kept, an edge one edit. The cheapest way through it is searched from
both ends at once. Two heaps, of what is cheapest to reach from the start and from the
end, grow until no cheaper way can cross from one to the other; of all cheapest ways, the
first in alphabetical order of its edits is taken.

Conversations are cut into blocks of ``BLOCK`` turns. Every block is searched on its own,
from each role that may come before it to each that may end it, and the blocks' answers
are then put together. So a conversation of any length is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.workers import map_batches
from lodestar.operators.scan import running_total
from lodestar.session import write_table

BLOCK = 256
REROLE, DELETE, INSERT, UNENDED = 3, 4, 3, 3
#: what was kept last: nothing, or a turn of the system, user or assistant
START, SYSTEM, USER, ASSISTANT = range(4)
#: the role that a changed or added turn gets after each
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"


def _edits(role: str, fault: str) -> list[tuple[int, int, int, str]]:
    """What can be done with a turn: state before, state after, cost, edit."""
    found = [(s, s, DELETE, "D") for s in NEXT]
    if fault in "bd":
        return found
    extra = UNENDED if fault == "t" else 0
    return found + [(s, t, extra, "K") for (s, r), t in KEPT.items() if r == role] + [(s, t, REROLE + extra, "R") for s, t in NEXT.items()]


@lru_cache(maxsize=100_000)
def cheapest(turns: str, before: int, after: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from one state to another; None if there is none.

    ``turns`` has two signs for each turn: its role's initial and its fault (b, d, t or -).
    """
    n = len(turns) // 2
    of_turn = [_edits(turns[2 * i], turns[2 * i + 1]) for i in range(n)]
    added = [(s, t, INSERT, "I") for s, t in NEXT.items()]
    # on equal cost, nodes nearer to a heap's own end come first: only kept turns are free
    heaps: tuple[list, list] = [(0, 0, "", before)], [(0, 0, "", after)]
    settled: tuple[dict, dict] = {}, {}
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, steps, audit, state = heappop(heaps[side])
        at = n - steps if side else steps
        if (at, state) in settled[side]:
            continue
        settled[side][at, state] = cost, audit
        if met := settled[1 - side].get((at, state)):
            whole = cost + met[0], met[1] + audit if side else audit + met[1]
            best = min(best or whole, whole)
        move = -1 if side else 1
        rows = [(0, e) for e in added]
        if steps < n:
            rows += [(1, e) for e in of_turn[at - side]]
        for turn, (s, t, more, edit) in rows:
            here, there = (t, s) if side else (s, t)
            if here != state:
                continue
            to = at + turn * move
            longer = edit + audit if side else audit + edit
            if met := settled[1 - side].get((to, there)):
                whole = cost + more + met[0], met[1] + longer if side else longer + met[1]
                best = min(best or whole, whole)
            if (to, there) not in settled[side]:
                heappush(heaps[side], (cost + more, steps + turn, longer, there))
    return best


def joined(blocks: list[list[dict]]) -> tuple[int, str]:
    """Cost and edits of a conversation, from the ways through its blocks in order."""
    reached = {START: (0, "")}
    for ways in blocks:
        then: dict[int, tuple[int, str]] = {}
        for w in ways:
            if w["before"] in reached:
                cost, audit = reached[w["before"]]
                whole = cost + w["cost"], audit + w["audit"]
                then[w["after"]] = min(then.get(w["after"], whole), whole)
        reached = then
    return min(reached[s] for s in (START, ASSISTANT) if s in reached)


def kept_turns(audit: str, roles: str) -> list[dict]:
    """The turns that edits leave: the ``pos`` each had, none if added, and its new ``role``
    if that changes. ``roles`` has the initials of the turns before."""
    state, pos, out = START, 0, []
    for edit in audit:
        pos += edit != "I"
        if edit == "D":
            continue
        state = KEPT[state, roles[pos - 1]] if edit == "K" else NEXT[state]
        out.append({"pos": None if edit == "I" else pos, "role": None if edit == "K" else "user" if state == USER else "assistant"})
    return out


WAYS = "array<struct<before:int,after:int,cost:long,audit:string>>"
_WAYS = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_TURNS = pa.list_(pa.struct([("pos", pa.int64()), ("role", pa.string())]))


def _search(blocks: DataFrame) -> DataFrame:
    """The cheapest ways through each block of turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns, first, last in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                pairs = [(s, t) for s in ([START] if first else NEXT) for t in ((START, ASSISTANT) if last else NEXT)]
                found.append([{"before": s, "after": t, "cost": w[0], "audit": w[1]} for s, t in pairs if (w := cheapest(turns, s, t))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(found, _WAYS)], ["conv", "block", "turns", "ways"])

    return map_batches(blocks, run, f"conv {blocks.schema['conv'].dataType.simpleString()}, block long, turns string, ways {WAYS}")


def _put_together(searched: DataFrame) -> DataFrame:
    """``conv, illegal, cost, audit, left`` from the ways through all blocks of a conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            illegal, cost, audit, left = [], [], [], []
            for blocks in batch.column(1):
                blocks = sorted(blocks.as_py(), key=lambda b: b["block"])
                roles = "".join(b["turns"][::2] for b in blocks)
                way = joined([b["ways"] for b in blocks])
                illegal.append(sum(roles[i:i + 2] not in SOUND_PAIRS for i in range(len(roles) - 1)))
                cost.append(way[0])
                audit.append(way[1])
                left.append(kept_turns(way[1], roles))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(left, _TURNS)],
                                             ["conv", "illegal", "cost", "audit", "left"])

    whole = searched.groupBy("conv").agg(F.collect_list(F.struct("block", "turns", "ways")).alias("blocks"))
    return map_batches(whole, run, f"conv {searched.schema['conv'].dataType.simpleString()}, illegal long, cost long, audit string, left array<struct<pos:long,role:string>>")


def repair_conversations(turns: DataFrame, *, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and the cheapest edits that mend it.

    Turns are read by number, null first; those with one number go by role and text. A
    turn's first fault counts: it is blank, has role and text of an earlier one, or does
    not end in a full stop, exclamation or question mark. Blank and repeated turns are
    deleted (cost 4); others are kept, deleted or given the role of user or assistant
    (3), and an empty turn may be added anywhere (3). An unended turn that stays costs 3 more.

    Returns two tables. One row per conversation: ``conv, gaps`` (numbers missing between
    the lowest and highest turn), ``blank, duplicate, truncated, illegal`` (neighbours whose
    roles don't follow each other), ``cost, audit`` (initials of Keep, Rerole, Delete and
    Insert in order). And the repaired turns: ``conv, at, role, text``, in the order of
    ``at``. Null roles and texts count as empty; a null key is a conversation like others.
    """
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # a prefix and a digest stand for the text where turns are sorted, so that long ones aren't sampled
    order = ["turn", "role", F.substring("text", 1, 64), F.sha2("text", 256)]
    placed = write_table(running_total(rows, order, partition_by="conv", name="pos"), "turns")

    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    same = F.sha2(F.to_json(F.struct("conv", "role", "text")), 256)
    read = write_table(placed.select("conv", "turn", "pos", F.substring("role", 1, 1).alias("initial"), F.right(end, F.lit(1)).alias("last"), same.alias("same")), "turn-ends")
    first = read.groupBy("same").agg(F.min("pos").alias("first"))
    fault = F.when(F.col("last") == "", "b").when(F.col("pos") > F.col("first"), "d").when(~F.col("last").isin(*".!?"), "t").otherwise("-")
    coded = write_table(read.join(first, "same").select("conv", "turn", "pos", F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("-").alias("initial"), fault.alias("fault")), "turn-faults")

    signs = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", F.concat("initial", "fault").alias("s")))), lambda x: x["s"]), "")
    blocks = coded.groupBy("conv", F.floor((F.col("pos") - 1) / BLOCK).alias("block")).agg(signs.alias("turns"))
    last = F.max("block").over(Window.partitionBy("conv"))
    repairs = write_table(_put_together(_search(blocks.select("conv", "block", "turns", F.col("block") == 0, F.col("block") == last))), "turn-repairs")

    counts = coded.groupBy("conv", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in "bdt"])
    faults = counts.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
                                        F.sum("b").alias("blank"), F.sum("d").alias("duplicate"), F.sum("t").alias("truncated"))
    summary = faults.alias("f").join(repairs.alias("r"), F.col("f.conv").eqNullSafe(F.col("r.conv"))).select(
        F.col("f.conv").alias(conv), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    left = repairs.select("conv", F.posexplode("left").alias("at", "l")).select("conv", "at", "l.pos", F.col("l.role").alias("new"))
    mended = left.alias("l").join(placed.alias("p"), F.col("l.conv").eqNullSafe(F.col("p.conv")) & (F.col("l.pos") == F.col("p.pos")), "left")
    return summary, mended.select(F.col("l.conv").alias(conv), "at", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """``conv, sha256`` of each conversation's ``role:text`` lines in the order of ``at``.

    Turns stream through the digest one by one, so no conversation is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([keys, pa.array([digest.hexdigest()], pa.string())], [conv, "sha256"])

        keys, digest = None, sha256()
        for batch in batches:
            for i, (role, text) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                if keys is not None and keys[0].as_py() == batch.column(0)[i].as_py():
                    digest.update(b"\n")
                else:
                    if keys is not None:
                        yield row()
                    keys, digest = batch.column(0).slice(i, 1), sha256()
                digest.update(f"{role}:{text}".encode())
        if keys is not None:
            yield row()

    dealt = turns.select(conv, "at", "role", "text").repartition(conv).sortWithinPartitions(conv, "at")
    return map_batches(dealt, run, f"`{conv}` {turns.schema[conv].dataType.simpleString()}, sha256 string")
