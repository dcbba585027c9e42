"""Conversation repair against all ways through small conversations. All turns are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lodestar.llm import turn_repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def all_ways(turns: list[tuple[str, str]], added: int) -> list[tuple[int, str, str]]:
    """Cost, edits and roles of every way to edit ``turns`` with at most ``added`` new ones."""
    ways = [(3 + cost, "I" + edits, role + roles) for role in "ua" for cost, edits, roles in all_ways(turns, added - 1)] if added else []
    if not turns:
        return [*ways, (0, "", "")]
    (role, fault), rest = turns[0], all_ways(turns[1:], added)
    ways += [(4 + cost, "D" + edits, roles) for cost, edits, roles in rest]
    if fault not in "bd":
        extra = 3 if fault == "t" else 0
        ways += [(extra + cost, "K" + edits, role + roles) for cost, edits, roles in rest]
        ways += [(3 + extra + cost, "R" + edits, new + roles) for new in "ua" for cost, edits, roles in rest]
    return ways


def test_search_finds_the_first_of_the_cheapest_ways():
    rng = random.Random(2)
    for _ in range(150):
        turns = [(rng.choice("suuaa-"), rng.choice("---tbd")) for _ in range(rng.randint(0, 4))]
        want = min(w[:2] for w in all_ways(turns, 2) if re.fullmatch("(s?(ua)+)?", w[2]))
        signs = "".join(r + f for r, f in turns)
        ends = [w for s in (turn_repair.START, turn_repair.ASSISTANT) if (w := turn_repair.cheapest(signs, turn_repair.START, s))]
        assert min(ends) == want


@pytest.mark.parametrize("block", [256, 2])
def test_repairs_and_counts(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),  # sound
        (2, 3, "user", "A?"), (2, 5, "user", "A?"), (2, 6, "assistant", "B. \n"),  # repeated, a number missing
        (3, None, "assistant", "C."), (3, 1, "assistant", "D."),  # the first becomes the user's
        (4, 1, "user", " \t"), (4, 2, None, None),  # nothing stays
        (5, 1, "user", "cut off"), (5, 2, "assistant", "E."),
        (None, 1, "user", "F."), (None, 2, "assistant", "G."),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, pos string").repartition(4)
    summary, mended = turn_repair.repair_conversations(df)
    assert {r[0]: tuple(r)[1:] for r in summary.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 0, 1, 0, 1, 4, "KDK"), 3: (0, 0, 0, 0, 1, 3, "RK"),
        4: (0, 2, 0, 0, 1, 8, "DD"), 5: (0, 0, 0, 1, 0, 3, "KK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    left = {r[0]: r.lines for r in mended.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("lines")).collect()}
    assert [tuple(x)[1:] for x in left[3]] == [("user", "C."), ("assistant", "D.")]
    assert 4 not in left and len(left[1]) == 3
    assert turn_repair.digests(mended).count() == 5


def test_long_conversation_in_blocks_equals_one_search(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(1, i, ROLES[rng.choice("suuaa")], rng.choice(["Yes.", "No", "", f"Number {i}."])) for i in range(300)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = []
    for block in (7, 1000):
        monkeypatch.setattr(turn_repair, "BLOCK", block)
        found.append([tuple(r) for r in turn_repair.repair_conversations(df)[0].collect()])
    assert found[0] == found[1]


def test_empty_table(spark):
    summary, mended = turn_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == mended.count() == turn_repair.digests(mended).count() == 0
