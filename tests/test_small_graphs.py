"""Iterative graph jobs on small hand-built tables with odd rows, against plain-Python
play of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lodestar.plans import engagements
from lodestar.session import new_output_path
from tests import brute
from tests.oracle import duck

T0 = dt.datetime(2026, 1, 1)

# Made-up battles: 1 a siege with cap 200, 2 a skirmish capped at 1 round, 3 a battle
# whose hub is dead; battle 4 has combatants but no battles row (cap 200 applies).
BATTLES = [(1, "host", "north", T0, None, 200), (2, "duel", "south", T0, T0, 1),
           (3, "raid", "east", T0, T0, 40)]
COMBATANTS = [
    # id, battle, slot, race, hp, hit_melee, hit_ranged, shield, speed, dist, alive
    (10, 1, 1, "orc", 120, 9, 3, 2, 1, 0, True),      # hub of battle 1
    (11, 1, 1, "orc", 50, 4, 2, 0, 1, 0, True),       # second slot-1 member: not the hub
    (12, 1, 2, "elf", 30, 6, 8, 1, 1, 5, True),
    (13, 1, 3, "elf", None, 6, 8, 1, 1, 50, True),    # unknown hp: never damaged
    (14, 1, 4, "imp", 20, None, 1, None, 1, 200, True),  # missing readings
    (15, 1, 5, "imp", 25, 3, 1, 0, 1, 9, None),       # unknown state: not alive
    (20, 2, 1, "troll", 40, 12, 0, 5, 1, 0, True),    # hub of battle 2, cap 1
    (21, 2, 2, "gnome", 15, 7, 0, 0, 1, 3, True),
    (30, 3, 1, "wight", 60, 20, 0, 0, 1, 0, False),   # dead hub
    (31, 3, 2, "wight", 10, 5, 0, 0, 1, 4, True),
    (32, 3, 3, "wight", 10, 5, 0, 0, 1, 4, True),
    (40, 4, 2, "ghoul", 18, 6, 0, 1, 1, 2, True),     # battle without a row, no slot 1
    (41, 4, 3, "ghoul", 18, 6, 0, 1, 1, 2, True),
]
ENGAGEMENTS = [
    # id, battle, src, dst
    (1, 1, 10, 12), (2, 1, 10, 13), (3, 1, 10, 14), (4, 1, 10, 15),
    (5, 1, 12, 10),                 # reversed repeat
    (6, 1, 10, 12),                 # repeated pair
    (7, 1, 14, 14),                 # self-loop
    (8, 1, 10, 99),                 # dangling endpoint
    (9, 1, 11, 12),
    (10, 2, 20, 21),
    (11, 3, 30, 31), (12, 3, 31, 32),
    (13, 4, 40, 41),
    (14, 1, 21, 12),                # crosses battles
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="graphs-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.createDataFrame(BATTLES, "battle_id long, template string, realm string, started_at timestamp, "
                                   "ended_at timestamp, max_rounds int").write.parquet(f"{folder}/battles.parquet")
    spark.createDataFrame(COMBATANTS, "combatant_id long, battle_id long, slot int, race string, hp int, "
                                      "hit_melee int, hit_ranged int, shield int, speed int, dist int, "
                                      "alive boolean").write.parquet(f"{folder}/combatants.parquet")
    rows = [(i, b, s, d, str(i), T0) for i, b, s, d in ENGAGEMENTS]
    spark.createDataFrame(rows, "engagement_id long, battle_id long, src_id long, dst_id long, label string, "
                                "created_at timestamp").write.parquet(f"{folder}/engagements.parquet")
    return folder, duck(folder)


def test_hop_distance(spark, tables):
    folder, con = tables
    got = {r["combatant_id"]: (r["hub_id"], r["hops"]) for r in engagements.hop_distance_from_hub(spark, folder).collect()}
    expected = brute.hop_distances(con)
    assert got == expected
    # the hub of battle 1 is the lowest slot-1 id; 21 is reached through the
    # cross-battle engagement, one hop further from hub 10 than from hub 20
    assert got[10] == (10, 0) and got[11] == (10, 2) and got[21] == (20, 1)
    assert 30 not in got and 15 not in got


def test_components(spark, tables):
    folder, con = tables
    got = {r["combatant_id"]: (r["component_id"], r["component_size"])
           for r in engagements.engagement_components(spark, folder).collect()}
    assert got == brute.components(con)
    # the cross-battle engagement joins battle 2's pair to hub 10's group
    assert got[14] == (10, 7) and got[20] == (10, 7) and got[31] == (31, 2) and got[40] == (40, 2)


def test_battle_graph_stats(spark, tables):
    folder, _ = tables
    got = {r["battle_id"]: tuple(r)[1:] for r in engagements.battle_graph_stats(spark, folder).collect()}
    # battle 1: 6 combatants; 10 engagements; 8 active (4 has an unknown state and
    # 8 a missing end); hub 10 touches 1-6 and 8; 10-14 reached, 11 two hops away
    assert got[1] == (6, 10, 8, 7, 5, 2)
    # battle 3: its hub is dead, so nothing is reached
    assert got[3] == (3, 2, 1, 1, 0, None)
    # battle 4 has no battles row, so no row here
    assert set(got) == {1, 2, 3}


def test_rank_matches_plain_rounds(spark):
    # made-up fighters: 1-4 linked (1-2 twice), 5 faces itself, 6 and 7 face nobody, 8 is dead
    pairs = [(1, 2), (2, 1), (1, 3), (4, 3), (5, 5), (6, 8), (8, 99)]
    c = spark.createDataFrame([(i, i != 8) for i in range(1, 9)] + [(9, None)], "combatant_id long, alive boolean")
    e = spark.createDataFrame([(i, 1, a, b) for i, (a, b) in enumerate(pairs)], "engagement_id long, battle_id long, src_id long, dst_id long")
    links = [p for a, b in pairs[:5] for p in ((a, b), (b, a))]
    sent = {i: sum(a == i for a, _ in links) for i in range(1, 8)}
    rank = dict.fromkeys(sent, 1 / 7)
    for _ in range(6):
        lost = sum(r for i, r in rank.items() if not sent[i])
        rank = {i: 0.15 / 7 + 0.85 * (sum(rank[a] / sent[a] for a, b in links if b == i) + lost / 7) for i in rank}
    got = {r.combatant_id: r["rank"] for r in engagements.build_rank(spark, c, e, new_output_path(spark, "rank-test"), rounds=6).collect()}
    assert got == pytest.approx(rank) and sum(got.values()) == pytest.approx(1)
    # the group of 1-4 is too large for a task
    ranked = engagements.build_rank(spark, c, e, new_output_path(spark, "rank-test"), rounds=6, task_links=2)
    assert {r.combatant_id: r["rank"] for r in ranked.collect()} == pytest.approx(rank)


def test_more_rank_rounds_take_no_more_jobs(spark):
    c = spark.createDataFrame([(i, True) for i in range(5)], "combatant_id long, alive boolean")
    e = spark.createDataFrame([(1, 1, 0, 1), (2, 1, 1, 2), (3, 1, 3, 3)], "engagement_id long, battle_id long, src_id long, dst_id long")
    jobs = []
    for rounds in (1, 9):
        spark.sparkContext.setJobGroup(f"rank-{rounds}", "")
        engagements.build_rank(spark, c, e, new_output_path(spark, "rank-test"), rounds=rounds).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rank-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
