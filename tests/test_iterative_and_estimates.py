"""Jobs without reference SQL: iterative graph jobs against a plain-Python search, and
the estimating jobs against exact answers within their error bounds."""

from __future__ import annotations

import math
import os

import pytest

from lodestar.plans import engagements, strikes
from tests import brute
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


def test_hop_distance_matches_breadth_first_search(spark, tables):
    path, con = tables
    got = {r["combatant_id"]: (r["hub_id"], r["hops"])
           for r in engagements.hop_distance_from_hub(spark, path).collect()}
    assert got == brute.hop_distances(con)


def test_components_match_breadth_first_search(spark, tables):
    path, con = tables
    got = {r["combatant_id"]: (r["component_id"], r["component_size"])
           for r in engagements.engagement_components(spark, path).collect()}
    assert got == brute.components(con)


def test_battle_graph_stats(spark, tables):
    path, con = tables
    got = {r["battle_id"]: tuple(r)[1:] for r in engagements.battle_graph_stats(spark, path).collect()}
    hops = brute.hop_distances(con)
    battle_of = dict(con.execute("SELECT combatant_id, battle_id FROM combatants").fetchall())
    reach: dict[int, tuple[int, int]] = {}
    for v, (_, h) in hops.items():
        b = battle_of.get(v)
        if b is not None:
            n, m = reach.get(b, (0, h))
            reach[b] = (n + 1, max(m, h))
    rows = con.execute("""
        WITH hubs AS (SELECT battle_id, min(combatant_id) AS hub FROM combatants WHERE slot = 1 GROUP BY 1),
        live AS (SELECT combatant_id FROM combatants WHERE alive)
        SELECT b.battle_id,
          (SELECT count(*) FROM combatants c WHERE c.battle_id = b.battle_id),
          (SELECT count(*) FROM engagements e WHERE e.battle_id = b.battle_id),
          (SELECT count(*) FROM engagements e WHERE e.battle_id = b.battle_id
             AND e.src_id IN (SELECT * FROM live) AND e.dst_id IN (SELECT * FROM live)),
          (SELECT count(*) FROM engagements e JOIN hubs h ON e.src_id = h.hub OR e.dst_id = h.hub
             WHERE h.battle_id = b.battle_id)
        FROM battles b""").fetchall()
    expected = {r[0]: (r[1], r[2], r[3], r[4], *reach.get(r[0], (0, None))) for r in rows}
    assert got == expected


def test_distinct_attackers_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(con.execute("SELECT battle_id, count(DISTINCT attacker_id) FROM strikes GROUP BY 1").fetchall())
    for method in ("pairs", "sketch"):
        got = {r["battle_id"]: r["attackers_estimate"] for r in
               strikes.build_distinct_attackers(spark.read.parquet(f"{path}/strikes.parquet"), method).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact), method


def test_amount_quantiles_within_rank_bound(spark, tables):
    path, con = tables
    got = {r["weapon"]: r for r in strikes.approx_amount_quantiles(spark, path).collect()}
    assert set(got) == {"melee", "ranged"}
    for weapon, row in got.items():
        values = sorted(v for (v,) in con.execute(f"""
            SELECT amount FROM (SELECT DISTINCT * FROM strikes)
            WHERE amount >= 0 AND lower(trim(weapon)) = '{weapon}'""").fetchall())
        n = len(values)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (weapon, col)
