"""Brute-force versions of the iterative graph jobs, in plain
Python over rows read with DuckDB. Only for small test tables."""

from __future__ import annotations

from collections import defaultdict, deque


def living_graph(con):
    alive = {r[0] for r in con.execute("SELECT combatant_id FROM combatants WHERE alive").fetchall()}
    adj = defaultdict(set)
    for s, d in con.execute("SELECT src_id, dst_id FROM engagements").fetchall():
        if s in alive and d in alive:
            adj[s].add(d)
            adj[d].add(s)
    return alive, adj


def hop_distances(con) -> dict[int, tuple[int, int]]:
    """combatant_id -> (hub_id, hops): smallest hops over all hubs, ties to lowest hub."""
    alive, adj = living_graph(con)
    hubs = con.execute("""
        SELECT h.hub, coalesce(b.max_rounds, 200) FROM
          (SELECT DISTINCT ON (battle_id) battle_id, combatant_id AS hub, alive FROM combatants
           WHERE slot = 1 ORDER BY battle_id, combatant_id) h
        LEFT JOIN battles b USING (battle_id) WHERE h.alive""").fetchall()
    best: dict[int, tuple[int, int]] = {}
    for hub, cap in hubs:
        dist = {hub: 0}
        q = deque([hub])
        while q:
            v = q.popleft()
            if dist[v] >= cap:
                continue
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        for v, h in dist.items():
            cand = (h, hub)
            if v not in best or cand < best[v]:
                best[v] = cand
    return {v: (hub, h) for v, (h, hub) in best.items()}


def components(con) -> dict[int, tuple[int, int]]:
    """combatant_id -> (component_id, size) over living combatants."""
    alive, adj = living_graph(con)
    comp = {}
    for v in sorted(alive):
        if v in comp:
            continue
        members = [v]
        comp[v] = v
        q = deque([v])
        while q:
            x = q.popleft()
            for w in adj[x]:
                if w not in comp:
                    comp[w] = v
                    members.append(w)
                    q.append(w)
        for m in members:
            comp[m] = min(members)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    return {v: (c, sizes[c]) for v, c in comp.items()}
