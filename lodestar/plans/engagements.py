"""The engagement graph: combatants are vertices, engagements are edges.

Jobs build graph pieces (vertex set, star and random edges, triplets, the living
subgraph, messages), report bad edges, aggregate over neighbours, run one
synchronous exchange, and run iterative programs (hop distance from each battle's
hub, connected groups) whose rounds are written to the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.graph import (graph_active_edges, graph_join_vertices, graph_messages,
                                      graph_triplets, graph_vertices, random_assign_edges,
                                      star_edges, undirected)
from lodestar.operators.groups import TASK_LINKS, deal_groups
from lodestar.operators.propagate import connected_components, graph_iterate, min_propagation
from lodestar.operators.reduce import priority_reduce
from lodestar.operators.scan import sequence_number
from lodestar.operators.spread import spread_join
from lodestar.plans.combatants import build_hubs
from lodestar.session import new_output_path, write_table
from lodestar.sources.tables import read_table

DEFAULT_MAX_ROUNDS = 200
FRONT_LINE_SLOTS = 10


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def engagement_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All engagements numbered 1..n in (src_id, dst_id, engagement_id) order."""
    (e,) = _tables(spark, tables_dir, "engagements")
    seq = sequence_number(e.select("engagement_id", "src_id", "dst_id"),
                          [F.col("src_id"), F.col("dst_id"), F.col("engagement_id")], "seq")
    return seq.select("engagement_id", "seq", F.col("seq").cast("string").alias("seq_text"))


def battle_star_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle, its lowest-id combatant faces every other member."""
    (c,) = _tables(spark, tables_dir, "combatants")
    return star_edges(c.select("battle_id", "combatant_id"), "combatant_id", "battle_id")


def host_random_assignment(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Rear members of host battles each get one front-line opponent by a seeded
    draw; the hub is pinned against every slot-11 member."""
    c, b = _tables(spark, tables_dir, "combatants", "battles")
    host = c.join(b.where(F.col("template") == "host").select("battle_id"), "battle_id", "left_semi")
    owners = host.where(F.col("slot").between(1, FRONT_LINE_SLOTS)).select("battle_id", "combatant_id")
    rear = host.where(F.col("slot") >= FRONT_LINE_SLOTS + 2).select("battle_id", "combatant_id")
    hubs = build_hubs(host).select("battle_id", "hub_id")
    pinned = (host.where(F.col("slot") == FRONT_LINE_SLOTS + 1).join(hubs, "battle_id")
              .select("battle_id", F.col("hub_id").alias("src_id"), F.col("combatant_id").alias("dst_id")))
    return random_assign_edges(rear, owners, "combatant_id", "combatant_id", ["battle_id"], seed,
                               pinned=pinned)


def battle_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All combatants plus engagement endpoints without a combatant row."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    v = c.select(F.col("combatant_id").alias("id"), "battle_id", "hp", "alive")
    return graph_vertices(v, e, "id", "src_id", "dst_id", ["battle_id", "hp", "alive"])


def build_dangling(combatants: DataFrame, engagements: DataFrame) -> DataFrame:
    c = combatants.select("combatant_id", "battle_id")
    s = c.select(F.col("combatant_id").alias("_s"), F.col("battle_id").alias("_sb"))
    d = c.select(F.col("combatant_id").alias("_d"), F.col("battle_id").alias("_db"))
    j = (engagements.join(s, F.col("src_id") == F.col("_s"), "left")
         .join(d, F.col("dst_id") == F.col("_d"), "left"))
    reason = (F.when(F.col("_s").isNull(), F.lit("src_missing"))
              .when(F.col("_d").isNull(), F.lit("dst_missing"))
              .when(F.col("src_id") == F.col("dst_id"), F.lit("self_loop"))
              .when(~F.col("_sb").eqNullSafe(F.col("battle_id"))
                    | ~F.col("_db").eqNullSafe(F.col("battle_id")), F.lit("other_battle")))
    return (j.select("engagement_id", "battle_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def dangling_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagements with a missing endpoint, a self-loop or an endpoint from another
    battle; the reported engagements are quarantined as a table."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    path = new_output_path(spark, "engagement_quarantine")
    build_dangling(c, e).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def engagement_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each engagement with hp, hit_melee and alive of both ends."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    return graph_triplets(e, c, "combatant_id", "src_id", "dst_id", ["engagement_id"],
                          ["hp", "hit_melee", "alive"])


def build_active(combatants: DataFrame, engagements: DataFrame) -> DataFrame:
    return graph_active_edges(engagements.select("engagement_id", "battle_id", "src_id", "dst_id"),
                              combatants, "combatant_id", "src_id", "dst_id", F.col("alive"))


def active_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagements between two living combatants."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    return build_active(c, e)


def build_messages(combatants: DataFrame, engagements: DataFrame, sender_cols: list[str]) -> DataFrame:
    active = build_active(combatants, engagements)
    return graph_messages(active, combatants, "combatant_id", "src_id", "dst_id",
                          ["engagement_id"], sender_cols)


def engagement_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both-way messages with the sender's hp and hit_melee over active engagements."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    return build_messages(c, e, ["hp", "hit_melee"])


def hub_priority_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incoming message per receiver, preferring a sender in slot 1."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    m = build_messages(c, e, ["slot"])
    return priority_reduce(m, "receiver_id", F.col("sender_slot") == 1, F.col("sender_id"),
                           {"sender_id": F.col("sender_id")}, count_name="n_messages")


def neighbour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiving combatant: messages, distinct senders and their melee total.

    Two stages: messages are first totalled per (receiver, sender) pair, shuffled
    by the pair, so a hub receiving from every member is spread over all tasks;
    the per-receiver totals then combine partially on every map task.
    """
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    m = build_messages(c, e, ["hit_melee"])
    pairs = m.groupBy("receiver_id", "sender_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sender_hit_melee").alias("_melee"))
    return pairs.groupBy("receiver_id").agg(
        F.sum("_n").cast("bigint").alias("n_messages"), F.count(F.lit(1)).alias("n_senders"),
        F.coalesce(F.sum("_melee"), F.lit(0)).cast("bigint").alias("melee_total"))


def melee_exchange_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One synchronous exchange: every receiver loses its opponents' melee damage
    beyond its shield, all read from the start state."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    m = build_messages(c, e, ["hit_melee"])
    shield = c.select(F.col("combatant_id").alias("receiver_id"), F.col("shield").alias("_shield"))
    per = spread_join(m, shield, "receiver_id", "left").select(
        "receiver_id",
        F.greatest(F.coalesce("sender_hit_melee", F.lit(0)) - F.coalesce("_shield", F.lit(0)), F.lit(0))
        .alias("_loss"))
    losses = per.groupBy("receiver_id").agg(F.sum("_loss").cast("bigint").alias("loss"))
    v = c.select("combatant_id", "hp", "alive")
    hit = F.col("hp").isNotNull() & (F.col("loss") > 0)
    dead = hit & (F.col("hp") - F.col("loss") <= 0)
    updated = graph_join_vertices(v, losses, "combatant_id", "receiver_id", {
        "hp": F.when(dead, F.lit(0)).when(hit, F.col("hp") - F.col("loss")).otherwise(F.col("hp")).cast("int"),
        "alive": F.when(dead, F.lit(False)).otherwise(F.col("alive")),
    })
    return (updated.join(losses.select(F.col("receiver_id").alias("combatant_id"), "loss"),
                         "combatant_id", "left")
            .select("combatant_id", "hp", "alive", F.coalesce("loss", F.lit(0)).cast("bigint").alias("loss")))


def engagement_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint id: outgoing and incoming engagements and distinct opponents.

    Endpoints are first totalled per (id, opponent) pair, so a hub with millions of
    opponents is spread over all tasks; per-id totals then combine partially.
    """
    (e,) = _tables(spark, tables_dir, "engagements")
    ends = e.select(F.col("src_id").alias("id"), F.lit(1).alias("_out"), F.lit(0).alias("_in"),
                    F.col("dst_id").alias("_other")).unionByName(
        e.select(F.col("dst_id").alias("id"), F.lit(0).alias("_out"), F.lit(1).alias("_in"),
                 F.col("src_id").alias("_other")))
    pairs = ends.groupBy("id", "_other").agg(F.sum("_out").alias("_o"), F.sum("_in").alias("_i"))
    return pairs.groupBy("id").agg(
        F.sum("_o").cast("bigint").alias("out_degree"), F.sum("_i").cast("bigint").alias("in_degree"),
        F.count(F.when(F.col("_other") != F.col("id"), 1)).alias("n_neighbours"))


def parallel_engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered combatant pairs engaged two or more times."""
    (e,) = _tables(spark, tables_dir, "engagements")
    pairs = e.select(F.least("src_id", "dst_id").alias("low_id"),
                     F.greatest("src_id", "dst_id").alias("high_id"), "engagement_id")
    agg = pairs.groupBy("low_id", "high_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("engagement_id").alias("first_engagement_id"))
    return agg.where(F.col("n") >= 2)


def build_hop_distance(spark: SparkSession, combatants: DataFrame, engagements: DataFrame,
                       battles: DataFrame, work_path: str,
                       default_max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Hops from each battle's living hub over active engagements (undirected).

    Each hub's wave stops after its battle's round cap. Waves are propagated by
    cap class (one class per distinct cap value), so a wave with a larger cap is not
    blocked by a vertex that a wave with a smaller cap reached first; a vertex keeps
    the smallest (hops, hub) over all classes.
    """
    hubs = build_hubs(combatants).where(F.coalesce(F.col("alive"), F.lit(False)))
    caps = battles.select("battle_id", "max_rounds")
    seeds = (hubs.join(caps, "battle_id", "left")
             .select(F.col("hub_id").alias("id"),
                     F.coalesce("max_rounds", F.lit(default_max_rounds)).alias("cap"),
                     F.struct(F.lit(0).alias("hops"), F.col("hub_id").alias("hub")).alias("value")))
    active = build_active(combatants, engagements)
    edges = undirected(active, "src_id", "dst_id")
    max_cap = seeds.agg(F.max("cap")).first()[0] or 0

    def step(value):
        return (F.struct((value["hops"] + 1).alias("hops"), value["hub"].alias("hub")),
                value["hops"] + 1 <= F.col("cap"))

    state, _ = min_propagation(spark, seeds, edges, work_path, step, int(max_cap), key=["cap"])
    best = state.groupBy("id").agg(F.min("value").alias("v"))
    return best.select(F.col("id").alias("combatant_id"), F.col("v.hub").alias("hub_id"),
                       F.col("v.hops").cast("int").alias("hops"))


def hop_distance_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement hops of each living combatant from its battle's hub, by rounds."""
    c, e, b = _tables(spark, tables_dir, "combatants", "engagements", "battles")
    return build_hop_distance(spark, c, e, b, new_output_path(spark, "hop_distance_from_hub"))


def build_components(spark: SparkSession, combatants: DataFrame, engagements: DataFrame,
                     work_path: str) -> DataFrame:
    """Connected groups of living combatants, each named by its lowest id; a living
    combatant without an active engagement is a group of its own."""
    live = combatants.where(F.coalesce(F.col("alive"), F.lit(False)))
    labels, _ = connected_components(spark, build_active(combatants, engagements), work_path,
                                     src="src_id", dst="dst_id")
    state = (live.select(F.col("combatant_id").alias("id"))
             .join(labels, "id", "left")
             .select("id", F.coalesce("component", "id").alias("value")))
    sizes = state.groupBy("value").agg(F.count(F.lit(1)).alias("component_size"))
    return state.join(sizes, "value").select(F.col("id").alias("combatant_id"),
                                             F.col("value").alias("component_id"), "component_size")


def engagement_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of living combatants linked by active engagements."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    return build_components(spark, c, e, new_output_path(spark, "engagement_components"))


def _rank_rounds(start: float, shares: list[float], damping: float) -> Callable[[pa.Table], pa.Table]:
    """All rounds of ``build_rank`` over links whose groups are whole."""
    def run(links: pa.Table) -> pa.Table:
        ends = np.concatenate([links.column(c).to_numpy() for c in ("src_id", "dst_id")])
        ids, senders = np.unique(ends, return_inverse=True)
        receivers, sent = np.roll(senders, len(links)), np.bincount(senders)
        rank = np.full(len(ids), start)
        for share in shares:
            rank = share + damping * np.bincount(receivers, (rank / sent)[senders])
        return pa.table({"id": ids, "rank": rank})
    return run


def build_rank(spark: SparkSession, combatants: DataFrame, engagements: DataFrame, work_path: str,
               damping: float = 0.85, rounds: int = 40, task_links: int = TASK_LINKS) -> DataFrame:
    """PageRank of living combatants over active engagements, which link both ways.

    Vertices without engagements pass their rank on to all vertices alike; that total is
    the global value of a round. They receive nothing else, so all have the same rank, which
    follows from that of the round before, and only linked vertices take part in the rounds.
    So nothing else passes between groups that aren't linked: those of at most ``task_links``
    links go through all rounds in one task, larger ones in rounds over all tasks.
    """
    small, large = deal_groups(build_active(combatants, engagements).select("src_id", "dst_id"), "src_id", "dst_id", task_links)
    degrees = lambda links: links.select(F.explode(F.array("src_id", "dst_id")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    linked = degrees(small.select("src_id", "dst_id").union(large)).select(F.col("id").alias("_id"))
    ids = combatants.where("alive").select(F.col("combatant_id").alias("id")).distinct()
    vertices = write_table(ids.join(linked, F.col("id") == F.col("_id"), "left").select("id", F.col("_id").isNotNull().alias("linked")), "rank-vertices")
    n, n_linked = vertices.agg(F.count(F.lit(1)), F.count_if("linked")).first()
    if n == 0:
        return vertices.select(F.col("id").alias("combatant_id"), F.lit(0.0).alias("rank"))
    shares, alone = [], 1 / n
    for _ in range(rounds):
        shares.append((1 - damping) / n + damping * (n - n_linked) * alone / n)
        alone = shares[-1]
    given = F.element_at(F.array(*map(F.lit, shares)), F.col("round"))
    state, _ = graph_iterate(
        spark, degrees(large).withColumn("rank", F.lit(1 / n)), large, work_path, cols=["rank", "links"], receiver_cols=[],
        send={"share": F.col("sender_rank") / F.col("sender_links")}, aggs=[F.sum("share").alias("received")],
        updates={"rank": given + damping * F.col("received")}, src="src_id", dst="dst_id", max_rounds=rounds)
    within = small.groupBy("batch").applyInArrow(_rank_rounds(1 / n, shares, damping), "id long, rank double")
    rest = vertices.where("NOT linked").select("id", F.lit(alone).alias("rank"))
    return state.select("id", "rank").union(within).union(rest).withColumnRenamed("id", "combatant_id")


def engagement_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each living combatant is among those it is engaged with, directly or not."""
    c, e = _tables(spark, tables_dir, "combatants", "engagements")
    return build_rank(spark, c, e, new_output_path(spark, "engagement_rank"))


def battle_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle: vertices, engagements, active engagements, hub degree, reach."""
    c, e, b = _tables(spark, tables_dir, "combatants", "engagements", "battles")
    nv = c.groupBy("battle_id").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = e.groupBy("battle_id").agg(F.count(F.lit(1)).alias("n_engagements"))
    na = build_active(c, e).groupBy("battle_id").agg(F.count(F.lit(1)).alias("n_active"))
    hubs = build_hubs(c).select("battle_id", "hub_id")
    touch = (e.select(F.col("src_id").alias("hub_id"), "engagement_id")
             .unionByName(e.select(F.col("dst_id").alias("hub_id"), "engagement_id")))
    # an engagement touching the hub at both ends counts once: distinct
    # (battle, engagement) pairs first, spread by the pair, then a plain count
    hub_deg = (touch.join(hubs, "hub_id").select("battle_id", "engagement_id").distinct()
               .groupBy("battle_id").agg(F.count(F.lit(1)).alias("hub_degree")))
    hops = build_hop_distance(spark, c, e, b, new_output_path(spark, "battle_graph_stats"))
    reach = (hops.join(c.select("combatant_id", "battle_id"), "combatant_id")
             .groupBy("battle_id").agg(F.count(F.lit(1)).alias("n_reached"), F.max("hops").alias("max_hops")))
    j = (b.select("battle_id").join(nv, "battle_id", "left").join(ne, "battle_id", "left")
         .join(na, "battle_id", "left").join(hub_deg, "battle_id", "left").join(reach, "battle_id", "left"))
    z = lambda col: F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)
    return j.select("battle_id", z("n_vertices"), z("n_engagements"), z("n_active"), z("hub_degree"),
                    z("n_reached"), F.col("max_hops").cast("int").alias("max_hops"))


ENGAGEMENT_NUMBERING_SQL = """
SELECT engagement_id, row_number() OVER (ORDER BY src_id, dst_id, engagement_id) AS seq,
       CAST(row_number() OVER (ORDER BY src_id, dst_id, engagement_id) AS VARCHAR) AS seq_text
FROM engagements
"""

BATTLE_STAR_EDGES_SQL = """
SELECT c.battle_id, h.hub AS src_id, c.combatant_id AS dst_id
FROM combatants c JOIN (SELECT battle_id, min(combatant_id) AS hub FROM combatants GROUP BY 1) h
  USING (battle_id)
WHERE c.combatant_id <> h.hub
"""

HOST_RANDOM_ASSIGNMENT_SQL = """
WITH host AS (SELECT c.* FROM combatants c JOIN battles b USING (battle_id) WHERE b.template = 'host'),
owners AS (SELECT battle_id, combatant_id,
                  row_number() OVER (PARTITION BY battle_id ORDER BY combatant_id) AS num
           FROM host WHERE slot BETWEEN 1 AND 10),
k AS (SELECT battle_id, count(*) AS k FROM owners GROUP BY 1),
hub AS (SELECT battle_id, min(combatant_id) AS hub_id FROM host WHERE slot = 1 GROUP BY 1),
drawn AS (
  SELECT r.battle_id, r.combatant_id,
    CAST('0x' || substr(md5('42:' || CAST(r.combatant_id AS VARCHAR)), 1, 8) AS BIGINT) % k.k + 1 AS num
  FROM host r JOIN k USING (battle_id) WHERE r.slot >= 12)
SELECT d.battle_id, o.combatant_id AS src_id, d.combatant_id AS dst_id
FROM drawn d JOIN owners o ON o.battle_id = d.battle_id AND o.num = d.num
UNION ALL
SELECT m.battle_id, h.hub_id, m.combatant_id FROM host m JOIN hub h USING (battle_id) WHERE m.slot = 11
"""

BATTLE_GRAPH_VERTICES_SQL = """
SELECT combatant_id AS id, battle_id, hp, alive, false AS added FROM combatants
UNION ALL
SELECT DISTINCT x.id, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS BOOLEAN), true
FROM (SELECT src_id AS id FROM engagements UNION SELECT dst_id FROM engagements) x
WHERE x.id NOT IN (SELECT combatant_id FROM combatants)
"""

DANGLING_ENGAGEMENTS_SQL = """
SELECT * FROM (
  SELECT e.engagement_id, e.battle_id,
    CASE WHEN s.combatant_id IS NULL THEN 'src_missing'
         WHEN d.combatant_id IS NULL THEN 'dst_missing'
         WHEN e.src_id = e.dst_id THEN 'self_loop'
         WHEN s.battle_id IS DISTINCT FROM e.battle_id OR d.battle_id IS DISTINCT FROM e.battle_id
           THEN 'other_battle' END AS reason
  FROM engagements e LEFT JOIN combatants s ON s.combatant_id = e.src_id
  LEFT JOIN combatants d ON d.combatant_id = e.dst_id)
WHERE reason IS NOT NULL
"""

ENGAGEMENT_TRIPLETS_SQL = """
SELECT e.engagement_id, e.src_id, e.dst_id, s.hp AS src_hp, s.hit_melee AS src_hit_melee,
  s.alive AS src_alive, d.hp AS dst_hp, d.hit_melee AS dst_hit_melee, d.alive AS dst_alive
FROM engagements e JOIN combatants s ON s.combatant_id = e.src_id
JOIN combatants d ON d.combatant_id = e.dst_id
"""

_ACTIVE = """
active AS (
  SELECT e.engagement_id, e.battle_id, e.src_id, e.dst_id FROM engagements e
  WHERE e.src_id IN (SELECT combatant_id FROM combatants WHERE alive)
    AND e.dst_id IN (SELECT combatant_id FROM combatants WHERE alive))
"""

ACTIVE_ENGAGEMENTS_SQL = f"WITH {_ACTIVE} SELECT * FROM active"

_MESSAGES = f"""
{_ACTIVE},
messages AS (
  SELECT a.engagement_id, a.dst_id AS receiver_id, a.src_id AS sender_id, c.hp AS sender_hp,
         c.hit_melee AS sender_hit_melee, c.slot AS sender_slot
  FROM active a JOIN combatants c ON c.combatant_id = a.src_id
  UNION ALL
  SELECT a.engagement_id, a.src_id, a.dst_id, c.hp, c.hit_melee, c.slot
  FROM active a JOIN combatants c ON c.combatant_id = a.dst_id)
"""

ENGAGEMENT_MESSAGES_SQL = f"""
WITH {_MESSAGES} SELECT engagement_id, receiver_id, sender_id, sender_hp, sender_hit_melee FROM messages
"""

HUB_PRIORITY_MESSAGE_SQL = f"""
WITH {_MESSAGES}
SELECT receiver_id, arg_max(sender_id, (coalesce(sender_slot = 1, false), sender_id)) AS sender_id,
       count(*) AS n_messages
FROM messages GROUP BY receiver_id
"""

NEIGHBOUR_TOTALS_SQL = f"""
WITH {_MESSAGES}
SELECT receiver_id, count(*) AS n_messages, count(DISTINCT sender_id) AS n_senders,
       CAST(coalesce(sum(sender_hit_melee), 0) AS BIGINT) AS melee_total
FROM messages GROUP BY receiver_id
"""

MELEE_EXCHANGE_ROUND_SQL = f"""
WITH {_MESSAGES},
loss AS (
  SELECT m.receiver_id, sum(greatest(coalesce(m.sender_hit_melee, 0) - coalesce(r.shield, 0), 0)) AS l
  FROM messages m LEFT JOIN combatants r ON r.combatant_id = m.receiver_id GROUP BY 1)
SELECT c.combatant_id,
  CAST(CASE WHEN c.hp IS NOT NULL AND l.l > 0 AND c.hp - l.l <= 0 THEN 0
            WHEN c.hp IS NOT NULL AND l.l > 0 THEN c.hp - l.l ELSE c.hp END AS INTEGER) AS hp,
  CASE WHEN c.hp IS NOT NULL AND l.l > 0 AND c.hp - l.l <= 0 THEN false ELSE c.alive END AS alive,
  CAST(coalesce(l.l, 0) AS BIGINT) AS loss
FROM combatants c LEFT JOIN loss l ON l.receiver_id = c.combatant_id
"""

ENGAGEMENT_DEGREE_SQL = """
WITH ends AS (
  SELECT src_id AS id, 1 AS o, 0 AS i, dst_id AS other FROM engagements
  UNION ALL SELECT dst_id, 0, 1, src_id FROM engagements)
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree,
       count(DISTINCT CASE WHEN other <> id THEN other END) AS n_neighbours
FROM ends GROUP BY id
"""

PARALLEL_ENGAGEMENTS_SQL = """
SELECT least(src_id, dst_id) AS low_id, greatest(src_id, dst_id) AS high_id, count(*) AS n,
       min(engagement_id) AS first_engagement_id
FROM engagements GROUP BY 1, 2 HAVING count(*) >= 2
"""
