"""The strike log: deduplication, validation, samples, damage totals, rankings,
timing checks and approximate statistics.

Strikes may be redelivered as identical rows, so every total runs over the log
deduplicated by ``strike_id``. The dedup shuffle is keyed by strike id, which
spreads evenly even when one hub takes a large share of all hits; later totals per
target, attacker or battle are combined partially on each map task before their
shuffle, so hot keys stay cheap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.bands import reach_band
from lodestar.functions.text import strip_ws
from lodestar.functions.time import utc_day
from lodestar.operators.cores import core_numbers
from lodestar.operators.reduce import rank_desc_within, top_k_per_group
from lodestar.operators.sampling import hash_sample
from lodestar.operators.scan import running_total
from lodestar.operators.spread import spread_join
from lodestar.session import new_output_path, write_table
from lodestar.sources.tables import read_table

LATE_AFTER_SECONDS = 600
MAX_ROUND = 200
WEAPONS = ["melee", "ranged"]


def build_dedup(strikes: DataFrame) -> DataFrame:
    """One row per strike_id (copies are identical, so any copy will do)."""
    return strikes.dropDuplicates(["strike_id"])


def dedup_strikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_dedup(read_table(spark, tables_dir, "strikes"))


def valid_amount():
    return F.col("amount").isNotNull() & (F.col("amount") >= 0)


def weapon_norm():
    return F.lower(strip_ws("weapon"))


def counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated strikes with a non-null, non-negative amount."""
    return dedup_strikes(spark, tables_dir).where(valid_amount())


def strike_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strike log with redelivered copies removed, written as a table."""
    return write_table(dedup_strikes(spark, tables_dir), "strike_dedup")


def build_validation(dedup: DataFrame, combatants: DataFrame) -> DataFrame:
    c = combatants.select("combatant_id", "battle_id")
    t = c.select(F.col("combatant_id").alias("_t_id"), F.col("battle_id").alias("_t_battle"))
    a = c.select(F.col("combatant_id").alias("_a_id"), F.col("battle_id").alias("_a_battle"))
    j = (dedup.join(t, dedup["target_id"] == t["_t_id"], "left")
         .join(a, F.col("attacker_id") == a["_a_id"], "left"))
    w = weapon_norm()
    reason = (F.when(F.col("amount").isNull(), F.lit("amount_null"))
              .when(F.col("amount") < 0, F.lit("amount_negative"))
              .when(w.isNull() | ~w.isin(*WEAPONS), F.lit("weapon_unknown"))
              .when(F.col("_t_id").isNull(), F.lit("target_missing"))
              .when(F.col("_a_id").isNull(), F.lit("attacker_missing"))
              .when(~F.col("_t_battle").eqNullSafe(F.col("battle_id"))
                    | ~F.col("_a_battle").eqNullSafe(F.col("battle_id")), F.lit("battle_mismatch")))
    return j.select("strike_id", "battle_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def strike_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes failing validation with the first failing rule; quarantined as a table."""
    bad = build_validation(dedup_strikes(spark, tables_dir), read_table(spark, tables_dir, "combatants"))
    return write_table(bad, "strike_quarantine")


def strike_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-in-ten sample of the log by strike id; copies stay together."""
    return hash_sample(read_table(spark, tables_dir, "strikes"), "strike_id", 10, 5, 42)


def damage_taken_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: strikes, damage and first and last strike time."""
    return counted(spark, tables_dir).groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_strikes"), F.sum("amount").cast("bigint").alias("damage"),
        F.min("struck_at").alias("first_struck_at"), F.max("struck_at").alias("last_struck_at"))


def damage_dealt_by_attacker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attacker: strikes and damage split by melee, ranged and other weapons."""
    w = weapon_norm()
    s = counted(spark, tables_dir)
    part = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("bigint")
    agg = s.groupBy("attacker_id").agg(
        F.count(F.lit(1)).alias("n_strikes"), part(w == "melee").alias("melee_damage"),
        part(w == "ranged").alias("ranged_damage"),
        part(w.isNull() | ~w.isin(*WEAPONS)).alias("other_damage"))
    return agg.withColumn("total_damage",
                          F.col("melee_damage") + F.col("ranged_damage") + F.col("other_damage"))


def battle_round_totals(spark: SparkSession, tables_dir: str,
                        round_cap: int | None = MAX_ROUND) -> DataFrame:
    """Per battle and round: strikes, damage and damage so far in the battle.

    The running sum runs over (battle, round) totals. Rounds are numbered 1 to
    ``round_cap``, so each battle's window holds at most that many rows and a plain
    window partitioned by battle is bounded; pass ``round_cap=None`` for logs whose
    rounds are unbounded, to use the range-bucketed running total instead.
    """
    s = dedup_strikes(spark, tables_dir)
    per_round = s.groupBy("battle_id", "round").agg(
        F.count(F.lit(1)).alias("n_strikes"),
        F.coalesce(F.sum(F.when(valid_amount(), F.col("amount"))), F.lit(0)).cast("bigint").alias("damage"))
    if round_cap is None:
        return running_total(per_round, [F.col("round")], "damage", ["battle_id"], "cumulative_damage")
    # one row per (battle, round): a battle's window holds at most ``round_cap`` rows
    w = (Window.partitionBy("battle_id").orderBy("round")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.withColumn("cumulative_damage", F.sum("damage").over(w).cast("bigint"))


def strike_round_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle, the rounds between its first and last logged round that have no
    strike at all: holes in the log.

    Distinct (battle, round) pairs are combined on every map task, so the shuffle
    carries at most one row per round and battle; each battle then spans at most
    its number of rounds, and the missing ones are an anti join.
    """
    present = dedup_strikes(spark, tables_dir).select("battle_id", "round").distinct()
    spans = present.groupBy("battle_id").agg(F.min("round").alias("_lo"), F.max("round").alias("_hi"))
    every = spans.select("battle_id", F.explode(F.sequence("_lo", "_hi")).alias("round"))
    return (every.join(present, ["battle_id", "round"], "left_anti")
            .select("battle_id", F.col("round").cast("int").alias("round")))


def late_strikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes logged more than ten minutes after they happened."""
    s = dedup_strikes(spark, tables_dir)
    delay = F.unix_micros("logged_at") - F.unix_micros("struck_at")
    return (s.where(delay > LATE_AFTER_SECONDS * 1_000_000)
            .select("strike_id", "battle_id", (delay / 1e6).alias("delay_seconds")))


def first_strike_per_battle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each battle's opening strike (earliest, ties by strike id)."""
    s = dedup_strikes(spark, tables_dir)
    best = s.groupBy("battle_id").agg(F.min(F.struct("struck_at", "strike_id", "attacker_id",
                                                     "target_id")).alias("_f"))
    return best.select("battle_id", "_f.strike_id", "_f.attacker_id", "_f.target_id", "_f.struck_at")


def top_attackers_per_battle(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` attackers with the most damage in each battle."""
    per = counted(spark, tables_dir).groupBy("battle_id", "attacker_id").agg(
        F.sum("amount").cast("bigint").alias("damage"))
    top = top_k_per_group(per, "battle_id", [F.col("damage").desc(), F.col("attacker_id").asc()], k)
    return top.select("battle_id", F.col("rank").cast("int").alias("rank"), "attacker_id", "damage")


def target_share_in_battle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets ranked within each battle by damage received, with their share.

    The per-(battle, target) totals are written once: the rank, the battle totals
    and the final join all read them, and none repeats the deduplication.
    """
    per = write_table(counted(spark, tables_dir).groupBy("battle_id", "target_id").agg(
        F.sum("amount").cast("bigint").alias("damage")), "target_share_in_battle")
    totals = per.groupBy("battle_id").agg(F.sum("damage").alias("_total"))
    ranked = rank_desc_within(per, ["battle_id"], "damage")
    j = spread_join(ranked, totals, "battle_id")
    share = F.when(F.col("_total") != 0, F.col("damage") / F.col("_total"))
    return j.select("battle_id", "target_id", "damage", "rank", share.alias("share"))


def realm_daily_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes, damage and battles per realm and UTC day.

    Strikes are first reduced to one row per (battle, day), combined on every map
    task, so a battle holding a large share of the log sends only its daily totals
    to the join with the battles table; the distinct battle count per (realm, day)
    is then a plain row count.
    """
    s = dedup_strikes(spark, tables_dir).withColumn("day", utc_day("struck_at"))
    per_battle = s.groupBy("battle_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(valid_amount(), F.col("amount"))).alias("d"))
    b = read_table(spark, tables_dir, "battles").select("battle_id", "realm")
    j = per_battle.join(b, "battle_id", "left")
    return j.groupBy("realm", "day").agg(
        F.sum("n").cast("bigint").alias("n_strikes"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("damage"),
        F.count(F.lit(1)).alias("n_battles"))


def strikes_outside_battle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes dated before their battle started or after it ended."""
    s = dedup_strikes(spark, tables_dir)
    b = read_table(spark, tables_dir, "battles").select("battle_id", "started_at", "ended_at")
    j = s.join(b, "battle_id")
    side = (F.when(F.col("struck_at") < F.col("started_at"), F.lit("before"))
            .when(F.col("ended_at").isNotNull() & (F.col("struck_at") > F.col("ended_at")), F.lit("after")))
    return j.select("strike_id", "battle_id", "struck_at", side.alias("side")).where(F.col("side").isNotNull())


def build_distinct_attackers(strikes: DataFrame, method: str = "pairs",
                             rsd: float = 0.01) -> DataFrame:
    """Per battle, the number of distinct attackers over all strike rows.

    ``method="pairs"`` (the default) counts distinct (battle, attacker) pairs in two
    aggregation stages: the pairs are deduplicated on every map task, shuffled by
    the pair (so a battle with a huge roster is spread over all tasks), then counted
    per battle with partial counts. The shuffle carries at most one row per pair and
    per task, and the answer is exact, so it is within any error bound.

    ``method="sketch"`` keeps one HyperLogLog++ sketch per battle with relative
    standard deviation ``rsd``. A sketch has a fixed size (16K registers at 1 %)
    whatever the battle's size, so it pays off only for few battles with very many
    attackers each; with many small battles the exact pairs are smaller.
    """
    if method == "sketch":
        return strikes.groupBy("battle_id").agg(
            F.approx_count_distinct("attacker_id", rsd).cast("double").alias("attackers_estimate"))
    if method != "pairs":
        raise ValueError(f"unknown method {method!r}")
    pairs = strikes.where(F.col("attacker_id").isNotNull()).select("battle_id", "attacker_id").distinct()
    return pairs.groupBy("battle_id").agg(
        F.count(F.lit(1)).cast("double").alias("attackers_estimate"))


def approx_distinct_attackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle, an estimate of the number of distinct attackers (within 5 %)."""
    return build_distinct_attackers(read_table(spark, tables_dir, "strikes"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weapon, the exact count and approximate median and 95th percentile of damage.

    ``percentile_approx`` keeps a mergeable sketch per map task; accuracy 10000
    bounds the rank error to n/10000, well inside one per cent.
    """
    s = counted(spark, tables_dir).withColumn("weapon", weapon_norm()).where(F.col("weapon").isin(*WEAPONS))
    agg = s.groupBy("weapon").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("amount", [0.5, 0.95], 10000).alias("_q"))
    return agg.select("weapon", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p95"))


def weapon_reach_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes whose weapon does not fit the attacker's distance band."""
    s = dedup_strikes(spark, tables_dir)
    c = read_table(spark, tables_dir, "combatants").select(F.col("combatant_id").alias("attacker_id"), "dist")
    j = s.join(c, "attacker_id").withColumn("weapon", weapon_norm()).withColumn("reach", reach_band("dist"))
    bad = (((F.col("weapon") == "melee") & (F.col("reach") != "near"))
           | ((F.col("weapon") == "ranged") & (F.col("reach") != "far")))
    return j.where(F.col("dist").isNotNull() & bad).select("strike_id", "attacker_id", "weapon", "dist", "reach")


def damage_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strikes and damage per (attacker race, target race), races from the cleaned roster.

    Strikes are reduced to one row per (attacker, target) pair before the two joins
    with the roster, so the hub that takes most hits joins once per opponent, not
    once per strike.
    """
    from lodestar.plans.combatants import clean_combatants
    pairs = counted(spark, tables_dir).groupBy("attacker_id", "target_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("d"))
    races = clean_combatants(spark, tables_dir).select("combatant_id", "race")
    a = races.select(F.col("combatant_id").alias("attacker_id"), F.col("race").alias("attacker_race"))
    t = races.select(F.col("combatant_id").alias("target_id"), F.col("race").alias("target_race"))
    j = pairs.join(a, "attacker_id", "left").join(t, "target_id", "left")
    return j.groupBy("attacker_race", "target_race").agg(
        F.sum("n").cast("bigint").alias("n_strikes"), F.sum("d").cast("bigint").alias("damage"))


def killing_strikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each combatant killed by the log, the strike whose running damage first
    reached its starting hit points.

    The positive deduplicated strikes are written once, and so are their total and number
    per target. The totals give the victims (alive before, killed by their debit total),
    the numbers tell which targets have too many strikes for one task: only their strikes
    are spread and summed by ranges.
    """
    from lodestar.operators.ledger import apply_debits, debit_totals

    run = f"killing_strikes/{uuid.uuid4().hex}"
    pos = write_table(dedup_strikes(spark, tables_dir).where(F.col("amount").isNotNull() & (F.col("amount") > 0))
                      .select("strike_id", "attacker_id", "target_id", "struck_at", "amount"), f"{run}/debits")
    combatants = read_table(spark, tables_dir, "combatants").select(
        "combatant_id", "hp", F.col("alive").alias("_before"), "alive", "dist")
    totals = write_table(debit_totals(pos, "target_id", "amount", out_key="combatant_id", count_name="n"), f"{run}/totals")
    sizes = totals.select(F.col("combatant_id").alias("target_id"), "n")
    after = apply_debits(combatants, totals, "combatant_id", "hp", "alive", "dist")
    victims = (after.where(F.coalesce(F.col("_before"), F.lit(False)) & ~F.coalesce(F.col("alive"), F.lit(True)))
               .select(F.col("combatant_id").alias("target_id")).join(
                   combatants.select(F.col("combatant_id").alias("target_id"), F.col("hp").alias("start_hp")),
                   "target_id"))
    victims = write_table(victims.join(sizes, "target_id"), f"{run}/victims")
    debits = write_table(spread_join(pos, victims.drop("n"), "target_id", sizes=sizes), f"{run}/victim_debits")
    run_sum = running_total(debits, [F.col("struck_at"), F.col("strike_id")], "amount", ["target_id"], "_run",
                            sizes=victims.select("target_id", "n"))
    hit = run_sum.where(F.col("_run") >= F.col("start_hp"))
    first = hit.groupBy("target_id").agg(
        F.min(F.struct("struck_at", "strike_id", "attacker_id", "_run", "start_hp")).alias("_k"))
    return first.select(F.col("target_id").alias("combatant_id"), "_k.strike_id", "_k.attacker_id",
                        "_k.struck_at", "_k.start_hp", F.col("_k._run").alias("damage_at_kill"))


def strike_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each combatant is in the fighting: the largest k for which it is in a group
    whose members each fought at least k others of the group."""
    strikes = read_table(spark, tables_dir, "strikes")
    cores, _ = core_numbers(strikes, new_output_path(spark, "strike_core"), src="attacker_id", dst="target_id")
    return cores.select(F.col("id").alias("combatant_id"), F.col("degree").alias("n_opponents"), "core")


_DEDUP = "dedup AS (SELECT DISTINCT * FROM strikes)"
_COUNTED = "counted AS (SELECT * FROM dedup WHERE amount IS NOT NULL AND amount >= 0)"
_WEAPON = "lower(regexp_replace(weapon, '^\\s+|\\s+$', '', 'g'))"

STRIKE_DEDUP_SQL = "SELECT DISTINCT * FROM strikes"

STRIKE_VALIDATION_SQL = f"""
WITH {_DEDUP}
SELECT * FROM (
  SELECT s.strike_id, s.battle_id,
    CASE WHEN s.amount IS NULL THEN 'amount_null'
         WHEN s.amount < 0 THEN 'amount_negative'
         WHEN s.weapon IS NULL OR {_WEAPON} NOT IN ('melee', 'ranged') THEN 'weapon_unknown'
         WHEN t.combatant_id IS NULL THEN 'target_missing'
         WHEN a.combatant_id IS NULL THEN 'attacker_missing'
         WHEN t.battle_id IS DISTINCT FROM s.battle_id OR a.battle_id IS DISTINCT FROM s.battle_id
           THEN 'battle_mismatch' END AS reason
  FROM dedup s LEFT JOIN combatants t ON t.combatant_id = s.target_id
  LEFT JOIN combatants a ON a.combatant_id = s.attacker_id)
WHERE reason IS NOT NULL
"""

STRIKE_SAMPLE_SQL = """
SELECT * FROM strikes
WHERE CAST('0x' || substr(md5('42:' || CAST(strike_id AS VARCHAR)), 1, 8) AS BIGINT) % 10 = 5
"""

DAMAGE_TAKEN_BY_TARGET_SQL = f"""
WITH {_DEDUP}, {_COUNTED}
SELECT target_id, count(*) AS n_strikes, CAST(sum(amount) AS BIGINT) AS damage,
       min(struck_at) AS first_struck_at, max(struck_at) AS last_struck_at
FROM counted GROUP BY target_id
"""

DAMAGE_DEALT_BY_ATTACKER_SQL = f"""
WITH {_DEDUP}, {_COUNTED},
per AS (
  SELECT attacker_id, count(*) AS n_strikes,
    CAST(coalesce(sum(amount) FILTER (WHERE {_WEAPON} = 'melee'), 0) AS BIGINT) AS melee_damage,
    CAST(coalesce(sum(amount) FILTER (WHERE {_WEAPON} = 'ranged'), 0) AS BIGINT) AS ranged_damage,
    CAST(coalesce(sum(amount) FILTER (WHERE weapon IS NULL OR {_WEAPON} NOT IN ('melee', 'ranged')), 0)
         AS BIGINT) AS other_damage
  FROM counted GROUP BY attacker_id)
SELECT *, melee_damage + ranged_damage + other_damage AS total_damage FROM per
"""

BATTLE_ROUND_TOTALS_SQL = f"""
WITH {_DEDUP},
per AS (
  SELECT battle_id, round, count(*) AS n_strikes,
    CAST(coalesce(sum(amount) FILTER (WHERE amount >= 0), 0) AS BIGINT) AS damage
  FROM dedup GROUP BY battle_id, round)
SELECT *, CAST(sum(damage) OVER (PARTITION BY battle_id ORDER BY round) AS BIGINT) AS cumulative_damage
FROM per
"""

STRIKE_ROUND_GAPS_SQL = """
WITH present AS (SELECT DISTINCT battle_id, round FROM strikes),
spans AS (SELECT battle_id, min(round) AS lo, max(round) AS hi FROM present GROUP BY battle_id)
SELECT s.battle_id, CAST(g.round AS INTEGER) AS round
FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS round) g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.battle_id = s.battle_id AND p.round = g.round)
"""

LATE_STRIKES_SQL = f"""
WITH {_DEDUP}
SELECT strike_id, battle_id, (epoch_us(logged_at) - epoch_us(struck_at)) / 1e6 AS delay_seconds
FROM dedup WHERE epoch_us(logged_at) - epoch_us(struck_at) > 600000000
"""

FIRST_STRIKE_PER_BATTLE_SQL = f"""
WITH {_DEDUP}
SELECT DISTINCT ON (battle_id) battle_id, strike_id, attacker_id, target_id, struck_at
FROM dedup ORDER BY battle_id, struck_at, strike_id
"""

TOP_ATTACKERS_PER_BATTLE_SQL = f"""
WITH {_DEDUP}, {_COUNTED},
per AS (SELECT battle_id, attacker_id, CAST(sum(amount) AS BIGINT) AS damage FROM counted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY damage DESC, attacker_id) AS rk
           FROM per)
SELECT battle_id, CAST(rk AS INTEGER) AS rank, attacker_id, damage FROM ranked WHERE rk <= 3
"""

TARGET_SHARE_IN_BATTLE_SQL = f"""
WITH {_DEDUP}, {_COUNTED},
per AS (SELECT battle_id, target_id, CAST(sum(amount) AS BIGINT) AS damage FROM counted GROUP BY ALL)
SELECT battle_id, target_id, damage,
  CAST(rank() OVER (PARTITION BY battle_id ORDER BY damage DESC) AS INTEGER) AS rank,
  CASE WHEN sum(damage) OVER (PARTITION BY battle_id) <> 0
       THEN damage / sum(damage) OVER (PARTITION BY battle_id) END AS share
FROM per
"""

REALM_DAILY_DAMAGE_SQL = f"""
WITH {_DEDUP}
SELECT b.realm, CAST(s.struck_at AS DATE) AS day, count(*) AS n_strikes,
  CAST(coalesce(sum(s.amount) FILTER (WHERE s.amount >= 0), 0) AS BIGINT) AS damage,
  count(DISTINCT s.battle_id) AS n_battles
FROM dedup s LEFT JOIN battles b USING (battle_id) GROUP BY ALL
"""

STRIKES_OUTSIDE_BATTLE_TIME_SQL = f"""
WITH {_DEDUP}
SELECT s.strike_id, s.battle_id, s.struck_at,
  CASE WHEN s.struck_at < b.started_at THEN 'before' ELSE 'after' END AS side
FROM dedup s JOIN battles b USING (battle_id)
WHERE s.struck_at < b.started_at OR (b.ended_at IS NOT NULL AND s.struck_at > b.ended_at)
"""

WEAPON_REACH_MISMATCH_SQL = f"""
WITH {_DEDUP}
SELECT * FROM (
  SELECT s.strike_id, s.attacker_id, {_WEAPON} AS weapon, c.dist,
    CASE WHEN c.dist <= 10 THEN 'near' WHEN c.dist <= 110 THEN 'far' ELSE 'out' END AS reach
  FROM dedup s JOIN combatants c ON c.combatant_id = s.attacker_id WHERE c.dist IS NOT NULL)
WHERE (weapon = 'melee' AND reach <> 'near') OR (weapon = 'ranged' AND reach <> 'far')
"""


def _damage_by_race_sql() -> str:
    from lodestar.plans.combatants import _CLEAN
    return f"""
WITH {_DEDUP}, {_COUNTED}, {_CLEAN}
SELECT a.race AS attacker_race, t.race AS target_race, count(*) AS n_strikes,
       CAST(sum(s.amount) AS BIGINT) AS damage
FROM counted s LEFT JOIN clean a ON a.combatant_id = s.attacker_id
LEFT JOIN clean t ON t.combatant_id = s.target_id GROUP BY ALL
"""


def _killing_strikes_sql() -> str:
    from lodestar.plans.combatants import _AFTER
    return f"""
WITH {_AFTER},
victims AS (SELECT a.combatant_id, c.hp AS start_hp FROM after a JOIN combatants c USING (combatant_id)
            WHERE a.alive_before AND NOT coalesce(a.alive, true)),
run AS (
  SELECT d.*, v.start_hp,
    sum(d.amount) OVER (PARTITION BY d.target_id ORDER BY d.struck_at, d.strike_id) AS running
  FROM dedup d JOIN victims v ON v.combatant_id = d.target_id WHERE d.amount > 0)
SELECT DISTINCT ON (target_id) target_id AS combatant_id, strike_id, attacker_id, struck_at, start_hp,
  CAST(running AS BIGINT) AS damage_at_kill
FROM run WHERE running >= start_hp ORDER BY target_id, struck_at, strike_id
"""


DAMAGE_BY_RACE_SQL = _damage_by_race_sql()
KILLING_STRIKES_SQL = _killing_strikes_sql()
