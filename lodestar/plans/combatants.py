"""Combatants (one creature in one battle) and their battles: samples, roster bands,
cleaning, reach, hubs, targets, threshold damage, hit points after the strike log,
survivors and per-battle overviews.

A battle's hub is its slot-1 combatant with the lowest id. Hubs are found by a
partial aggregate per battle and joined back on ``battle_id``; a battle holding a
large share of the combatants is dealt over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.bands import reach_band
from lodestar.functions.text import normalise_label
from lodestar.operators.excess import banded_excess_sum
from lodestar.operators.index import NAME_SEPARATOR, concat_by_key
from lodestar.operators.ledger import apply_debits, debit_totals
from lodestar.operators.lookup import group_scalar, range_lookup
from lodestar.operators.reduce import nearest_active
from lodestar.operators.sampling import hash_sample
from lodestar.operators.spread import spread_join
from lodestar.session import write_table
from lodestar.sources.tables import read_table

READINGS = ["hp", "hit_melee", "hit_ranged", "shield", "speed", "dist"]
BAND_COLUMNS = {"band_id": "band_id", "race": "band_race", "hp": "band_hp",
                "hit_melee": "band_hit_melee", "hit_ranged": "band_hit_ranged",
                "shield": "band_shield", "speed": "band_speed", "dist": "band_dist"}


def combatant_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-in-ten sample of combatants by a seeded hash of their id."""
    return hash_sample(read_table(spark, tables_dir, "combatants"), "combatant_id", 10, 5, 42)


def build_band_lookup(combatants: DataFrame, battles: DataFrame, bands: DataFrame) -> DataFrame:
    """Each combatant with the roster band of its battle's template holding its slot."""
    with_template = combatants.join(battles.select("battle_id", "template"), "battle_id", "left")
    defaults = {"band_race": "", **{f"band_{c}": 0 for c in READINGS}}
    return range_lookup(with_template, "slot", bands, lo="slot_lo", hi="slot_hi", on="template",
                        take=BAND_COLUMNS, defaults=defaults)


def combatant_band_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combatant's roster band (defaults "" and 0 when none matches)."""
    looked = build_band_lookup(read_table(spark, tables_dir, "combatants"),
                               read_table(spark, tables_dir, "battles"),
                               read_table(spark, tables_dir, "roster_bands"))
    return looked.select("combatant_id", *BAND_COLUMNS.values())


def build_clean(combatants: DataFrame, battles: DataFrame, bands: DataFrame) -> DataFrame:
    looked = build_band_lookup(combatants, battles, bands)
    matched = F.col("band_id").isNotNull()
    race = F.coalesce(normalise_label("race"), F.when(matched, F.col("band_race")))
    fills = [F.coalesce(F.col(c), F.when(matched, F.col(f"band_{c}"))).cast("int").alias(c)
             for c in READINGS]
    repaired = sum((F.col(c).isNull().cast("int") for c in ["race", *READINGS]), F.lit(0))
    return looked.select("combatant_id", "battle_id", "slot", race.alias("race"), *fills,
                         F.coalesce(F.col("alive"), F.lit(False)).alias("alive"),
                         repaired.cast("int").alias("repaired"))


def clean_combatants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_clean(read_table(spark, tables_dir, "combatants"),
                       read_table(spark, tables_dir, "battles"),
                       read_table(spark, tables_dir, "roster_bands"))


def combatant_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races normalised and missing readings filled from the roster band; written as a table."""
    return write_table(clean_combatants(spark, tables_dir), "combatant_clean")


def combatant_reach_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combatant's distance classified as near, far or out of reach."""
    c = read_table(spark, tables_dir, "combatants")
    return c.select("combatant_id", "dist", reach_band("dist").alias("reach"))


def build_hubs(combatants: DataFrame) -> DataFrame:
    """Per battle with a slot-1 combatant: hub_id (lowest such id) and its raw shield."""
    return group_scalar(combatants, "battle_id", F.col("slot") == 1, [F.col("combatant_id")],
                        {"hub_id": F.col("combatant_id"), "shield": F.col("shield"),
                         "alive": F.col("alive")})


def build_hub_shield(combatants: DataFrame) -> DataFrame:
    hubs = build_hubs(combatants).select("battle_id", "hub_id",
                                         F.coalesce("shield", F.lit(0)).alias("hub_shield"))
    j = spread_join(combatants.select("combatant_id", "battle_id"), hubs, "battle_id", "left")
    return j.select("combatant_id", "battle_id", "hub_id",
                    F.coalesce("hub_shield", F.lit(0)).cast("int").alias("hub_shield"))


def hub_shield_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combatant with its battle hub's id and shield."""
    return build_hub_shield(read_table(spark, tables_dir, "combatants"))


def build_nearest_foe(combatants: DataFrame) -> DataFrame:
    return nearest_active(combatants, "combatant_id", "dist", F.col("alive"), below=300, by="battle_id")


def nearest_foe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle, the nearest living combatant (the hub's target)."""
    return build_nearest_foe(read_table(spark, tables_dir, "combatants"))


def build_excess(combatants: DataFrame) -> DataFrame:
    """Per battle with combatants: excess damage beyond the hub's shield."""
    hubs = build_hubs(combatants).select("battle_id", "hub_id",
                                         F.coalesce("shield", F.lit(0)).alias("_threshold"))
    j = spread_join(combatants.select("battle_id", "combatant_id", "alive", "dist", "hit_melee", "hit_ranged"),
                    hubs, "battle_id", "left")
    members = F.coalesce(F.col("alive"), F.lit(False)) & (
        F.col("hub_id").isNull() | (F.col("combatant_id") != F.col("hub_id")))
    return banded_excess_sum(j, "dist", "hit_melee", "hit_ranged",
                             F.coalesce("_threshold", F.lit(0)), where=members, by="battle_id")


def battle_excess_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle, damage its living members could deal to the hub beyond its shield."""
    battles = read_table(spark, tables_dir, "battles").select("battle_id")
    ex = build_excess(read_table(spark, tables_dir, "combatants"))
    j = battles.join(ex, "battle_id", "left")
    return j.select("battle_id", F.coalesce("excess", F.lit(0)).cast("bigint").alias("excess"),
                    F.coalesce("n_contributors", F.lit(0)).cast("bigint").alias("n_contributors"))


def build_hp_after(combatants: DataFrame, dedup_strikes: DataFrame,
                   keep_alive_before: bool = False) -> DataFrame:
    """Combatants after drawing all strike damage from their hit points."""
    totals = debit_totals(dedup_strikes, "target_id", "amount", out_key="combatant_id")
    cols = ["combatant_id", "battle_id", "hp", "alive", "dist"]
    extra = [F.col("alive").alias("alive_before")] if keep_alive_before else []
    base = combatants.select(*cols, *extra)
    return apply_debits(base, totals, "combatant_id", "hp", "alive", "dist")


def hp_after(spark: SparkSession, tables_dir: str, keep_alive_before: bool = False) -> DataFrame:
    from lodestar.plans.strikes import dedup_strikes
    return build_hp_after(read_table(spark, tables_dir, "combatants"),
                          dedup_strikes(spark, tables_dir), keep_alive_before)


def hp_after_strikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combatants with all logged strikes applied to their hit points; written as a table."""
    return write_table(hp_after(spark, tables_dir), "hp_after_strikes")


def build_survivors(after: DataFrame) -> DataFrame:
    def alive_t(c):
        return F.count(F.when(F.coalesce(F.col(c), F.lit(False)), 1))

    agg = after.groupBy("battle_id").agg(
        F.count(F.lit(1)).alias("n_combatants"), alive_t("alive_before").alias("alive_before"),
        alive_t("alive").alias("alive_after"), F.sum("damage_taken").cast("bigint").alias("damage"))
    return agg.select("battle_id", "n_combatants", "alive_before", "alive_after",
                      (F.col("alive_before") - F.col("alive_after")).alias("killed"), "damage")


def battle_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle: combatants, alive before and after all strikes, killed and damage."""
    return build_survivors(hp_after(spark, tables_dir, keep_alive_before=True))


def battle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per battle: roster, survivors, strike volume, damage, late logging.

    The log is deduplicated once and reduced to one row per (battle, target); that
    small table is written and feeds both the hit-point debits and the per-battle
    strike figures.
    """
    from lodestar.plans.strikes import LATE_AFTER_SECONDS, dedup_strikes
    battles = read_table(spark, tables_dir, "battles").select("battle_id", "template", "realm")
    s = dedup_strikes(spark, tables_dir)
    delay = F.unix_micros("logged_at") - F.unix_micros("struck_at")
    valid_amount = F.when(F.col("amount").isNotNull() & (F.col("amount") >= 0), F.col("amount"))
    pairs = write_table(s.groupBy("battle_id", "target_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(valid_amount).alias("d"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("debit"),
        F.count(F.when(delay > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late"),
        F.min("struck_at").alias("first"), F.max("struck_at").alias("last")), "battle_summary")
    totals = (pairs.where(F.col("debit").isNotNull()).groupBy(F.col("target_id").alias("combatant_id"))
              .agg(F.sum("debit").cast("bigint").alias("damage")))
    base = read_table(spark, tables_dir, "combatants").select(
        "combatant_id", "battle_id", "hp", "alive", "dist", F.col("alive").alias("alive_before"))
    surv = build_survivors(apply_debits(base, totals, "combatant_id", "hp", "alive", "dist")).select(
        "battle_id", "n_combatants", "alive_after")
    st = pairs.groupBy("battle_id").agg(
        F.sum("n").alias("n_strikes"), F.coalesce(F.sum("d"), F.lit(0)).alias("damage"),
        F.sum("late").alias("n_late"), F.min("first").alias("first_struck_at"),
        F.max("last").alias("last_struck_at"))
    j = battles.join(surv, "battle_id", "left").join(st, "battle_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return j.select("battle_id", "template", "realm", z("n_combatants"), z("alive_after"),
                    z("n_strikes"), z("damage"), z("n_late"), "first_struck_at", "last_struck_at")


def hub_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battle hub: shield, excess damage faced, nearest foe and damage actually taken."""
    combatants = read_table(spark, tables_dir, "combatants")
    hubs = build_hubs(combatants).select("battle_id", "hub_id",
                                         F.coalesce("shield", F.lit(0)).cast("int").alias("hub_shield"))
    ex = build_excess(combatants).select("battle_id", "excess")
    foe = build_nearest_foe(combatants).select("battle_id", F.col("combatant_id").alias("target_id"),
                                               F.col("dist").alias("target_dist"))
    after = hp_after(spark, tables_dir).select(F.col("combatant_id").alias("hub_id"), "damage_taken",
                                               F.col("alive").alias("hub_alive_after"))
    j = (hubs.join(ex, "battle_id", "left").join(foe, "battle_id", "left")
         .join(after, "hub_id", "left"))
    return j.select("battle_id", "hub_id", "hub_shield",
                    F.coalesce("excess", F.lit(0)).cast("bigint").alias("excess"),
                    "target_id", "target_dist", "damage_taken", "hub_alive_after")


def race_battle_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalised race with the battles it fought in, sorted numerically.

    Combatants are first counted per (race, battle), shuffled by the pair, so a
    common race is spread over all tasks; the battle list of a race is then built
    from range pieces like the spell index.
    """
    c = read_table(spark, tables_dir, "combatants").withColumn("race", normalise_label("race"))
    pairs = c.where(F.col("race").isNotNull()).groupBy("race", "battle_id").agg(
        F.count(F.lit(1)).alias("_n"))
    index = concat_by_key(pairs, "race", "battle_id", NAME_SEPARATOR, "battles", "n_battles",
                          order=F.col("battle_id"))
    counts = pairs.groupBy("race").agg(F.sum("_n").cast("bigint").alias("n_combatants"))
    return index.join(counts, "race").select("race", "battles", F.col("n_battles").cast("bigint"),
                                             "n_combatants")


def race_strength_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each race's mean strength readings and living count across all battles."""
    c = clean_combatants(spark, tables_dir).where(F.col("race").isNotNull())
    return c.groupBy("race").agg(
        F.count(F.lit(1)).alias("n_combatants"),
        *[F.avg(x).alias(f"avg_{x}") for x in ["hp", "hit_melee", "hit_ranged", "shield"]],
        F.count(F.when(F.col("alive"), 1)).alias("n_alive"))


_HASH = "CAST('0x' || substr(md5('42:' || CAST({k} AS VARCHAR)), 1, 8) AS BIGINT)"
_NORM_RACE = "regexp_replace(lower(regexp_replace(race, '^\\s+|\\s+$', '', 'g')), '\\s+', '_', 'g')"

COMBATANT_SAMPLE_SQL = f"SELECT * FROM combatants WHERE {_HASH.format(k='combatant_id')} % 10 = 5"

_LOOKUP = """
looked AS (
  SELECT c.*, r.band_id, r.race AS r_race, r.hp AS r_hp, r.hit_melee AS r_hit_melee,
         r.hit_ranged AS r_hit_ranged, r.shield AS r_shield, r.speed AS r_speed, r.dist AS r_dist
  FROM combatants c LEFT JOIN battles b USING (battle_id)
  LEFT JOIN roster_bands r ON r.template = b.template AND c.slot BETWEEN r.slot_lo AND r.slot_hi)
"""

COMBATANT_BAND_LOOKUP_SQL = f"""
WITH {_LOOKUP}
SELECT combatant_id, band_id, coalesce(r_race, '') AS band_race, coalesce(r_hp, 0) AS band_hp,
  coalesce(r_hit_melee, 0) AS band_hit_melee, coalesce(r_hit_ranged, 0) AS band_hit_ranged,
  coalesce(r_shield, 0) AS band_shield, coalesce(r_speed, 0) AS band_speed, coalesce(r_dist, 0) AS band_dist
FROM looked
"""

_CLEAN = f"""
{_LOOKUP},
clean AS (
  SELECT combatant_id, battle_id, slot, coalesce({_NORM_RACE}, r_race) AS race,
    coalesce(hp, r_hp) AS hp, coalesce(hit_melee, r_hit_melee) AS hit_melee,
    coalesce(hit_ranged, r_hit_ranged) AS hit_ranged, coalesce(shield, r_shield) AS shield,
    coalesce(speed, r_speed) AS speed, coalesce(dist, r_dist) AS dist,
    coalesce(alive, false) AS alive,
    CAST((race IS NULL)::INT + (hp IS NULL)::INT + (hit_melee IS NULL)::INT + (hit_ranged IS NULL)::INT
         + (shield IS NULL)::INT + (speed IS NULL)::INT + (dist IS NULL)::INT AS INTEGER) AS repaired
  FROM looked)
"""

COMBATANT_CLEAN_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

COMBATANT_REACH_BAND_SQL = """
SELECT combatant_id, dist,
  CASE WHEN dist <= 10 THEN 'near' WHEN dist <= 110 THEN 'far' WHEN dist > 110 THEN 'out' END AS reach
FROM combatants
"""

_HUBS = """
hubs AS (SELECT DISTINCT ON (battle_id) battle_id, combatant_id AS hub_id, shield AS h_shield, alive AS h_alive
         FROM combatants WHERE slot = 1 ORDER BY battle_id, combatant_id)
"""

HUB_SHIELD_LOOKUP_SQL = f"""
WITH {_HUBS}
SELECT c.combatant_id, c.battle_id, h.hub_id, CAST(coalesce(h.h_shield, 0) AS INTEGER) AS hub_shield
FROM combatants c LEFT JOIN hubs h USING (battle_id)
"""

_NEAREST = """
nearest AS (SELECT DISTINCT ON (battle_id) battle_id, combatant_id, dist FROM combatants
            WHERE alive AND dist IS NOT NULL AND dist <> 0 AND dist < 300
            ORDER BY battle_id, dist, combatant_id)
"""

NEAREST_FOE_SQL = f"WITH {_NEAREST} SELECT * FROM nearest"

_EXCESS = f"""
{_HUBS},
amounts AS (
  SELECT c.battle_id,
    (CASE WHEN c.dist <= 10 THEN c.hit_melee WHEN c.dist <= 110 THEN c.hit_ranged END)
      - coalesce(h.h_shield, 0) AS over
  FROM combatants c LEFT JOIN hubs h USING (battle_id)
  WHERE c.alive AND (h.hub_id IS NULL OR c.combatant_id <> h.hub_id)),
excess AS (
  SELECT battle_id, CAST(coalesce(sum(CASE WHEN over > 0 THEN over END), 0) AS BIGINT) AS excess,
         count(CASE WHEN over > 0 THEN 1 END) AS n_contributors
  FROM amounts GROUP BY battle_id)
"""

BATTLE_EXCESS_DAMAGE_SQL = f"""
WITH {_EXCESS}
SELECT b.battle_id, coalesce(e.excess, 0) AS excess, coalesce(e.n_contributors, 0) AS n_contributors
FROM battles b LEFT JOIN excess e USING (battle_id)
"""

_AFTER = """
dedup AS (SELECT DISTINCT * FROM strikes),
debits AS (SELECT target_id, sum(amount) AS dmg FROM dedup WHERE amount > 0 GROUP BY target_id),
applied AS (
  SELECT c.*, d.dmg, coalesce(c.alive, false) AND c.hp IS NOT NULL AND coalesce(d.dmg, 0) > 0 AS app,
         coalesce(c.alive, false) AND c.hp IS NOT NULL AND coalesce(d.dmg, 0) > 0 AND c.hp - d.dmg <= 0 AS dead
  FROM combatants c LEFT JOIN debits d ON d.target_id = c.combatant_id),
after AS (
  SELECT combatant_id, battle_id,
    CAST(CASE WHEN dead THEN 0 WHEN app THEN hp - dmg ELSE hp END AS INTEGER) AS hp,
    CASE WHEN dead THEN false ELSE alive END AS alive,
    CAST(CASE WHEN dead THEN 0 ELSE dist END AS INTEGER) AS dist,
    CAST(coalesce(dmg, 0) AS BIGINT) AS damage_taken,
    alive AS alive_before
  FROM applied)
"""

HP_AFTER_STRIKES_SQL = f"""
WITH {_AFTER} SELECT combatant_id, battle_id, hp, alive, dist, damage_taken FROM after
"""

_SURVIVORS = """
survivors AS (
  SELECT battle_id, count(*) AS n_combatants,
    count(*) FILTER (WHERE alive_before) AS alive_before,
    count(*) FILTER (WHERE alive) AS alive_after,
    count(*) FILTER (WHERE alive_before) - count(*) FILTER (WHERE alive) AS killed,
    CAST(sum(damage_taken) AS BIGINT) AS damage
  FROM after GROUP BY battle_id)
"""

BATTLE_SURVIVORS_SQL = f"WITH {_AFTER}, {_SURVIVORS} SELECT * FROM survivors"

BATTLE_SUMMARY_SQL = f"""
WITH {_AFTER}, {_SURVIVORS},
st AS (
  SELECT battle_id, count(*) AS n_strikes,
    CAST(coalesce(sum(amount) FILTER (WHERE amount >= 0), 0) AS BIGINT) AS damage,
    count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(struck_at) > 600000000) AS n_late,
    min(struck_at) AS first_struck_at, max(struck_at) AS last_struck_at
  FROM dedup GROUP BY battle_id)
SELECT b.battle_id, b.template, b.realm, coalesce(s.n_combatants, 0) AS n_combatants,
  coalesce(s.alive_after, 0) AS alive_after, coalesce(t.n_strikes, 0) AS n_strikes,
  coalesce(t.damage, 0) AS damage, coalesce(t.n_late, 0) AS n_late, t.first_struck_at, t.last_struck_at
FROM battles b LEFT JOIN survivors s USING (battle_id) LEFT JOIN st t USING (battle_id)
"""

HUB_EXPOSURE_SQL = f"""
WITH {_EXCESS}, {_NEAREST}, {_AFTER}
SELECT h.battle_id, h.hub_id, CAST(coalesce(h.h_shield, 0) AS INTEGER) AS hub_shield,
  coalesce(e.excess, 0) AS excess, n.combatant_id AS target_id, n.dist AS target_dist,
  a.damage_taken, a.alive AS hub_alive_after
FROM hubs h LEFT JOIN excess e USING (battle_id) LEFT JOIN nearest n USING (battle_id)
LEFT JOIN after a ON a.combatant_id = h.hub_id
"""

RACE_BATTLE_INDEX_SQL = f"""
SELECT race, string_agg(CAST(battle_id AS VARCHAR), ' | ' ORDER BY battle_id) AS battles,
  count(*) AS n_battles, CAST(sum(n) AS BIGINT) AS n_combatants
FROM (SELECT {_NORM_RACE} AS race, battle_id, count(*) AS n FROM combatants
      WHERE race IS NOT NULL GROUP BY ALL)
GROUP BY race
"""

RACE_STRENGTH_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT race, count(*) AS n_combatants, avg(hp) AS avg_hp, avg(hit_melee) AS avg_hit_melee,
  avg(hit_ranged) AS avg_hit_ranged, avg(shield) AS avg_shield, count(*) FILTER (WHERE alive) AS n_alive
FROM clean WHERE race IS NOT NULL GROUP BY race
"""
