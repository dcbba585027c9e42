"""The spell index over the curated bestiary (name, spells, updated_at).

Jobs: postings, the inverted index and its text export, per-spell counts, the most
held spells, case/white-space variants of a spell, and records that would pollute
the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.text import fold_term, strip_ws
from lodestar.operators.index import NAME_SEPARATOR, concat_by_key, explode_postings, inverted_index
from lodestar.session import new_output_path, write_table
from lodestar.sources.tables import read_table
from lodestar.sources.text_export import text_sink


def build_spell_postings(bestiary: DataFrame) -> DataFrame:
    return explode_postings(bestiary, "name", "spells")


def build_spell_index(records: DataFrame) -> DataFrame:
    return inverted_index(records, "name", "spells", NAME_SEPARATOR)


def build_spell_record_counts(records: DataFrame) -> DataFrame:
    """Per term: distinct names and postings. Postings are first counted per
    (term, name), shuffled by the pair, so a term held by a large share of all
    creatures is spread over all tasks before the per-term totals."""
    postings = explode_postings(records, "name", "spells")
    pairs = postings.groupBy("term", "name").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("_n").cast("bigint").alias("n_postings"))


def spell_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (term, name) row per non-null spell of every bestiary record."""
    return build_spell_postings(read_table(spark, tables_dir, "bestiary"))


def spell_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact spell with every creature holding it, sorted and joined by ' | '."""
    return build_spell_index(read_table(spark, tables_dir, "bestiary"))


def export_spell_index(index: DataFrame, path: str) -> DataFrame:
    """Write ``(term,names)`` lines to ``path`` (must not exist) and read them back."""
    text_sink(index, "term", "names", path)
    return index.sparkSession.read.text(path).withColumnRenamed("value", "line")


def spell_index_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spell index written as text lines to a new folder; returns the lines read back."""
    return export_spell_index(spell_index(spark, tables_dir),
                              new_output_path(spark, "spell_index_export"))


def spell_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact spell: distinct creatures holding it and number of postings."""
    return build_spell_record_counts(read_table(spark, tables_dir, "bestiary"))


def spell_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of spells that some creature has together, with the number of such creatures
    and their share of those that have either.

    Spells are paired within one creature's list, and the pairs are counted before they
    meet the counts per spell. Those are written first, so a spell that is in very many
    pairs can be split when they are joined.
    """
    held = write_table(build_spell_postings(read_table(spark, tables_dir, "bestiary")).distinct(), "held-spells")
    counts = write_table(held.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "spell-counts")
    a, b = (held.select("name", F.col("term").alias(t)) for t in ("term_a", "term_b"))
    both = a.join(b, "name").where("term_a < term_b").groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_both"))
    for t in ("a", "b"):
        both = both.join(counts.select(F.col("term").alias(f"term_{t}"), F.col("n").alias(f"n_{t}")), f"term_{t}")
    return both.select("term_a", "term_b", "n_both", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("share"))


def top_spells(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` spells held by the most creatures (ties by term).

    A global top-k: each map task keeps its own best ``k`` before one final merge
    (TakeOrderedAndProject), so no full sort runs.
    """
    counts = spell_record_counts(spark, tables_dir)
    top = counts.orderBy(F.col("n_records").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n_records")


def spell_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells that differ only in case or surrounding white space, grouped by their
    folded form (trimmed, lower-cased).

    Postings are counted per exact term first; the variants of a folded form are
    then joined like index entries, from range pieces.
    """
    postings = spell_postings(spark, tables_dir)
    per_term = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_n")).withColumn("folded", fold_term("term"))
    variants = concat_by_key(per_term, "folded", "term", NAME_SEPARATOR, "variants", "n_variants")
    counts = per_term.groupBy("folded").agg(F.sum("_n").cast("bigint").alias("n_postings"))
    return (variants.where(F.col("n_variants") >= 2).join(counts, "folded")
            .select("folded", "variants", "n_variants", "n_postings"))


def build_bestiary_validation(bestiary: DataFrame) -> DataFrame:
    s = F.col("spells")
    non_null = F.filter(s, lambda x: x.isNotNull())
    flags = {
        "name_padded": F.col("name") != strip_ws("name"),
        "spells_null": s.isNull(),
        "null_element": F.coalesce(F.exists(s, lambda x: x.isNull()), F.lit(False)),
        "repeated_element": F.coalesce(F.size(F.array_distinct(non_null)) < F.size(non_null), F.lit(False)),
        "padded_element": F.coalesce(F.exists(s, lambda x: x != strip_ws(x)), F.lit(False)),
    }
    out = bestiary.select("name", *[c.alias(k) for k, c in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.where(any_flag)


def bestiary_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bestiary records whose name or spell list would pollute the index, with flags."""
    return build_bestiary_validation(read_table(spark, tables_dir, "bestiary"))


_POSTINGS = "(SELECT unnest(spells) AS term, name FROM bestiary)"

SPELL_POSTINGS_SQL = f"SELECT term, name FROM {_POSTINGS} WHERE term IS NOT NULL"

SPELL_INDEX_SQL = f"""
SELECT term, string_agg(name, ' | ' ORDER BY name) AS names, count(*) AS n_postings
FROM {_POSTINGS} WHERE term IS NOT NULL GROUP BY term
"""

SPELL_INDEX_EXPORT_SQL = f"""
SELECT '(' || term || ',' || string_agg(name, ' | ' ORDER BY name) || ')' AS line
FROM {_POSTINGS} WHERE term IS NOT NULL GROUP BY term
"""

SPELL_RECORD_COUNTS_SQL = f"""
SELECT term, count(DISTINCT name) AS n_records, count(*) AS n_postings
FROM {_POSTINGS} WHERE term IS NOT NULL GROUP BY term
"""

SPELL_AFFINITY_SQL = f"""
WITH held AS (SELECT DISTINCT term, name FROM {_POSTINGS} WHERE term IS NOT NULL),
counts AS (SELECT term, count(*) AS n FROM held GROUP BY term),
pairs AS (SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both
          FROM held a JOIN held b ON a.name = b.name AND a.term < b.term GROUP BY 1, 2)
SELECT term_a, term_b, n_both, n_both / (x.n + y.n - n_both) AS share
FROM pairs JOIN counts x ON x.term = term_a JOIN counts y ON y.term = term_b
"""

TOP_SPELLS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, term, n_records FROM (
  SELECT term, n_records, row_number() OVER (ORDER BY n_records DESC, term) AS rank
  FROM (SELECT term, count(DISTINCT name) AS n_records
        FROM {_POSTINGS} WHERE term IS NOT NULL GROUP BY term))
WHERE rank <= 20
"""

SPELL_VARIANTS_SQL = f"""
SELECT folded, string_agg(term, ' | ' ORDER BY term) AS variants,
       count(*) AS n_variants, CAST(sum(n) AS BIGINT) AS n_postings
FROM (SELECT term, lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS folded, count(*) AS n
      FROM {_POSTINGS} WHERE term IS NOT NULL GROUP BY term)
GROUP BY folded HAVING count(*) >= 2
"""

BESTIARY_VALIDATION_SQL = """
SELECT * FROM (
  SELECT name,
    name <> regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name_padded,
    spells IS NULL AS spells_null,
    coalesce(list_count(spells) < len(spells), false) AS null_element,
    coalesce(len(list_distinct(spells)) < list_count(spells), false) AS repeated_element,
    coalesce(len(list_filter(spells, lambda x: x <> regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) > 0, false)
      AS padded_element
  FROM bestiary)
WHERE name_padded OR spells_null OR null_element OR repeated_element OR padded_element
"""
