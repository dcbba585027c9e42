"""The corpus operators applied to a folder of tables (``documents``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import byte_pairs, decision_lists, ranked_bytes
from lodestar.llm.fuzzy_lines import drop_repeated_lines
from lodestar.llm.kneser_ney import judge
from lodestar.llm.lattice_scores import score_texts
from lodestar.llm.near_duplicates import near_duplicate_groups
from lodestar.llm.repeated_spans import remove_repeated_spans
from lodestar.llm.shard_cuts import assign_shards
from lodestar.llm.source_divergence import audit_sources
from lodestar.llm.source_mix import mix_sources
from lodestar.llm.text import word_count
from lodestar.llm.workers import sent_if_small
from lodestar.session import write_table
from lodestar.sources.tables import read_table


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed minimum rules and by rules learned from the labels.

    One row per document: its counts, ``base_failed`` (under 20 words, or over 30 % of
    its words in repeated 8-word windows), ``rule`` (the first learned rule that rejects
    it, 0 for none) and ``kept``. Texts are read once; learning uses their statistics.
    """
    docs = read_table(spark, tables_dir, "documents")
    measured = write_table(docs.select("doc_id", decision_lists.statistics(F.col("text")).alias("stats")), "statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("junk"))
    rules = decision_lists.learn_rules(write_table(measured.join(labels, "doc_id"), "labelled"))
    s = F.col("stats")
    failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
    return measured.select("doc_id", *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                           failed.alias("base_failed"), decision_lists.verdict(rules, s).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources by words: ``taken`` says how many words of each document the mix holds.

    Sources weigh 5, 2 and 1 in turn and share 150 % of all words; no document is taken
    more than twice.
    """
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, size=word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, equal texts together."""
    rows = assign_shards(read_table(spark, tables_dir, "documents"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that no rule learned from the ``labels`` table rejects."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("label_id"), (F.col("quality") == 0).alias("junk"))
    labelled = (docs.select(F.col("doc_id"), F.col("text")).join(sent_if_small(labels), F.col("doc_id") == F.col("label_id"))
                .select("doc_id", "junk", decision_lists.statistics(F.col("text")).alias("stats")))
    return decision_lists.apply_rules(docs, decision_lists.learn_rules(write_table(labelled, "labelled")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-pair tokens and decode them again; digests of both."""
    return byte_pairs.round_trip(read_table(spark, tables_dir, "documents"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: ``doc_id`` and the token ``ids`` of every document."""
    return byte_pairs.encode_texts(docs)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 85 % or more; one of each group is kept."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each group of near-duplicates, the document with the lowest id."""
    gone = near_duplicate_groups(docs, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur before, also slightly changed: the text
    left, how many lines went and how many characters stay."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumn("n_chars_left", F.length("text"))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: documents without repeated lines; those that lose all their lines go."""
    # other columns get names that no step uses
    plain = docs.toDF(*[c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(docs.columns)])
    left = drop_repeated_lines(plain)
    return left.where((F.col("n_lines_removed") == 0) | F.col("text").rlike("\\S")).select(plain.columns).toDF(*docs.columns)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def unrepeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice."""
    left = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fluent_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its perplexity under a model of the labelled good ones."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return judge(read_table(spark, tables_dir, "documents"), good)


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the mix of sources; a document taken twice is there twice.

    Documents are drawn by id, source and a hash of the text, so rows that share an id or
    have none are drawn each for itself. Equal rows share their draw but for the one at
    the edge of a source's target, with which all its equals are taken.
    """
    row_key = F.struct(F.col("doc_id"), F.col("source"), F.xxhash64("text"))
    mixed = mix_sources(docs.select(F.to_json(row_key).alias("row_key"), "source", "text"), key="row_key", size=word_count(F.col("text")))
    copies = write_table(mixed.where("copies > 0").groupBy(F.col("row_key").alias("mixed")).agg(F.max("copies").alias("n")), "mixed")
    taken = docs.select(F.struct("*").alias("row"), F.to_json(row_key).alias("mixed")).join(copies, "mixed")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "n"))).select("row.*")


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which terms."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def ranked_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by a multilingual rank file and decode it; digests of both."""
    return ranked_bytes.round_trip(read_table(spark, tables_dir, "documents"))
