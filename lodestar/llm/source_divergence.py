"""How far the sources of each language are from each other in the words they use.

Every source gives every term of its language a share, and the divergence of two sources
adds up what their shares differ by, over all terms. That is a product of a table of
sources by terms with itself, so the work is cut like a cube: a task owns two blocks of
sources and one block of terms, gets the two slices of the table, and returns what they
add to each pair of sources. The slices are copied to all cells that need them; the parts
are then added up along the terms. No task sees more than a block of each, however many
terms, sources or documents there are.

Shares are whole numbers of ``SCALE``, so results are exact and equal in every run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.text import lower_ascii
from lodestar.llm.workers import map_batches
from lodestar.session import write_table

SCALE = 1_000_000_000
MIN_DOCUMENTS, TOP_TERMS = 3, 200
SOURCE_BLOCK, TERM_BLOCK = 32, 8192
#: runs of letters, and of all characters beyond ASCII
TERM = regex.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_BREAK = regex.compile(r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: a task passes its counts on when it has so many, and reads long texts in parts of so many characters
HELD_COUNTS, PART_CHARS = 300_000, 1_000_000


def _terms(text: str) -> Iterator[list[str]]:
    """The terms of a text, A-Z in lower case, part by part."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + PART_CHARS)
        end = cut.start() if cut else len(text)
        yield TERM.findall(text[start:end].translate(_LOWER))
        start = end


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents that have the term.

    Each source also has one row with an empty term and zeros, so that it is known even
    without terms. Nulls count as empty strings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                terms = ["", *n]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms),
                                                  pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())],
                                                 ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(c for c in batch.columns), strict=True):
                n, docs = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                held -= len(n)
                seen: set[str] = set()
                for terms in _terms(text.as_py()):
                    n.update(terms)
                    seen.update(terms)
                docs.update(seen)
                held += len(n)
                if held > HELD_COUNTS:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)])
    parts = map_batches(rows, run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column) -> Column:
    """``1 + floor(SCALE * count / total)`` for ``count <= total``, by long division: no
    step leaves 64 bits."""
    total, rest, out = F.greatest(total, F.lit(1)), count, F.lit(0).cast("long")
    for _ in range(3):  # three digits at a time
        out, rest = out * 1000 + F.call_function("div", rest * 1000, total), (rest * 1000) % total
    return out + 1


def source_shares(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From ``term_counts``: the sources with what holds for all their terms, and the terms.

    Sources: ``lang, source, n_terms`` (terms kept in the language), ``n_sources`` and
    ``least``, the share of a term that a source doesn't use. Terms: ``lang, source, term,
    p, q``, the shares of a used term in its source and language. A language keeps the
    terms of ``MIN_DOCUMENTS`` documents or more; each use counts, and one more for each term.
    """
    kept = write_table(counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"), "divergence-kept")
    used = write_table(counts.where("term <> ''").drop("docs").join(kept, ["lang", "term"]), "divergence-used")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    every = counts.where("term = ''").select("lang", "source")
    sizes = every.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")).join(langs, "lang", "left")
    sources = write_table(every.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(sizes, "lang")
                          .na.fill(0, ["total", "n_terms", "lang_total"]), "divergence-sources")
    terms = used.join(sources, ["lang", "source"]).select("lang", "source", "term", _share(F.col("n") + 1, F.col("total") + F.col("n_terms")).alias("p"),
                                                          _share(F.col("in_lang") + 1, F.col("lang_total") + F.col("n_terms")).alias("q"), "n_terms", "n_sources")
    least = _share(F.lit(1).cast("long"), F.col("total") + F.col("n_terms"))
    return sources.select("lang", "source", "n_terms", "n_sources", least.alias("least")), write_table(terms, "divergence-terms")


def _cell(rows: pa.Table) -> pa.Table:
    """What one block of terms adds to each pair of sources in two blocks.

    A row without a term tells a source's least share. ``seen`` terms of the block are used
    in some source here; each of the others adds ``unused``.
    """
    lang, i, j = (rows.column(c)[0].as_py() for c in ("lang", "i", "j"))
    names, terms = (rows.column(c).combine_chunks().dictionary_encode() for c in ("source", "term"))
    who, p, block = (x.to_numpy(zero_copy_only=False) for x in (names.indices, rows.column("p"), rows.column("block")))
    header = terms.indices.is_null().to_numpy(zero_copy_only=False)
    least, side = np.zeros(len(names.dictionary), dtype=np.int64), np.zeros(len(names.dictionary), dtype=np.int64)
    least[who[header]], side[who[header]] = p[header], block[header]
    shares = np.repeat(least[:, None], len(terms.dictionary), axis=1)
    shares[who[~header], terms.indices.drop_null().to_numpy()] = p[~header]

    source, item, value, unused = [], [], [], []
    for a in range(len(least)):
        others = np.flatnonzero((side == (i if side[a] == j else j)) & (np.arange(len(least)) != a))
        value.append(((shares[a] - shares[others]) ** 2 // shares[others]).sum(axis=1))
        unused.append((least[a] - least[others]) ** 2 // least[others])
        source.append(np.full(len(others), a))
        item.append(others)
    source, item, value, unused = map(np.concatenate, (source, item, value, unused))
    n = len(source)
    return pa.table({"lang": pa.array([lang] * n, pa.string()), "source": names.dictionary.take(pa.array(source)), "item": names.dictionary.take(pa.array(item)),
                     "value": value, "unused": unused, "seen": np.full(n, len(terms.dictionary)), "n_terms": np.full(n, rows.column("n_terms")[0].as_py())})


def pair_divergences(sources: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both orders."""
    blocks = F.ceil(F.col("n_sources") / SOURCE_BLOCK)
    term_blocks = F.greatest(F.ceil(F.col("n_terms") / TERM_BLOCK), F.lit(1))
    block = F.pmod(F.xxhash64("source"), blocks)
    own = ["lang", "source", "n_terms", "n_sources", block.alias("block")]
    slices = terms.select(*own, "term", "p", F.pmod(F.xxhash64("term"), term_blocks).alias("k")).union(
        sources.select(*own, F.lit(None).cast("string"), "least", F.explode(F.sequence(F.lit(0).cast("long"), term_blocks - 1))))
    # a slice goes to the cells of its block of sources with every block
    copies = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "lang", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "k", "block", "source", "term", "p", "n_terms")
    parts = copies.groupBy("lang", "i", "j", "k").applyInArrow(_cell, "lang string, source string, item string, value long, unused long, seen long, n_terms long")
    return parts.groupBy("lang", "source", "item").agg(
        (F.sum("value") + (F.first("n_terms") - F.sum("seen")) * F.first("unused")).alias("value"))


def audit_sources(docs: DataFrame, *, lang: str = "lang", source: str = "source", text: str = "text", top: int = TOP_TERMS) -> DataFrame:
    """Where the sources of each language differ: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the other sources of the language by their divergence from this
    one, part ``term`` the ``top`` terms that it uses more than its language does. A term
    with shares ``p`` and ``q`` differs by ``floor((p - q) ** 2 / q)``. Ranks begin at 1;
    ties go by item. Nulls count as empty strings; a source without terms, or a language
    that keeps none, has its pairs too. Repeated rows count again.
    """
    sources, terms = source_shares(write_table(term_counts(docs, lang, source, text), "divergence-counts"))
    more = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    pairs = pair_divergences(sources, terms).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top))
