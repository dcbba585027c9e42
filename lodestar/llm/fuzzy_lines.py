"""Removing lines that repeat across documents, also with small changes.

Lines are normalised to their lower-case words. Equal ones are one line; different ones
are linked if changing, adding or dropping a fifth of the words turns one into the other. A changed
word touches two pairs of adjacent words, so two linked lines keep most of these pairs,
and the first pair they share, in any fixed order, is among the first few of both. Lines
are joined on those few. The order begins with long words, which are rare, so few lines
meet by chance. Of every connected group, the first occurrence stays.

Most links are among copies of one line, so each line is first compared with only one
other on each of its ``LEADS`` first pairs. After that, only lines in different groups
meet, on all their first pairs; where more than ``CROWD`` share one, on a second one too.
So copies are not all compared with each other, and no link between groups is lost. The
pairs of words are worked through in up to ``MOST_PARTS`` parts, so disks hold one part's rows at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.workers import sent_if_small
from lodestar.operators.propagate import connected_components
from lodestar.session import drop_tables, new_output_path, write_table

WORDS_PER_EDIT = 5
MIN_WORDS = 5
CROWD, LEADS = 512, 4
PART_KEYS, MOST_PARTS = 2_000_000, 8


def normalised(line: Column) -> Column:
    """A line's runs of letters in lower case, one blank between them."""
    return F.trim(F.lower(F.regexp_replace(line, "\\P{L}+", " ")))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))


def word_codes(line: Column) -> Column:
    """A number for each word of a normalised line: its length, up to 15, before 27 bits of its hash."""
    return F.transform(F.split(line, " "), lambda w: (F.least(F.length(w), F.lit(15)) * 2**27 + F.pmod(F.xxhash64(w), F.lit(2**27))).cast("int"))


def word_signs(codes: Column) -> Column:
    """One character, from U+10000 on, for each word, so that edits count words."""
    return F.decode(F.unhex(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c % 2**20 + 2**16), 8, "0")), "")), "UTF-32")


def _edits(words: Column) -> Column:
    return F.floor(words / WORDS_PER_EDIT).cast("int")


def _parities(codes: Column) -> Column:
    """64 bits; each tells whether the codes of its kind are odd in number."""
    one = F.lit(1).cast("long")
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", one, F.shiftright(c, 1).bitwiseAND(F.lit(63)))))


def _described(lines: DataFrame) -> DataFrame:
    """``id, words, lost, first, even, odd`` of lines with their ``codes``.

    ``first`` are the first pairs of adjacent words, longest first; a repeated one is
    numbered. At most ``lost`` of a line's pairs are missing in a line linked to it: two
    for each edit, one for an added word, which may be what allows the last edit. The bits
    of ``even`` and ``odd`` say which kinds of words occur an odd number of times.
    """
    words = F.size("codes")
    lost = F.greatest(2 * _edits(words), 2 * _edits(words + 1) - 1)
    # lengths of both words before 46 bits of a hash; numbers of repeated pairs go above
    pairs = F.zip_with(F.slice("codes", F.lit(1), words - 1), F.slice("codes", F.lit(2), words - 1), lambda x, y: (
        F.shiftleft((F.shiftright(x, 27) + F.shiftright(y, 27)).cast("long"), 46) + F.pmod(F.xxhash64(x, y), F.lit(2**46))))
    even, odd = (_parities(F.filter("codes", f)) for f in (lambda c: c % 2 == 0, lambda c: c % 2 == 1))
    found = lines.select("id", words.alias("words"), lost.alias("lost"), F.slice(F.sort_array(pairs, asc=False), F.lit(1), lost + 2).alias("f"), even.alias("even"), odd.alias("odd"))
    return found.select("id", "words", "lost", F.transform("f", lambda x, i: x + F.shiftleft((i + 1 - F.array_position("f", x)).cast("long"), 51)).alias("first"), "even", "odd")


def _may_link(x: str, y: str) -> Column:
    """Whether lengths and kinds of words allow a link; an edit changes at most two kinds."""
    edits = _edits(F.greatest(f"{x}.words", f"{y}.words"))
    apart = sum(F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in ("even", "odd"))
    return (F.abs(F.col(f"{x}.words") - F.col(f"{y}.words")) <= edits) & (apart <= 2 * edits)


LINE = ("id", "words", "even", "odd")


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def leading_pairs(described: DataFrame) -> DataFrame:
    """Pairs ``a < b`` that may link, of each line and the lowest id on its ``LEADS`` first pairs of words."""
    leads = described.select(F.explode(F.slice("first", 1, LEADS)).alias("block"), F.struct(*LINE).alias("x"))
    heads = leads.groupBy("block").agg(F.min("x").alias("y"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return _pairs(leads.join(heads, "block").where((F.col("x.id") != F.col("y.id")) & _may_link("x", "y"))).distinct()


def mixed_blocks(described: DataFrame, part: int, parts: int) -> DataFrame:
    """``id, component, at, block, n`` for each of a line's first pairs that lines of several
    groups have, from one of so many parts of all pairs."""
    keyed = described.select("id", "component", F.posexplode(F.slice("first", F.lit(1), F.col("lost") + 1)).alias("at", "block"))
    return _mixed(keyed.where(F.pmod("block", F.lit(parts)) == part))


def _mixed(rows: DataFrame) -> DataFrame:
    here = Window.partitionBy("block")
    sizes = {"n": F.count(F.lit(1)).over(here), "least": F.min("component").over(here), "most": F.max("component").over(here)}
    return rows.withColumns(sizes).where("least < most").drop("least", "most")


def pairs_between_groups(mixed: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs ``a < b`` in mixed blocks that may link two groups, written.

    Two linked lines share at least two pairs of words, so a crowded block is split by the second.
    """
    line = F.struct(*LINE, "component")
    small = mixed.where(F.col("n") <= CROWD).select("block", line.alias("x"))
    later = F.slice("first", F.col("at") + 2, F.col("lost") + 1 - F.col("at"))
    # sent, as every part would shuffle the descriptions of all lines otherwise
    crowded = described.join(sent_if_small(mixed.where(F.col("n") > CROWD).select("id", "at", "block")), "id")
    split = _mixed(crowded.select("component", line.alias("x"), F.explode(F.transform(later, lambda w: F.xxhash64("block", w))).alias("block")))
    rows = write_table(small.union(split.select("block", "x")), "line-crowds")
    other = rows.withColumnRenamed("x", "y")
    pairs = write_table(_pairs(rows.join(other, "block").where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))).distinct(), "line-part-pairs")
    drop_tables(rows)
    return pairs


def linked(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs that few enough edits turn into each other."""
    pairs = write_table(pairs, "line-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = write_table(lines.join(sent_if_small(ids), "id").select("id", word_signs(F.col("codes")).alias("line")), "line-texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a").join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
    edits = _edits(F.greatest(F.length("x"), F.length("y")))
    links = write_table(both.withColumn("edits", edits).where("levenshtein(x, y, edits) >= 0").select("a", "b"), "line-links")
    drop_tables(pairs, texts)
    return links


def line_groups(firsts: DataFrame) -> DataFrame:
    """``id, component`` of all lines that have links, from lines ``id, codes``."""
    spark = firsts.sparkSession
    described = write_table(_described(firsts), "line-pairs-of-words")
    links = linked(leading_pairs(described), firsts)
    groups = write_table(connected_components(spark, links, new_output_path(spark, "line-rounds"), src="a", dst="b")[0], "line-components")
    placed = write_table(described.join(sent_if_small(groups), "id", "left").withColumn("component", F.coalesce("component", "id")), "line-pairs-of-words")
    drop_tables(described)
    parts = min(MOST_PARTS, 1 + (placed.agg(F.sum(F.col("lost") + 1)).first()[0] or 0) // PART_KEYS)
    found = []
    for part in range(parts):
        mixed = write_table(mixed_blocks(placed, part, parts), "line-blocks")
        found.append(pairs_between_groups(placed.select(*LINE).join(sent_if_small(mixed), "id"), placed))
        drop_tables(mixed)
    drop_tables(placed)
    more = linked(reduce(DataFrame.union, found).distinct(), firsts)
    drop_tables(*found)
    if more.isEmpty():
        return groups
    return connected_components(spark, links.union(more), new_output_path(spark, "line-rounds"), src="a", dst="b")[0]


def drop_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and ``n_lines_removed``.

    The occurrence with the lowest key and position stays. Lines of fewer than
    ``MIN_WORDS`` words are left alone. Keys should be unique; rows that share one lose a
    line only if it is repeated at that position. Null texts and keys are passed on.
    """
    spark = docs.sparkSession
    known = docs.where(F.col(key).isNotNull())
    normal = _lines(known, key, text).select("key", "pos", normalised(F.col("line")).alias("line"))
    coded = write_table(normal.select("key", "pos", F.xxhash64("line").alias("id"), word_codes(F.col("line")).alias("codes")), "line-codes")
    long = coded.where(F.size("codes") >= MIN_WORDS)
    firsts = write_table(long.groupBy("id").agg(F.min(F.struct("key", "pos", "codes")).alias("first"), F.count(F.lit(1)).alias("n")).select(
        "id", F.struct("first.key", "first.pos").alias("first"), "first.codes", "n"), "line-firsts")
    occurrences = write_table(long.drop("codes"), "line-occurrences")
    drop_tables(coded)
    groups = line_groups(firsts.select("id", "codes"))

    grouped = firsts.drop("codes").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).where(F.col("all") > 1)
    repeated = write_table(grouped.join(stays, "component").select("id", "stays"), "line-groups")
    drop_tables(firsts)
    gone = write_table(occurrences.join(repeated, "id").where(F.struct("key", "pos") != F.col("stays"))
                       .groupBy("key").agg(F.collect_set("pos").alias("gone")).withColumnRenamed("key", "gone_key"), "line-removals")
    drop_tables(occurrences, repeated)
    cut = docs.select(F.struct("*").alias("row")).join(sent_if_small(gone), F.col(f"row.`{key}`") == F.col("gone_key"), "left")
    left = F.array_join(F.filter(F.split(F.col(f"row.`{text}`"), "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    return cut.select(*[F.when(F.col("gone").isNull(), F.col(f"row.`{c}`")).otherwise(left).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns],
                      F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"))
