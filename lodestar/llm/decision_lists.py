"""Quality rules learned from labelled documents: an ordered list of threshold rules.

Sequential covering: a rule that rejects junk is grown one threshold at a time, cut
back on rows it was not grown on, and added to the list; the documents it covers are
set aside and the next rule is grown on the rest. Every step is one aggregation over
all labelled rows. It returns a count per statistic and value, whose number depends on
the statistics and not on the data. The list becomes one Spark condition, so applying
it is a plain filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text import let, words

#: statistics that rules may test, as whole numbers from 0 to ``TOP``
MEASURES = ("letters_pct", "upper_pct", "symbols_pct", "repeats_pct", "distinct_pct",
            "dup_lines_pct", "word_length_x10", "n_words_capped")
TOP = 300
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Threshold:
    """``measure >= value`` or ``measure <= value``."""

    measure: str
    at_least: bool
    value: int

    def holds(self, of: Column) -> Column:
        return of[self.measure] >= self.value if self.at_least else of[self.measure] <= self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<='} {self.value}"


Rule = tuple[Threshold, ...]


def _repeat_words(w: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that the text holds at least twice."""
    windows = F.slice(F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])),
                      1, F.greatest(F.size(w) - (size - 1), F.lit(0)))

    def covered(s: Column) -> Column:
        # equal windows are neighbours once sorted
        again = F.filter(s, lambda e, k: F.get(s, k - 1)["h"].eqNullSafe(e["h"]) | F.get(s, k + 1)["h"].eqNullSafe(e["h"]))
        starts = F.array_sort(F.transform(again, lambda e: e["i"]))
        return F.aggregate(starts, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
                           lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n")),
                           lambda a: a["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)))


def statistics(text: Column) -> Column:
    """A struct of counts and of the ``MEASURES`` of a text; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words within 8-word windows that occur at least twice.
    """
    t = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(t, "\\P{L}+", "")).alias("letters"),
            F.length(F.regexp_replace(t, "\\P{Lu}+", "")).alias("upper"),
            F.size(F.array_distinct(w)).alias("distinct_words"),
            F.size(F.split(t, "\n")).alias("lines"))

    def share(part: Column, whole: Column, times: int = 100) -> Column:
        return F.least(F.floor(part * times / F.greatest(whole, F.lit(1))), F.lit(TOP)).cast("int")

    def measured(c: Column) -> Column:
        n = c["n_words"]
        return F.struct(*[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        share(c["letters"], c["word_chars"]).alias("letters_pct"),
                        share(c["upper"], c["word_chars"]).alias("upper_pct"),
                        share(c["n_symbols"], n).alias("symbols_pct"),
                        share(c["n_repeat_words"], n).alias("repeats_pct"),
                        share(c["distinct_words"], n).alias("distinct_pct"),
                        share(c["n_dup_lines"], c["lines"]).alias("dup_lines_pct"),
                        share(c["word_chars"], n, 10).alias("word_length_x10"),
                        F.least(n, F.lit(TOP)).cast("int").alias("n_words_capped"))

    return let(let(words(t), counts), measured)


def covers(rule: Rule, of: Column) -> Column:
    """Whether a statistics struct meets every threshold of the rule."""
    return reduce(lambda a, b: a & b, [t.holds(of) for t in rule], F.lit(True))


def verdict(rules: list[Rule], of: Column) -> Column:
    """The number (from 1) of the first rule that covers a document, else 0 (kept)."""
    out = None
    for k, rule in enumerate(rules, 1):
        out = F.when(covers(rule, of), k) if out is None else out.when(covers(rule, of), k)
    return F.lit(0) if out is None else out.otherwise(0)


def learn_rules(labelled: DataFrame, *, stats: str = "stats", junk: str = "junk", key: str = "doc_id",
                max_rules: int = 12, max_thresholds: int = 4, min_precision: float = 0.98,
                min_covered: int = 3) -> list[Rule]:
    """Learn the ordered rules from all rows of ``labelled``.

    ``stats`` is a ``statistics`` struct and ``junk`` a boolean; rows where it is null
    are left out. A third of the rows, chosen by a hash of ``key``, only serves to cut
    rules back. A rule is kept if at least ``min_precision`` of what it covers is junk,
    on both parts together, so clean documents stay. Without labelled junk, the list is
    empty. The same rows give the same rules.
    """
    held = F.pmod(F.xxhash64(key), F.lit(3)) == 0
    rows = labelled.where(F.col(junk).isNotNull())

    def tally(left: list[Rule], rule: Rule) -> dict[str, dict[int, list[int]]]:
        s = F.col(stats)
        now = rows.where((verdict(left, s) == 0) & covers(rule, s))
        each = now.select(F.col(junk).alias("j"), held.alias("h"), F.explode(F.array(
            *[F.struct(F.lit(m).alias("m"), s[m].alias("v")) for m in MEASURES])).alias("e"))
        table: dict[str, dict[int, list[int]]] = {m: {} for m in MEASURES}
        for r in each.groupBy("e.m", "e.v").agg(*[F.count_if(F.col("j") == j).alias(f"all{int(j)}") for j in (True, False)],
                                                *[F.count_if((F.col("j") == j) & ~F.col("h")).alias(f"grow{int(j)}") for j in (True, False)]).collect():
            table[r["m"]][r["v"]] = [r["grow1"], r["grow0"], r["all1"], r["all0"]]
        return table

    def total(table: dict[str, dict[int, list[int]]]) -> list[int]:
        return [sum(c) for c in zip(*table[MEASURES[0]].values(), strict=True)] or [0, 0, 0, 0]

    def gain(now: list[int], then: list[int]) -> float:
        return then[0] * (log2(then[0] / (then[0] + then[1])) - log2(now[0] / (now[0] + now[1]))) if then[0] and now[0] else 0.0

    rules: list[Rule] = []
    start = tally(rules, ())
    while len(rules) < max_rules:
        rule: Rule = ()
        table = start
        steps: list[tuple[Rule, list[int]]] = []
        while len(rule) < max_thresholds:
            now = total(table)
            best = (1e-9, None, [0] * 4)
            for m in MEASURES:
                for at_least in (True, False):
                    sums = [0, 0, 0, 0]
                    for v in sorted(table[m], reverse=at_least):
                        sums = [a + b for a, b in zip(sums, table[m][v], strict=True)]
                        if (g := gain(now, sums)) > best[0]:
                            best = (g, Threshold(m, at_least, v), sums)
            if best[1] is None:
                break
            new = best[1]
            # a tighter threshold on the same side replaces the earlier one
            rule = (*[t for t in rule if (t.measure, t.at_least) != (new.measure, new.at_least)], new)
            steps.append((rule, best[2]))
            if not best[2][1]:
                break
            table = tally(rules, rule)

        def unseen(step: tuple[Rule, list[int]]) -> tuple[float, int]:
            _, (g1, g0, a1, a0) = step
            return ((a1 - g1 - a0 + g0) / max(1, a1 - g1 + a0 - g0), -len(step[0]))

        good = [s for s in steps if s[1][2] >= min_covered and s[1][2] >= min_precision * (s[1][2] + s[1][3])]
        if not good:
            break
        rules.append(max(good, key=unseen)[0])
        start = tally(rules, ())
    return rules


def apply_rules(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they were."""
    return docs.where(F.exists(F.array(statistics(docs[text])), lambda s: verdict(rules, s) == 0))
