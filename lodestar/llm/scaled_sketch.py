"""Document fingerprints: every shingle hash below a fixed threshold.

The threshold is the same for all documents, so a sketch holds a fixed fraction of a
text's distinct shingles, however long it is. Two sketches estimate how much of one text
lies in the other even if their lengths differ a thousandfold, and the sketch of a
union of texts is the union of their sketches. The least hash always stays, so a short
text has a sketch too. Sketches are column expressions: no join, shuffle or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.llm.text import let, words

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def sketch(text: Column, *, size: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """The sketch of a text: 32-bit numbers, sorted.

    Shingles are runs of ``size`` words; a shorter text is one shingle. A text without
    words, or null, has an empty sketch. Equal texts have equal sketches.
    """
    below = F.lit(-(2**63) + int(fraction * 2**64)).cast("long")

    def hashes(w: Column) -> Column:
        runs = F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.slice(runs, 1, F.greatest(F.size(w) - (size - 1), F.least(F.size(w), F.lit(1))))

    def kept(h: Column) -> Column:
        least = F.array_min(h)
        few = F.filter(h, lambda x: x < below)
        return F.when(F.size(h) == 0, h).when(least < below, few).otherwise(F.array(least))

    return F.array_sort(F.array_distinct(F.transform(let(let(words(text), hashes), kept), lambda x: x.bitwiseAND(2**32 - 1))))


def fingerprint(of: Column) -> Column:
    """A sketch as text, eight hexadecimal digits a number."""
    return F.lower(F.array_join(F.transform(of, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def resemblance(a: Column, b: Column) -> Column:
    """Shared part of all shingles of two texts, 0 to 1; 1 for two empty sketches."""
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.size(F.array_union(a, b)), F.lit(0)), F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Part of the first text's shingles that the second holds, 0 to 1; 1 for an empty first."""
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0)), F.lit(1.0))
