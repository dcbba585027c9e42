"""Source divergences against plain Python over all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lodestar.llm import source_divergence


def expected(rows: list[tuple], top: int) -> list[tuple]:
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in found]
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, n in documents.items():
        kept = [t for t in n if n[t] >= 3]
        sources = [s for a, s in uses if a == lang]

        def shares(c: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        own = {s: shares(uses[lang, s]) for s in sources}
        every = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((own[s][t] - every[t]) ** 2 // every[t]), t.encode(), t) for t in kept if uses[lang, s][t] and own[s][t] > every[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(32, 8192), (2, 5)])
def test_divergences_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", blocks[0])
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", blocks[1])
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 50)
    monkeypatch.setattr(source_divergence, "PART_CHARS", 40)
    rng = random.Random(3)
    vocabulary = ["The", "the", "été", "日本", "Éa", "don't", "x1y", *("".join(rng.choice("abcde") for _ in range(3)) for _ in range(40))]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", "d", "é", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("only here", "fr", "a"), ("", "fr", "b"), ("once", "it", "a")] + [rows[0]] * 5
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    found = source_divergence.audit_sources(docs, top=20).collect()
    assert sorted(map(tuple, found)) == expected(rows, 20)


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
