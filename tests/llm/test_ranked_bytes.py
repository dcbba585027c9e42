"""The two-tier encoder against the tiktoken library."""

from __future__ import annotations

import random

import pytest
import tiktoken

from lodestar.llm import ranked_bytes


@pytest.fixture(scope="module")
def codec():
    return ranked_bytes.codec(ranked_bytes.rank_path())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=ranked_bytes.WORD.pattern, mergeable_ranks=codec.ranks, special_tokens={})


def test_every_entry_has_a_slot_of_its_own(codec):
    assert sorted(codec.hash.keys.tolist()) == list(range(len(codec.pieces)))
    assert codec.hash.find(codec.pieces).tolist() == list(range(len(codec.pieces)))


def test_ids_equal_the_library(codec, library):
    rng = random.Random(1)
    # characters drawn at random, not text anyone wrote
    drawn = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 0x3100), rng.randrange(9, 33), rng.randrange(0x1F300, 0x1F700)]))
                     for _ in range(200)) for _ in range(500)]
    texts = [*drawn, "", " ", "it's we'll  12 ½ \u0085", "\r\n \n", "ab" * 3000, "x" * 5000, "<|endoftext|>"]
    assert codec.encode(texts) == [library.encode_ordinary(t) for t in texts]
    assert [codec.decode(ids) for ids in codec.encode(texts)] == [t.encode() for t in texts]


def test_words_met_again_are_not_merged_again(library, monkeypatch):
    monkeypatch.setattr(ranked_bytes, "CACHED_WORDS", 6)
    codec, merged = ranked_bytes.RankedBytes(ranked_bytes.rank_path()), []
    merge = codec.merge
    monkeypatch.setattr(codec, "merge", lambda word, *a: merged.append(word) or merge(word, *a))
    for i in range(20):  # made-up words: one in every text, four in one text each
        text = "qzxkvjw" + "".join(f" {c}qxz{'abcdefghijklmnopqrst'[i]}vk" for c in "wxyz")
        assert codec.encode([text]) == [library.encode_ordinary(text)]
    assert merged.count(b"qzxkvjw") == 1 and len(merged) == 81


def test_odd_rows_and_tables(spark, codec):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, "é 日本", None), (2, None, "y"), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = ranked_bytes.encode_texts(docs)
    def key(r):
        return r[0] or 0, r[1]

    assert sorted(((r.doc_id, r.ids) for r in coded.collect()), key=key) == sorted(((k, codec.encode([t or ""])[0]) for k, t, _ in rows), key=key)
    back = ranked_bytes.decode_ids(coded).collect()
    assert sorted(bytes(r.bytes) for r in back) == sorted((t or "").encode() for _, t, _ in rows)
    assert sorted(r.n_tokens for r in ranked_bytes.round_trip(docs).collect()) == sorted(len(codec.encode([t or ""])[0]) for _, t, _ in rows)
    assert ranked_bytes.round_trip(docs.limit(0)).count() == 0
