"""Graph and table operators on a small hand-worked graph.

Vertex 1 is the hub at position 0; 2 and 3 sit on the near/far band edges, 4 on the
last far position, 5 beyond both bands, 6 is inactive, 7 and 8 are isolated, and the
edge (1, 9) dangles.
"""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestar.operators.excess import banded_excess_sum
from lodestar.operators.lookup import banded_bins, range_lookup, scalar_lookup
from lodestar.operators.propagate import min_propagation
from lodestar.operators.scan import running_total, sequence_number

VERTICES = [
    (1, True, 0, 35, 31, 20, 100),
    (2, True, 10, 25, 99, 0, 13),
    (3, True, 11, 99, 23, 0, 40),
    (4, True, 110, 99, 27, 0, 31),
    (5, True, 111, 99, 99, 0, 50),
    (6, False, 5, 99, 99, 0, 0),
    (7, True, 10, 20, 99, 0, 60),
    (8, True, 300, 99, 99, 0, 70),
]
EDGES = [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (3, 4), (1, 9)]
VSCHEMA = "id long, active boolean, pos long, near long, far long, threshold long, balance long"


@pytest.fixture(scope="module")
def graph(spark):
    v = spark.createDataFrame(VERTICES, VSCHEMA)
    e = spark.createDataFrame(EDGES, "src long, dst long")
    return v, e


def _work(spark):
    return tempfile.mkdtemp(prefix="rounds-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_scalar_lookup(graph):
    v, _ = graph
    got = scalar_lookup(v, v, F.col("id") == 1, "threshold", 0, "t").select("t").distinct().collect()
    assert [r["t"] for r in got] == [20]
    got = scalar_lookup(v, v, F.col("id") == 99, "threshold", 0, "t").select("t").distinct().collect()
    assert [r["t"] for r in got] == [0]


def test_banded_excess_sum(graph):
    v, _ = graph
    out = banded_excess_sum(v, "pos", "near", "far", F.lit(20), where=F.col("active") & (F.col("id") != 1))
    row = out.collect()[0]
    assert row["excess"] == 15 and row["n_contributors"] == 3
    empty = banded_excess_sum(v.where(F.lit(False)), "pos", "near", "far", F.lit(20)).collect()[0]
    assert empty["excess"] == 0


def test_range_lookup(spark, graph):
    v, _ = graph
    bands = spark.createDataFrame([(0, 10, "first"), (11, 110, "second")], "lo long, hi long, band string")
    out = range_lookup(v, "pos", bands, take={"band": "band"}, defaults={"band": "none"})
    got = {}
    for r in out.collect():
        got.setdefault(r["band"], []).append(r["id"])
    assert {k: sorted(x) for k, x in got.items()} == {"first": [1, 2, 6, 7], "second": [3, 4], "none": [5, 8]}
    # the same answer when the band table is too large to broadcast
    big = range_lookup(v, "pos", bands, take={"band": "band"}, defaults={"band": "none"}, max_bands=1)
    assert sorted(big.collect()) == sorted(out.collect())
    out_plan = io.StringIO()
    with contextlib.redirect_stdout(out_plan):
        big.explain()
    assert "CartesianProduct" not in out_plan.getvalue()
    assert "NestedLoopJoin" not in out_plan.getvalue()


def test_range_lookup_binned_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    # bands of very different widths, with gaps, a one-value band and an inverted
    # (empty) band; two templates share value ranges
    rows, lo = [], 0
    for i in range(60):
        w = rnd.choice([1, 1, 2, 5, 40, 300])
        rows.append(("a" if i % 2 else "b", lo, lo + w - 1, f"band{i}"))
        lo += w + rnd.choice([0, 0, 3])
    rows.append(("a", 5000, 4990, "inverted"))
    bands = spark.createDataFrame(rows, "t string, lo long, hi long, band string")
    vals = [(i, rnd.choice(["a", "b", "c"]), rnd.choice([None, -3, *range(0, lo + 20)])) for i in range(400)]
    df = spark.createDataFrame(vals, "id long, t string, pos long")
    for on in (None, "t"):
        got = {r["id"]: r["band"] for r in range_lookup(df, "pos", bands, on=on, take={"band": "band"},
                                                         defaults={"band": "none"}, max_bands=0).collect()}
        want = {}
        for i, t, pos in vals:
            hits = [b for bt, blo, bhi, b in rows if pos is not None and blo <= pos <= bhi and (on is None or bt == t)]
            want[i] = hits[0] if hits else "none"
        assert got == want


def test_rows_meet_few_bands_however_widths_differ(spark):
    narrow = spark.range(20_000).select((F.col("id") * 3).alias("lo"), (F.col("id") * 3 + 2).alias("hi"), F.col("id").alias("band"))
    bands = narrow.union(spark.createDataFrame([(60_000, 10**15, -1)], "lo long, hi long, band long"))
    binned = banded_bins(bands, "lo", "hi")
    assert binned.groupBy("band").count().agg(F.max("count")).first()[0] <= 2
    assert binned.groupBy("_level", "_bin").count().agg(F.max("count")).first()[0] <= 5
    values = spark.createDataFrame([(v,) for v in (0, 2, 3, 59_999, 60_000, 10**15, 10**15 + 1, -1, None, 3)], "pos long")
    got = sorted((str(r.pos), r.band) for r in range_lookup(values, "pos", bands, take={"band": "band"}, defaults={"band": -9}).collect())
    assert got == sorted([("0", 0), ("2", 0), ("3", 1), ("3", 1), ("59999", 19_999), ("60000", -1), (str(10**15), -1), (str(10**15 + 1), -9), ("-1", -9), ("None", -9)])


def test_sequence_number(spark, graph):
    _, e = graph
    got = {(r["src"], r["dst"]): r["seq"] for r in sequence_number(e, [F.col("src"), F.col("dst")], ranges=3).collect()}
    assert got[(1, 2)] == 1 and got[(1, 9)] == 6 and got[(3, 4)] == 7
    assert sorted(got.values()) == list(range(1, 8))


def test_running_total_splits_a_hot_group(spark):
    rows = [("hot", i, 1) for i in range(500)] + [("cold", i, 2) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    out = running_total(df, [F.col("o")], "v", ["g"], "run", ranges=16)
    got = {(r["g"], r["o"]): r["run"] for r in out.collect()}
    assert all(got[("hot", i)] == i + 1 for i in range(500))
    assert all(got[("cold", i)] == 2 * (i + 1) for i in range(7))


def test_running_total_keeps_null_groups_on_both_paths(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, 2, 6), (1, 1, 7), (1, 2, 8)], "g int, o int, v int")
    plain, cut = (sorted(map(str, running_total(df, ["o"], "v", "g", ranges=b).collect())) for b in (None, 3))
    assert plain == cut and len(cut) == 4


def test_graph_iterate_runs_synchronous_rounds(spark, graph):
    from lodestar.operators.propagate import graph_iterate

    v, e = graph
    # every round, each active vertex adds up its active neighbours' balances as
    # they were at the start of the round; two rounds
    state, rounds = graph_iterate(
        spark, v.select("id", "active", "balance"), e, _work(spark), cols=["balance"],
        send={}, aggs=[F.sum("sender_balance").alias("got")],
        updates={"balance": F.col("balance") + F.col("got")}, active=F.col("active"), max_rounds=2)
    got = {r["id"]: r["balance"] for r in state.collect()}
    one = {1: 100 + 13 + 40 + 31 + 50, 2: 13 + 100, 3: 40 + 100 + 31, 4: 31 + 100 + 40, 5: 50 + 100}
    two = {1: one[1] + one[2] + one[3] + one[4] + one[5], 2: one[2] + one[1], 3: one[3] + one[1] + one[4],
           4: one[4] + one[1] + one[3], 5: one[5] + one[1]}
    assert rounds == 2
    assert {k: got[k] for k in two} == two
    assert got[6] == 0 and got[7] == 60 and got[8] == 70
    # a program that stops sending stops the loop
    quiet, n = graph_iterate(spark, v.select("id", "active", "balance"), e, _work(spark), cols=["balance"],
                             send={}, aggs=[F.sum("sender_balance").alias("got")], keep=F.col("got") < 0,
                             updates={"balance": F.col("got")}, active=F.col("active"), max_rounds=5)
    assert n == 0 and sorted(quiet.collect()) == sorted(v.select("id", "active", "balance").collect())


def test_graph_iterate_with_global_scalars(spark, graph):
    from lodestar.operators.propagate import graph_iterate

    v, e = graph
    # one round: every receiver gains the global total of active balances
    state, rounds = graph_iterate(
        spark, v.select("id", "active", "balance"), e, _work(spark), cols=["balance"], send={},
        aggs=[F.count(F.lit(1)).alias("n")], updates={"balance": F.col("balance") + F.col("total")},
        active=F.col("active"), max_rounds=1,
        scalars=lambda s: s.where("active").agg(F.sum("balance").alias("total")))
    got = {r["id"]: r["balance"] for r in state.collect()}
    total = 100 + 13 + 40 + 31 + 50 + 60 + 70
    assert rounds == 1 and state.columns == ["id", "active", "balance"]
    assert got[1] == 100 + total and got[5] == 50 + total and got[7] == 60


def test_round_loop_leaves_existing_folders_alone(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from lodestar.operators.propagate import min_propagation

    work = str(tmp_path / "work")
    kept = spark.createDataFrame([(7,)], "x int")
    kept.write.parquet(f"{work}/state-0")
    seeds = spark.createDataFrame([(1, 1)], "id long, value long")
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    with pytest.raises(AnalysisException):
        min_propagation(spark, seeds, edges, work, lambda v: (v, F.lit(True)), 5)
    assert [r["x"] for r in spark.read.parquet(f"{work}/state-0").collect()] == [7]
    # a fresh folder runs, reusing its own round folders over several rounds
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 6)], "src long, dst long")
    state, rounds = min_propagation(spark, seeds, chain, str(tmp_path / "fresh"),
                                    lambda v: (v, F.lit(True)), 10)
    assert rounds == 5 and sorted(r["id"] for r in state.collect()) == [1, 2, 3, 4, 5, 6]


def test_connected_components_match_breadth_first_search(spark, tmp_path):
    import random

    from lodestar.operators.propagate import connected_components

    rnd = random.Random(11)
    # a long chain (large diameter), a star, random sparse edges, self-loops,
    # repeated and reversed edges, and an isolated self-loop vertex
    pairs = [(i, i + 1) for i in range(100, 160)]
    pairs += [(500, j) for j in range(501, 530)]
    pairs += [(rnd.randrange(1000, 1100), rnd.randrange(1000, 1100)) for _ in range(70)]
    pairs += [(7, 7), (160, 100), (101, 100), (501, 500), (3, 2), (2, 3)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    labels, rounds = connected_components(spark, df, str(tmp_path / "cc"))
    got = {r["id"]: r["component"] for r in labels.collect()}
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(adj):
        if start in want:
            continue
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            for y in adj[x] - seen:
                seen.add(y)
                todo.append(y)
        for x in seen:
            want[x] = min(seen)
    assert got == want
    # the 61-vertex chain needs far fewer rounds than its diameter
    assert rounds < 20
