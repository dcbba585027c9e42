"""Core numbers, most similar sets and the fields of undeclared JSON lines, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from lodestar.operators.cores import core_numbers
from lodestar.plans.strikes import strike_core
from lodestar.session import new_output_path
from lodestar.sources.json_fields import json_field_report


def peeled(links: list[tuple]) -> set[tuple]:
    """``id, degree, core`` by taking away the vertex with the fewest neighbours, over and over."""
    near = defaultdict(set)
    for a, b in links:
        if a is not None and b is not None:
            near[a] |= {b} - {a}
            near[b] |= {a} - {b}
    degree, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for other in near.pop(v):
            near[other].discard(v)
    return {(v, degree[v], core[v]) for v in degree}


def test_cores_match_peeling(spark, monkeypatch):
    rng = random.Random(3)
    links = [(rng.randrange(40), rng.randrange(40)) for _ in range(220)]  # a dense part
    links += [(100, i) for i in range(200)] + [(i, i + 1) for i in range(300, 309)]  # a hub and a chain
    links += [(500, 500), (None, 1), (2, None), (1, 2), (2, 1), (1, 2)]
    df = spark.createDataFrame(links, "src long, dst long")
    assert {tuple(r) for r in core_numbers(df, new_output_path(spark, "cores"))[0].collect()} == peeled(links)
    assert {tuple(r) for r in core_numbers(df, new_output_path(spark, "cores"), task_links=0)[0].collect()} == peeled(links)
    monkeypatch.setattr("lodestar.operators.cores.SMALL_INPUT_ROWS", 0)
    assert {tuple(r) for r in core_numbers(df, new_output_path(spark, "cores"))[0].collect()} == peeled(links)
    assert core_numbers(df.limit(0), new_output_path(spark, "cores"))[0].count() == 0
    # the dense part and the hub are too large for a task
    cores, rounds = core_numbers(df, new_output_path(spark, "cores"), task_links=100)
    assert {tuple(r) for r in cores.collect()} == peeled(links) and rounds > 0


def test_cores_of_small_groups_take_no_rounds(spark):
    chain = [(i, i + 1) for i in range(60)]
    cores, rounds = core_numbers(spark.createDataFrame(chain, "src long, dst long"), new_output_path(spark, "cores"))
    assert {tuple(r) for r in cores.collect()} == peeled(chain) and rounds == 0


def test_strike_cores_of_a_table_folder(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    links = [tuple(r) for r in spark.read.parquet(f"{path}/strikes.parquet").select("attacker_id", "target_id").collect()]
    assert {tuple(r) for r in strike_core(spark, path).collect()} == peeled(links)


def test_fields_of_undeclared_lines(spark, tmp_path):
    # made-up lines, some of them deliberately broken
    lines = ['{"a": 1, "b": {"c": [1, "x", null, {"d": true}]}},', ' {"a": "one", "a": 2.5}', '{"a": 1, "b": {"c": []}}', "{}", "", "[1]", "7",
             '{"a": NaN}', '{"a": 1} {"a": 1}', '{"a": 1}]', "{'a': 1}", '{"\\ud800": ' + "9" * 5000 + "}", "[" * 100_000]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.txt").write_text("\n".join(lines))
    got = json_field_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "number", 3, 3), ("b", "object", 2, 2), ("b.c", "array", 2, 2), ("b.c[]", "number", 1, 1), ("b.c[]", "string", 1, 1),
        ("b.c[]", "null", 1, 1), ("b.c[]", "object", 1, 1), ("b.c[].d", "boolean", 1, 1), ("?", "number", 1, 1)}
    bad = spark.read.parquet(str(tmp_path / "out" / "valid=false"))
    assert sorted(r.line for r in bad.collect()) == sorted([*lines[4:11], lines[-1]])
