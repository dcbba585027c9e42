"""Physical plan checks: no Python in the row path, no Cartesian products, filters and
column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from lodestar.plans import combatants, engagements, strikes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_prunes_columns_and_pushes_filters(spark, tables):
    plan = _plan(strikes.late_strikes(spark, tables))
    assert "ReadSchema: struct<strike_id:bigint,battle_id:bigint,struck_at:timestamp,logged_at:timestamp>" in plan
    plan = _plan(combatants.nearest_foe(spark, tables))
    assert "PushedFilters: [IsNotNull(dist), Not(EqualTo(dist,0)), LessThan(dist,300)" in plan.replace("], [", ", ") \
        or ("LessThan(dist,300)" in plan and "IsNotNull(dist)" in plan)


def test_global_numbering_is_not_one_task(spark, tables):
    """Rows are numbered within their bucket; only the per-bucket totals (one row per
    bucket) meet in a single partition, and the written rows are not shuffled again."""
    from pyspark.sql import functions as F

    from lodestar.operators.scan import sequence_number

    e = spark.read.parquet(f"{tables}/engagements.parquet")
    numbered = sequence_number(e, [F.col("src_id"), F.col("dst_id"), F.col("engagement_id")], ranges=8)
    lines = _plan(numbered).splitlines()
    assert any("hashpartitioning(_b" in ln for ln in lines)
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            assert "HashAggregate(keys=[_b" in lines[i + 1], "\n".join(lines)
    assert "SortMergeJoin" not in "\n".join(lines) and sum("hashpartitioning" in ln for ln in lines) == 1


def test_bucketed_and_plain_running_totals_agree(spark, data_root):
    """The range-bucketed path and the plain window give the same numbers on real
    tables, for a global order and for a grouped one."""
    from pyspark.sql import functions as F

    from lodestar.operators.scan import running_total

    s = spark.read.parquet(f"{data_root}/sf0.01/strikes.parquet").dropDuplicates(["strike_id"])
    order = [F.col("struck_at"), F.col("strike_id")]
    for group in (None, ["target_id"]):
        plain = running_total(s, order, "amount", group, "run")
        bucketed = running_total(s, order, "amount", group, "run", ranges=64)
        a = {r["strike_id"]: r["run"] for r in plain.select("strike_id", "run").collect()}
        b = {r["strike_id"]: r["run"] for r in bucketed.select("strike_id", "run").collect()}
        assert a == b


def test_a_range_that_begins_with_nulls_keeps_the_total_before_it(spark):
    from lodestar.operators.scan import running_total

    rows = [(i, 5 if i in (3, 4) else None) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, amount int")
    found = {r["id"]: r["run"] for r in running_total(df, ["id"], "amount", None, "run", ranges=8).collect()}
    assert found == {i: None if i < 3 else 5 if i == 3 else 10 for i in range(40)}


def test_only_busy_groups_are_cut_into_ranges(spark, monkeypatch):
    from pyspark.sql import functions as F

    from lodestar.operators import scan

    written = []
    monkeypatch.setattr(scan, "SMALL_INPUT_ROWS", 10)
    monkeypatch.setattr(scan, "write_table", lambda df, name: written.append(df.count()) or df.localCheckpoint())
    g = F.when(F.col("id") % 5 == 0, -1).when(F.col("id") % 5 > 1, F.col("id") % 50)  # -1 and null hold a fifth each
    rows = spark.range(1000).select("id", g.alias("g"))
    sizes = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    plain = scan.running_total(rows, ["id"], "id", "g", "run", ranges=1)
    assert sorted(map(str, scan.running_total(rows, ["id"], "id", "g", "run", sizes=sizes).collect())) == sorted(map(str, plain.collect()))
    assert written == [400]
    even = sizes.where("n < 100")
    scan.running_total(rows.join(even, "g", "left_semi"), ["id"], "id", "g", "run", sizes=even).collect()
    assert written == [400]
