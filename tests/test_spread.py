"""Joins with a key that holds most of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.operators.spread import spread_join


@pytest.fixture
def without_broadcasts(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_no_task_holds_a_hot_key_alone(spark, without_broadcasts):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 5 > 0, -1).otherwise(F.col("id")).alias("battle"))
    lookup = rows.select("battle").distinct().withColumn("hub", F.col("battle") + 1)
    joined = spread_join(rows, lookup, "battle").withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in joined.where("battle = -1").groupBy("task").count().collect()]
    assert sum(per_task) == 16_000 and max(per_task) < 8_000 and len(per_task) >= 4
    assert joined.where("hub <> battle + 1").count() == 0 and joined.count() == 20_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join_with_nulls_and_repeats(spark, without_broadcasts, how):
    rows = spark.createDataFrame([(k, v) for v, k in enumerate([1] * 50 + [2, 2, 3, None, None, 4])] + [(1, 0)] * 3, "k long, v long")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, w string")
    assert sorted(map(str, spread_join(rows, lookup, "k", how).collect())) == sorted(map(str, rows.join(lookup, "k", how).collect()))
    assert spread_join(rows.limit(0), lookup, "k", how).count() == 0
