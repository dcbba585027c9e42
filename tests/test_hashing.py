"""Seeded hashing: the bucket values are fixed by MD5, so they are checked literally."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestar.functions.hashing import seeded_bucket, seeded_hash
from lodestar.operators.sampling import hash_sample


def test_bucket_values(spark):
    df = spark.range(10).withColumn("b", seeded_bucket("id", 10, 42)).orderBy("id")
    assert [r["b"] for r in df.collect()] == [5, 8, 5, 6, 7, 8, 3, 7, 8, 1]


def test_hash_is_unsigned_32_bit(spark):
    row = spark.range(1000).agg(F.min(seeded_hash("id")).alias("lo"), F.max(seeded_hash("id")).alias("hi")).first()
    assert 0 <= row["lo"] and row["hi"] < 2 ** 32


def test_sample_keeps_keys_and_copies_together(spark):
    df = spark.createDataFrame([(k,) for k in range(10)] + [(0,), (2,)], "key long")
    got = sorted(r["key"] for r in hash_sample(df, "key").collect())
    assert got == [0, 0, 2, 2]


def test_sample_independent_of_partitioning(spark):
    df = spark.range(5000)
    a = sorted(r["id"] for r in hash_sample(df, "id").collect())
    b = sorted(r["id"] for r in hash_sample(df.repartition(7), "id").collect())
    assert a == b and 300 < len(a) < 700
