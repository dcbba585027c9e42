"""Repeatable sampling by hashing a key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodestar.functions.hashing import seeded_bucket


def hash_sample(df: DataFrame, key: str, buckets: int = 10, pick: int = 5,
                seed: int = 42) -> DataFrame:
    """Keep the rows whose key falls in bucket ``pick`` of ``buckets``.

    A one-in-``buckets`` Bernoulli-like sample that depends only on the key and the
    seed, so retries and repartitioning give the same rows, and rows sharing a key
    (redelivered copies) are kept or dropped together. A pure filter: no shuffle.
    """
    return df.where(seeded_bucket(key, buckets, seed) == pick)
