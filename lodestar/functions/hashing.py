"""Seeded, repeatable hashing for sampling and random assignment.

A draw must not change when a task is retried or the data is repartitioned, so it is
a pure function of the seed and the row key instead of a random number generator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.operators._cols import as_col


def seeded_hash(key, seed: int = 42) -> Column:
    """First 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned integer.

    The key is rendered as text (integers in decimal). The result lies in
    ``[0, 2**32)`` and is a ``bigint``.
    """
    text = F.concat(F.lit(f"{seed}:"), as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_bucket(key, buckets: int, seed: int = 42) -> Column:
    """Bucket ``0..buckets-1`` of ``key`` under ``seeded_hash``."""
    return F.pmod(seeded_hash(key, seed), F.lit(buckets))
