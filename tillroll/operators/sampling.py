"""Seeded sampling and stratified splits that do not depend on partitioning.

Rows are ordered by a hash of (seed, key), so the same seed picks the same rows
whatever the partitioning or input order, and another seed picks others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seeded_key(key: str, seed: int, salt: str = "") -> Column:
    """A pseudo-random 64-bit order for ``key``, fixed by seed and salt."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int, salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows without replacement; ``key`` must be unique.

    A top-n by hash: each task keeps its best n and one task merges them, so the
    work is bounded by n times the partition count.
    """
    order = seeded_key(key, seed, salt)
    return df.orderBy(order, F.col(key)).limit(n)
