"""Repeatable pseudo-random draws from row content.

``df.sample`` and ``randomSplit`` depend on partitioning; a seeded hash of the
row's own content does not, so reruns and repartitioning give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of ``seed`` and the columns; null markers keep
    ``(null, 'a')`` apart from ``('a', null)``."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), *cs, *[c.isNull() for c in cs])


def hash_bucket(seed: int, *cols, buckets: int = 100) -> Column:
    """A bucket in ``[0, buckets)`` drawn from the row hash."""
    return F.pmod(row_hash(seed, *cols), F.lit(buckets))


def is_test_flag(seed: int, *cols, test_percent: int = 20) -> Column:
    """True for about ``test_percent`` % of distinct rows."""
    return hash_bucket(seed, *cols) < test_percent
