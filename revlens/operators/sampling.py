"""Repeatable samples and splits, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.hashing import is_test_flag, row_hash


def _smallest_draws(drawn: DataFrame, n: int) -> DataFrame:
    """Slightly more than the ``n`` rows with the smallest ``_draw``, and those among them; all rows if there are no more."""
    total, wanted = drawn.count(), n + 6 * n ** 0.5 + 10
    while wanted < total:
        few = drawn.where(F.col("_draw") <= int(wanted / total * 2**64) - 2**63)
        if few.count() >= n:
            return few
        wanted *= 1.5  # equal rows share a draw, so there can be fewer than expected
    return drawn


def sample_rows(df: DataFrame, n: int, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the ``n`` smallest seeded
    hashes of the key columns (all columns by default), ties broken by the columns.

    Rows are counted first, so that only slightly more than ``n`` reach the task that
    picks the exact ones, however many partitions there are."""
    keys = list(key_cols or df.columns)
    h = row_hash(seed, *keys)
    return (_smallest_draws(df.withColumn("_draw", h), n)
            .orderBy(F.col("_draw"), *[F.col(c).asc_nulls_first() for c in keys])
            .limit(n)
            .drop("_draw"))


def mark_test_rows(df: DataFrame, seed: int, key_cols: Sequence[str] | None = None,
                   test_percent: int = 20, name: str = "is_test") -> DataFrame:
    """Adds ``is_test``, true for about ``test_percent`` % of distinct key values."""
    keys = list(key_cols or df.columns)
    return df.withColumn(name, is_test_flag(seed, *keys, test_percent=test_percent))
