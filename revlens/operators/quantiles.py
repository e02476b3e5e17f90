"""Exact quantiles with linear interpolation, in bounded memory.

For sorted values x_0 .. x_(n-1), quantile p is x_i + f * (x_(i+1) - x_i) with
p * (n - 1) = i + f.  Only the order statistics x_i and x_(i+1) are needed.
They are found by repeated histograms: each scan counts the values between two
bounds in equal parts, and the search goes on in the part that holds the wanted
rank.  All columns and ranks share the scans.  No task and not the driver holds
a column, whatever its size; a histogram has a fixed number of parts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

BINS = 1024


def valid_values(df: DataFrame, col: str):
    """Condition for a usable value: not null and, for floating columns, not NaN."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _interpolate(values_at: dict[int, float], n: int, p: float) -> float | None:
    if n == 0:
        return None
    pos = p * (n - 1)
    i = int(math.floor(pos))
    f = pos - i
    lo = values_at[i]
    if f == 0.0 or i + 1 >= n:
        return float(lo)
    return float(lo + f * (values_at[i + 1] - lo))


def _ranks_for(n: int, probs: Sequence[float]) -> list[int]:
    out: set[int] = set()
    for p in probs:
        pos = p * (n - 1)
        i = int(math.floor(pos))
        out.add(i)
        if i + 1 < n:
            out.add(i + 1)
    return sorted(out)


def _ranges(df: DataFrame, values: dict[str, Column]) -> dict[str, Row]:
    """Number, minimum and maximum of each column's valid values, in one scan."""
    row = df.agg(*[F.struct(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")).alias(f"r{i}")
                   for i, v in enumerate(values.values())]).first()
    return {c: row[f"r{i}"] for i, c in enumerate(values)}


def _bin(v: Column, low: float, high: float, bins: int) -> Column:
    """Which of ``bins`` equal parts of [low, high] a value lies in.  The ends get parts of their own
    where a part has no width, so that each step divides the values."""
    share = (v / 2 - F.lit(low / 2)) / F.lit(high / 2 - low / 2)  # halves, as the whole width may be infinite
    inner = F.least(F.floor(F.nanvl(share, F.lit(1.0 / bins)) * bins), F.lit(bins - 1)).cast("int")
    return F.when(v == low, 0).when(v == high, bins - 1).otherwise(inner)


def _select(df: DataFrame, values: dict[str, Column], wanted: dict[str, list[int]], ranges: dict[str, Row],
            bins: int) -> dict[tuple[str, int], float]:
    """The values at the ``wanted`` 0-based ranks of every column.

    A rank starts with its column's whole range.  Each scan counts the values of all open ranges
    in ``bins`` parts, with the least and greatest of each part, and every rank goes on with its
    part, until it is that part's first or last value."""
    found: dict[tuple[str, int], float] = {}
    open_ = {}  # (column, low, high) -> rank of the range's first value, wanted ranks
    for c, ranks in wanted.items():
        if ranks:
            open_[c, ranges[c]["low"], ranges[c]["high"]] = (0, ranks)
    while open_:
        for key in [k for k in open_ if k[1] == k[2]]:
            found |= {(key[0], r): key[1] for r in open_.pop(key)[1]}
        if not open_:
            break
        jobs = list(open_.items())
        inside = [F.when(values[c].between(low, high), F.struct(F.lit(i).alias("job"), _bin(values[c], low, high, bins).alias("bin"), values[c].alias("v")))
                  for i, ((c, low, high), _) in enumerate(jobs)]
        rows = df.select(F.explode(F.array_compact(F.array(*inside))).alias("x")).select("x.*")
        parts = (rows.groupBy("job", "bin").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                 .orderBy("job", "bin").collect())  # at most ``bins`` rows for each open range
        open_ = {}
        for i, ((c, _, _), (before, ranks)) in enumerate(jobs):
            for part in (p for p in parts if p["job"] == i):
                here = [r for r in ranks if before <= r < before + part["n"]]
                found |= {(c, r): part["low"] for r in here if r == before}
                found |= {(c, r): part["high"] for r in here if r == before + part["n"] - 1}
                rest = [r for r in here if before < r < before + part["n"] - 1]
                if rest:
                    open_[c, part["low"], part["high"]] = (before, rest)
                before += part["n"]
    return found


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], bins: int = BINS) -> dict[str, dict]:
    """``{col: {"n": count, p: quantile or None}}`` for every column, exact.

    Null values (and NaN in floating columns) are ignored; repeated values count
    each time.  All columns share the same scans."""
    cols = list(cols)
    if not cols:
        return {}
    values = {c: F.when(valid_values(df, c), F.col(c).cast("double")) for c in cols}
    ranges = _ranges(df, values)
    at = _select(df, values, {c: _ranks_for(ranges[c]["n"], probs) if ranges[c]["n"] else [] for c in cols}, ranges, bins)
    return {c: {"n": int(ranges[c]["n"])} | {p: _interpolate({r: v for (x, r), v in at.items() if x == c}, ranges[c]["n"], p) for p in probs}
            for c in cols}


def iqr_fences(df: DataFrame, col: str, k: float) -> tuple[float, float] | None:
    """``(q1 - k * iqr, q3 + k * iqr)`` from exact quartiles, or None without values."""
    q = exact_quantiles(df, [col], [0.25, 0.75])[col]
    if q["n"] == 0:
        return None
    q1, q3 = q[0.25], q[0.75]
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr
