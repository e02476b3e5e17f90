"""Batches of similar length with the least padding.

Texts of a batch are padded to the upper bound of their length bucket.  The bounds come from a
dynamic programme over the histogram of all lengths, which finds the ``buckets`` bounds with
the least total padding.  Inside a bucket, batches hold as many texts as the token budget
allows.  To form them in parallel, each bucket is dealt out by a hash of the document id into
groups of about ``GROUP`` texts; only the last batch of a group can be partly filled.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = 20_000


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks of a text, a tokenizer-free measure of its length."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding for a histogram.

    ``cost[j]`` is the least padding of the ``j`` shortest lengths in ``k`` buckets.  A last
    bucket from ``i`` to ``j`` pads each text to ``lengths[j - 1]``, which is linear in that
    length for a fixed ``i``; so the best ``i`` is read off the lower hull of these lines."""
    order = np.argsort(lengths)
    lengths, counts = lengths[order], counts[order]
    before = [0, *np.cumsum(counts).tolist()]
    tokens = [0, *np.cumsum(counts * lengths).tolist()]
    sizes = lengths.tolist()
    n = len(sizes)
    cost, chosen = [0, *[float("inf")] * n], []
    for _ in range(min(buckets, n)):
        nxt, back = [float("inf")] * (n + 1), [0] * (n + 1)
        nxt[0] = 0
        hull: deque[tuple[int, float, int]] = deque()  # slope, height at length 0, i
        for j in range(1, n + 1):
            i = j - 1
            if cost[i] != float("inf"):
                slope, height = -before[i], cost[i] + tokens[i]
                while len(hull) > 1 and ((height - hull[-2][1]) * (hull[-2][0] - hull[-1][0])
                                         <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - slope)):
                    hull.pop()
                hull.append((slope, height, i))
            size = sizes[j - 1]
            while len(hull) > 1 and hull[1][0] * size + hull[1][1] <= hull[0][0] * size + hull[0][1]:
                hull.popleft()
            nxt[j] = hull[0][0] * size + hull[0][1] + size * before[j] - tokens[j]
            back[j] = hull[0][2]
        cost = nxt
        chosen.append(back)
    bounds, j = [], n
    for back in reversed(chosen):
        if j:
            bounds.append(int(sizes[j - 1]))
            j = back[j]
    return bounds[::-1]


def pack(documents: DataFrame, budget: int = 16384, buckets: int = 16, length: Column | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, padded_to, batch_id.

    A batch is the documents that share a ``batch_id``; padded, it has at most ``budget``
    tokens, unless a single longer document fills it alone: no text is cut or dropped.
    ``length`` measures a text (default ``count_tokens``).  Null and empty texts have length 0
    and share batches padded to 0 tokens, up to ``budget`` of them.  Equal documents are
    packed one by one; no documents give no batches.
    """
    sizes = documents.select("doc_id", (count_tokens(F.col("text")) if length is None else length).alias("n_tokens"))
    sizes = sizes.checkpoint()
    histogram = sizes.groupBy("n_tokens").count().toPandas()
    if histogram.empty:
        return sizes.select("doc_id", "n_tokens", F.lit(0).cast("long").alias("padded_to"), F.lit("").alias("batch_id"))
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    bounds = best_bounds(lengths, counts, buckets)
    bucket = np.searchsorted(bounds, lengths)
    groups = [1 + int(counts[bucket == i].sum()) // GROUP for i in range(len(bounds))]
    of = F.array_position(F.transform(F.array(*map(F.lit, bounds)), lambda b: F.col("n_tokens") <= b), F.lit(True))
    place = Window.partitionBy("bucket", "part").orderBy("hash", "doc_id", "n_tokens")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.lit(1), F.col("padded_to"))))
    return (sizes.withColumn("bucket", of.cast("int")).withColumn("hash", F.xxhash64("doc_id"))
            .withColumn("padded_to", F.element_at(F.array(*[F.lit(b).cast("long") for b in bounds]), F.col("bucket")))
            .withColumn("part", F.pmod("hash", F.element_at(F.array(*map(F.lit, groups)), F.col("bucket"))))
            .withColumn("place", F.row_number().over(place))
            .select("doc_id", "n_tokens", "padded_to",
                    F.concat_ws("-", "bucket", "part", F.floor((F.col("place") - 1) / per_batch).cast("long")).alias("batch_id")))
