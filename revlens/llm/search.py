"""Exact top-k search by inner product, one term at a time.

A vector is a set of weighted terms, its non-zero components.  For a block of queries and a
block of candidates, each term's posting list (the candidates that hold it, with weights) is
scattered into one dense array of scores; a partition selection keeps each query's best, and
the best of all blocks are merged.  Weights are integers, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES = 2000
CANDIDATES = 20_000
_SCORES = 1 << 22  # scores held at a time


def quantise(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or holds a null,
    infinite or undefined component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best candidates of one block: query id, ids, scores."""
    ids = candidates["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    sizes = candidates["weights"].str.len().to_numpy()[order]
    rows = np.repeat(np.arange(len(ids)), sizes)
    weights = np.concatenate([*candidates["weights"].iloc[order], np.empty(0, np.int64)]).astype(np.int64)
    terms = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    by_term = np.lexsort((rows, terms))
    by_term = by_term[weights[by_term] != 0]
    rows, weights, terms = rows[by_term], weights[by_term], terms[by_term]
    bounds = np.searchsorted(terms, np.arange(1 + sizes.max(initial=0)))
    step = max(1, _SCORES // max(1, len(ids)))
    for start in range(0, len(queries), step):
        block = queries.iloc[start:start + step]
        scores = np.zeros((len(block), len(ids)), np.int64)
        for own, query in zip(scores, block["weights"], strict=True):
            for term in np.flatnonzero(query[:len(bounds) - 1]).tolist():
                posting = slice(bounds[term], bounds[term + 1])
                own[rows[posting]] += query[term] * weights[posting]
        for query, own in zip(block["vec_id"].tolist(), scores, strict=True):
            other = np.flatnonzero(ids != query)
            best = other[_best(own[other], ids[other], k)]
            yield query, ids[best], own[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, n_vectors: int | None = None) -> DataFrame:
    """For each vector that ``is_query`` marks, its ``k`` best other vectors: query_id, rank,
    vec_id, score; all of them where there are fewer, ties to smaller ids.

    ``vectors`` has vec_id and weights (array of long).  Rows whose id or weights are null take
    no part; a component missing at the end of a shorter vector counts as 0.  Queries and
    candidates are cut into blocks by id, and each pair of blocks is one task's work.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("weights").isNotNull()).select("vec_id", "weights")
    n = usable.count() if n_vectors is None else n_vectors
    n_queries = usable.where(is_query).count()
    across, down = 1 + n_queries // QUERIES, 1 + n // CANDIDATES
    across = max(across, min(n_queries // 100 + 1, usable.sparkSession.sparkContext.defaultParallelism // down))

    def blocks(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores})
                 for q, ids, scores in _search(queries, candidates, k)] if len(queries) and len(candidates) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["across", "down"]
    found = (blocks(usable.where(is_query), "across", across, "down", down).groupBy(keys)
             .cogroup(blocks(usable, "down", down, "across", across).groupBy(keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
