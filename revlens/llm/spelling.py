"""Spelling variants of a corpus vocabulary: words one letter apart, and the form that each stands for.

A word's letters are counted into a vector.  One inserted or deleted letter changes one count by
one; a replaced letter takes one from a count and adds one to another.  So near words lie close
together, and a k-d tree over the vectors finds them: a branch is searched only if its box can be
reached with the letters that one edit may add and take.  Only then are the letters compared in order.

The upper part of the tree deals the vocabulary into cells of similar size, one group each; a word
visits the cells whose boxes lie in reach.  Within a cell, each pair of word lengths has its own search.
Counts above two and rare letters share places in the vector, which can only bring words closer,
so that no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import fresh_dir

CELL = 1 << 15
#: Words from which the upper tree is grown; they decide only how evenly the cells are filled.
SAMPLE = 200_000
LEAF = 128
PAIRS = 1 << 21

Node = int | tuple[int, "Node", "Node"]


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def letter_vectors(words: list[str]) -> np.ndarray:
    """The letter counts of each word as a row of 64 bits: whether each of 32 letters occurs, then
    whether it occurs twice.  Two rows differ in as many bits as their counts (up to two) do in sum."""
    codes = _codes(words)
    letter = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6).astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * 32 + letter, minlength=len(words) * 32).reshape(-1, 32)
    return np.concatenate([counts >= 1, counts >= 2], axis=1)


def grow(vectors: np.ndarray, most: float) -> tuple[Node, list[np.ndarray]]:
    """A k-d tree that halves the vectors until ``most`` or equal ones are left: its root, and the
    rows of each leaf."""
    leaves: list[np.ndarray] = []

    def node(rows: np.ndarray) -> Node:
        if len(rows) > most:
            share = vectors[rows].mean(0)
            bit = int(np.abs(share - 0.5).argmin())
            if 0 < share[bit] < 1:
                has = vectors[rows, bit]
                return bit, node(rows[~has]), node(rows[has])
        leaves.append(rows)
        return len(leaves) - 1

    return node(np.arange(len(vectors))), leaves


def reach(root: Node, vectors: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``vectors`` that get into its box by gaining up to ``more`` and
    losing up to ``fewer`` letters."""

    def visit(node: Node, rows: np.ndarray, gain: np.ndarray, lose: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows
            return
        has = vectors[rows, node[0]]
        left = lose - has
        ok = left >= 0
        yield from visit(node[1], rows[ok], gain[ok], left[ok])
        left = gain - ~has
        ok = left >= 0
        yield from visit(node[2], rows[ok], left[ok], lose[ok])

    n = len(vectors)
    yield from visit(root, np.arange(n), np.full(n, more, np.int8), np.full(n, fewer, np.int8))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the letters of each row pair differ by one replaced or, if ``long`` has one more, one inserted letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= short.shape[1]


def near_pairs(words: list[str], home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of rows (word, near word) in which at least one word is at ``home``."""
    vectors, length = letter_vectors(words), np.array([len(w) for w in words])
    packed = np.packbits(vectors, axis=1).view(np.uint64)[:, 0]
    rows_of = {int(n): np.flatnonzero(length == n) for n in np.unique(length)}
    letters = {n: _codes([words[i] for i in rows]).reshape(len(rows), n) for n, rows in rows_of.items()}
    place = np.empty(len(words), np.int64)
    for rows in rows_of.values():
        place[rows] = np.arange(len(rows))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for n, rows in rows_of.items():
        own = rows[home[rows]]
        if not len(own):
            continue
        root, leaves = grow(vectors[own], LEAF)
        for other, more, fewer in ((n - 1, 1, 0), (n, 1, 1), (n + 1, 0, 1)):
            asking = rows_of.get(other, own[:0])
            for leaf, near in reach(root, vectors[asking], more, fewer):
                theirs, at_once = own[leaves[leaf]], max(1, PAIRS // len(leaves[leaf]))
                for start in range(0, len(near), at_once):
                    mine = asking[near[start:start + at_once]]
                    i, j = np.nonzero(np.bitwise_count(packed[mine][:, None] ^ packed[theirs]) <= more + fewer)
                    for part in range(0, len(i), max(1, 8 * PAIRS // n)):
                        a, b = (x[part:part + max(1, 8 * PAIRS // n)] for x in (mine[i], theirs[j]))
                        one, two = letters[other][place[a]], letters[n][place[b]]
                        ok = _one_edit(*((one, two) if other <= n else (two, one)))
                        a, b = a[ok], b[ok]
                        found.append((a, b))
                        found.append((b[~home[a]], a[~home[a]]))  # a visitor's partner doesn't visit it in turn
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """For the words of a cell and its visitors: how many near words are here, and the most frequent."""
    cell = cell.sort_values("word", ignore_index=True)  # Python compares code points
    word, n, home = cell["word"].to_numpy(), cell["n"].to_numpy(), cell["home"].to_numpy(bool)
    a, b = near_pairs(word.tolist(), home)
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    best = np.full(len(word), -1)
    rows, first, count = np.unique(a, return_index=True, return_counts=True)
    best[rows] = b[first]
    n_near = np.zeros(len(word), np.int64)
    n_near[rows] = count
    told = np.flatnonzero(home | (n_near > 0))
    none = best[told] < 0
    return pd.DataFrame({"word": word[told], "n": n[told], "n_near": n_near[told],
                         "best": np.where(none, None, word[best[told]]), "best_n": np.where(none, 0, n[best[told]])})


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words (column ``word``, one row per occurrence) and how often each occurs (n)."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _cells(vocabulary: DataFrame, cell_size: int) -> DataFrame:
    """Each word with the cells that it visits; ``home`` marks the one that it belongs to.
    Of two cells in reach of each other, words visit only the one with the smaller number."""
    size = vocabulary.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(size, 1)) * (1 << 30)
    sample = [r["word"] for r in vocabulary.where(chosen).select("word").collect()]
    root, leaves = grow(letter_vectors(sample), max(1.0, cell_size * len(sample) / max(size, 1)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = letter_vectors(batch["word"].tolist())
            own = np.empty(len(batch), np.int64)
            for leaf, rows in reach(root, vectors, 0, 0):
                own[rows] = leaf
            for leaf, rows in reach(root, vectors, 1, 1):
                rows = rows[own[rows] >= leaf]
                yield batch.iloc[rows].assign(cell=leaf, home=own[rows] == leaf)

    return vocabulary.select("word", "n").mapInPandas(deal, "word string, n long, cell int, home boolean").repartition(len(leaves), "cell")


def group_spellings(vocabulary: DataFrame, ratio: int = 10, cell_size: int = CELL) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n; distinct words): word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced code point makes one into the other;
    n_near counts a word's near words.  ``form`` is the most frequent of them (the first in
    code-point order of equals) if it is at least ``ratio`` times as frequent as the word, else
    null; ``root`` is where following the forms ends, the word itself if it has none.  Null words
    are left out; other columns play no part.  Two tables are written below the shared work folder.
    """
    spark = vocabulary.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "spelling")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    words = stored(vocabulary.where("word is not null and word != ''").select("word", "n"))
    near = (_cells(words, cell_size).groupBy("cell")
            .applyInPandas(_near_words, "word string, n long, n_near long, best string, best_n long"))
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("word"))))
    judged = near.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    usual: Column = -F.col("best.order") >= ratio * F.col("n")
    judged = stored(judged.select("word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"),
                                  F.when(usual, -F.col("best.order")).alias("form_n")))

    # Each step to a form multiplies the count by the ratio, which bounds the way to the root.
    extent = judged.agg(F.min("n").alias("low"), F.max("n").alias("high")).first()
    steps = int(math.log((extent["high"] or 1) / (extent["low"] or 1), ratio)) + 1
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
