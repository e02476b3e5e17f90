"""Text quality by supervised subword embeddings.

A document is the average of learned vectors, one for each hashed word, word pair and
character n-gram inside its words; a softmax layer turns the average into class
probabilities.  Vectors and output layer are trained by stochastic gradient descent in
NumPy: each round, every shard of the training rows starts from the same weights, runs one
pass, and the passes are averaged.  For scoring, vector and output layer fold into one
number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import mix, pieces, word_hashes

BUCKETS = 1 << 16
GRAMS = (3, 5)
BLANKS = bytes(b if b > 32 else 32 for b in range(256))  # case and punctuation tell of quality


def features(text: bytes | None) -> Iterator[np.ndarray]:
    """Feature numbers of a text, in blocks of bounded size: one constant, then its words, its
    pairs of adjacent words and the n-grams of ``GRAMS`` bytes that do not cross a blank (a
    blank may begin or end one).  A pair is the exclusive-or of its words' hashes, so that any
    word repeated at once gives the same feature."""
    yield np.zeros(1, np.int64)
    for part in pieces((text or b"").translate(BLANKS)):
        data = np.frombuffer(b" " + part + b" ", np.uint8)
        blank = np.r_[0, np.cumsum(data == 32)]
        own = word_hashes(part, BLANKS)
        found = [own, mix(own[1:] ^ own[:-1])]
        for n in GRAMS:
            packed = np.full(max(0, len(data) - n + 1), n, np.uint64)
            for i in range(n):
                packed = (packed << np.uint64(8)) | data[i:i + len(packed)]
            inside = blank[n - 1:n - 1 + len(packed)] == blank[1:1 + len(packed)]
            found.append(mix(packed[inside]))
        yield (np.concatenate(found) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


@dataclass
class QualityModel:
    """Log-odds of the good class that each feature adds to a document's average."""

    weights: np.ndarray

    def score(self, text: bytes | None) -> float:
        total = size = 0
        for ids in features(text):
            total, size = total + self.weights[ids].sum(), size + len(ids)
        return float(1 / (1 + np.exp(-np.clip(total / size, -30, 30))))


def _pass(rows: list[tuple[int, np.ndarray, np.ndarray]], vectors: np.ndarray, output: np.ndarray,
          rate: float) -> None:
    """One pass of stochastic gradient descent over (label, features, shares), in place."""
    for label, ids, share in rows:
        own = vectors[ids]
        average = share @ own
        odds = np.exp(average @ output - (average @ output).max())
        wrong = odds / odds.sum()
        wrong[label] -= 1
        vectors[ids] = own - rate * np.outer(share, output @ wrong)
        output -= rate * np.outer(average, wrong)


def fit(labelled: DataFrame, size: int = 16, rounds: int = 8, rate: float = 4.0, max_rows: int = 8000,
        shards: int = 6) -> QualityModel:
    """Train on ``labelled`` (text, label 0 or 1).

    The classifier is fitted on a bounded sample: about ``max_rows`` rows, those with the
    smallest hashes of their text (all, where there are fewer).  Rows without a text or with
    another label are left out.  Without any rows every text scores one half.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    chance = min(1.0, max_rows / max(1, usable.count()))
    sample = (usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(chance * (1 << 30)))
              .select(F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
              .repartition(shards, F.xxhash64("text")).sortWithinPartitions(F.xxhash64("text"))
              .coalesce(shards).persist())  # each task returns a whole set of weights, so their number stays bounded
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output = np.zeros((size, 2), np.float32)

    def train(batches: Iterator[pd.DataFrame], vectors: np.ndarray, output: np.ndarray,
              step: float) -> Iterator[pd.DataFrame]:
        n, vectors, output = 0, vectors.copy(), output.copy()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                counts = np.zeros(BUCKETS, np.int64)
                for ids in features(text):
                    counts += np.bincount(ids, minlength=BUCKETS)
                ids = np.flatnonzero(counts)
                _pass([(label, ids, (counts[ids] / counts.sum()).astype(np.float32))], vectors, output, step)
                n += 1
        if n:
            yield pd.DataFrame({"n": [n], "vectors": [vectors.tobytes()], "output": [output.tobytes()]})

    for turn in range(rounds):
        step = rate * (1 - turn / rounds)
        trained = sample.mapInPandas(lambda batches, v=vectors, o=output, s=step: train(batches, v, o, s),
                                     "n long, vectors binary, output binary").collect()
        if not trained:
            break
        total = sum(x.n for x in trained)
        vectors = sum(np.frombuffer(x.vectors, np.float32) * np.float32(x.n / total) for x in trained).reshape(-1, size)
        output = sum(np.frombuffer(x.output, np.float32) * np.float32(x.n / total) for x in trained).reshape(size, 2)
    sample.unpersist()
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id and score, the probability (0 to 1) of the good class.
    Null and empty texts get the score that the constant feature alone gives; copies score
    alike; other columns play no part."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(x) for x in batch["text"]]})

    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(predict, "doc_id long, score double"))
