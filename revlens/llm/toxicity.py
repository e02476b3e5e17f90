"""Toxic passages as maximal-scoring segments of words.

Each word scores the log-odds of toxic over clean texts, under a Dirichlet prior: a word seen
rarely leans on the words that begin like it, and these on the whole corpus.  Less a constant
drift, ordinary words score below zero, so a linear scan finds every maximal segment whose
sum stands out.  How high the best segment of a clean text of some length comes by chance
follows an extreme-value law; it turns segment scores into error probabilities, and these
into the text's probability of being toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import words

STEM = 4  # bytes by which words count as beginning alike
DRIFT = 1.0
PRIOR = 5.0  # texts that the prior weighs
LEAST_TEXTS = 5  # a word in fewer texts scores as its stem
EULER = 0.5772156649


class Segment(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a text, with their score."""

    start: int
    end: int
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """All maximal-scoring segments (each is no part of a better one), in linear time.

    Only positive scores can begin or end a segment, so the scan visits these alone; running
    sums carry what lies between.  Ties keep the earlier, shorter segment."""
    sums = np.r_[0.0, np.cumsum(scores)]
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, next lower
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, start = float(sums[i]), float(sums[i + 1]), i
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= after:
                found.append((before, after, start, i + 1, lower))
                break
            before, _, start, _, joined = found[lower]
            del found[lower:]
            lower = joined
    return [Segment(start, end, after - before) for before, after, start, end, _ in found]


@dataclass
class ToxicityModel:
    """Scores of known words and stems, and the extreme-value law of clean texts."""

    word_scores: dict[bytes, float]
    stem_scores: dict[bytes, float]
    share: float
    rate: float = 1.0
    offset: float = 0.0

    def segments(self, text: bytes | None) -> tuple[int, list[Segment]]:
        """Number of words and the maximal segments of a lower-cased text.  A word that repeats
        the one before it tells nothing new and scores as an ordinary word."""
        own, stems, found = self.word_scores, self.stem_scores, words(text)
        scores = [-DRIFT if w == last else own[w] if w in own else stems.get(w[:STEM], -DRIFT)
                  for w, last in zip(found, [b"", *found], strict=False)]
        return len(scores), maximal_segments(np.array(scores, np.float64))

    def expected(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """How many segments scoring at least so high a clean text of this length has by chance."""
        return np.exp(np.minimum(50.0, self.offset + math.log(max(1, n_words)) - self.rate * scores))

    def judge(self, text: bytes | None, level: float = 0.01) -> tuple[float, list[Segment]]:
        """The text's probability of being toxic, and its segments significant at ``level``.

        Chance segments come as a Poisson process, so the best one has the error probability
        ``1 - exp(-expected)`` and the r best together at most their Chernoff bound (times r
        squared, for trying every r).  The smallest, p, bounds the evidence for a clean text by
        ``-e p ln p``; with the share of toxic texts in training, that gives the posterior."""
        n, found = self.segments(text)
        expected = self.expected(np.array([x.score for x in found]), n)
        least = np.sort(expected)
        r = np.arange(1, len(least) + 1)
        bounds = np.where(least < r, r - least + r * np.log(np.maximum(least, 1e-300) / r) + 2 * np.log(r), 0.0)
        p = max(1e-300, min([1.0, *-np.expm1(-least[:1]), *np.exp(bounds[1:])]))
        clean = -math.e * p * math.log(p) if p < 1 / math.e else 1.0
        return (self.share / (self.share + (1 - self.share) * clean),
                [x for x, e in zip(found, expected, strict=True) if -math.expm1(-e) <= level])


def _log_odds(texts: pd.Series, toxic: pd.Series, prior: pd.Series | float, share: float) -> pd.Series:
    rate = (toxic + PRIOR * prior) / (texts + PRIOR)
    return np.log(rate / (1 - rate)) - math.log(share / (1 - share)) - DRIFT


def fit(labelled: DataFrame, max_rows: int = 20000) -> ToxicityModel:
    """Learn from ``labelled`` (text, label 0 or 1).

    The model is fitted on a bounded sample: about ``max_rows`` rows, those with the smallest
    hashes of their text (all, where there are fewer).  Four fifths give the words' scores, the
    rest the extreme-value law.  Without rows of both labels every text scores alike.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    chance = min(1.0, max_rows / max(1, usable.count()))
    sample = (usable.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(1 << 30)))
              .where(F.col("part") < int(chance * (1 << 30)))
              .select(F.lower("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"),
                      (F.col("part") % 5 == 0).alias("calibrates")))
    by_label = {x.label: x.n for x in sample.where("not calibrates").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(by_label) < 2:
        return ToxicityModel({}, {}, float(max(by_label, default=0)) * 0.98 + 0.01)
    share = by_label[1] / sum(by_label.values())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts: Counter[bytes] = Counter()
            toxic: Counter[bytes] = Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                texts.update(found := set(words(text)))
                if label:
                    toxic.update(found)
            yield pd.DataFrame({"word": list(texts), "texts": list(texts.values()), "toxic": [toxic[x] for x in texts]})

    seen = (sample.where("not calibrates").mapInPandas(count, "word binary, texts long, toxic long")
            .groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).persist())
    # Each word counts once for its stem, so that one frequent word does not taint those that begin like it.
    stems = (seen.groupBy(F.substring("word", 1, STEM).alias("stem"))
             .agg(F.count("*").alias("texts"), F.sum(F.col("toxic") / F.col("texts")).alias("toxic")).toPandas())
    common = seen.where(F.col("texts") >= LEAST_TEXTS).toPandas()
    seen.unpersist()
    stems["stem"], common["word"] = stems["stem"].map(bytes), common["word"].map(bytes)
    rate = ((stems["toxic"] + PRIOR * share) / (stems["texts"] + PRIOR)).set_axis(stems["stem"])
    model = ToxicityModel(
        dict(zip(common["word"], _log_odds(common["texts"], common["toxic"],
                                           common["word"].str[:STEM].map(rate), share), strict=True)),
        dict(zip(stems["stem"], _log_odds(stems["texts"], stems["toxic"], share, share), strict=True)), share)

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.segments(text) for text in batch["text"]]
            yield pd.DataFrame({"n": [n for n, _ in found], "best": [max((x.score for x in s), default=0.0) for _, s in found]})

    clean = (sample.where("calibrates and label = 0").mapInPandas(highest, "n long, best double")
             .where("n > 0").toPandas())
    if len(clean) > 1:
        model.rate = min(3.0, math.pi / math.sqrt(6) / max(0.1, clean["best"].std()))
        model.offset = float((model.rate * clean["best"] - np.log(clean["n"])).mean()) - EULER
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, the probability of being toxic) and passages,
    the significant segments as (first_word, end_word, score).  Null and empty texts have no
    passage and the lowest score; copies score alike; other columns play no part."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.judge(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [x for x, _ in found], "passages": [
                [{"first_word": s.start, "end_word": s.end, "score": s.score} for s in segments] for _, segments in found]})

    return (documents.select("doc_id", F.lower("text").cast("binary").alias("text"))
            .mapInPandas(judge, "doc_id long, score double, "
                                "passages array<struct<first_word: long, end_word: long, score: double>>"))
