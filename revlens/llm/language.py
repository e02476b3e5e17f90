"""Language identification by prediction with partial matching.

Every language has a context tree over bytes: for each context of up to ``ORDER`` bytes,
how often each byte followed it.  A byte costs ``-log2`` of its share in the longest known
context; where it never followed that context, an escape is paid and the next shorter
context decides.  The language whose frozen tree codes a text in the fewest bits wins.

All trees sit in one table per order, keyed by the packed bytes, with one column of costs
per language, so a batch of text is scored with a few array look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import LETTERS, keep_bytes, mix, pieces

ORDER = 4
UNDETERMINED = "und"
_LETTERS_ONLY = keep_bytes(LETTERS)
_START = b" " * ORDER


def _codes(text: str) -> Iterator[np.ndarray]:
    """For each byte of a text, that byte and the ``ORDER`` before it, packed into an integer;
    letters are lower-cased and every run of other ASCII characters counts as one blank."""
    data = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
    before = _START
    for part in pieces(data):
        joined = np.frombuffer(before + part, np.uint8).astype(np.int64)
        packed = np.zeros(len(part), np.int64)
        for back in range(ORDER + 1):
            packed |= joined[ORDER - back:len(joined) - back] << (8 * back)
        before = (before + part)[-ORDER:]
        yield packed


class _Keys:
    """Row numbers of distinct integer keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.mask = (1 << max(4, (4 * len(keys)).bit_length())) - 1
        self.rows = np.full(self.mask + 1, -1, np.int32)
        left, at = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.rows[at] < 0
            self.rows[at[free]] = left[free]
            lost = self.rows[at] != left
            left, at = left[lost], (at[lost] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it is unknown."""
        at = self._slot(keys)
        rows = self.rows[at]
        open_ = np.flatnonzero((rows >= 0) & (self.keys[rows] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            rows[open_] = self.rows[at[open_]]
            open_ = open_[(rows[open_] >= 0) & (self.keys[rows[open_]] != keys[open_])]
        return rows


class LanguageModel:
    """The frozen context trees of all languages."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: rows (lang, code, n) of packed strings of ``ORDER + 1`` bytes."""
        self.languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy(np.int64)
        codes, n = counts["code"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        wide = len(self.languages)

        def table(keys: np.ndarray, values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            distinct, row = np.unique(keys, return_inverse=True)
            return distinct, np.bincount(row * wide + of, values, len(distinct) * wide).reshape(len(distinct), wide)

        self.levels = []
        shorter = _Keys(np.empty(0, np.int64)), np.zeros((0, wide))
        for order in range(ORDER + 1):
            grams, seen = table(codes & ((1 << 8 * (order + 1)) - 1), n, column)
            at, lang = np.nonzero(seen)
            contexts, total = table(grams[at] >> 8, seen[at, lang], lang)
            _, distinct = table(grams[at] >> 8, np.ones(len(at)), lang)
            context = np.searchsorted(contexts, grams >> 8)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                cost = -np.log2(seen / (total + distinct)[context])
            below = np.full((len(grams), wide), 8.0)  # a byte new to a language: one of 256
            if order:
                below = shorter[1][shorter[0].find(grams & ((1 << 8 * order) - 1))]
            cost = np.where(seen > 0, cost, escape[context] + below)
            shorter = _Keys(grams), cost
            self.levels.append((*shorter, _Keys(contexts), escape))

    def bits(self, text: str) -> np.ndarray:
        """The code length of a whole text under each language."""
        total = np.zeros(len(self.languages))
        for codes in _codes(text):
            for order in range(ORDER, -1, -1):
                grams, cost, contexts, escape = self.levels[order]
                own = codes & ((1 << 8 * (order + 1)) - 1)
                row = grams.find(own)
                known = row >= 0
                total += np.bincount(row[known], minlength=len(cost)) @ cost if known.sum() > len(cost) else cost[row[known]].sum(0)
                codes = codes[~known]
                context = contexts.find(own[~known] >> 8)
                total += escape[context[context >= 0]].sum(0)
            total += 8.0 * len(codes)
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        """The best language and its share of the languages' probabilities for the text;
        ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.bits(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit(documents: DataFrame, max_documents: int = 4000) -> LanguageModel:
    """Context trees from ``documents`` (text, lang); rows without a text or language are left out.

    The trees are fitted on a bounded sample: about ``max_documents`` whole texts of each
    language, those with the smallest hashes of their content (all, where there are fewer).
    Copies of a text share a hash and so are in or out together.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sizes = known.groupBy("lang").count().collect()
    chance = F.lit(0.0)
    for lang, n in sizes:
        chance = F.when(F.col("lang") == lang, min(1.0, max_documents / n)).otherwise(chance)
    sample = (known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance * (1 << 30))
              .repartition(8, F.xxhash64("text")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [codes for text in texts for codes in _codes(text)]
                code, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": code, "n": n})

    counts = sample.mapInPandas(count, "lang string, code long, n long")
    return LanguageModel(counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.  Null, empty and letterless texts get
    ``und`` with score 0; repeated rows are scored alike; other columns play no part."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.identify(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": [x for _, x in found]})

    return documents.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def in_known_language(model: LanguageModel) -> Column:
    """Whether the column ``text`` gets one of the model's languages, however close the others come."""

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([model.identify(text)[0] != UNDETERMINED for text in texts], dtype=bool)

    return known("text")
