"""Text classifiers over TF-IDF features and their scoring.

A fitted model is a small table ``(term, index, idf, <coefficients>)`` plus a few
scalars (intercept or class priors, n-gram size, cleaning variant).  Scoring
works within each row, without a shuffle; the model table, bounded by the
vocabulary size, goes to all executors.  A text with no known term is still
scored (its features are the zero vector).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import terms as terms_expr, without_links
from revlens.operators.linear import fit_linear
from revlens.operators.tfidf import index_and_weight, with_features

KINDS = ("logistic_regression", "linear_svm", "naive_bayes")


@dataclass
class TextClassifier:
    """Cleaning + TF-IDF + a linear decision function, as one unit."""
    kind: str
    terms: DataFrame                 # term, index, idf, and coef or (log_neg, log_pos)
    intercept: float = 0.0           # logistic / svm
    log_prior_neg: float = 0.0       # naive Bayes
    log_prior_pos: float = 0.0
    max_n: int = 2
    keep_tags: bool = False
    params: dict = field(default_factory=dict)

    @property
    def coef_cols(self) -> list[str]:
        return ["log_neg", "log_pos"] if self.kind == "naive_bayes" else ["coef"]

    # -- scoring ---------------------------------------------------------------
    def score(self, docs: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
        """The ``keep`` columns of every row with ``sentiment`` and, for probabilistic
        models, ``p_positive`` and ``confidence`` (the larger class probability, unrounded);
        the SVM gives ``decision`` instead.  Each text is scored within its row."""
        found = terms_expr(without_links(text_col, self.keep_tags), self.max_n)
        rows = with_features(docs.select(*keep, found.alias("_found")), self.terms, "_found")
        return self.score_features(rows, keep)

    def score_features(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``score`` for rows whose ``features`` over this model's vocabulary are at hand."""
        found = self.terms.select("index", *self.coef_cols).orderBy("index").collect()
        coefs = {f"_s_{c}": np.array([r[c] for r in found], float) for c in self.coef_cols}

        @F.arrow_udf(", ".join(f"{name} DOUBLE" for name in coefs))
        def sums_of(features: pa.Array) -> pa.Array:
            index, value = (features.field(c) for c in ("indices", "values"))
            row = np.repeat(np.arange(len(features)), index.value_lengths().to_numpy())
            at, weight = index.flatten().to_numpy(), value.flatten().to_numpy()
            totals = [pa.array(np.bincount(row, weight * coef[at], len(features)), pa.float64()) for coef in coefs.values()]
            return pa.StructArray.from_arrays(totals, list(coefs))

        sums = rows.select(*keep, sums_of("features").alias("_sums")).select(*keep, "_sums.*")
        if self.kind == "naive_bayes":
            margin = (F.col("_s_log_pos") + F.lit(self.log_prior_pos)) - (F.col("_s_log_neg") + F.lit(self.log_prior_neg))
        else:
            margin = F.col("_s_coef") + F.lit(self.intercept)
        if self.kind == "linear_svm":
            return sums.select(*keep, margin.alias("decision"),
                               F.when(margin > 0, "positive").otherwise("negative").alias("sentiment"))
        p = 1.0 / (1.0 + F.exp(-margin))
        return sums.select(*keep, p.alias("p_positive"),
                           F.when(p > 0.5, "positive").otherwise("negative").alias("sentiment"),
                           F.greatest(p, 1.0 - p).alias("confidence"))

    # -- persistence -------------------------------------------------------------
    def save(self, path: str) -> str:
        """Write the model table and its scalars below ``path``, a new folder."""
        spark = self.terms.sparkSession
        self.terms.write.mode("errorifexists").parquet(f"{path}/terms")
        meta = {
            "kind": self.kind, "intercept": self.intercept, "log_prior_neg": self.log_prior_neg,
            "log_prior_pos": self.log_prior_pos, "max_n": self.max_n, "keep_tags": self.keep_tags,
            "params": self.params,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1).write.mode("errorifexists").json(
            f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        terms = spark.read.parquet(f"{path}/terms")
        return cls(kind=meta["kind"], terms=terms, intercept=meta["intercept"],
                   log_prior_neg=meta["log_prior_neg"], log_prior_pos=meta["log_prior_pos"],
                   max_n=meta["max_n"], keep_tags=meta["keep_tags"], params=meta.get("params", {}))


def signed_label(label_col: str = "label") -> Column:
    """``y``: +1 for positive, -1 otherwise."""
    return F.when(F.col(label_col) == "positive", 1.0).otherwise(-1.0).alias("y")


def training_rows(docs: DataFrame, vocabulary: DataFrame, keep: Sequence[str] = (), label_col: str = "label",
                  terms_col: str = "terms") -> DataFrame:
    """The ``keep`` columns, ``features`` and ``y`` (+1 for positive, -1 otherwise) of every row."""
    return with_features(docs.select(*keep, signed_label(label_col), F.col(terms_col).alias("_found")), vocabulary, "_found").drop("_found")


def _local(df: DataFrame) -> DataFrame:
    """Collect a model-sized table once and return it as a local relation."""
    spark = df.sparkSession
    return spark.createDataFrame(df.toPandas(), df.schema)


def fit_linear_classifier(rows: DataFrame, vocabulary: DataFrame, kind: str = "logistic_regression",
                          C: float = 1.0, max_n: int = 2, keep_tags: bool = False,
                          max_iter: int = 500, tol: float = 1e-5) -> TextClassifier:
    """L2 logistic regression (intercept not penalised) or squared-hinge linear SVM
    (intercept penalised like a weight) on training rows, which are read once."""
    dim = vocabulary.count()
    loss = "logistic" if kind == "logistic_regression" else "squared_hinge"
    lm = fit_linear(rows.select("y", *index_and_weight()), dim, loss=loss, C=C, penalize_intercept=(kind == "linear_svm"),
                    max_iter=max_iter, tol=tol)
    spark = rows.sparkSession
    import pandas as pd
    coef = spark.createDataFrame(pd.DataFrame({"index": np.arange(dim, dtype=np.int32), "coef": lm.weights}),
                                 "index INT, coef DOUBLE")
    terms = _local(vocabulary.select("term", "index", "idf").join(coef, "index").select("term", "index", "idf", "coef"))
    return TextClassifier(kind=kind, terms=terms, intercept=lm.intercept, max_n=max_n, keep_tags=keep_tags,
                          params={"C": C, "iterations": lm.iterations})


def fit_naive_bayes(rows: DataFrame, vocabulary: DataFrame, smoothing: float = 1.0, max_n: int = 2,
                    keep_tags: bool = False) -> TextClassifier:
    """Multinomial naive Bayes on TF-IDF weights, in closed form.

    ``theta_ct = (W_ct + a) / (sum_t W_ct + a * V)`` with ``W_ct`` the summed weights
    of term t over class c, and the prior ``n_c / n``.  Two aggregations."""
    v = vocabulary.count()
    cls = F.when(F.col("y") > 0, "pos").otherwise("neg")
    priors = rows.groupBy(cls.alias("c")).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["c"]: r["n"] for r in priors}
    n = sum(counts.values())
    weights = (rows.select("y", *index_and_weight()).select(cls.alias("c"), F.inline(F.arrays_zip(F.col("idx").alias("index"),
                                                                 F.col("val").alias("w"))))
               .groupBy("index").pivot("c", ["neg", "pos"]).agg(F.sum("w")))
    table = vocabulary.select("term", "index", "idf").join(weights, "index", "left").select(
        "term", "index", "idf",
        F.coalesce(F.col("neg"), F.lit(0.0)).alias("w_neg"), F.coalesce(F.col("pos"), F.lit(0.0)).alias("w_pos"))
    table = _local(table)
    totals = table.agg(F.sum("w_neg").alias("neg"), F.sum("w_pos").alias("pos")).first()
    terms = _local(table.select(
        "term", "index", "idf",
        F.log((F.col("w_neg") + smoothing) / F.lit(totals["neg"] + smoothing * v)).alias("log_neg"),
        F.log((F.col("w_pos") + smoothing) / F.lit(totals["pos"] + smoothing * v)).alias("log_pos")))

    def log_prior(c):
        return math.log(counts[c] / n) if counts.get(c) else -math.inf

    return TextClassifier(kind="naive_bayes", terms=terms, log_prior_neg=log_prior("neg"),
                          log_prior_pos=log_prior("pos"), max_n=max_n, keep_tags=keep_tags,
                          params={"smoothing": smoothing})


def binary_metrics(scored: DataFrame, actual_col: str = "label", predicted_col: str = "sentiment",
                   positive: str = "positive", by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, accuracy and F1 of the positive class (0 when undefined), over all rows
    or for each group of ``by``."""
    a = F.col(actual_col) == positive
    p = F.col(predicted_col) == positive
    agg = scored.groupBy(*by).agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
                                  F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    f1_den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.select(
        *by, *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.when(total > 0, (F.col("tp") + F.col("tn")) / total).otherwise(F.lit(0.0)).alias("accuracy"),
        F.when(f1_den > 0, 2 * F.col("tp") / f1_den).otherwise(F.lit(0.0)).alias("f1"),
    )
