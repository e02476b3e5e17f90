"""Sentiment vocabulary, classifiers, scoring and drift jobs.

The sentiment model of ``train_sentiment_model`` is saved below the work folder and
recorded in the runs table.  The scoring and drift jobs of any session that shares the
folder load the newest model trained on the reviews as they are now, and train one
only where there is none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import clean_text, terms as terms_expr, without_links
from revlens.operators import classify as clf
from revlens.operators import drift
from revlens.operators.forest import fit_forest_classifier
from revlens.operators import requests as rq
from revlens.functions.hashing import is_test_flag
from revlens.operators.sampling import mark_test_rows
from revlens.operators.tfidf import (align_vocabularies, fit_vocabulary, select_vocabulary, term_counts, term_statistics,
                                     tfidf_long, weigh_counts, with_counts)
from revlens.plans.request_jobs import CURRENT_TEXTS_CTE, current_texts_of, unknown_words
from revlens.plans.text_jobs import LABEL_SQL, REVIEW_COLUMNS, SEED, clean_sql, label_column
from revlens.plans.registry import append_run, model_folder, newest_model, runs_path
from revlens.session import fresh_dir
from revlens.sources.tables import read_table, spread, table_version

MAX_FEATURES = 10_000
COMPARE_FEATURES = 5_000
MAX_N = 2
C = 1.0


# -- corpora ------------------------------------------------------------------------
def review_corpus(spark: SparkSession, base: str, max_n: int = MAX_N) -> DataFrame:
    """The labelled reviews of the review table, ready for training."""
    return labelled_corpus(read_table(spark, base, "reviews"), max_n)


def labelled_corpus(reviews: DataFrame, max_n: int = MAX_N) -> DataFrame:
    """Labelled reviews (text present, label 1 or 2) with ``label``, ``clean``, ``terms``,
    and the repeatable ``is_test`` flag."""
    flagged = mark_test_rows(reviews, SEED, REVIEW_COLUMNS)
    rows = spread(flagged.where(F.col("text").isNotNull() & F.col("sentiment").isin(1, 2)))
    return (rows.withColumn("label", label_column())
            .withColumn("clean", clean_text("text"))
            .withColumn("terms", terms_expr(without_links("text"), max_n)))


def predict_texts(spark: SparkSession, base: str) -> DataFrame:
    """Texts of valid single-text calls, keyed by request id."""
    return current_texts_of(spark, base).where(F.col("endpoint") == rq.PREDICT)


# -- the same results in plain SQL (DuckDB dialect), for the tests -----------------------
def _terms_sql(source: str, key: str) -> str:
    """Words of two or more letters and adjacent pairs of them, per ``key`` of ``source``."""
    return f"""
{source}_tok AS (SELECT {key}, regexp_extract_all(clean, '[a-z]{{2,}}') AS t FROM {source}),
{source}_terms AS (
  SELECT {key}, unnest(t) AS term FROM {source}_tok
  UNION ALL
  SELECT {key}, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM {source}_tok)"""


VOCABULARY_CTE = f"""
corpus AS (SELECT row_number() OVER () AS doc, {LABEL_SQL} AS label, {clean_sql('text')} AS clean
           FROM reviews WHERE text IS NOT NULL AND sentiment IN (1, 2)),
{_terms_sql('corpus', 'doc')},
stats AS (SELECT term, count(*) AS tf, count(DISTINCT doc) AS df FROM corpus_terms GROUP BY term),
n_docs AS (SELECT count(*) AS n FROM corpus),
vocab AS (SELECT term, (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS index, tf, df,
                 ln((1 + n) / (1 + df)) + 1 AS idf
          FROM stats, n_docs QUALIFY index < {MAX_FEATURES})"""

PREDICT_TERMS_CTE = f"""
{CURRENT_TEXTS_CTE},
predict AS (SELECT request_id, {clean_sql('text')} AS clean FROM current_texts WHERE endpoint = '/predict'),
{_terms_sql('predict', 'request_id')},
predict_counts AS (SELECT request_id, term, count(*) AS count FROM predict_terms GROUP BY request_id, term)"""

FIT_REVIEW_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT term, index, tf, df, idf FROM vocab"

REQUEST_TERM_COUNTS_SQL = f"WITH {PREDICT_TERMS_CTE} SELECT request_id, term, count FROM predict_counts"

REQUEST_TFIDF_WEIGHTS_SQL = f"""
WITH {VOCABULARY_CTE}, {PREDICT_TERMS_CTE},
raw AS (SELECT request_id, p.term, count * idf AS raw FROM predict_counts p JOIN vocab v ON p.term = v.term)
SELECT request_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) AS weight FROM raw"""

UNKNOWN_REQUEST_WORDS_SQL = f"""
WITH {VOCABULARY_CTE}, {CURRENT_TEXTS_CTE},
w AS (SELECT unnest(regexp_extract_all({clean_sql('text')}, '[a-z]+')) AS word FROM current_texts)
SELECT word, count(*) AS n_occurrences FROM w WHERE word NOT IN (SELECT term FROM vocab) GROUP BY word"""

VOCABULARY_DRIFT_SQL = f"""
WITH {VOCABULARY_CTE}, {CURRENT_TEXTS_CTE},
w AS (SELECT DISTINCT unnest(regexp_extract_all({clean_sql('text')}, '[a-z]+')) AS word FROM current_texts),
m AS (SELECT word, word NOT IN (SELECT term FROM vocab) AS unknown FROM w),
c AS (SELECT count(*) AS n_words, count(*) FILTER (WHERE unknown) AS n_unknown FROM m),
p AS (SELECT n_words, n_unknown,
             CASE WHEN n_words > 0 THEN floor((n_unknown * 2000 + n_words) / (2 * n_words)) / 10.0 ELSE 0.0 END AS pct
      FROM c)
SELECT n_words, n_unknown, pct,
       CASE WHEN pct > 50 THEN 'alert' WHEN pct > 35 THEN 'warning' ELSE 'ok' END AS status,
       (SELECT count(*) FROM vocab) AS vocabulary_size,
       coalesce((SELECT list(word ORDER BY word) FROM (SELECT word FROM m WHERE unknown ORDER BY word LIMIT 10)),
                []::VARCHAR[]) AS examples
FROM p"""

CLIENT_VOCABULARY_DRIFT_SQL = f"""
WITH {VOCABULARY_CTE}, {CURRENT_TEXTS_CTE},
w AS (SELECT DISTINCT client_id, unnest(regexp_extract_all({clean_sql('text')}, '[a-z]+')) AS word
      FROM current_texts),
c AS (SELECT client_id, count(*) AS n_words,
             count(*) FILTER (WHERE word NOT IN (SELECT term FROM vocab)) AS n_unknown FROM w GROUP BY client_id),
p AS (SELECT *, floor((n_unknown * 2000 + n_words) / (2 * n_words)) / 10.0 AS pct FROM c)
SELECT client_id, n_words, n_unknown, pct,
       CASE WHEN pct > 50 THEN 'alert' WHEN pct > 35 THEN 'warning' ELSE 'ok' END AS status
FROM p"""

NAIVE_BAYES_SENTIMENT_SQL = f"""
WITH {VOCABULARY_CTE}, {PREDICT_TERMS_CTE},
train_counts AS (SELECT doc, term, count(*) AS count FROM corpus_terms GROUP BY doc, term),
train_raw AS (SELECT doc, t.term, count * idf AS raw FROM train_counts t JOIN vocab v ON t.term = v.term),
train_w AS (SELECT doc, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS w FROM train_raw),
class_w AS (SELECT term, sum(w) FILTER (WHERE label = 'negative') AS w_neg, sum(w) FILTER (WHERE label = 'positive') AS w_pos
            FROM train_w JOIN corpus USING (doc) GROUP BY term),
totals AS (SELECT sum(coalesce(w_neg, 0)) AS t_neg, sum(coalesce(w_pos, 0)) AS t_pos FROM class_w),
v_size AS (SELECT count(*) AS v FROM vocab),
theta AS (SELECT v.term, ln((coalesce(w_neg, 0) + 1) / (t_neg + v_size.v)) AS l_neg,
                 ln((coalesce(w_pos, 0) + 1) / (t_pos + v_size.v)) AS l_pos
          FROM vocab v LEFT JOIN class_w c ON v.term = c.term, totals, v_size),
priors AS (SELECT ln(count(*) FILTER (WHERE label = 'negative') / count(*)) AS p_neg,
                  ln(count(*) FILTER (WHERE label = 'positive') / count(*)) AS p_pos FROM corpus),
req_raw AS (SELECT request_id, p.term, count * idf AS raw FROM predict_counts p JOIN vocab v ON p.term = v.term),
req_w AS (SELECT request_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) AS w FROM req_raw),
sums AS (SELECT request_id, sum(w * l_neg) AS s_neg, sum(w * l_pos) AS s_pos FROM req_w JOIN theta USING (term)
         GROUP BY request_id),
scored AS (SELECT r.request_id,
                  1 / (1 + exp((coalesce(s_neg, 0) + p_neg) - (coalesce(s_pos, 0) + p_pos))) AS p_positive
           FROM (SELECT DISTINCT request_id FROM predict) r LEFT JOIN sums USING (request_id), priors)
SELECT request_id, p_positive, CASE WHEN p_positive > 0.5 THEN 'positive' ELSE 'negative' END AS sentiment,
       round(greatest(p_positive, 1 - p_positive), 4) AS confidence
FROM scored"""


# -- vocabulary and features ------------------------------------------------------------
_VOCABULARIES: dict[tuple[str, str, str], DataFrame] = {}


def fit_review_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 10,000 most frequent words and word pairs of all labelled reviews, with idf.
    Fitted once per session for each state of the reviews; the result is a small local table."""
    key = (spark.sparkContext.applicationId, base, table_version(spark, base, "reviews"))
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = fit_vocabulary(review_corpus(spark, base), MAX_FEATURES)
    return _VOCABULARIES[key]


def request_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word and word-pair counts of each single-text request (no vocabulary limit)."""
    texts = predict_texts(spark, base).select("request_id", terms_expr(without_links("text"), MAX_N).alias("terms"))
    return term_counts(texts, ["request_id"])


def request_tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    """L2-normalised TF-IDF weights of each single-text request over the review vocabulary."""
    vocab = fit_review_vocabulary(spark, base)
    texts = predict_texts(spark, base).select("request_id", terms_expr(without_links("text"), MAX_N).alias("terms"))
    return tfidf_long(texts, ["request_id"], vocab).select("request_id", "term", "weight")


def unknown_request_words(spark: SparkSession, base: str) -> DataFrame:
    """API words the review vocabulary does not know, with occurrences."""
    return unknown_words(current_texts_of(spark, base), fit_review_vocabulary(spark, base))


def vocabulary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Share of distinct API words unknown to the review vocabulary, with examples."""
    return drift.vocabulary_drift(current_texts_of(spark, base), fit_review_vocabulary(spark, base))


def client_vocabulary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per calling client (null is a client): distinct cleaned words sent, how many the
    review vocabulary lacks, their share and the vocabulary status, to find the clients
    that bring new vocabulary."""
    return drift.vocabulary_drift(current_texts_of(spark, base), fit_review_vocabulary(spark, base),
                                  by=["client_id"], n_examples=0)


# -- classifiers on all labelled reviews -------------------------------------------------
def _full_training(spark: SparkSession, base: str):
    vocab = fit_review_vocabulary(spark, base)
    return vocab, clf.training_rows(review_corpus(spark, base), vocab)


def naive_bayes_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Closed-form multinomial naive Bayes trained on all labelled reviews, scoring
    every single-text request."""
    vocab, rows = _full_training(spark, base)
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    model = clf.fit_naive_bayes(rows, vocab)
    rows.unpersist()
    scored = model.score(predict_texts(spark, base), ["request_id"])
    return scored.select("request_id", "p_positive", "sentiment", F.round("confidence", 4).alias("confidence"))


def logistic_regression_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic regression (C = 1) trained on all labelled reviews, scoring every
    single-text request."""
    vocab, rows = _full_training(spark, base)
    model = clf.fit_linear_classifier(rows, vocab, "logistic_regression", C)
    scored = model.score(predict_texts(spark, base), ["request_id"])
    return scored.select("request_id", "sentiment", "confidence")


def linear_svm_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Squared-hinge linear SVM (C = 1, penalised intercept) trained on all labelled
    reviews, giving a decision value per single-text request."""
    vocab, rows = _full_training(spark, base)
    model = clf.fit_linear_classifier(rows, vocab, "linear_svm", C)
    scored = model.score(predict_texts(spark, base), ["request_id"])
    return scored.select("request_id", "decision", "sentiment")


# -- the sentiment model -------------------------------------------------------------------
@dataclass
class TrainedModel:
    model: clf.TextClassifier
    path: str
    metrics: dict


def model_path(spark: SparkSession, base: str) -> str:
    """Where the newest sentiment model trained on the present reviews is saved, by whatever
    session; one is trained first if there is none."""
    known = newest_model(spark, "sentiment", table_version(spark, base, "reviews"), max_features=MAX_FEATURES)
    return known or train_sentiment(spark, base).path


def fit_and_test(corpus: DataFrame, max_features: int = MAX_FEATURES) -> tuple[clf.TextClassifier, dict]:
    """L2 logistic regression on any labelled texts, and its quality on those set apart.

    ``corpus`` has ``label`` (positive or negative), ``terms`` and ``is_test``.  Vocabulary, idf
    and model are learned from the rows that are not for testing.  Features are computed once."""
    vocab = fit_vocabulary(corpus.where(~F.col("is_test")), max_features)
    rows = clf.training_rows(corpus, vocab, ["label", "is_test"]).persist(StorageLevel.MEMORY_AND_DISK)
    model = clf.fit_linear_classifier(rows.where(~F.col("is_test")), vocab, "logistic_regression", C)
    m = clf.binary_metrics(model.score_features(rows.where("is_test"), ["label"])).first()
    n = {r["is_test"]: r["count"] for r in rows.groupBy("is_test").count().collect()}
    rows.unpersist()
    return model, {"n_train": n.get(False, 0), "n_test": n.get(True, 0), "n_terms": vocab.count(),
                   "accuracy": m["accuracy"], "f1": m["f1"]}


def train_sentiment(spark: SparkSession, base: str, experiment: str = "sentiment",
                    run_name: str = "logistic_regression", max_features: int = MAX_FEATURES) -> TrainedModel:
    """Train on the review table, save the model and log the run."""
    return train_on(review_corpus(spark, base, MAX_N), "sentiment", table_version(spark, base, "reviews"), experiment,
                    run_name, max_features)


def train_on(corpus: DataFrame, kind: str, version: str, experiment: str = "sentiment",
             run_name: str = "logistic_regression", max_features: int = MAX_FEATURES) -> TrainedModel:
    """Fit and evaluate the sentiment model on any labelled corpus, save it as a model of ``kind``
    for that version of the data, and log the run."""
    spark = corpus.sparkSession
    model, metrics = fit_and_test(corpus, max_features)
    path = model.save(model_folder(spark, kind, version))
    append_run(spark, experiment, run_name,
               {"model": "logistic_regression", "max_features": max_features, "ngram_range": "1,2",
                "table": "reviews", "C": 1},
               {"accuracy": metrics["accuracy"], "f1": metrics["f1"]}, path)
    return TrainedModel(model, path, metrics)


def sentiment_model(spark: SparkSession, base: str) -> clf.TextClassifier:
    """The saved sentiment model for the present reviews, trained first if there is none."""
    return clf.TextClassifier.load(spark, model_path(spark, base))


def train_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the sentiment model and report hold-out quality."""
    t = train_sentiment(spark, base)
    m = t.metrics
    return spark.createDataFrame(
        [(m["n_train"], m["n_test"], m["n_terms"], float(m["accuracy"]), float(m["f1"]))],
        "n_train BIGINT, n_test BIGINT, n_terms BIGINT, accuracy DOUBLE, f1 DOUBLE")


def training_run_record(spark: SparkSession, base: str) -> DataFrame:
    """The run record one training appends to the runs table."""
    t = train_sentiment(spark, base, run_name="training_run_record")
    runs = spark.read.parquet(runs_path(spark))
    return runs.where((F.col("model_path") == t.path) & (F.col("run_name") == "training_run_record")).orderBy(
        F.desc("logged_at")).limit(1)


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes fitted on the training part, confusion counts and quality on the test part."""
    corpus = review_corpus(spark, base)
    vocab = fit_vocabulary(corpus.where(~F.col("is_test")), MAX_FEATURES)
    rows = clf.training_rows(corpus, vocab, ["label", "is_test"]).persist(StorageLevel.MEMORY_AND_DISK)
    model = clf.fit_naive_bayes(rows.where(~F.col("is_test")), vocab)
    metrics = clf.binary_metrics(model.score_features(rows.where("is_test"), ["label"])).first()
    rows.unpersist()
    return spark.createDataFrame([metrics], "tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT, accuracy DOUBLE, f1 DOUBLE")


# -- scoring and drift with the sentiment model -------------------------------------------------
def scored_current(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return sentiment_model(spark, base).score(current_texts_of(spark, base), keep)


def prediction_drift(spark: SparkSession, base: str) -> DataFrame:
    """Shares of positive and negative predictions over the API texts, with a status."""
    return drift.prediction_mix(scored_current(spark, base))


def confidence_drift(spark: SparkSession, base: str) -> DataFrame:
    """Mean and min confidence over the API texts and the share below 0.70."""
    return drift.confidence_drift(scored_current(spark, base))


def client_prediction_mix(spark: SparkSession, base: str) -> DataFrame:
    """Prediction mix and mean confidence per calling client (null is a client)."""
    mix = drift.prediction_mix(scored_current(spark, base, ["client_id"]), by=["client_id"],
                               extra={"mean_confidence": F.avg("confidence")})
    return mix.select("client_id", F.col("n").alias("n_texts"), "pct_positive", "mean_confidence", "status")


def score_batch_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every text of the valid batch requests scored with the saved model: label,
    confidence (4 decimals), 80-character preview and batch size."""
    model = sentiment_model(spark, base)
    valid = rq.validate_requests(read_table(spark, base, "score_requests")).where(
        F.col("valid") & (F.col("endpoint") == rq.PREDICT_BATCH))
    texts = valid.select("request_id", F.size("texts").cast("long").alias("batch_total"),
                         F.posexplode("texts").alias("position", "text"))
    texts = texts.withColumn("position", F.col("position").cast("int")).withColumn("preview",
                                                                                  F.substring("text", 1, 80))
    scored = model.score(texts, ["request_id", "position", "preview", "batch_total"])
    return scored.select("request_id", "position", "sentiment", F.round("confidence", 4).alias("confidence"),
                         "preview", "batch_total")


def _stack(df: DataFrame, check: str, metrics: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in metrics])
    return df.select(F.lit(check).alias("check"), F.inline(entries), "status")


def compare_texts(reference: DataFrame, current: DataFrame, model: clf.TextClassifier, path: str) -> DataFrame:
    """The drift report of any two frames with a ``text``: volumes, prediction mix, length,
    unknown vocabulary and confidence, one row per (check, metric), written to ``path``.

    The current texts are scored once and persisted with their scores for all checks."""
    reference, current = (texts.where(F.col("text").isNotNull()) for texts in (reference, current))
    scored = model.score(current, ["text"]).persist(StorageLevel.MEMORY_AND_DISK)
    volume = reference.agg(F.count(F.lit(1)).alias("n_reference")).crossJoin(
        scored.agg(F.count(F.lit(1)).alias("n_current"))).withColumn("status", F.lit("ok"))
    parts = [
        _stack(volume, "volume", ["n_reference", "n_current"]),
        _stack(drift.prediction_mix(scored), "prediction", ["pct_positive", "pct_negative"]),
        _stack(drift.length_drift(reference, scored), "length", ["ref_mean", "cur_mean", "pct"]),
        _stack(drift.vocabulary_drift(scored, model.terms, n_examples=0), "vocabulary",
               ["n_words", "n_unknown", "pct"]),
        _stack(drift.confidence_drift(scored), "confidence", ["mean", "min", "pct_low"]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report.write.mode("errorifexists").parquet(path)
    scored.unpersist()
    return reference.sparkSession.read.parquet(path)


def drift_report(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """The drift report of the API texts against the reviews."""
    return compare_texts(read_table(spark, base, "reviews"), current_texts_of(spark, base), sentiment_model(spark, base),
                         report_path or fresh_dir(spark, "reports", "drift_report"))


# -- comparisons -------------------------------------------------------------------------------
def compare_classifiers(spark: SparkSession, base: str, rf_trees: int = 100, rf_depth: int = 20) -> DataFrame:
    """Four classifiers on one split with TF-IDF over 5,000 terms, featurised once:
    accuracy and positive-class F1 at 4 decimals, ranked by accuracy."""
    corpus = review_corpus(spark, base)
    vocab = fit_vocabulary(corpus.where(~F.col("is_test")), COMPARE_FEATURES)
    rows = clf.training_rows(corpus, vocab, ["label", "is_test"]).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    models = {
        "logistic_regression": clf.fit_linear_classifier(train, vocab, "logistic_regression", C),
        "linear_svm": clf.fit_linear_classifier(train, vocab, "linear_svm", C),
        "naive_bayes": clf.fit_naive_bayes(train, vocab),
    }
    predicted = {name: model.score_features(test, ["label"]) for name, model in models.items()}
    predicted["random_forest"] = fit_forest_classifier(train, test, rf_trees, rf_depth, SEED)
    results = []
    for name, scored in predicted.items():
        m = clf.binary_metrics(scored).first()
        results.append((name, m["accuracy"], m["f1"]))
    rows.unpersist()
    ranked = sorted(results, key=lambda r: (-r[1], r[0]))
    data = [(name, round(float(acc), 4), round(float(f1), 4), i + 1) for i, (name, acc, f1) in enumerate(ranked)]
    return spark.createDataFrame(data, "model STRING, accuracy DOUBLE, f1 DOUBLE, rank INT")


TFIDF_SETTINGS = ((5_000, 2), (10_000, 2), (5_000, 3))


def compare_tfidf_settings(spark: SparkSession, base: str) -> DataFrame:
    """Logistic-regression accuracy under three TF-IDF settings on one split.  The term
    statistics (up to three-word terms) are counted once and shared; each setting
    selects its own vocabulary from them and logs one run record.  The terms of each text
    are counted once for all settings."""
    corpus = review_corpus(spark, base, max_n=max(n for _, n in TFIDF_SETTINGS))
    train = corpus.where(~F.col("is_test"))
    stats = term_statistics(train).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = train.count()
    vocabularies = align_vocabularies([select_vocabulary(stats, n_train, *setting) for setting in TFIDF_SETTINGS])
    stats.unpersist()
    counted = with_counts(corpus.select("label", "is_test", clf.signed_label(), "terms"), vocabularies[0]).drop("terms").persist(
        StorageLevel.MEMORY_AND_DISK)
    out = []
    for (max_features, max_n), vocab in zip(TFIDF_SETTINGS, vocabularies):
        rows = weigh_counts(counted, vocab)
        model = clf.fit_linear_classifier(rows.where(~F.col("is_test")), vocab, "logistic_regression", C, max_n=max_n)
        m = clf.binary_metrics(model.score_features(rows.where("is_test"), ["label"])).first()
        out.append((max_features, max_n, float(m["accuracy"]), float(m["f1"])))
        append_run(spark, "sentiment_tfidf_settings", f"features_{max_features}_ngrams_{max_n}",
                   {"model": "logistic_regression", "max_features": max_features, "ngram_range": f"1,{max_n}",
                    "table": "reviews", "C": 1},
                   {"accuracy": m["accuracy"], "f1": m["f1"]}, "")
    counted.unpersist()
    return spark.createDataFrame(out, "max_features BIGINT, max_n INT, accuracy DOUBLE, f1 DOUBLE")


def english_document_classifier(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment-style classifier trained on shared documents with the stand-in
    target 'written in English'; hold-out size and quality."""
    docs = spread(read_table(spark, base, "documents").where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    docs = (docs.withColumn("label", F.when(F.col("lang") == "en", "positive").otherwise("negative"))
            .withColumn("clean", clean_text("text"))
            .withColumn("terms", terms_expr(without_links("text"), MAX_N))
            .withColumn("is_test", is_test_flag(SEED, "doc_id")))
    _, m = fit_and_test(docs)
    return spark.createDataFrame([(m["n_train"], m["n_test"], float(m["accuracy"]), float(m["f1"]))],
                                 "n_train BIGINT, n_test BIGINT, accuracy DOUBLE, f1 DOUBLE")
