import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import classify as clf
from revlens.operators.linear import fit_linear
from revlens.operators.tfidf import fit_vocabulary, index_and_weight, with_terms


def _sparse_problem(seed=3, n=300, d=40):
    rng = np.random.default_rng(seed)
    X = np.zeros((n, d))
    for i in range(n):
        cols = rng.choice(d, size=rng.integers(0, 8), replace=False)
        X[i, cols] = rng.random(len(cols))
    w_true = rng.normal(size=d) * 2
    y = np.where(X @ w_true + 0.3 * rng.normal(size=n) > 0, 1.0, -1.0)
    return X, y


def _rows(spark, X, y):
    data = []
    for i in range(len(y)):
        idx = np.nonzero(X[i])[0]
        data.append((i, float(y[i]), [int(j) for j in idx], [float(X[i, j]) for j in idx]))
    return spark.createDataFrame(data, "doc BIGINT, y DOUBLE, idx ARRAY<INT>, val ARRAY<DOUBLE>").repartition(4).persist()


def _newton(X, y, loss, C=1.0, penalize_b=False):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    reg = np.ones(d + 1)
    reg[d] = 1.0 if penalize_b else 0.0
    th = np.zeros(d + 1)
    for _ in range(200):
        z = y * (Xb @ th)
        if loss == "logistic":
            p = 1 / (1 + np.exp(z))
            g = reg * th - C * Xb.T @ (y * p)
            H = (Xb.T * (C * p * (1 - p))) @ Xb
        else:
            act = (1 - z) > 0
            g = reg * th - 2 * C * Xb.T @ (y * np.maximum(0, 1 - z))
            H = (Xb.T * (2 * C * act)) @ Xb
        H += np.diag(reg) + 1e-12 * np.eye(d + 1)
        step = np.linalg.solve(H, g)
        th -= step
        if np.abs(step).max() < 1e-13:
            break
    return th[:d], th[d]


def test_logistic_regression_matches_newton(spark):
    X, y = _sparse_problem()
    lm = fit_linear(_rows(spark, X, y), X.shape[1], "logistic", 1.0)
    w, b = _newton(X, y, "logistic")
    p_ref = 1 / (1 + np.exp(-(X @ w + b)))
    p_got = 1 / (1 + np.exp(-(X @ lm.weights + lm.intercept)))
    conf_ref, conf_got = np.maximum(p_ref, 1 - p_ref), np.maximum(p_got, 1 - p_got)
    assert np.max(np.abs(conf_ref - conf_got) / conf_ref) < 1e-4


def test_fit_reads_its_rows_once(spark):
    X, y = _sparse_problem(n=60)
    read = spark.sparkContext.accumulator(0)

    def seen(label):
        read.add(1)
        return label

    fit_linear(_rows(spark, X, y).withColumn("y", F.udf(seen, "double")("y")), X.shape[1])
    assert read.value == 60


def test_squared_hinge_svm_matches_newton(spark):
    X, y = _sparse_problem(seed=5)
    lm = fit_linear(_rows(spark, X, y), X.shape[1], "squared_hinge", 1.0, penalize_intercept=True)
    w, b = _newton(X, y, "squared_hinge", penalize_b=True)
    dec_ref = X @ w + b
    dec_got = X @ lm.weights + lm.intercept
    assert np.all(np.abs(dec_ref - dec_got) <= np.maximum(0.01 * np.abs(dec_ref), 0.01))


# made-up vocabulary of the planted reviews: words that come with one label only, and with both
POLITE = ["sturdy", "cosy", "punctual", "crisp", "tuneful"]
RUDE = ["mouldy", "rattling", "stale", "leaky", "crooked"]
PLAIN = ["ferry", "harbour", "ticket", "bench", "lantern", "tuesday", "with", "near"]


def _planted_reviews(spark, n=600, seed=11):
    rng = np.random.default_rng(seed)
    good, bad, neutral = POLITE, RUDE, PLAIN
    rows = []
    for i in range(n):
        positive = i % 2 == 0
        pool = good if positive else bad
        words = list(rng.choice(pool, 3)) + list(rng.choice(neutral, 5))
        rng.shuffle(words)
        rows.append((i, "positive" if positive else "negative", " ".join(words)))
    # made-up review texts for the test
    return spark.createDataFrame(rows, "doc BIGINT, label STRING, text STRING")


def _featurise(df):
    from revlens.functions.text import clean_text
    return with_terms(df.withColumn("clean", clean_text("text")), "clean", 2)


def test_polarity_and_round_trip(spark, scratch):
    docs = _featurise(_planted_reviews(spark))
    vocab = fit_vocabulary(docs, 10_000)
    rows = clf.training_rows(docs, vocab).persist()
    model = clf.fit_linear_classifier(rows, vocab, "logistic_regression", 1.0)
    texts = [" ".join(POLITE), " ".join(RUDE), PLAIN[0], "", "12345"]
    probe = spark.createDataFrame(list(enumerate(texts, 1)), "id BIGINT, text STRING")
    got = {r["id"]: r for r in model.score(probe, ["id"]).collect()}
    assert got[1]["sentiment"] == "positive" and got[1]["confidence"] > 0.85
    assert got[2]["sentiment"] == "negative" and got[2]["confidence"] > 0.85
    assert all(0.5 <= r["confidence"] <= 1.0 for r in got.values())
    assert got[4]["confidence"] == got[5]["confidence"]
    path = model.save(scratch + "/model")
    again = clf.TextClassifier.load(spark, path)
    got2 = {r["id"]: r for r in again.score(probe, ["id"]).collect()}
    for k in got:
        assert got2[k]["confidence"] == pytest.approx(got[k]["confidence"], rel=1e-12)
        assert got2[k]["sentiment"] == got[k]["sentiment"]


def test_scoring_moves_no_text(spark):
    docs = _featurise(_planted_reviews(spark, n=60))
    vocab = fit_vocabulary(docs, 100)
    model = clf.fit_naive_bayes(clf.training_rows(docs, vocab), vocab)
    plan = model.score(docs.coalesce(1), ["doc"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_saved_model_is_found_until_the_reviews_change(spark, sf0001, scratch):
    from revlens.plans import model_jobs
    from revlens.sources.tables import read_table
    base = scratch + "/tables"
    reviews = read_table(spark, sf0001, "reviews")
    reviews.write.parquet(base + "/reviews.parquet")
    first = model_jobs.model_path(spark, base)
    assert model_jobs.model_path(spark, base) == first
    reviews.limit(50).write.mode("append").parquet(base + "/reviews.parquet")
    assert model_jobs.model_path(spark, base) != first


def test_drift_report_of_two_given_frames(spark, scratch):
    from revlens.plans.model_jobs import compare_texts
    docs = _featurise(_planted_reviews(spark, n=200))
    vocab = fit_vocabulary(docs, 100)
    model = clf.fit_naive_bayes(clf.training_rows(docs, vocab), vocab)
    # made-up texts: two of them positive, one unknown word out of four
    current = spark.createDataFrame([("cosy crisp",), ("sturdy zzzz",), (None,)], "text STRING")
    reference = spark.createDataFrame([("x" * 10,), (None,)], "text STRING")
    got = {(r["check"], r["metric"]): (r["value"], r["status"]) for r in compare_texts(reference, current, model, scratch + "/report").collect()}
    assert got[("volume", "n_reference")][0] == 1 and got[("volume", "n_current")][0] == 2
    assert got[("prediction", "pct_positive")] == (100.0, "alert") and got[("prediction", "pct_negative")][0] == 0.0
    assert got[("length", "ref_mean")][0] == 10.0 and got[("length", "cur_mean")][0] == 10.5
    assert got[("length", "pct")] == (5.0, "ok")
    assert got[("vocabulary", "n_words")][0] == 4 and got[("vocabulary", "pct")] == (25.0, "ok")


def test_naive_bayes_closed_form(spark):
    docs = _featurise(_planted_reviews(spark, n=80))
    vocab = fit_vocabulary(docs, 10_000)
    rows = clf.training_rows(docs, vocab, ["doc"])
    model = clf.fit_naive_bayes(rows, vocab)
    pdf = rows.select("doc", "y", *index_and_weight()).toPandas()
    v = vocab.count()
    X = np.zeros((len(pdf), v))
    for i, (ix, val) in enumerate(zip(pdf.idx, pdf.val)):
        X[i, ix] = val
    yy = pdf.y.to_numpy()
    W = np.vstack([X[yy < 0].sum(0), X[yy > 0].sum(0)])
    theta = np.log((W + 1) / (W.sum(1, keepdims=True) + v))
    prior = np.log(np.array([(yy < 0).mean(), (yy > 0).mean()]))
    s = X @ theta.T + prior
    p_ref = 1 / (1 + np.exp(s[:, 0] - s[:, 1]))
    scored = {r["doc"]: r["p_positive"] for r in model.score(docs, ["doc"]).collect()}
    got = np.array([scored[d] for d in pdf.doc])
    assert np.allclose(got, p_ref, atol=1e-10)


def _house_frame(spark, n=400, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a = float(rng.normal(10, 3)) if i % 7 else None
        b = float(rng.integers(1, 5))
        c = ["x", "y", "z", None][i % 4]
        price = 1000 + 50 * (a or 10) - 80 * b + (300 if c == "x" else 0) + float(rng.normal(0, 20))
        rows.append((i, a, b, c, price))
    return spark.createDataFrame(rows, "house_id BIGINT, a DOUBLE, b DOUBLE, c STRING, sale_price DOUBLE")


def _dense(pre, df):
    pdf = pre.transform_array(df).select("x", "sale_price").toPandas()
    return np.vstack(pdf.x.to_numpy()), pdf.sale_price.to_numpy()


def test_tfidf_settings_share_one_count_of_the_terms(spark, sf0001, monkeypatch):
    """Each setting scores as if it were fitted alone."""
    from revlens.operators import tfidf
    from revlens.plans import model_jobs
    calls = []
    monkeypatch.setattr(model_jobs, "with_counts", lambda *a: calls.append(a) or tfidf.with_counts(*a))
    monkeypatch.setattr(model_jobs, "TFIDF_SETTINGS", ((300, 2), (200, 3)))
    found = model_jobs.compare_tfidf_settings(spark, sf0001).collect()
    assert len(calls) == 1
    for r in found:
        _, alone = model_jobs.fit_and_test(model_jobs.review_corpus(spark, sf0001, r["max_n"]), r["max_features"])
        assert (r["accuracy"], r["f1"]) == (alone["accuracy"], alone["f1"])
