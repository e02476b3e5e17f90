
import pytest
from pyspark.sql import functions as F

from revlens.operators import tfidf
from revlens.operators import drift
from revlens.operators.classify import binary_metrics
from revlens.operators.tfidf import fit_vocabulary, tfidf_long, with_terms


@pytest.fixture()
def train_docs(spark):
    df = spark.createDataFrame([(1, "good product"), (2, "bad product"), (3, "good a value")], "id BIGINT, clean STRING")
    return with_terms(df, "clean", 2)


def test_vocabulary_and_idf(train_docs):
    vocab = {r["term"]: r for r in fit_vocabulary(train_docs, 100).collect()}
    assert sorted(vocab) == ["bad", "bad product", "good", "good product", "good value", "product", "value"]
    assert vocab["good"]["idf"] == pytest.approx(1.287682, abs=1e-6)
    assert vocab["product"]["idf"] == pytest.approx(1.287682, abs=1e-6)
    assert vocab["value"]["idf"] == pytest.approx(1.693147, abs=1e-6)
    assert [r["index"] for r in sorted(vocab.values(), key=lambda r: r["index"])] == list(range(7))


def test_max_features_ties_by_term(train_docs):
    top = fit_vocabulary(train_docs, 2).orderBy("index").collect()
    assert [r["term"] for r in top] == ["good", "product"]


def test_tfidf_weights_normalised(train_docs):
    vocab = fit_vocabulary(train_docs, 100)
    w = {(r["id"], r["term"]): r["weight"] for r in tfidf_long(train_docs, ["id"], vocab).collect()}
    assert w[(1, "good")] == pytest.approx(0.517856, abs=1e-6)
    assert w[(1, "product")] == pytest.approx(0.517856, abs=1e-6)
    assert w[(1, "good product")] == pytest.approx(0.680919, abs=1e-6)
    for doc in (1, 2, 3):
        assert sum(v * v for (d, _), v in w.items() if d == doc) == pytest.approx(1.0)


def test_vocabulary_drift_example(spark, train_docs):
    vocab = fit_vocabulary(train_docs, 100)
    cur = spark.createDataFrame([("a good phone",), ("good good product",)], "text STRING")
    r = drift.vocabulary_drift(cur, vocab).first()
    assert (r["n_words"], r["n_unknown"], r["pct"], r["status"]) == (4, 2, 50.0, "warning")
    assert r["examples"] == ["a", "phone"] and r["vocabulary_size"] == 7


def test_vocabulary_drift_no_words(spark, train_docs):
    cur = spark.createDataFrame([("123 !!",)], "text STRING")
    r = drift.vocabulary_drift(cur, fit_vocabulary(train_docs, 100)).first()
    assert (r["n_words"], r["pct"], r["status"], r["examples"]) == (0, 0.0, "ok", [])


@pytest.mark.parametrize("n_unknown,n_words,status", [
    (350, 1000, "ok"), (351, 1000, "warning"), (500, 1000, "warning"), (501, 1000, "alert")])
def test_vocabulary_thresholds(spark, n_unknown, n_words, status):
    known = spark.createDataFrame([(f"k{i:05d}",) for i in range(n_words - n_unknown)], "term STRING")
    letters = "abcdefghij"

    def word(i, prefix):
        return prefix + "".join(letters[int(c)] for c in f"{i:05d}")
    texts = [word(i, "k") for i in range(n_words - n_unknown)] + [word(i, "u") for i in range(n_unknown)]
    vocab = known.select(F.concat(F.lit("k"), F.translate(F.substring("term", 2, 5), "0123456789", letters))
                         .alias("term"))
    cur = spark.createDataFrame([(" ".join(texts),)], "text STRING")
    assert drift.vocabulary_drift(cur, vocab).first()["status"] == status


@pytest.mark.parametrize("pos_share,status", [(70, "ok"), (71, "warning"), (90, "warning"), (91, "alert"),
                                              (20, "ok"), (9, "alert")])
def test_prediction_status(spark, pos_share, status):
    rows = [("positive",)] * pos_share + [("negative",)] * (100 - pos_share)
    r = drift.prediction_mix(spark.createDataFrame(rows, "sentiment STRING")).first()
    assert r["status"] == status and r["pct_positive"] + r["pct_negative"] == pytest.approx(100.0)


def test_prediction_mix_empty(spark):
    r = drift.prediction_mix(spark.createDataFrame([], "sentiment STRING")).first()
    assert (r["n"], r["pct_positive"], r["pct_negative"], r["status"]) == (0, 0.0, 0.0, "ok")


@pytest.mark.parametrize("ref,cur,pct,status", [(100, 120, 20.0, "ok"), (100, 121, 21.0, "alert"),
                                                (100, 79, 21.0, "alert"), (0, 5, 0.0, "ok")])
def test_length_status(spark, ref, cur, pct, status):
    r_df = spark.createDataFrame([("x" * ref,)], "text STRING")
    c_df = spark.createDataFrame([("x" * cur,)], "text STRING")
    r = drift.length_drift(r_df, c_df).first()
    assert (r["pct"], r["status"]) == (pct, status)


def test_confidence_drift(spark):
    df = spark.createDataFrame([(0.95,), (0.70,), (0.60,), (0.75,)], "confidence DOUBLE")
    r = drift.confidence_drift(df).first()
    assert (r["mean"], r["min"], r["pct_low"], r["status"]) == (0.75, 0.6, 25.0, "warning")
    assert drift.confidence_drift(spark.createDataFrame([(0.80,)], "confidence DOUBLE")).first()["status"] == "ok"
    assert drift.confidence_drift(spark.createDataFrame([(0.69,)], "confidence DOUBLE")).first()["status"] == "alert"
    assert drift.confidence_drift(spark.createDataFrame([], "confidence DOUBLE")).count() == 0


def test_binary_metrics(spark):
    rows = ([("positive", "positive")] * 3 + [("negative", "positive")] * 1 + [("positive", "negative")] * 2
            + [("negative", "negative")] * 4)
    r = binary_metrics(spark.createDataFrame(rows, "label STRING, sentiment STRING")).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 1, 2, 4)
    assert r["accuracy"] == pytest.approx(0.7) and r["f1"] == pytest.approx(0.6667, abs=1e-4)


def test_prediction_status_symmetric_option(spark):
    rows = [("positive",)] * 20 + [("negative",)] * 80
    df = spark.createDataFrame(rows, "sentiment STRING")
    assert drift.prediction_mix(df).first()["status"] == "ok"
    assert drift.prediction_mix(df, symmetric=True).first()["status"] == "warning"


def test_vocabulary_drift_per_group(spark, train_docs):
    vocab = fit_vocabulary(train_docs, 100)
    cur = spark.createDataFrame([(1, "a good phone"), (1, "good"), (None, "bad value x")], "client_id BIGINT, text STRING")
    got = {r["client_id"]: (r["n_words"], r["n_unknown"], r["pct"], r["status"])
           for r in drift.vocabulary_drift(cur, vocab, by=["client_id"], n_examples=0).collect()}
    assert got == {1: (3, 2, 66.7, "alert"), None: (3, 1, 33.3, "ok")}


def test_terms_are_counted_within_their_rows(spark):
    from revlens.operators.tfidf import term_counts
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, ["b"]), (3, []), (4, None)], "id BIGINT, terms ARRAY<STRING>")
    counts = term_counts(docs, ["id"])
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (2, "b", 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_folds_share_one_count_of_the_terms(spark):
    """Vocabularies and features are those of a fit on the other folds alone."""
    texts = ["good book", "bad book bad", "good good film", None, "", "poor film", "good book again", "film book"]
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "id INT, clean STRING, fold INT")
    docs = tfidf.with_terms(docs)
    found = tfidf.fit_fold_vocabularies(docs, "fold", 3, max_features=5)
    aligned = tfidf.align_vocabularies(found)
    counted = tfidf.with_counts(docs, aligned[0])

    def weights(rows, vocabulary):
        names = {r["index"]: r["term"] for r in vocabulary.collect()}
        return {r.id: {names[i]: pytest.approx(x) for i, x in zip(r.features.indices.tolist(), r.features.values) if x} for r in rows.collect()}

    for fold in range(3):
        alone = tfidf.fit_vocabulary(docs.where(f"fold != {fold}"), 5)
        assert found[fold].collect() == alone.collect()
        assert weights(tfidf.weigh_counts(counted, aligned[fold]), aligned[fold]) == weights(tfidf.with_features(docs, alone), alone)


def test_texts_are_scored_in_one_step(spark, train_docs):
    """Terms, features and score of a text come from one pass through Python, and no row is moved."""
    from revlens.operators.classify import TextClassifier
    vocab = fit_vocabulary(train_docs, 100)
    model = TextClassifier("logistic_regression", vocab.selectExpr("term", "index", "idf", "1D AS coef"))
    scored = model.score(spark.createDataFrame([(1, "A good phone, good!"), (2, None)], "id BIGINT, text STRING"), ["id"])
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert {r["id"]: r["p_positive"] > 0.5 for r in scored.collect()} == {1: True, 2: False}


def test_terms_are_counted_before_they_are_shuffled(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],)] * 500 + [([],), (None,)], "terms ARRAY<STRING>").coalesce(1)
    assert tfidf._partial_counts(docs, "terms", tfidf.F.lit(0)).count() == 2
    assert sorted(map(tuple, tfidf.term_statistics(docs).collect())) == [("a", 1000, 500), ("b", 500, 500)]
