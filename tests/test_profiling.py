
import numpy as np
import pytest

from revlens.operators import profiling as prof
from revlens.operators.quantiles import exact_quantiles

X = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 15.0, 100.0, None]


@pytest.fixture()
def xdf(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(X)], "id BIGINT, x DOUBLE")


def test_quartiles_and_median(xdf):
    q = exact_quantiles(xdf, ["x"], [0.25, 0.5, 0.75])["x"]
    assert (q["n"], q[0.25], q[0.5], q[0.75]) == (9, 3.0, 5.0, 7.0)


def test_outliers_strict_fences(xdf):
    got = [r["x"] for r in prof.outliers_iqr(xdf, "x", 1.5).collect()]
    assert got == [100.0, 15.0]


def test_remove_outliers_inclusive(xdf):
    got = sorted(r["x"] for r in prof.remove_outliers_iqr(xdf, "x", 3.0).collect())
    assert got == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 15.0]


def test_remove_outliers_missing_column(xdf):
    with pytest.raises(ValueError):
        prof.remove_outliers_iqr(xdf, "nope", 3.0)


def test_null_profile_numeric(xdf):
    rows = {r["column_name"]: r for r in prof.null_profile(xdf).collect()}
    assert (rows["x"]["missing"], rows["x"]["pct"], rows["x"]["status"]) == (1, 10.0, "ok")


@pytest.mark.parametrize("missing,total,pct,status", [
    (200, 1000, 20.0, "ok"), (201, 1000, 20.1, "warning"), (600, 1000, 60.0, "warning"),
    (601, 1000, 60.1, "critical"), (1, 8, 12.5, "ok"), (1, 3, 33.3, "warning"),
])
def test_null_profile_thresholds(spark, missing, total, pct, status):
    df = spark.createDataFrame([(None if i < missing else "v",) for i in range(total)], "c STRING")
    r = prof.null_profile(df).first()
    assert (r["missing"], r["pct"], r["status"]) == (missing, pct, status)


def test_null_profile_empty_table(spark):
    r = prof.null_profile(spark.createDataFrame([], "c STRING")).first()
    assert (r["missing"], r["pct"], r["status"]) == (0, 0.0, "ok")


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "v DOUBLE")
    r = prof.null_profile(df).first()
    assert r["missing"] == 2


@pytest.mark.parametrize("bins", [2, 7, 1024])
def test_exact_quantiles_match_numpy_with_any_histogram(spark, bins):
    """Clusters, ties, a long tail and infinite values; all columns share the scans."""
    rng = np.random.default_rng(7)
    mixed = np.concatenate([rng.normal(size=300), np.full(100, 0.25), rng.integers(0, 5, 90), [1e300, -1e300, 1e-300, 0.0]])
    wide = np.concatenate([rng.integers(-10**12, 10**12, len(mixed) - 3).astype(float), [np.inf, -np.inf, np.inf]])
    rows = [(float(a), float(b), None, float("nan")) for a, b in zip(mixed, wide)]
    df = spark.createDataFrame(rows, "v DOUBLE, w DOUBLE, nothing DOUBLE, nan DOUBLE").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99]
    q = exact_quantiles(df, df.columns, probs, bins=bins)
    for p in probs:
        assert q["v"][p] == pytest.approx(float(np.quantile(mixed, p)), abs=1e-12)
        assert q["nothing"][p] is None and q["nan"][p] is None
    for p in probs[1:-1]:
        assert q["w"][p] == pytest.approx(float(np.quantile(wide, p)))
    assert q["w"][0.0] == -np.inf and q["nothing"]["n"] == 0


def test_group_stats_null_group_last(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0), ("b", None)], "g STRING, t DOUBLE")
    rows = prof.group_stats(df, "g", "t").collect()
    assert [r["g"] for r in rows] == ["a", "b", None]
    assert (rows[0]["total"], rows[0]["mean"], rows[0]["min"], rows[0]["max"]) == (2, 1.5, 1.0, 2.0)
    assert rows[1]["total"] == 1 and rows[1]["mean"] is None


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 6.25), ("a", 6.25)], "g STRING, t DOUBLE")
    assert prof.group_stats(df, "g", "t").first()["mean"] == 6.25
    df = spark.createDataFrame([("a", 0.125), ("a", 0.125)], "g STRING, t DOUBLE")
    assert prof.group_stats(df, "g", "t").first()["mean"] == 0.13


def test_value_counts_skip_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "s BIGINT")
    rows = {r["s"]: (r["n"], r["share"]) for r in prof.value_counts(df, "s").collect()}
    assert rows == {1: (2, 2 / 3), 2: (1, 1 / 3)}


def test_find_anomalies_rules(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, -1.0), (3, -1.0)], "k BIGINT, v DOUBLE")
    rules = [prof.Rule(1, "v < 0", "warning"), prof.Rule(2, "v > 4", "critical"), prof.Rule(3, "v < 10", "warning")]
    rows = sorted((r["k"], r["n_rules"], r["max_severity"]) for r in prof.find_anomalies(df, rules).collect())
    assert rows == [(1, 2, "critical"), (3, 2, "warning"), (3, 2, "warning")]
    counts = {r["rule_id"]: r["n_matches"] for r in prof.rule_match_counts(df, rules).collect()}
    assert counts == {1: 2, 2: 1, 3: 3}


def test_find_anomalies_without_rules_previews(spark):
    df = spark.range(25)
    assert prof.find_anomalies(df, None).count() == 10
    assert prof.find_anomalies(df, []).count() == 0


def test_prepare_ml_data_reports_removed(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, "t", "b"), (2, "t", None), (2, "t", "c")],
                               "sentiment BIGINT, title STRING, text STRING")
    prep = prof.prepare_ml_data(df, target="sentiment", drop_cols=["title", "unknown"])
    assert sorted(tuple(r) for r in prep.frame.collect()) == [(1, "a"), (2, "c")]
    assert prep.removed() == 2
    assert prep.features == ["text"]


def test_table_overview_and_kinds(spark):
    df = spark.createDataFrame([(1, 2.0, "a", True)], "a BIGINT, b DOUBLE, c STRING, d BOOLEAN")
    ov = prof.table_overview(df).collect()
    assert [(r["position"], r["column_name"], r["data_type"], r["n_rows"]) for r in ov] == [
        (1, "a", "bigint", 1), (2, "b", "double", 1), (3, "c", "string", 1), (4, "d", "boolean", 1)]
    kinds = {r["column_name"]: r["kind"] for r in prof.column_kinds(df).collect()}
    assert kinds == {"a": "numeric", "b": "numeric", "c": "categorical", "d": "unused"}
