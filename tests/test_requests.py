import datetime
import re

from revlens.operators import requests as rq

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def _log(spark):
    # made-up request log rows: a replay, a retry, invalid bodies and a probe
    rows = [
        (1, T0, T0, 7, "/predict", "good", None),
        (1, T0, T0, 7, "/predict", "good", None),
        (2, T0, T0, None, "/predict", "", None),
        (3, T0, T0, 7, "/predict", None, None),
        (4, T0, T0, 8, "/predict_batch", None, ["a", "bb", "ccc"]),
        (5, T0, T0, 8, "/predict_batch", None, []),
        (6, T0, T0, 8, "/predict_batch", None, None),
        (7, T0, T0, 8, "/predict_batch", None, ["x", None]),
        (8, T0, T0, 9, "/health", "stray", None),
        (9, T0, T0, 7, "/predict", "good", None),
    ]
    return spark.createDataFrame(rows, "request_id BIGINT, received_at TIMESTAMP, logged_at TIMESTAMP, "
                                       "client_id BIGINT, endpoint STRING, text STRING, texts ARRAY<STRING>")


def test_validation(spark):
    got = {r["request_id"]: (r["valid"], r["reason"], r["n_texts"]) for r in rq.validate_requests(_log(spark)).collect()}
    assert got == {1: (True, None, 1), 2: (True, None, 1), 3: (False, "missing_text", 0), 4: (True, None, 3),
                   5: (True, None, 0), 6: (False, "missing_texts", 0), 7: (False, "null_element", 0),
                   9: (True, None, 1)}


def test_current_texts(spark):
    got = sorted((r["request_id"], r["position"], r["text"]) for r in rq.current_texts(_log(spark)).collect())
    assert got == [(1, 0, "good"), (2, 0, ""), (4, 0, "a"), (4, 1, "bb"), (4, 2, "ccc"), (9, 0, "good")]


def test_batch_totals(spark):
    got = sorted((r["request_id"], r["total"], r["chars"]) for r in rq.batch_totals(_log(spark)).collect())
    assert got == [(4, 3, 6), (5, 0, 0)]


def test_lengths_leave_the_texts_out_of_the_shuffle(spark, scratch):
    _log(spark).write.parquet(scratch + "/log")
    log = spark.read.parquet(scratch + "/log")
    texts = {(r["request_id"], r["position"], len(r["text"])) for r in rq.current_texts(log).collect()}
    assert texts == {(r["request_id"], r["position"], r["length"]) for r in rq.current_lengths(log).collect()}
    flags = rq.validate_requests(log).select("request_id", "endpoint", "valid", "reason", "n_texts")
    for plan in (rq.current_lengths(log), flags):
        tree = plan._jdf.queryExecution().executedPlan().toString()
        after_scan = tree[:tree.index("FileScan")].split("Exchange")[0]
        assert tree.count("FileScan") == 1 and not re.search(r"\btexts?#", after_scan)
