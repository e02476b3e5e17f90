from revlens.operators.sampling import mark_test_rows, sample_rows


def _reviews(spark, n=3000):
    # made-up review rows with repeats and nulls
    rows = [(i % 3 if i % 7 else None, f"t{i % 50}" if i % 11 else None, f"text {i % 900}") for i in range(n)]
    return spark.createDataFrame(rows, "sentiment BIGINT, title STRING, text STRING")


def test_split_is_repeatable_and_partition_free(spark):
    df = _reviews(spark)
    cols = ["sentiment", "title", "text"]
    a = sorted((tuple(r) for r in mark_test_rows(df, 42, cols).collect()), key=str)
    b = sorted((tuple(r) for r in mark_test_rows(df.repartition(7), 42, cols).collect()), key=str)
    assert a == b
    flags = {}
    for *key, flag in a:
        assert flags.setdefault(tuple(key), flag) == flag
    share = sum(flags.values()) / len(flags)
    assert 0.18 <= share <= 0.22 or len(flags) < 1000


def test_sample_is_exact_and_repeatable(spark):
    df = _reviews(spark)
    cols = ["sentiment", "title", "text"]
    a = sorted(map(str, sample_rows(df, 1000, 42, cols).collect()))
    b = sorted(map(str, sample_rows(df.repartition(5), 1000, 42, cols).collect()))
    assert len(a) == 1000 and a == b
    assert sample_rows(df, 10_000, 42, cols).count() == 3000
    assert sorted(map(str, sample_rows(df, 1000, 99, cols).collect())) != a


def test_few_rows_reach_the_last_task_of_a_sample(spark, monkeypatch):
    df, cols, reached = _reviews(spark).repartition(50), ["sentiment", "title", "text"], []
    limit = type(df).limit
    monkeypatch.setattr(type(df), "limit", lambda self, n: reached.append(self.count()) or limit(self, n))
    assert sample_rows(df, 1000, 42, cols).count() == 1000
    assert 1000 <= reached[0] < 1500
