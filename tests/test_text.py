from pyspark.sql import functions as F

from revlens.functions.text import clean_text, ngrams, terms, tokens, words

CASES = [
    ("Great!!! See http://x.co/a NOW", "great see now", "great see now"),
    ("@bob loved #deal it", "loved it", "bob loved deal it"),
    ("don't buy, 5/10", "don t buy", "don t buy"),
    ("Café déjà vu", "caf d j vu", "caf d j vu"),
    ("mail a@b.com", "mail a com", "mail a b com"),
    ("@élodie ok", "ok", "lodie ok"),
    ("http://a b c", "b c", "b c"),
    ("http alone", "http alone", "http alone"),
    ("123 !!!", "", ""),
    ("a @ b", "a b", "a b"),
]


def _clean(spark, texts, keep_tags=False):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    return [r["c"] for r in df.select(clean_text("text", keep_tags).alias("c")).collect()]


def test_clean_text_cases(spark):
    got = _clean(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_clean_text_keep_tags(spark):
    got = _clean(spark, ["@bob loved #deal it", "a @ b"], keep_tags=True)
    assert got == ["bob loved deal it", "a b"]


def test_clean_null_stays_null(spark):
    assert _clean(spark, [None]) == [None]


def test_clean_output_alphabet(spark):
    texts = ["  MIXED\tcase\nTEXT  ", "Ünïcödé ☃ snow", "x" * 50 + "!!" + "Y" * 3, " line sep"]
    for out in _clean(spark, texts):
        assert out == out.strip()
        assert "  " not in out
        assert set(out) <= set("abcdefghijklmnopqrstuvwxyz ")
    assert _clean(spark, ["ABC def"]) == _clean(spark, ["abc DEF"])


def test_terms_and_ngrams(spark):
    df = spark.createDataFrame([("good a value",), ("x",), ("",), ("one two three four",)], "clean STRING")
    rows = df.select(tokens("clean").alias("t"), words("clean").alias("w"), terms("clean", 2).alias("b"),
                     ngrams(tokens("clean"), 3).alias("g3")).collect()
    assert rows[0]["t"] == ["good", "value"]
    assert rows[0]["w"] == ["good", "a", "value"]
    assert rows[0]["b"] == ["good", "value", "good value"]
    assert rows[1]["b"] == [] and rows[2]["b"] == []
    assert rows[3]["g3"] == ["one two three", "two three four"]


def test_terms_clean_and_split_a_text_once(spark):
    df = spark.createDataFrame([("Good a VALUE now",), (None,)], "text STRING").select(terms(clean_text("text"), 3).alias("t"))
    assert [r["t"] for r in df.collect()] == [["good", "value", "now", "good value", "value now", "good value now"], None]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") <= 1


def test_word_cloud_weights_fold_plurals(spark):
    from revlens.operators.words import cloud_weights
    df = spark.createDataFrame([("p", "cat cats cats dog glass glasses bus"), ("n", "cats")], "label STRING, clean STRING")
    got = {(r["label"], r["entry"]): (r["n"], r["weight"]) for r in cloud_weights(df, "clean", "label").collect()}
    assert got[("p", "cat")] == (3, 1.0)
    assert ("p", "cats") not in got
    assert got[("p", "glass")] == (1, 1 / 3) and got[("p", "glasses")] == (1, 1 / 3)
    assert got[("n", "cats")] == (1, 1.0)


def test_word_cloud_pairs_rank_above_chance(spark):
    """A planted pair becomes an entry and its words lose those occurrences; words that merely are
    frequent don't pair up, and stop words play no part."""
    import random

    from revlens.operators.words import cloud_weights
    r = random.Random(5)
    rows = []
    for i in range(300):
        words = [r.choice(["oak", "elm", "ash", "fir"]) for _ in range(12)] + ["the"] * 3
        r.shuffle(words)
        if i % 3 == 0:
            words[5:5] = ["night", "trains"]
        rows.append(("p", " ".join(words)))
    rows += [("p", "night")] * 7
    got = {x["entry"]: x["n"] for x in cloud_weights(spark.createDataFrame(rows, "label STRING, clean STRING"), "clean", "label", ["the"]).collect()}
    assert got["night trains"] == 100 and got["night"] == 7 and "trains" not in got
    assert set(got) == {"night trains", "night", "oak", "elm", "ash", "fir"}


def test_terms_of_whole_batches_equal_those_of_each_text():
    import random
    import re

    import pyarrow as pa

    from revlens.functions.letter_runs import term_lists
    r = random.Random(1)
    texts = [r.choice([None, "".join(r.choice("ab é c1") for _ in range(r.randrange(12)))]) for _ in range(2000)]

    def plain(text):
        found = re.findall("[a-z]{2,}", text)
        return [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]

    assert term_lists(pa.array(["x", *texts]).slice(1), 3).to_pylist() == [None if t is None else plain(t) for t in texts]
    assert term_lists(pa.array([], pa.string()), 2).to_pylist() == []
