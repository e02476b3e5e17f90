"""Corpus operators against brute force and hand-made rows; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import (
    contamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    search,
    threads,
    toxicity,
)
from revlens.llm.text import words

SCHEMA = "doc_id long, text string, lang string, score double, same string, size long"
ODD = [None, "", "   \n ", "...!?", "word", "Ünï ☃ text\twith tab", "a b " * 3000, "same text of five whole words", "same text of five whole words"]


def prose(seed: int, n: int, letters: str = "aeioulnrst") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(3, 8))) for _ in range(n))


def quoted(text: str) -> str:
    return "".join(f"> {line}\n" for line in text.split("\n"))


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


OPERATORS = {
    "language": lambda d: language.identify(d, language.fit(d.withColumn("lang", F.lit("xx")))),
    "quality": lambda d: quality.score(d, quality.fit(d.withColumn("label", F.col("doc_id") % 2), rounds=1)),
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(d.withColumn("label", F.col("doc_id") % 2))),
    "contamination": lambda d: contamination.summarise(contamination.find_passages(d, d.withColumn("item_id", F.col("doc_id")))),
    "packing": packing.pack,
    "near duplicates": near_duplicates.near_duplicates,
    "lines": line_dedup.repeated_lines,
    "passages": repeated_passages.remove_repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_no_texts(spark, name):
    """Every operator gives one row for each document, whatever its text, and none for none."""
    rows = OPERATORS[name](docs(spark, ODD)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD)))
    assert OPERATORS[name](docs(spark, [])).count() == 0


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "éèêopqrs"}
    rows = [(i, prose(i, 60, a), lang) for i, (lang, a) in enumerate(list(alphabets.items()) * 30)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(data.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify(data, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert model.identify("123 !?") == ("und", 0.0)
    # A tree codes the text it was made from in fewer bits than one byte a letter.
    assert model.bits(rows[0][1]).min() < 5 * len(rows[0][1])


def test_texts_between_close_languages_have_a_known_one(spark):
    learned = spark.createDataFrame([(prose(i, 50), lang) for i in range(5) for lang in ("aa", "bb", "cc")], "text string, lang string")
    known = docs(spark, ["A.", "De.", prose(9, 20), "...", "", None]).where(language.in_known_language(language.fit(learned)))
    assert sorted(x.doc_id for x in known.collect()) == [0, 1, 2]


def test_quality_on_held_out_texts(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).replace(" ", "$$ "), i % 2) for i in range(200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = quality.score(data, quality.fit(data.where("doc_id < 140"))).where("doc_id >= 140").collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in found]) > 0.95


def test_toxic_passages(spark):
    def text(i):
        own = prose(i, 100).split()
        return " ".join(own[:50] + (["vilebeast", "foulrogue"] if i % 4 == 0 else []) + own[50:])
    data = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, label int")
    found = toxicity.score(data, toxicity.fit(data.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    assert all(any(p.first_word <= 50 < p.end_word for p in r.passages) for r in found if r.doc_id % 4 == 0)


def test_maximal_segments_match_their_definition():
    r = random.Random(5)

    def split(scores, start, end):  # the best segment, then the same on either side of it
        best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        return split(scores, start, best[3]) + [(best[3], best[4])] + split(scores, best[4], end)

    for _ in range(200):
        scores = [r.choice([-3.1, -2.3, -1.7, 1.13, 2.41, 3.77]) + r.random() / 100 for _ in range(r.randint(0, 14))]
        found = sorted((s.start, s.end) for s in toxicity.maximal_segments(np.array(scores, float)))
        assert found == split(scores, 0, len(scores))


def test_benchmark_passages_match_brute_force(spark):
    r = random.Random(3)
    vocabulary = ["a", "b", "c", "d"]
    items = [" ".join(r.choice(vocabulary) for _ in range(n)) for n in (1, 3, 6, 8, 9, 0)] + [None]
    texts = [" ".join(r.choice(vocabulary) for _ in range(r.randint(0, 60))) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for per_pass in (100, 2):
        found = contamination.summarise(contamination.find_passages(docs(spark, texts), benchmark, window=5, patterns_per_pass=per_pass))
        rows = {x.doc_id: x for x in found.collect()}
        for i, text in enumerate(texts):
            own, hit, held = text.split(), set(), set()
            for k, item in enumerate(items):
                pattern = (item or "").split()
                n = min(5, len(pattern))
                windows = {tuple(pattern[a:a + n]) for a in range(len(pattern) - n + 1)} if n else set()
                for a in range(len(own) - n + 1):
                    if n and tuple(own[a:a + n]) in windows:
                        hit |= set(range(a, a + n))
                        held.add(k)
            assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items) == (len(own), len(hit), len(held))


def test_several_passes_return_the_rows_of_one(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "d c b a"), (None, "a b x"), (None, "c d x"), (None, None), (None, None), (2, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "b c")], "item_id long, text string")

    def found(per_pass):
        passages = contamination.find_passages(documents, benchmark, patterns_per_pass=per_pass).collect()
        return sorted((str(x.doc_id), x.n_words, sorted(map(tuple, x.matches))) for x in passages)

    assert len(found(3)) == len(rows) and found(1) == found(2) == found(3)


def test_bounds_have_the_least_padding():
    r = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.unique(r.integers(1, 40, 9))
        counts = r.integers(1, 9, len(lengths))
        best = {(0, 0): 0}
        for k in range(1, 4):
            for j in range(len(lengths) + 1):
                best[k, j] = min((best[k - 1, i] + sum(counts[i:j] * (lengths[j - 1] - lengths[i:j])) for i in range(j)
                                  if (k - 1, i) in best), default=0 if j == 0 else 10**9)
        bounds = packing.best_bounds(lengths, counts, 3)
        padding = sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))
        assert padding == min(best[k, len(lengths)] for k in range(1, 4))


def test_batches_keep_the_budget(spark):
    rows = packing.pack(docs(spark, [prose(i, 1 + i % 90) for i in range(300)]), budget=200, buckets=4).collect()
    assert all(r.n_tokens <= r.padded_to for r in rows)
    sizes = Counter((r.batch_id, r.padded_to) for r in rows)
    assert all(n * padded <= 200 for (_, padded), n in sizes.items()) and len({b for b, _ in sizes}) == len(sizes)


def test_search_matches_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = r.integers(-2, 3, (60, 4)).astype(float) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [1.0, float("nan"), 0.0, 0.0]), (62, [None, 1.0, 0.0, 0.0])]
    data = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", search.quantise(F.col("v")).alias("weights"))
    found = {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in search.top_k(data, F.col("vec_id") % 10 == 0).collect()}
    whole = np.floor(vectors * 256).astype(int)
    want = {}
    for q in range(0, 60, 10):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(60) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert found == want


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 6])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    r, texts = random.Random(4), []
    for i in range(12):
        own = prose(i, 80).split()
        for _ in range(20 if i == 0 else 4):
            copy = list(own)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    sets = [set(near_duplicates.shingles(t.encode()).tolist()) for t in texts]
    rows = {x.doc_id: x for x in near_duplicates.near_duplicates(docs(spark, texts)).collect()}
    for i, a in enumerate(sets):
        alike = [j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)]
        assert rows[i].n_links == len(alike)
        assert all(rows[i].class_id == rows[j].class_id for j in alike)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 2])
def test_a_chain_of_links_is_one_class_in_any_order(spark, monkeypatch, block):
    """Only neighbours in the chain 0 - 2 - 3 - 1 are similar; the link 2 - 3 joins its halves."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    text = [f"word{i}" for i in range(60)]  # made-up text
    texts = [" ".join(text[start:start + 44]) for start in (0, 12, 4, 8)]
    rows = {x.doc_id: (x.class_id, x.n_links) for x in near_duplicates.near_duplicates(docs(spark, texts)).collect()}
    assert rows == {0: (0, 1), 1: (0, 1), 2: (0, 2), 3: (0, 2)}


def test_repeated_lines_match_brute_force(spark):
    r = random.Random(6)
    pool = [prose(i, r.randint(1, 12)) for i in range(20)]

    def line():
        own = r.choice(pool).split()
        if r.random() < 0.5:
            own[r.randrange(len(own))] = r.choice(["new", "odd"])
        return " ".join(own)

    def longer_or_shorter():
        own = r.choice(pool).split()
        if len(own) > 1 and r.random() < 0.5:
            own.pop(r.randrange(len(own)))
        else:
            own.insert(r.randint(0, len(own)), prose(r.random(), 1))
        return " ".join(own)

    texts = ["\n".join(line() for _ in range(r.randint(1, 6))) for _ in range(40)]
    texts += ["\n".join(longer_or_shorter() for _ in range(r.randint(1, 6))) for _ in range(40)]
    texts += ["one red fox ran", "one red fox ran home", "two blue owls sat there", "two blue owls sat"]
    rows = {x.doc_id: x.removed for x in line_dedup.repeated_lines(docs(spark, texts)).collect()}
    earlier = []
    for i, text in enumerate(texts):
        want = []
        for k, own in enumerate(set(x.split()) for x in text.split("\n")):
            if any(len(own & x) >= 0.8 * len(own | x) for x in earlier):
                want.append(k)
            earlier.append(own)
        assert rows[i] == want


@pytest.mark.parametrize("together", [5000, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    shared = [prose(i, 60) for i in range(4)]
    texts = [prose(100 + i, 20) + shared[i % 4][i:i + 190 + i] + prose(200 + i, 20) for i in range(24)]
    texts += [texts[0], "ab" * 300, "é" * 150, "x" * 199, None]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    rows = {x.doc_id: x for x in repeated_passages.remove_repeated_passages(docs(spark, texts)).collect()}
    for i, text in enumerate(data):
        gone = {k for a in range(len(text) - 199) if seen[text[a:a + 200]] > 1 for k in range(a, a + 200)}
        assert bytes(rows[i].kept) == bytes(c for k, c in enumerate(text) if k not in gone)


def test_conversations_from_quotes(spark):
    rows = [(1, "How do I open\nthe red door?"), (2, "Who has the key?"),
            (3, "Ada wrote:\n> How do I open\n> the red door?\n\nPush it."),
            (4, "> > the red door?\n> Push it.\nThanks!"), (5, "> nobody wrote this\nHello"), (6, None), (6, None), (None, "x")]
    found = {x.message_id: x for x in threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {k: (x.conversation_id, x.depth, x.parent_id) for k, x in found.items()} == {
        1: (1, 0, None), 2: (2, 0, None), 3: (1, 1, 1), 4: (1, 2, 3), 5: (5, 0, None), 6: (6, 0, None)}
    assert [found[i].text for i in (3, 4, 5, 6)] == ["Push it.", "Thanks!", "Hello", None]


def test_replies_in_interleaved_threads_that_share_lines(spark):
    sign = "\n--\nThe workshop at the old harbour\nOpen from nine to five on all days but Sunday"
    texts = {
        1: "Yes." + sign, 2: "The boat is ready." + sign, 3: "Is the sail mended?" + sign,
        4: quoted("Yes." + sign) + "Good.",  # all of 1, of which 2 and 3 share most
        5: quoted("Is the sail mended?" + sign) + "Not yet.",
        6: quoted("The boat is ready.\n--\nThe workshop at the old harbour") + "Not yet.",  # a part of 2
        7: quoted(quoted("Is the sail mended?" + sign) + "Not yet.") + "When?",  # 5 and 6 wrote the same, but only 5 to this
        8: "Ada wrote:\n" + quoted("Bo wrote:\n" + quoted("Yes." + sign) + "Good.") + "Bye.",
    }
    found = threads.conversations(spark.createDataFrame(list(texts.items()), "message_id long, text string")).collect()
    assert {x.message_id: x.parent_id for x in found} == {1: None, 2: None, 3: None, 4: 1, 5: 3, 6: 2, 7: 5, 8: 4}


def test_words_lower_only_ascii():
    assert words("Ab-c É9_x".encode()) == [b"ab", b"c", "É9".encode(), b"x"]
