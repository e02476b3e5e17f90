"""Near words and their forms against a comparison of all pairs; all words are made up for the tests."""

import random

from revlens.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts: dict[str, int]) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in counts.items():
        others = [x for x in counts if near(word, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        found[word] = len(others)
    def root(word):
        while forms[word]:
            word = forms[word]
        return word
    return {w: (forms[w], root(w), n, found[w], counts.get(forms[w])) for w, n in counts.items()}


def misspelled(seed: int, n: int) -> dict[str, int]:
    """Words with chains of ever rarer misspellings, with letters beyond ASCII, anagrams and long runs."""
    r = random.Random(seed)
    counts = {"aaaaaaaa": 5, "aaaaaaa": 50, "aaaaaaaaa": 700, "abcdefg": 3, "gfedcba": 30, "é" * 7: 2, "e" + "é" * 6: 20, "x" * 3000: 2,
              "x" * 2999 + "y": 40}
    for _ in range(n):
        word = "".join(r.choice("abcdeéÿ") for _ in range(r.randint(7, 9)))
        count = r.choice((2, 3, 1000, 40000))
        for _ in range(r.randint(1, 5)):
            counts.setdefault(word, max(count, 2))
            at, count = r.randrange(len(word)), count // 10
            word = word[:at] + r.choice(("", "b", "bc", "ß")) + word[at + 1:]
            if len(word) < 7:
                break
    return counts


def test_forms_equal_a_comparison_of_all_pairs(spark):
    counts = misspelled(1, 700)
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    expected = by_hand(counts)
    assert any(x[1] != x[0] is not None for x in expected.values())
    for cell_size in (spelling.CELL, 100):
        got = {r[0]: tuple(r[1:]) for r in spelling.group_spellings(words, cell_size=cell_size).collect()}
        assert got == expected


def test_words_are_counted_once_long_and_frequent_enough(spark):
    words = spark.createDataFrame([(w,) for w in ["letters"] * 3 + ["lettters", "short", "short", None, ""]], "word string")
    assert [tuple(r) for r in spelling.count_words(words).collect()] == [("letters", 3)]


def test_an_empty_vocabulary_has_no_forms(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
