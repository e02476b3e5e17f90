"""Aligned tokens of two tokenizers against a plain double loop; all texts are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest

from revlens.llm import alignment

TEXTS = ["The quick brown fox", "naïve café, déjà vu!", None, "", " ", "▁ block", "the the the the the", "<s> a <|endoftext|>",
         "tabs\tand\n\nlines", "日本語 🙂", "the quick brown fox", "x" * 3000, " " * 9000 + "end", "The quick brown fox"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, size):
    stops = np.cumsum([size[i] for i in ids]).tolist()
    return list(zip([0, *stops], stops, ids))


def by_hand(texts, files):
    """Every pair of tokens compared, every count taken by one loop over all texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    letters = {c: len(a.decode([i]).encode()) for c, i in a.get_vocab().items()}
    linked = []
    for text in texts:
        one = a.encode(" " + (text or ""), add_special_tokens=False)
        two = b.encode(text or "")
        size = {i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in two}
        if not text or sum(size[i] for i in two) != len((" " + text).encode()) or "▁" in text:
            linked.append(None)
            continue
        left, right = spans(one.ids, {i: len(t) for i, t in zip(one.ids, one.tokens)}), spans(two, size)
        pairs = [(x, y) for s, e, x in left for p, q, y in right if s < q and p < e]
        cuts = sorted({e for _, e, _ in left} & {q for _, q, _ in right})
        groups = ";".join(",".join(str(x) for _, e, x in left if low < e <= high) + "|"
                          + ",".join(str(y) for _, q, y in right if low < q <= high) for low, high in zip([0, *cuts], cuts))
        linked.append((len(left), len(right), len(cuts), pairs, groups))
    assert letters
    count = Counter(pair for x in linked if x for pair in x[3])
    best = Counter()
    for (x, y), n in count.items():
        best[y] = max(best[y], n)
    return [(*x[:3], len(x[3]), sum(count[p] == best[p[1]] for p in x[3]), sum(count[p] for p in x[3]), x[4]) if x
            else (0, 0, 0, 0, 0, 0, "") for x in linked], count


def test_documents_and_pairs_equal_a_double_loop(spark, files):
    rows = [(i, t, 1, 2) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, slot int").repartition(3)
    found = alignment.Alignment(docs, *files)
    expected, count = by_hand(TEXTS, files)
    got = {r[0]: tuple(r[1:]) for r in found.documents().collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected
    pairs = {(r["a"], r["b"]): r for r in found.pairs().collect()}
    assert {k: r["n_links"] for k, r in pairs.items()} == count
    assert all(1 <= r["n_docs"] <= r["n_links"] for r in pairs.values())


def test_blocks_and_dense_bitmaps_change_nothing(spark, files):
    """Full blocks are closed, and a pair in most of a block's documents is stored as bits."""
    texts = ["the cat", "the the dog"] * 3000 + ["a word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    whole = alignment.Alignment(docs, *files)
    parts = alignment.Alignment(docs, *files, block_postings=4000)
    assert parts._postings.select("block").distinct().count() > 2
    assert sorted(whole.documents().collect()) == sorted(parts.documents().collect())
    assert max(r["n_docs"] for r in whole.pairs().collect()) == 6000


def test_an_empty_table_gives_no_rows(spark, files):
    found = alignment.Alignment(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.documents().count() == found.pairs().count() == 0
