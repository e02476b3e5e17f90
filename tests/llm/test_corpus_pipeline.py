"""The stages from raw documents to batches; all texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int, removed string, n_lines long, class_id string, document int"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(3, 8))) for _ in range(n))


ITEM = prose("item", 20)
TEXTS = {
    1: "\n".join(prose(i, 12) for i in range(4)),
    2: "\n".join([prose(0, 12), prose("own", 12)]),  # its first line is also in document 1
    3: "\n".join(prose(i, 12) for i in range(4)),  # a copy of document 1
    4: prose("long", 60).replace(" ", "\n", 20),
    5: ITEM + " " + prose("around", 30),
    6: None, 7: "", 8: "  \n ", 9: "12 + 30 = 42",
    10: prose("very long", 60_000),
}


@pytest.fixture()
def tables(spark, scratch):
    """Writes documents and a benchmark of one item, and returns their folder."""
    def write(rows, schema=SCHEMA):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
        spark.createDataFrame([("a", ITEM), (None, "no id"), ("b", None)], "item_id string, text string").write.parquet(
            os.path.join(scratch, "benchmark.parquet"))
        return scratch
    return write


def through(spark, base, upto):
    """The rows that the first ``upto`` stages keep."""
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:upto]:
        columns = docs.columns
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == columns
    return docs.collect()


def test_decisions_take_effect_and_other_columns_stay(spark, tables):
    rows = [(i, text, "xx", len(text or ""), f"r{i}", -i, None, i) for i, text in TEXTS.items()]
    base = tables(rows)
    kept = {x.doc_id: x for x in through(spark, base, 4)}
    assert sorted(kept) == [1, 2, 4, 10]
    assert kept[1].text == TEXTS[1] and kept[10].text == TEXTS[10]
    assert kept[2].text == prose("own", 12)
    assert all(x.n_chars == len(x.text) for x in kept.values())
    assert all((x.removed, x.n_lines, x.class_id, x.document) == (f"r{i}", -i, None, i) for i, x in kept.items())


def test_documents_without_ids_lengths_or_rows(spark, tables):
    texts = [(None, prose("first", 30), "xx"), (None, prose("second", 30), "xx"), (3, prose("third", 30), "xx"), (3, prose("third", 30), "xx")]
    base = tables(texts, "doc_id long, text string, lang string")
    found = sorted(x.text for x in through(spark, base, 4))
    assert found == sorted(x[1] for x in texts)


def test_all_stages_of_one_run(spark, tables):
    base = tables([(i, TEXTS[i], "xx", None, None, None, None, None) for i in (1, 3, 6)])
    assert [x.doc_id for x in corpus_pipeline.run(spark, base).collect()] == [1]


def test_no_documents_are_kept_of_none(spark, tables):
    assert through(spark, tables([]), 4) == []
