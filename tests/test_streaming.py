import os

import pyarrow.parquet as pq
import pytest
from revlens.operators.tfidf import fit_vocabulary, with_terms
from revlens.sources.tables import read_table
from revlens.streaming.scoring import score_stream


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _split_log(spark, src, scratch, parts=3):
    """Deliver the request log in ``parts`` files, in stored order, into a table folder."""
    table = pq.read_table(os.path.join(src, "score_requests.parquet"))
    folder = os.path.join(scratch, "src", "score_requests.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(scratch, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return folder, paths


def test_scored_requests_in_reverse_order_equal_one_delivery(spark, sf0001, scratch):
    from revlens.plans.model_jobs import model_path, sentiment_model
    sentiment_model(spark, sf0001)
    folder, parts = _split_log(spark, sf0001, scratch)
    base = os.path.dirname(folder)

    def run(source, name):
        at = os.path.join(scratch, name)
        return score_stream(spark, source, model_path(spark, sf0001), at + "/out", at + "/bad", at + "/ck")

    for i, p in enumerate(reversed(parts)):
        os.replace(p, os.path.join(folder, f"part-{i}.parquet"))
        late = run(base, "late")
    valid = read_table(spark, sf0001, "score_requests").where("endpoint = '/predict' and text is not null")
    assert _rows(late) == _rows(run(sf0001, "whole"))
    assert late.count() == valid.select("request_id").distinct().count()
