"""Scoring-API request log: validation, the production text corpus, batch totals.

A replayed request repeats its ``request_id`` with an identical row, so each
id is kept once (one shuffle on the id).  What a job needs of the texts is taken
before that shuffle, so texts enter it only where they are the result.  A client
retry has a new id and counts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICT = "/predict"
PREDICT_BATCH = "/predict_batch"


def scoring_calls(log: DataFrame) -> DataFrame:
    """Scoring calls (single and batch), replays included."""
    return log.where(F.col("endpoint").isin(PREDICT, PREDICT_BATCH))


def validation_columns(df: DataFrame) -> DataFrame:
    """Adds ``valid``, ``reason`` and ``n_texts`` to scoring calls."""
    single = F.col("endpoint") == PREDICT
    texts = F.col("texts")
    no_null = F.forall(texts, lambda x: x.isNotNull())
    reason = (
        F.when(single & F.col("text").isNull(), "missing_text")
        .when(~single & texts.isNull(), "missing_texts")
        .when(~single & ~no_null, "null_element")
    )
    n_texts = F.when(reason.isNotNull(), 0).when(single, 1).otherwise(F.size(texts))
    return df.select("*", reason.isNull().alias("valid"), reason.alias("reason"),
                     n_texts.cast("int").alias("n_texts"))


def validate_requests(log: DataFrame) -> DataFrame:
    """One row per distinct scoring request with ``valid``, ``reason``, ``n_texts``."""
    return validation_columns(scoring_calls(log)).dropDuplicates(["request_id"])


def _per_text(log: DataFrame, name: str, value: Callable[[Column], Column]) -> DataFrame:
    """One row per text of every valid scoring request, with ``value`` of the text."""
    single = F.array(F.struct(F.lit(0).alias("position"), value(F.col("text")).alias(name)))
    batch = F.transform("texts", lambda text, i: F.struct(i.alias("position"), value(text).alias(name)))
    items = F.when(F.col("endpoint") == PREDICT, single).otherwise(batch).alias("_items")
    about = ["received_at", "logged_at", "client_id", "endpoint"]
    return (validation_columns(scoring_calls(log)).where("valid").select("request_id", *about, items)
            .dropDuplicates(["request_id"]).select("request_id", *about, F.inline("_items"))
            .select("request_id", "position", *about, name))


def current_texts(log: DataFrame) -> DataFrame:
    """Every text of every valid scoring request, one row per text.

    A single call gives position 0; a batch gives one row per element, in list
    order.  The raw text is kept unchanged."""
    return _per_text(log, "text", lambda text: text)


def current_lengths(log: DataFrame) -> DataFrame:
    """The rows of ``current_texts`` with the ``length`` of each text in its place."""
    return _per_text(log, "length", lambda text: F.length(text).cast("long"))


def batch_totals(log: DataFrame) -> DataFrame:
    """Per valid batch request: number of texts and their total raw length.
    Computed inside each row with array functions, no explode."""
    valid = validation_columns(scoring_calls(log)).where(F.col("valid") & (F.col("endpoint") == PREDICT_BATCH))
    lengths = F.aggregate(F.col("texts"), F.lit(0).cast("long"), lambda acc, t: acc + F.length(t))
    return valid.select("request_id", "received_at", "client_id", F.size("texts").cast("long").alias("total"),
                        lengths.alias("chars")).dropDuplicates(["request_id"])
