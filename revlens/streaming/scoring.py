"""Scoring of single-text requests as they arrive in the request log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.classify import TextClassifier
from revlens.operators.requests import PREDICT
from revlens.streaming.common import read_batches, run_requests

OUTPUT_SCHEMA = ("request_id BIGINT, received_at TIMESTAMP, client_id BIGINT, sentiment STRING, "
                 "confidence DOUBLE, preview STRING")
QUARANTINE_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, client_id BIGINT, reason STRING"


def score_stream(spark: SparkSession, base: str, model_path: str, output: str, quarantine: str,
                 checkpoint: str) -> DataFrame:
    """Score valid ``/predict`` rows exactly once; null texts go to quarantine.

    The saved model is loaded once per run."""
    model = TextClassifier.load(spark, model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("endpoint") == PREDICT)
        bad = batch.where(F.col("text").isNull()).select(
            "request_id", "received_at", "client_id", F.lit("missing_text").alias("reason"))
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
        good = batch.where(F.col("text").isNotNull()).withColumn("preview", F.substring("text", 1, 100))
        scored = model.score(good, ["request_id", "received_at", "client_id", "preview"])
        scored.select("request_id", "received_at", "client_id", "sentiment",
                      F.round("confidence", 4).alias("confidence"), "preview").write.mode("overwrite").parquet(
            os.path.join(output, f"batch={batch_id}"))

    run_requests(spark, base, output.rstrip("/") + "_seen", checkpoint, process)
    return read_batches(spark, output, OUTPUT_SCHEMA).drop("batch")
