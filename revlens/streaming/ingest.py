"""Continuous ingestion of delivered review files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import delimited as dl
from revlens.streaming.common import read_batches, run_to_end, table_stream

STORE_SCHEMA = "file_id BIGINT, record_no BIGINT, sentiment BIGINT, title STRING, text STRING"
QUARANTINE_SCHEMA = "file_id BIGINT, file_name STRING, record_no BIGINT, reason STRING, raw STRING"


LEDGER_SCHEMA = "file_id BIGINT"


def ingest_stream(spark: SparkSession, base: str, store: str, quarantine: str, checkpoint: str,
                  ledger: str | None = None) -> DataFrame:
    """Parse each newly delivered review file once: valid records are appended to the
    review store and bad ones to the quarantine, both traceable to file and record.

    A ledger of ingested file ids (one row per file, far smaller than the store)
    lets a file id seen in an earlier batch be skipped; a batch replayed after a
    failure overwrites its own output folders."""
    ledger = ledger or store.rstrip("/") + "_files"
    files = table_stream(spark, base, "raw_files").where(F.col("kind") == "reviews")

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, ledger, LEDGER_SCHEMA)
        if "batch" in seen.columns:
            seen = seen.where(F.col("batch") != batch_id)
        new_files = batch.dropDuplicates(["file_id"]).join(seen.select("file_id"), "file_id", "left_anti")
        new_files = new_files.persist()
        records = dl.split_records(new_files, "latin-1").persist()
        dl.parse_reviews(records).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))
        dl.quarantine_reviews(records).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch={batch_id}"))
        new_files.select("file_id").write.mode("overwrite").parquet(os.path.join(ledger, f"batch={batch_id}"))
        records.unpersist()
        new_files.unpersist()

    run_to_end(files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return read_batches(spark, store, STORE_SCHEMA).select("file_id", "record_no", "sentiment", "title", "text")
