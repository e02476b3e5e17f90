"""Run records and saved models.

Every training appends one record to the runs table, which says where its model lies.  Models
are kept by what they were trained on, so any session that shares the work folder finds the
newest model that fits the present data, and none that is outdated."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import fresh_dir, work_dir
from revlens.sources.tables import path_status


def runs_path(spark: SparkSession) -> str:
    return work_dir(spark, "runs")


def append_run(spark: SparkSession, experiment: str, run_name: str, params: dict, metrics: dict,
               path: str) -> DataFrame:
    """Append one run record to the runs table (never overwriting it)."""
    row = spark.createDataFrame(
        [(experiment, run_name, {k: str(v) for k, v in params.items()},
          {k: float(v) for k, v in metrics.items()}, path, datetime.datetime.now(datetime.timezone.utc))],
        "experiment STRING, run_name STRING, params MAP<STRING,STRING>, metrics MAP<STRING,DOUBLE>, "
        "model_path STRING, logged_at TIMESTAMP")
    row.write.mode("append").parquet(runs_path(spark))
    return row


def model_folder(spark: SparkSession, kind: str, version: str) -> str:
    """A new folder for a model of ``kind`` trained on that version of its data."""
    return fresh_dir(spark, "models", kind, version)


def newest_model(spark: SparkSession, kind: str, version: str, **params) -> str | None:
    """Where the newest recorded model of ``kind`` for that version of the data lies, if there is
    one that was trained with ``params``."""
    if not path_status(spark, runs_path(spark)):
        return None
    fitting = F.col("model_path").startswith(work_dir(spark, "models", kind, version) + "/")
    for name, value in params.items():
        fitting &= F.col("params")[name] == str(value)
    runs = spark.read.parquet(runs_path(spark)).where(fitting)
    return runs.agg(F.max_by("model_path", "logged_at").alias("path")).first()["path"]
