"""Stored tables that are replaced in one step.

Each write adds a numbered version next to the older ones and counts only once it is complete,
so a reader sees the old content or the new, never a half-written one, and a job that is
repeated after a failure leaves the same table.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.sources.tables import matching_paths


def versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions below ``path``, oldest first."""
    done = (re.search(r"version=(\d+)/_SUCCESS$", p) for p in matching_paths(spark, f"{path}/version=*/_SUCCESS"))
    return sorted(int(m[1]) for m in done if m)


def replace_table(df: DataFrame, path: str) -> str:
    """Make ``df`` the content of the table at ``path``; returns the folder of this version."""
    newest = max(versions(df.sparkSession, path), default=0)
    folder = f"{path}/version={max(time.time_ns(), newest + 1)}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def current_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version; no rows before the first."""
    found = versions(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/version={found[-1]}") if found else spark.createDataFrame([], schema)


def current_groups(spark: SparkSession, path: str, schema: str, group: str) -> DataFrame:
    """For a table whose versions each replace some groups of rows: every value of ``group`` with
    its rows from the newest complete version that holds it."""
    found = versions(spark, path)
    if not found:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/version={v}" for v in found]
    rows = spark.read.schema(f"{schema}, version BIGINT").option("basePath", path).parquet(*folders)
    newest = F.max("version").over(Window.partitionBy(group))
    return rows.withColumn("_newest", newest).where("version = _newest").drop("version", "_newest")
