"""Stored tables.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  Reads are
lazy so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of table ``name`` below ``base`` (pruned and filtered lazily)."""
    return spark.read.parquet(table_path(base, name))


def _statuses(spark: SparkSession, pattern: str) -> list:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(where) or [])


def path_status(spark: SparkSession, path: str):
    """Spark's own view of ``path`` in whatever store it lies, or None if nothing is there."""
    found = _statuses(spark, path)
    return found[0] if found else None


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern with ``*``, in whatever store they lie."""
    return [status.getPath().toString() for status in _statuses(spark, pattern)]


def table_version(spark: SparkSession, base: str, name: str) -> str:
    """A name for the present content of a table: it changes whenever a file is added,
    removed or rewritten."""
    facts = [F.col(f"_metadata.{x}") for x in ("file_path", "file_size", "file_modification_time")]
    files = read_table(spark, base, name).select(F.xxhash64(*facts).alias("file")).distinct()
    return f"{files.agg(F.bit_xor('file').alias('all')).first()['all'] or 0:x}".replace("-", "n")


def matching_columns(df: DataFrame, schema: StructType, names: dict[str, str] | None = None) -> dict[str, str]:
    """For the columns of ``schema`` that ``df`` has, their names in ``df``, matched without case and
    underscores; ``names`` gives other spellings and what they stand for."""
    def plain(name: str) -> str:
        return name.replace("_", "").lower()

    stands_for = {plain(k): plain(v) for k, v in (names or {}).items()}
    found = {stands_for.get(plain(c), plain(c)): c for c in df.columns}
    return {f.name: found[plain(f.name)] for f in schema if plain(f.name) in found}


def columns_like(df: DataFrame, schema: StructType, names: dict[str, str] | None = None) -> list[Column]:
    """The ``matching_columns`` of ``df`` under the names and types of ``schema``.  Values that the
    type can't hold exactly, and columns that ``df`` lacks, are null."""
    found = matching_columns(df, schema, names)

    def fitted(f: StructField) -> Column:
        if f.name not in found:
            return F.lit(None).cast(f.dataType)
        source, given = F.col(found[f.name]), df.schema[found[f.name]].dataType
        value = source.try_cast(f.dataType)
        return value if isinstance(given, StringType) else F.when(value.try_cast(given) == source, value)

    return [fitted(f).alias(f.name) for f in schema]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet into a new folder, or with ``append`` add to a table."""
    df.write.mode(mode).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions
    (a table stored as one large row group); heavy per-row work then runs in parallel.
    A table read from many files is left as it is."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
