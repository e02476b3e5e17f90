"""CSV files read straight from storage with Spark's CSV reader.

Review files have no header and three fields ``sentiment, title, text`` in
Latin-1.  The schema is explicit (no inference); a doubled quote is a quote,
backslashes are plain characters and, with ``multi_line``, quoted line breaks
stay inside their field (such files cannot be split, so each is read by one
task).  An empty field, quoted or not, is null; the text ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_SCHEMA = "sentiment STRING, title STRING, text STRING"


def read_review_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headerless Latin-1 review CSV files as ``sentiment BIGINT, title, text``."""
    raw = (spark.read.schema(REVIEW_SCHEMA)
           .option("header", "false")
           .option("encoding", "ISO-8859-1")
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", str(multi_line).lower())
           .option("mode", "PERMISSIVE")
           .csv(path))
    def empty_to_null(c):
        return F.when(F.col(c) != "", F.col(c))
    return raw.select(empty_to_null("sentiment").try_cast("bigint").alias("sentiment"),
                      empty_to_null("title").alias("title"), empty_to_null("text").alias("text"))


def read_header_csv(spark: SparkSession, path: str, missing: str = "NA") -> DataFrame:
    """CSV files with a header row; types inferred; ``missing`` and empty fields are null."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("nullValue", missing).option("escape", '"').csv(path))


def write_review_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new review table at ``path`` (a folder that must not exist)."""
    df.select("sentiment", "title", "text").write.mode("errorifexists").parquet(path)
