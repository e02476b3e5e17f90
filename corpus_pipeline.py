"""From raw documents to padded training batches.

Each stage takes the documents that the stage before it kept, and returns documents with the
same columns; the last returns the batches.  Between stages the documents are written as
Parquet below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import contamination, language, line_dedup, near_duplicates, packing
from revlens.session import fresh_dir
from revlens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null, empty and letterless texts.  If no document names
    its language, there is nothing to learn from, and all of them go."""
    return docs.where(language.in_known_language(language.fit(docs)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; drop documents of which nothing is left.

    Documents without an id, and those without lines, stay as they are.  ``n_chars``, where there
    is such a column, follows the new text."""
    found = line_dedup.repeated_lines(docs).where("size(removed) > 0")
    kept = (docs.select("doc_id", F.struct("*").alias("document")).join(found, "doc_id", "left")
            .where("removed is null or size(removed) < n_lines"))
    whole, text = F.col("removed").isNull(), F.col("document.text")
    text = F.when(whole, text).otherwise(line_dedup.without_lines(text, F.col("removed")))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(whole, F.col("document.n_chars")).otherwise(F.length(text).cast(docs.schema["n_chars"].dataType))
    return kept.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates; documents without an id stay."""
    later = near_duplicates.near_duplicates(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items to a telling part; those without an id stay."""
    passages = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    found = contamination.summarise(passages).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The padded training batch of every document left."""
    return packing.pack(docs)


STAGES = [
    ("known languages", known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", one_of_each_kind),
    ("benchmark passages", drop_contaminated),
    ("packing", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
