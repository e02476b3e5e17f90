"""Corpus jobs: each applies one operator to its whole tables.

Every job is a function ``job(spark, base) -> DataFrame`` over the folder of tables ``base``.
Jobs that learn hold rows out by the checksum of the document id, so that quality can be
measured on rows the model never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    alignment,
    contamination,
    language,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    search,
    toxicity,
)
from revlens.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's checksum leaves ``part`` modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _labelled(spark: SparkSession, base: str, label: str, kept: Column) -> DataFrame:
    """Texts with their label, of the documents that may be learned from."""
    labels = read_table(spark, base, "labels").where(~kept).select("doc_id", F.col(label).alias("label"))
    return read_table(spark, base, "documents").where(~kept).select("doc_id", "text").join(labels, "doc_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    documents, kept = read_table(spark, base, "documents"), held_out(4, 2)
    found = language.identify(documents, language.fit(documents.where(~kept)))
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document: doc_id, held_out, score, predicted."""
    kept = held_out(3, 1)
    found = quality.score(read_table(spark, base, "documents"), quality.fit(_labelled(spark, base, "quality", kept)))
    return found.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted, passages."""
    kept = held_out(5, 0)
    found = toxicity.score(read_table(spark, base, "documents"), toxicity.fit(_labelled(spark, base, "toxic", kept)))
    return found.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                        "passages")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    return contamination.summarise(contamination.find_passages(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The padded batch of every document."""
    return packing.pack(read_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", search.quantise(F.col("embedding")).alias("weights"))
    return search.top_k(vectors, F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates of every document, and how many it has."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    found = line_dedup.repeated_lines(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def passages_once(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is left without the long passages that occur more than once."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, base, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x.stop - x.start)
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how usual these pairs are."""
    found = alignment.Alignment(read_table(spark, base, "documents"), groups=lambda text: F.sha2(text, 256)).documents()
    digest = F.when(F.col("n_a") > 0, F.col("groups")).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names or carries, and where the three plain names stand."""
    found = licenses.find_licenses(read_table(spark, base, "documents"))
    plain = F.filter("found", lambda x: x.plain)
    starts = F.transform(plain, lambda x: x.first_word.cast("long"))

    def names(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x.license))), ",")

    return found.select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(plain).alias("base_labels"), names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.sure)), F.lit(0.0)).alias("score"))
