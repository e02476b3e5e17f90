"""TF-IDF features over words and word n-grams.

A vocabulary holds at most ``max_features`` terms, so it is small, collected once
after fitting and sent to all executors; its size bound is the feature limit,
not the data.  Documents are featurised in batches where they are, so neither their
texts nor their terms are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from revlens.functions.text import terms as terms_expr

VOCAB_SCHEMA = StructType([
    StructField("term", StringType(), False), StructField("index", IntegerType(), False),
    StructField("tf", LongType(), False), StructField("df", LongType(), False),
    StructField("idf", DoubleType(), False),
])


def with_terms(df: DataFrame, clean_col: str = "clean", max_n: int = 2, name: str = "terms") -> DataFrame:
    """Adds the tokens (two letters or more) and their n-grams up to ``max_n``."""
    return df.withColumn(name, terms_expr(clean_col, max_n))


def _partial_counts(docs: DataFrame, terms_col: str, fold: Column) -> DataFrame:
    """``(fold, term, tf, df)`` of each batch of documents: occurrences of the term, and documents with it."""
    def count(batches):
        for batch in batches:
            folds, lists = batch.column(0).to_numpy(), batch.column(1)
            coded = lists.flatten().dictionary_encode()
            n = max(len(coded.dictionary), 1)
            doc, term = pc.list_parent_indices(lists).to_numpy(), coded.indices.to_numpy()
            once = np.sort(doc * n + term)
            once = once[np.diff(once, prepend=-1) > 0]
            kinds, fold_no = np.unique(folds, return_inverse=True)
            for k, kind in enumerate(kinds):
                tf = np.bincount(term[fold_no[doc] == k], minlength=n)
                df = np.bincount((once % n)[fold_no[once // n] == k], minlength=n)
                own = np.flatnonzero(tf)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), kind), pa.int32()), coded.dictionary.take(pa.array(own)),
                                                  pa.array(tf[own]), pa.array(df[own])], ["fold", "term", "tf", "df"])

    return docs.select(fold.cast("int").alias("fold"), terms_col).mapInArrow(count, "fold INT, term STRING, tf BIGINT, df BIGINT")


def term_statistics(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``(term, tf, df)`` over all documents: total occurrences and documents
    containing the term.  Terms are counted in each batch first, so few rows are shuffled."""
    return _partial_counts(docs, terms_col, F.lit(0)).groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))


def fit_fold_vocabularies(docs: DataFrame, fold_col: str, folds: int, max_features: int = 10_000,
                          terms_col: str = "terms") -> list[DataFrame]:
    """For each fold from 0, the vocabulary of the documents of all other folds, as ``fit_vocabulary``
    finds it.  The terms of all documents are counted once."""
    fold = F.col(fold_col)
    counts = [F.sum(F.when(F.col("fold") != k, F.col(c)).otherwise(0)).alias(f"{c}_{k}") for k in range(folds) for c in ("tf", "df")]
    stats = _partial_counts(docs, terms_col, fold).groupBy("term").agg(*counts).persist(StorageLevel.DISK_ONLY)
    n_docs = docs.agg(*[F.count_if(fold != k) for k in range(folds)]).first()
    found = [select_vocabulary(stats.select("term", F.col(f"tf_{k}").alias("tf"), F.col(f"df_{k}").alias("df")).where("tf > 0"),
                               n_docs[k], max_features) for k in range(folds)]
    stats.unpersist()
    return found


def n_words_in(term) -> "F.Column":
    return F.size(F.split(term, " "))


def select_vocabulary(stats: DataFrame, n_docs: int, max_features: int,
                      max_n: int | None = None) -> DataFrame:
    """The ``max_features`` terms with the largest ``tf`` (ties by term in byte order),
    indexed from 0 in that order, with ``idf = ln((1 + N) / (1 + df)) + 1``.

    A top-n keeps at most ``max_features`` rows per partition; the selected terms
    are collected (bounded by ``max_features``) and returned as a local table."""
    if max_n is not None:
        stats = stats.where(n_words_in(F.col("term")) <= max_n)
    ordered = stats.orderBy(F.desc("tf"), F.col("term")).limit(max_features)
    picked = ordered.select("term", "tf", "df").toPandas()
    picked["index"] = range(len(picked))
    picked["idf"] = np.log((1.0 + n_docs) / (1.0 + picked["df"].astype("float64"))) + 1.0
    picked = picked.astype({"tf": "int64", "df": "int64", "index": "int32"})
    spark = stats.sparkSession
    return spark.createDataFrame(picked[["term", "index", "tf", "df", "idf"]], VOCAB_SCHEMA)


def fit_vocabulary(docs: DataFrame, max_features: int = 10_000, terms_col: str = "terms",
                   max_n: int | None = None) -> DataFrame:
    """Fit ``(term, index, tf, df, idf)`` on documents that carry a term array.
    ``N`` counts every document, those without any term included."""
    n_docs = docs.count()
    return select_vocabulary(term_statistics(docs, terms_col), n_docs, max_features, max_n)


def term_counts(docs: DataFrame, key_cols: Sequence[str], terms_col: str = "terms") -> DataFrame:
    """``(key..., term, count)``: occurrences of each term in each document, a row of ``docs``.

    Equal terms stand together once a row's terms are sorted, so they are counted within the row."""
    n, i_th = F.size("_t"), lambda i: F.get("_t", i)
    starts = F.filter(F.sequence(F.lit(0), n), lambda i: (i == 0) | (i == n) | ~i_th(i).eqNullSafe(i_th(i - 1)))
    rows = docs.select(*key_cols, F.array_sort(terms_col).alias("_t")).select(*key_cols, "_t", starts.alias("_starts"))
    runs = F.size("_starts") - 1
    counts = F.zip_with(F.slice("_starts", F.lit(2), runs), F.slice("_starts", F.lit(1), runs),
                        lambda end, start: (end - start).cast("long"))
    return rows.select(*key_cols, F.inline(F.arrays_zip(F.array_distinct("_t").alias("term"), counts.alias("count"))))


def align_vocabularies(vocabularies: Sequence[DataFrame]) -> list[DataFrame]:
    """The vocabularies over one common index, so that the terms of a text are counted once for all.
    Each has the terms of all; those not its own have an idf of 0, and so no weight."""
    own = [v.select("term", "idf").toPandas().set_index("term")["idf"] for v in vocabularies]
    terms = sorted(set().union(*(v.index for v in own)))
    return [v.sparkSession.createDataFrame([(t, i, float(idf.get(t, 0.0))) for i, t in enumerate(terms)], "term STRING, index INT, idf DOUBLE")
            for v, idf in zip(vocabularies, own)]


def _vectors(offsets: np.ndarray, index: np.ndarray, value: np.ndarray, size: int) -> pa.Array:
    """Sparse vectors as Spark stores them, one between each two offsets."""
    n, ends = len(offsets) - 1, pa.array(offsets, pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, size, np.int32)), pa.ListArray.from_arrays(ends, pa.array(index, pa.int32())),
         pa.ListArray.from_arrays(ends, pa.array(value, pa.float64()))], ["type", "size", "indices", "values"])


def with_counts(docs: DataFrame, vocabulary: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Adds ``_counts``, the vector of how often each term of the vocabulary occurs in the row."""
    known = pa.array([r["term"] for r in vocabulary.select("term", "index").orderBy("index").collect()], pa.string())

    @F.arrow_udf(VectorUDT())
    def counts(lists: pa.Array) -> pa.Array:
        at = pc.index_in(lists.flatten(), value_set=known)
        row = pc.list_parent_indices(lists).filter(at.is_valid()).to_numpy()
        size = max(len(known), 1)
        entry, n = np.unique(row * size + at.drop_null().to_numpy(), return_counts=True)
        return _vectors(np.searchsorted(entry, np.arange(len(lists) + 1) * size), entry % size, n, len(known))

    return docs.withColumn("_counts", counts(terms_col))


def weigh_counts(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replaces ``_counts`` with ``features``, the L2-normalised TF-IDF vector, without the terms whose idf is 0."""
    idf = np.array([r["idf"] for r in vocabulary.select("idf", "index").orderBy("index").collect()], float)

    @F.arrow_udf(VectorUDT())
    def weights(counts: pa.Array) -> pa.Array:
        index = counts.field("indices")
        at = index.flatten().to_numpy()
        own = idf[at] != 0
        row, at = np.repeat(np.arange(len(counts)), index.value_lengths().to_numpy())[own], at[own]
        value = counts.field("values").flatten().to_numpy()[own] * idf[at]
        norm = np.sqrt(np.bincount(row, value * value, len(counts)))
        ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(counts))))
        return _vectors(ends, at, value / norm[row], len(idf))

    return rows.withColumn("features", weights("_counts")).drop("_counts")


def with_features(docs: DataFrame, vocabulary: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Adds ``features``, the L2-normalised TF-IDF vector of each row's terms over the
    vocabulary.  Rows without a known term, or with null terms, get the zero vector."""
    return weigh_counts(with_counts(docs, vocabulary, terms_col), vocabulary)


def index_and_weight(features: str = "features") -> list[Column]:
    """The entries of a sparse vector column: ``idx`` (term indices, ascending) and ``val``."""
    vector = F.unwrap_udt(features)
    return [vector["indices"].alias("idx"), vector["values"].alias("val")]


def tfidf_long(docs: DataFrame, key_cols: Sequence[str], vocabulary: DataFrame,
               terms_col: str = "terms") -> DataFrame:
    """L2-normalised TF-IDF weights ``(key..., term, index, weight)`` of known terms.
    A document without a known term has no rows (a zero vector)."""
    rows = with_features(docs.select(*key_cols, terms_col), vocabulary, terms_col).select(*key_cols, *index_and_weight())
    entries = rows.select(*key_cols, F.inline(F.arrays_zip(F.col("idx").alias("index"), F.col("val").alias("weight"))))
    return (entries.join(F.broadcast(vocabulary.select("term", "index")), "index")
            .select(*key_cols, "term", "index", "weight"))
