"""Word statistics over cleaned text: counts per word, top words per class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import words


def first_occurrence_flags(sorted_words):
    """For a sorted word array, true at the first position of each distinct word."""
    return F.transform(sorted_words, lambda w, i: (i == 0) | (sorted_words[i - 1] != w))


def word_occurrences(df: DataFrame, clean_col: str) -> DataFrame:
    """Per distinct word: total occurrences and number of rows containing it.

    The words of each row are sorted in place so the first copy of each word can
    be flagged; one explode and one aggregation (partial, then final) do the rest."""
    sorted_words = F.array_sort(words(clean_col))
    # A null text yields no words, so no null filter is needed (one that Catalyst would
    # push below an exchange and evaluate twice).
    per_row = df.select(sorted_words.alias("_w"))
    flagged = per_row.select(F.inline(F.arrays_zip(F.col("_w").alias("word"),
                                                   first_occurrence_flags(F.col("_w")).alias("first"))))
    return flagged.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_if("first").alias("n_reviews"),
    )


def word_counts(df: DataFrame, clean_col: str, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each word, optionally per group."""
    by = by or []
    exploded = df.select(*by, F.explode(words(clean_col)).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(df: DataFrame, clean_col: str, by: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words per group, ranked 1..k, ties by word (byte order).

    ``row_number() <= k`` lets Spark limit each partition to its own top ``k``
    per group before the window shuffle, so no task sees a whole group."""
    counts = word_counts(df, clean_col, [by])
    w = Window.partitionBy(by).orderBy(F.desc("n"), F.col("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(by, F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def plural_bases(counts: DataFrame, by: str) -> DataFrame:
    """``(by, word, base)`` for each word ending in ``s`` (not ``ss``) whose singular occurs in the
    same group."""
    word = F.col("word")
    plural = word.endswith("s") & ~word.endswith("ss")
    single = F.when(plural, F.expr("left(word, length(word) - 1)"))
    singulars = counts.select(by, F.col("word").alias("base"))
    return counts.select(by, "word", single.alias("base")).join(singulars, [by, "base"], "left_semi")


def adjacent_pairs(df: DataFrame, clean_col: str, by: str) -> DataFrame:
    """How often one word directly follows another: ``(by, first, second, n)``."""
    found = words(clean_col)
    both = F.arrays_zip(found.alias("first"), F.slice(found, 2, F.greatest(F.size(found), F.lit(1))).alias("second"))
    return df.select(by, F.inline(both)).where("second is not null").groupBy(by, "first", "second").agg(F.count(F.lit(1)).alias("n"))


def likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How far two words' common occurrences are from chance: twice the log-likelihood ratio of their
    two-by-two table against independence."""
    def part(seen: Column, a: Column, b: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (a * b))).otherwise(0.0)

    return 2 * (part(both, first, second) + part(first - both, first, total - second) + part(second - both, total - first, second)
                + part(total - first - second + both, total - first, total - second))


def cloud_weights(df: DataFrame, clean_col: str, by: str, stop_words: Sequence[str] = (), max_entries: int = 100,
                  min_ratio: float = 30.0) -> DataFrame:
    """The words and word pairs of a word cloud per group: by, rank, entry, n, weight.

    Stop words are left out and plurals count as their singulars.  Two different words that
    follow each other more often than chance, by a likelihood ratio above ``min_ratio``, are an entry of
    their own, whose occurrences are taken off both words.  The ``max_entries`` most frequent
    entries stay (ties by entry); ``weight`` is an entry's count over the group's largest."""
    stop = list(stop_words)
    counts = word_counts(df, clean_col, [by]).where(~F.col("word").isin(stop))
    bases = plural_bases(counts, by)

    def folded(rows: DataFrame, column: str) -> DataFrame:
        own = bases.select(by, F.col("word").alias(column), "base")
        return rows.join(own, [by, column], "left").withColumn(column, F.coalesce("base", column)).drop("base")

    single = folded(counts, "word").groupBy(by, "word").agg(F.sum("n").alias("n"))
    total = single.groupBy(by).agg(F.sum("n").alias("total"))
    pairs = adjacent_pairs(df, clean_col, by).where(~F.col("first").isin(stop) & ~F.col("second").isin(stop))
    pairs = (folded(folded(pairs, "first"), "second").where("first != second")
             .groupBy(by, "first", "second").agg(F.sum("n").alias("n"))
             .join(single.select(by, F.col("word").alias("first"), F.col("n").alias("_a")), [by, "first"])
             .join(single.select(by, F.col("word").alias("second"), F.col("n").alias("_b")), [by, "second"])
             .join(total, by))
    a, b, n, of = (F.col(c).cast("double") for c in ("_a", "_b", "n", "total"))
    usual = pairs.where((n * of > a * b) & (likelihood_ratio(n, a, b, of) > min_ratio)).select(by, "first", "second", "n")
    taken = usual.select(by, F.explode(F.array("first", "second")).alias("word"), (-F.col("n")).alias("n"))
    entries = (single.unionByName(taken).groupBy(by, F.col("word").alias("entry")).agg(F.sum("n").alias("n"))
               .unionByName(usual.select(by, F.concat_ws(" ", "first", "second").alias("entry"), "n")).where("n > 0"))
    ranked = entries.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("n"), "entry")))
    top = ranked.where(F.col("rank") <= max_entries)
    return top.select(by, F.col("rank").cast("int").alias("rank"), "entry", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy(by))).alias("weight"))
