"""Drift checks between a reference corpus and current texts.

Each check is one global aggregation returning one row with its metrics and
a status; thresholds are parameters with the monitoring defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import status as st
from revlens.functions.text import clean_text, words
from revlens.operators.profiling import rounded_percent


def relative_change_pct(cur: Column, ref: Column) -> Column:
    """``round(|cur - ref| / ref * 100, 1)``, 0 unless ``ref > 0``."""
    return F.when(ref > 0, F.round(F.abs(cur - ref) / ref * 100, 1)).otherwise(F.lit(0.0))


def mean_length(df: DataFrame, alias: str, length: str = "length(text)") -> DataFrame:
    """Mean of ``length`` (an SQL expression, null for null texts) over all rows, one row."""
    return df.agg(F.expr(f"cast(avg({length}) as double)").alias(alias))


def length_drift(reference: DataFrame, current: DataFrame, reference_length: str = "length(text)",
                 current_length: str = "length(text)", alert: float = 20.0) -> DataFrame:
    """Mean raw text length of both sides, relative change in % (one decimal) and
    ``alert`` above the threshold.  Two one-row aggregates joined."""
    ref = mean_length(reference, "ref_mean", reference_length)
    cur = mean_length(current, "cur_mean", current_length)
    pct = relative_change_pct(F.col("cur_mean"), F.col("ref_mean"))
    return ref.crossJoin(cur).select("ref_mean", "cur_mean", pct.alias("pct"),
                                     st.length_status(pct, alert).alias("status"))


def distinct_words(df: DataFrame, text_col: str, by: list[str] | None = None) -> DataFrame:
    """Distinct cleaned words (one-letter words included), optionally per group."""
    by = by or []
    return (df.where(F.col(text_col).isNotNull())
            .select(*by, F.explode(words(clean_text(text_col))).alias("word"))
            .distinct())


def drift_by_group(reference: DataFrame, scored: DataFrame, vocabulary: DataFrame, by: str) -> DataFrame:
    """All drift checks for each group of ``scored`` texts against one set of reference texts.

    ``scored`` has ``by``, ``text``, ``sentiment`` and ``confidence``; null texts must be left out.
    One row per group: n_texts; the share of positive predictions, the change in mean length, the
    share of unknown distinct words and the mean confidence, each with its status.  A group
    doesn't depend on the others."""
    length = F.avg(F.length("text")).alias("_length")
    mix = prediction_mix(scored, by=[by], extra={"_length": length}).withColumnsRenamed(
        {"n": "n_texts", "status": "prediction_status"})
    pct = relative_change_pct(F.col("_length"), F.coalesce("ref_mean", F.lit(0.0)))
    words_of = vocabulary_drift(scored, vocabulary, by=[by]).select(
        F.col(by).alias("_words_of"), F.col("pct").alias("_unknown"))
    sure = confidence_drift(scored, by=[by]).select(
        F.col(by).alias("_sure_of"), F.col("mean").alias("mean_confidence"), F.col("status").alias("confidence_status"))
    unknown = F.coalesce("_unknown", F.lit(0.0))  # a group without any word
    return (mix.crossJoin(mean_length(reference, "ref_mean"))
            .join(words_of, F.col(by).eqNullSafe(F.col("_words_of")), "left")
            .join(sure, F.col(by).eqNullSafe(F.col("_sure_of")), "left")
            .select(by, "n_texts", "pct_positive", "prediction_status",
                    pct.alias("length_pct"), st.length_status(pct).alias("length_status"),
                    unknown.alias("unknown_pct"), st.vocabulary_status(unknown).alias("vocabulary_status"),
                    "mean_confidence", "confidence_status"))


def drift_without_group(reference: DataFrame, scored: DataFrame, vocabulary: DataFrame, by: str) -> DataFrame:
    """The drift checks with each group of ``scored`` texts left out in turn.

    One row per group, with the columns of ``drift_by_group``: n_texts is the group's own, the rest
    describes all other texts together and is null if there are none.  Nothing is computed per
    pair of groups: sums leave a group out by subtraction, and the words that go with a group are
    those that no other group sends."""
    sums = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == "positive").alias("pos"),
        F.sum(F.length("text").cast("long")).alias("chars"), F.sum("confidence").alias("sure"))
    vocab = vocabulary.select(F.col("term").alias("word"), F.lit(True).alias("known"))
    senders = distinct_words(scored, "text", [by]).groupBy("word").agg(F.count(F.lit(1)).alias("senders"), F.first(by).alias("_only"))
    marked = senders.join(F.broadcast(vocab), "word", "left").withColumn("unknown", F.col("known").isNull())
    counts = [F.count(F.lit(1)).alias("words"), F.count_if("unknown").alias("unknown")]
    own = marked.where("senders = 1").groupBy("_only").agg(*counts)
    totals = (sums.agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "pos", "chars", "sure")])
              .crossJoin(marked.agg(*counts).select(F.col("words").alias("all_words"), F.col("unknown").alias("all_unknown")))
              .crossJoin(mean_length(reference, "ref_mean")))  # one row
    rows = sums.join(own, F.col(by).eqNullSafe(F.col("_only")), "left").crossJoin(F.broadcast(totals))

    def rest(column: str) -> Column:
        return F.col(f"all_{column}") - F.coalesce(column, F.lit(0))

    n, others = rest("n"), rest("n") > 0
    positive, negative = rest("pos") * 100.0 / n, (n - rest("pos")) * 100.0 / n
    length = relative_change_pct(rest("chars") / n, F.coalesce("ref_mean", F.lit(0.0)))
    unknown, sure = rounded_percent(rest("unknown"), rest("words")), F.round(rest("sure") / n, 4)
    found = {"pct_positive": positive, "prediction_status": st.prediction_status(positive, negative),
             "length_pct": length, "length_status": st.length_status(length),
             "unknown_pct": unknown, "vocabulary_status": st.vocabulary_status(unknown),
             "mean_confidence": sure, "confidence_status": st.confidence_status(sure)}
    return rows.select(by, F.col("n").alias("n_texts"), *[F.when(others, v).alias(c) for c, v in found.items()])


def vocabulary_drift(current: DataFrame, vocabulary: DataFrame, text_col: str = "text",
                     alert: float = 50.0, warning: float = 35.0, n_examples: int = 10,
                     by: list[str] | None = None) -> DataFrame:
    """Share of distinct current words absent from ``vocabulary`` (a ``term`` column).

    The vocabulary is bounded by its maximum size, so it is broadcast; the distinct
    words are marked known or unknown by a left join and counted in one aggregation.
    With no words the share is 0 and the status ok."""
    by = by or []
    vocab = vocabulary.select(F.col("term").alias("word"), F.lit(True).alias("_known"))
    marked = distinct_words(current, text_col, by).join(F.broadcast(vocab), "word", "left")
    if not by and n_examples:
        # counted and searched for examples: computed once
        marked = marked.persist()
    unknown = F.col("_known").isNull()
    aggs = [F.count(F.lit(1)).alias("n_words"), F.count_if(unknown).alias("n_unknown")]
    agg = marked.groupBy(*by).agg(*aggs)
    pct = rounded_percent(F.col("n_unknown"), F.col("n_words"))
    out = agg.select(*by, F.col("n_words").cast("long").alias("n_words"),
                     F.col("n_unknown").cast("long").alias("n_unknown"),
                     pct.alias("pct"), st.vocabulary_status(pct, alert, warning).alias("status"))
    if by or not n_examples:
        return out
    size = vocabulary.agg(F.count(F.lit(1)).cast("long").alias("vocabulary_size"))
    examples = unknown_examples(marked, n_examples)
    return out.crossJoin(size).crossJoin(examples)


def unknown_examples(marked: DataFrame, n: int) -> DataFrame:
    """The ``n`` unknown words smallest in byte order, as one array (a top-n, not a
    collect of all unknown words)."""
    top = marked.where(F.col("_known").isNull()).select("word").orderBy("word").limit(n)
    return top.agg(F.coalesce(F.sort_array(F.collect_list("word")),
                              F.array().cast("array<string>")).alias("examples"))


def prediction_mix(scored: DataFrame, label_col: str = "sentiment", by: list[str] | None = None,
                   alert: float = 90.0, warning: float = 70.0, symmetric: bool = False,
                   extra: dict | None = None) -> DataFrame:
    """Shares of positive and negative predictions (unrounded, in %) and a status, plus
    any ``extra`` aggregates computed in the same pass.  With no rows both shares are 0
    and the status ok."""
    by = by or []
    extra = extra or {}
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label_col) == "positive").alias("_pos"),
        F.count_if(F.col(label_col) == "negative").alias("_neg"),
        *[e.alias(name) for name, e in extra.items()],
    )
    pos = F.when(F.col("n") > 0, F.col("_pos") * 100.0 / F.col("n")).otherwise(F.lit(0.0))
    neg = F.when(F.col("n") > 0, F.col("_neg") * 100.0 / F.col("n")).otherwise(F.lit(0.0))
    return agg.select(*by, F.col("n").cast("long").alias("n"), pos.alias("pct_positive"),
                      neg.alias("pct_negative"), *extra.keys(),
                      st.prediction_status(pos, neg, alert, warning, symmetric).alias("status"))


def confidence_drift(scored: DataFrame, conf_col: str = "confidence", low: float = 0.70,
                     alert: float = 0.70, warning: float = 0.80, by: list[str] | None = None) -> DataFrame:
    """Mean and min confidence (4 decimals), share below ``low`` (1 decimal) and a status
    on the rounded mean.  Computed from unrounded confidences; no row without texts."""
    by = by or []
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(conf_col).alias("_mean"),
        F.min(conf_col).alias("_min"),
        F.count_if(F.col(conf_col) < low).alias("_low"),
    ).where(F.col("_n") > 0)
    mean = F.round(F.col("_mean"), 4)
    return agg.select(*by, mean.alias("mean"), F.round(F.col("_min"), 4).alias("min"),
                      rounded_percent(F.col("_low"), F.col("_n")).alias("pct_low"),
                      st.confidence_status(mean, alert, warning).alias("status"))
