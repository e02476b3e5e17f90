"""Table profiling: null report, group statistics, value counts, quartiles,
IQR outliers, rule anomalies, schema overview and free SQL.

Every report is one aggregation over the table (a single scan), returned as a
small DataFrame; nothing is printed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, FloatType, IntegralType, StringType,
                               StructField, StructType, LongType)

from revlens.functions.status import null_status
from revlens.operators.quantiles import exact_quantiles, iqr_fences, valid_values


def rounded_percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``round(part / whole * 100, digits)`` half away from zero, in exact integer
    arithmetic (no floating tie errors); 0 when ``whole`` is 0."""
    scale = 10 ** digits
    num = part.cast("long") * (100 * scale * 2) + whole.cast("long")
    q = F.floor(F.try_divide(num, whole.cast("long") * 2))
    return F.when(whole > 0, q.cast("double") / scale).otherwise(F.lit(0.0))


def missing_condition(df: DataFrame, col: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, critical: float = 60.0, warning: float = 20.0) -> DataFrame:
    """Per column: ``missing`` (null, or NaN in floating columns), ``pct`` of rows at one
    decimal (0 for an empty table) and a status on the rounded pct.  One scan."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing_condition(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(cols)
    ])
    rows = agg.select("_rows", F.inline(entries))
    pct = rounded_percent(F.col("missing"), F.col("_rows"))
    return rows.select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        pct.alias("pct"),
        null_status(pct, critical, warning).alias("status"),
    )


def group_stats(df: DataFrame, group: str, target: str) -> DataFrame:
    """Per group (null is a group): ``total`` rows, and mean, min and max of ``target``
    over non-null values at two decimals.  Ascending by group, null last."""
    t = F.col(target).cast("double")
    return (
        df.groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.round(F.avg(t), 2).alias("mean"),
            F.round(F.min(t), 2).alias("min"),
            F.round(F.max(t), 2).alias("max"),
        )
        .orderBy(F.col(group).asc_nulls_last())
    )


def group_counts(df: DataFrame, group: str) -> DataFrame:
    """Rows per group (null is a group), largest first, ties by key."""
    return (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.col(group).asc_nulls_last())
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value; nulls are neither a group nor counted."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, "n", (F.col("n") / F.col("_total")).alias("share")
    )


def quantile_table(df: DataFrame, cols: Sequence[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """One row per column: number of usable values and exact interpolated quartiles."""
    q = exact_quantiles(df, cols, probs)
    spark = df.sparkSession
    schema = StructType([
        StructField("column_name", StringType()), StructField("n_values", LongType()),
        StructField("q1", DoubleType()), StructField("median", DoubleType()), StructField("q3", DoubleType()),
    ])
    rows = [(c, q[c]["n"], q[c][probs[0]], q[c][probs[1]], q[c][probs[2]]) for c in cols]
    return spark.createDataFrame(rows, schema)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegralType, FloatType, DoubleType, DecimalType)) and f.name not in ex]


def outliers_iqr(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies strictly outside ``[q1 - k*iqr, q3 + k*iqr]`` (exact
    quartiles of the usable values), all columns, ``col`` descending.

    The fences are literals, so the filter reaches the Parquet scan."""
    fences = iqr_fences(df, col, k)
    if fences is None:
        return df.limit(0)
    lo, hi = fences
    c = F.col(col)
    return df.where(valid_values(df, col) & ((c < F.lit(lo)) | (c > F.lit(hi)))).orderBy(c.desc())


def remove_outliers_iqr(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Rows whose ``col`` lies inside ``[q1 - k*iqr, q3 + k*iqr]``, fences included;
    rows without a value are dropped.  Not the complement of ``outliers_iqr``."""
    if col not in df.columns:
        raise ValueError(f"column {col!r} is not in the table")
    fences = iqr_fences(df, col, k)
    if fences is None:
        return df.limit(0)
    lo, hi = fences
    return df.where(valid_values(df, col) & F.col(col).between(F.lit(lo), F.lit(hi)))


@dataclass(frozen=True)
class Rule:
    rule_id: int
    predicate: str
    severity: str


def rules_for(rules_df: DataFrame, table: str) -> list[Rule]:
    """The stored rules of one target table (a small configuration table)."""
    rows = (rules_df.where(F.col("target_table") == table)
            .select("rule_id", "predicate", "severity").orderBy("rule_id").collect())
    return [Rule(r.rule_id, r.predicate, r.severity) for r in rows]


def _matches(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.predicate), F.lit(False))


def find_anomalies(df: DataFrame, rules: Sequence[Rule] | None, preview_rows: int = 10) -> DataFrame:
    """Rows matching any rule (Spark SQL predicates, trusted text), each row once, with
    ``n_rules`` matched and ``max_severity``.  A null predicate does not match.

    Called without a list of rules (None), it returns a preview of ``preview_rows`` arbitrary
    rows; an empty list matches nothing.
    One narrow projection: no join, no shuffle."""
    if rules is None:
        return df.limit(preview_rows)
    hits = [_matches(r).cast("int") for r in rules]
    critical = [_matches(r) for r in rules if r.severity == "critical"]
    n_rules = reduce(lambda a, b: a + b, hits, F.lit(0))
    any_critical = reduce(lambda a, b: a | b, critical) if critical else F.lit(False)
    return (
        df.withColumn("n_rules", n_rules.cast("int"))
        .where(F.col("n_rules") > 0)
        .withColumn("max_severity", F.when(any_critical, "critical").otherwise("warning"))
    )


def broken_rules(rules: Sequence[Rule], severity: str | None = None) -> Column:
    """The ids of the rules that a row matches, ascending; of one severity or all."""
    hits = [F.when(_matches(r), F.lit(r.rule_id).cast("long")) for r in sorted(rules, key=lambda r: r.rule_id)
            if severity in (None, r.severity)]
    return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<bigint>")


def rule_match_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(rule_id, n_matches)`` for every rule, from one scan of ``df``."""
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], "rule_id BIGINT, n_matches BIGINT")
    agg = df.agg(*[F.count_if(_matches(r)).alias(f"_r{i}") for i, r in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.col(f"_r{i}").cast("long").alias("n_matches"))
        for i, r in enumerate(rules)
    ])
    return agg.select(F.inline(entries))


def column_kinds(df: DataFrame) -> DataFrame:
    """Each column as numeric (integer or floating), categorical (string) or unused."""
    def kind(dt) -> str:
        if isinstance(dt, (IntegralType, FloatType, DoubleType, DecimalType)):
            return "numeric"
        if isinstance(dt, StringType):
            return "categorical"
        return "unused"
    rows = [(f.name, kind(f.dataType)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name STRING, kind STRING")


def table_overview(df: DataFrame) -> DataFrame:
    """Column position, name and SQL type, with the table's row count on every row."""
    spark = df.sparkSession
    cols = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)],
        "position INT, column_name STRING, data_type STRING",
    )
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return cols.crossJoin(F.broadcast(n)).orderBy("position")


def run_query(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run caller-supplied Spark SQL (Spark's dialect, untranslated) after registering
    ``views`` under their names."""
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def describe_length(df: DataFrame, text_col: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the raw
    length (code points) over non-null texts."""
    lengths = df.where(F.col(text_col).isNotNull()).select(F.length(text_col).cast("long").alias("length"))
    q = exact_quantiles(lengths, ["length"], [0.25, 0.5, 0.75])["length"]
    return lengths.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("length").alias("mean"),
        F.stddev_samp("length").alias("std"),
        F.min("length").alias("min"),
        F.lit(q[0.25]).cast("double").alias("q1"),
        F.lit(q[0.5]).cast("double").alias("median"),
        F.lit(q[0.75]).cast("double").alias("q3"),
        F.max("length").alias("max"),
    )


@dataclass
class PreparedData:
    """Rows ready for learning, and how many the null filter removed."""
    frame: DataFrame
    features: list[str]
    target: str | None
    flagged: DataFrame

    def removed(self) -> int:
        """Rows removed by the null filter: one aggregation over the flagged rows."""
        r = self.flagged.agg(F.count(F.lit(1)).alias("before"), F.count_if(F.col("_keep")).alias("after")).first()
        return int(r["before"]) - int(r["after"])


def prepare_ml_data(df: DataFrame, target: str | None = None, drop_cols: Sequence[str] = (),
                    dropna: bool = True) -> PreparedData:
    """Drop columns first (unknown names ignored), then rows with a null in any
    remaining column; ``removed()`` reports how many rows the filter took out."""
    kept = df.drop(*[c for c in drop_cols if c in df.columns])
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in kept.columns], F.lit(True))
    keep = complete if dropna else F.lit(True)
    flagged = kept.withColumn("_keep", keep)
    frame = flagged.where("_keep").drop("_keep")
    features = [c for c in frame.columns if c != target]
    return PreparedData(frame, features, target if target in frame.columns else None, flagged)
