"""Profiling jobs over the houses, reviews and shared tables.

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the tables; the tests run it as an independent check.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import profiling as prof
from revlens.operators.quantiles import valid_values
from revlens.sources.tables import path_status, read_table, table_path

HOUSE_COLUMNS = [
    "house_id", "neighborhood", "overall_qual", "living_area", "lot_area", "lot_frontage",
    "year_built", "garage_cars", "house_style", "exterior", "pool_qc", "fence", "sale_condition",
    "sale_year", "sale_month", "sale_price",
]
HOUSE_FLOAT_COLUMNS = {"lot_frontage", "sale_price"}
HOUSE_NUMERIC_COLUMNS = [
    "overall_qual", "living_area", "lot_area", "lot_frontage", "year_built", "garage_cars",
    "sale_year", "sale_month", "sale_price",
]


def _null_profile_sql(table: str, cols: list[str], floats: set[str]) -> str:
    parts = []
    for i, c in enumerate(cols):
        miss = f"{c} IS NULL OR isnan({c})" if c in floats else f"{c} IS NULL"
        parts.append(f"SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS missing, "
                     f"count(*) AS n FROM {table}")
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH m AS ({body})
SELECT column_name, missing,
       CASE WHEN n > 0 THEN floor((missing * 2000 + n) / (2 * n)) / 10.0 ELSE 0.0 END AS pct,
       CASE WHEN (CASE WHEN n > 0 THEN floor((missing * 2000 + n) / (2 * n)) / 10.0 ELSE 0.0 END) > 60 THEN 'critical'
            WHEN (CASE WHEN n > 0 THEN floor((missing * 2000 + n) / (2 * n)) / 10.0 ELSE 0.0 END) > 20 THEN 'warning'
            ELSE 'ok' END AS status
FROM m"""


NULL_PROFILE_SQL = _null_profile_sql("houses", HOUSE_COLUMNS, HOUSE_FLOAT_COLUMNS)
REVIEW_NULL_PROFILE_SQL = _null_profile_sql("reviews", ["sentiment", "title", "text"], set())


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per houses column with percentage and status."""
    return prof.null_profile(read_table(spark, base, "houses"))


def review_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per reviews column; empty strings and 'NA' are values."""
    return prof.null_profile(read_table(spark, base, "reviews"))


GROUP_STATS_PRICE_SQL = """
SELECT neighborhood, count(*) AS total,
       round(avg(sale_price), 2) AS mean, round(min(sale_price), 2) AS min, round(max(sale_price), 2) AS max
FROM houses GROUP BY neighborhood ORDER BY neighborhood NULLS LAST"""


def group_stats_price(spark: SparkSession, base: str) -> DataFrame:
    """Sale-price statistics per neighbourhood."""
    return prof.group_stats(read_table(spark, base, "houses"), "neighborhood", "sale_price")


SENTIMENT_GROUP_STATS_SQL = """
SELECT sentiment, count(*) AS total,
       round(avg(sentiment), 2)::DOUBLE AS mean, round(min(sentiment), 2)::DOUBLE AS min,
       round(max(sentiment), 2)::DOUBLE AS max
FROM reviews GROUP BY sentiment ORDER BY sentiment NULLS LAST"""


def sentiment_group_stats(spark: SparkSession, base: str) -> DataFrame:
    """The raw label grouped by itself: count, mean, min and max per value."""
    return prof.group_stats(read_table(spark, base, "reviews"), "sentiment", "sentiment")


DOCUMENT_LENGTH_BY_LANG_SQL = """
SELECT lang, count(*) AS total,
       round(avg(n_chars), 2) AS mean, round(min(n_chars), 2)::DOUBLE AS min, round(max(n_chars), 2)::DOUBLE AS max
FROM documents GROUP BY lang ORDER BY lang NULLS LAST"""


def document_length_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Document length statistics per language."""
    return prof.group_stats(read_table(spark, base, "documents"), "lang", "n_chars")


GROUP_COUNTS_NEIGHBORHOOD_SQL = """
SELECT neighborhood, count(*) AS total FROM houses GROUP BY neighborhood
ORDER BY total DESC, neighborhood NULLS LAST"""


def group_counts_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """House sales per neighbourhood, largest first."""
    return prof.group_counts(read_table(spark, base, "houses"), "neighborhood")


SENTIMENT_VALUE_COUNTS_SQL = """
SELECT sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment"""


def sentiment_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each non-null raw label."""
    return prof.value_counts(read_table(spark, base, "reviews"), "sentiment")


HOUSE_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS n_values, "
    f"quantile_cont({c}::DOUBLE, 0.25) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS q1, "
    f"quantile_cont({c}::DOUBLE, 0.5) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS median, "
    f"quantile_cont({c}::DOUBLE, 0.75) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS q3 FROM houses"
    for c in HOUSE_NUMERIC_COLUMNS
)


def house_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles and median of every numeric houses column but the id."""
    houses = read_table(spark, base, "houses")
    return prof.quantile_table(houses, prof.numeric_columns(houses, exclude=["house_id"]))


def _outlier_sql(table: str, col: str, k: float, where: str = "") -> str:
    cond = f"{col} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"""
WITH s AS (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM {table} WHERE {cond})
SELECT t.* FROM {table} t, s
WHERE t.{col} < s.q1 - {k} * (s.q3 - s.q1) OR t.{col} > s.q3 + {k} * (s.q3 - s.q1)
ORDER BY t.{col} DESC"""


PRICE_OUTLIERS_IQR_SQL = _outlier_sql("houses", "sale_price", 1.5, "NOT isnan(sale_price)")
AREA_OUTLIERS_IQR_SQL = _outlier_sql("houses", "living_area", 1.5)
EVENT_VALUE_OUTLIERS_SQL = _outlier_sql("events", "value", 1.5, "NOT isnan(value)")


def price_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Houses with sale price strictly outside the 1.5 x IQR fences, highest first."""
    return prof.outliers_iqr(read_table(spark, base, "houses"), "sale_price", 1.5)


def area_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Houses with living area strictly outside the 1.5 x IQR fences, largest first."""
    return prof.outliers_iqr(read_table(spark, base, "houses"), "living_area", 1.5)


def event_value_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Events whose value lies strictly outside the 1.5 x IQR fences."""
    return prof.outliers_iqr(read_table(spark, base, "events"), "value", 1.5)


REMOVE_PRICE_OUTLIERS_SQL = """
WITH s AS (SELECT quantile_cont(sale_price, 0.25) AS q1, quantile_cont(sale_price, 0.75) AS q3
           FROM houses WHERE sale_price IS NOT NULL AND NOT isnan(sale_price))
SELECT t.* FROM houses t, s
WHERE t.sale_price BETWEEN s.q1 - 3 * (s.q3 - s.q1) AND s.q3 + 3 * (s.q3 - s.q1)"""


def remove_price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Houses whose sale price lies inside the 3 x IQR fences, inclusive."""
    return prof.remove_outliers_iqr(read_table(spark, base, "houses"), "sale_price", 3.0)


REVIEW_LENGTH_OUTLIERS_SQL = """
WITH l AS (SELECT sentiment, title, text, length(text) AS length FROM reviews WHERE text IS NOT NULL),
     s AS (SELECT quantile_cont(length, 0.25) AS q1, quantile_cont(length, 0.75) AS q3 FROM l)
SELECT l.* FROM l, s
WHERE l.length < s.q1 - 1.5 * (s.q3 - s.q1) OR l.length > s.q3 + 1.5 * (s.q3 - s.q1)"""


def review_length_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Reviews whose raw text length lies strictly outside the 1.5 x IQR fences."""
    reviews = read_table(spark, base, "reviews")
    with_len = reviews.withColumn("length", F.length("text").cast("long"))
    return prof.outliers_iqr(with_len, "length", 1.5)


def approx_price_outliers(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Sale-price outliers with fences from approximate quartiles (rank error at most
    n / ``accuracy``), in one lazy plan: a one-row statistics side broadcast to the scan."""
    houses = read_table(spark, base, "houses")
    stats = houses.where(valid_values(houses, "sale_price")).agg(
        F.percentile_approx("sale_price", [0.25, 0.75], accuracy).alias("q"))
    fences = stats.select(
        (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("_lo"),
        (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("_hi"),
    )
    price = F.col("sale_price")
    return (
        houses.crossJoin(F.broadcast(fences))
        .where(valid_values(houses, "sale_price") & ((price < F.col("_lo")) | (price > F.col("_hi"))))
        .drop("_lo", "_hi")
    )


def find_rule_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Houses matching any stored houses rule, with rules matched and worst severity."""
    rules = prof.rules_for(read_table(spark, base, "quality_rules"), "houses")
    return prof.find_anomalies(read_table(spark, base, "houses"), rules)


def preview_rows_no_rules(spark: SparkSession, base: str) -> DataFrame:
    """The anomaly search without rules: ten arbitrary houses rows."""
    return prof.find_anomalies(read_table(spark, base, "houses"), None)


def anomaly_counts_by_rule(spark: SparkSession, base: str) -> DataFrame:
    """For every stored rule, the number of rows of its target table that match it.

    One scan per target table counts all of that table's rules at once."""
    rules_df = read_table(spark, base, "quality_rules")
    tables = [r.target_table for r in rules_df.select("target_table").distinct().collect()]
    counts = None
    for t in tables:
        rules = prof.rules_for(rules_df, t)
        if path_status(spark, table_path(base, t)) is None:
            continue  # a rule whose table is not stored matches no row
        part = prof.rule_match_counts(read_table(spark, base, t), rules)
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return rules_df.select("rule_id", "target_table", "severity", F.lit(0).cast("long").alias("n_matches"))
    return (
        rules_df.join(F.broadcast(counts), "rule_id", "left")
        .select("rule_id", "target_table", "severity",
                F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches"))
    )


def house_column_types(spark: SparkSession, base: str) -> DataFrame:
    """Each houses column as numeric, categorical or unused, by type alone."""
    return prof.column_kinds(read_table(spark, base, "houses"))


def table_overview(spark: SparkSession, base: str) -> DataFrame:
    """Position, name and type of every houses column, with the row count."""
    return prof.table_overview(read_table(spark, base, "houses"))


LABEL_TOTALS_SQL = "SELECT sentiment, COUNT(*) AS total FROM reviews GROUP BY sentiment ORDER BY sentiment"


def label_totals_sql(spark: SparkSession, base: str, sql: str = LABEL_TOTALS_SQL) -> DataFrame:
    """Caller-supplied SQL over the reviews view; by default counts per raw label."""
    return prof.run_query(spark, sql, {"reviews": read_table(spark, base, "reviews")})


DESCRIBE_REVIEW_LENGTH_SQL = """
SELECT count(*) AS count, avg(length(text)) AS mean, stddev_samp(length(text)) AS std,
       min(length(text)) AS min, quantile_cont(length(text), 0.25) AS q1,
       quantile_cont(length(text), 0.5) AS median, quantile_cont(length(text), 0.75) AS q3,
       max(length(text)) AS max
FROM reviews WHERE text IS NOT NULL"""


def describe_review_length(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of raw review length in characters."""
    return prof.describe_length(read_table(spark, base, "reviews"), "text")


PREPARE_REVIEW_ML_DATA_SQL = "SELECT sentiment, text FROM reviews WHERE sentiment IS NOT NULL AND text IS NOT NULL"


def prepare_review_ml_data(spark: SparkSession, base: str) -> DataFrame:
    """Reviews for learning: title dropped, then rows with a null label or text removed.
    The number of removed rows is logged."""
    prepared = prepare_review_ml(spark, base)
    logging.getLogger(__name__).info("Removed %d reviews without a label or text", prepared.removed())
    return prepared.frame


def prepare_review_ml(spark: SparkSession, base: str) -> prof.PreparedData:
    return prof.prepare_ml_data(read_table(spark, base, "reviews"), target="sentiment", drop_cols=["title"])
