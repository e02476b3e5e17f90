"""Request-log jobs: validation, the production corpus and model-free statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import clean_text, words
from revlens.operators import drift, requests as rq
from revlens.operators.words import top_words
from revlens.session import fresh_dir
from revlens.sources.tables import read_table, write_table

# The production corpus stated in DuckDB SQL, for the tests.
CURRENT_TEXTS_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM score_requests
        WHERE endpoint IN ('/predict', '/predict_batch') ORDER BY request_id),
valid AS (SELECT * FROM req
          WHERE (endpoint = '/predict' AND text IS NOT NULL)
             OR (endpoint = '/predict_batch' AND texts IS NOT NULL AND list_count(texts) = len(texts))),
current_texts AS (
  SELECT request_id, 0 AS position, received_at, logged_at, client_id, endpoint, text
  FROM valid WHERE endpoint = '/predict'
  UNION ALL
  SELECT request_id, (generate_subscripts(texts, 1) - 1)::INTEGER AS position, received_at, logged_at,
         client_id, endpoint, unnest(texts) AS text
  FROM valid WHERE endpoint = '/predict_batch')"""


def requests_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_requests")


def current_texts_of(spark: SparkSession, base: str) -> DataFrame:
    return rq.current_texts(requests_log(spark, base))


VALIDATE_SCORE_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM score_requests
             WHERE endpoint IN ('/predict', '/predict_batch') ORDER BY request_id),
r AS (SELECT request_id, endpoint, CASE
        WHEN endpoint = '/predict' AND text IS NULL THEN 'missing_text'
        WHEN endpoint = '/predict_batch' AND texts IS NULL THEN 'missing_texts'
        WHEN endpoint = '/predict_batch' AND list_count(texts) < len(texts) THEN 'null_element' END AS reason,
        texts FROM req)
SELECT request_id, endpoint, reason IS NULL AS valid, reason,
       (CASE WHEN reason IS NOT NULL THEN 0 WHEN endpoint = '/predict' THEN 1 ELSE len(texts) END)::INTEGER AS n_texts
FROM r"""


def validate_score_requests(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Each scoring request once, valid or not with the reason; rejected requests are
    written to a new quarantine table."""
    validated = rq.validate_requests(requests_log(spark, base))
    path = quarantine_path or fresh_dir(spark, "quarantine", "score_requests")
    write_table(validated.where(~F.col("valid")), path)
    return validated.select("request_id", "endpoint", "valid", "reason", "n_texts")


CURRENT_TEXTS_SQL = f"WITH {CURRENT_TEXTS_CTE} SELECT * FROM current_texts"


def current_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every text of every valid scoring request, one row per text."""
    return current_texts_of(spark, base)


BATCH_REQUEST_TOTALS_SQL = f"""
WITH {CURRENT_TEXTS_CTE}
SELECT request_id, received_at, client_id, len(texts)::BIGINT AS total,
       coalesce(list_sum(list_transform(texts, lambda t: length(t))), 0)::BIGINT AS chars
FROM valid WHERE endpoint = '/predict_batch'"""


def batch_request_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per valid batch request: number of texts and their total raw length."""
    return rq.batch_totals(requests_log(spark, base))


REQUEST_LENGTH_BY_CLIENT_SQL = f"""
WITH {CURRENT_TEXTS_CTE}
SELECT client_id, count(*) AS total, round(avg(length(text)), 2) AS mean,
       min(length(text)) AS min, max(length(text)) AS max
FROM current_texts GROUP BY client_id"""


def request_length_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Raw text length statistics per calling client (null is a client)."""
    texts = rq.current_lengths(requests_log(spark, base))
    return texts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total"), F.round(F.avg("length"), 2).alias("mean"),
        F.min("length").alias("min"), F.max("length").alias("max"))


def approx_length_quartiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of raw text length per endpoint (rank error n / accuracy)."""
    texts = rq.current_lengths(requests_log(spark, base))
    q = F.percentile_approx("length", [0.25, 0.5, 0.75], accuracy)
    return texts.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "endpoint", "n", F.col("q")[0].cast("long").alias("q1"), F.col("q")[1].cast("long").alias("median"),
        F.col("q")[2].cast("long").alias("q3"))


def day_start(ts: str = "received_at"):
    """Midnight UTC of the timestamp's day (the session time zone is UTC)."""
    return F.window(ts, "1 day").start


def approx_daily_distinct_words(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of request time: exact number of texts and a HyperLogLog estimate
    of distinct cleaned words (relative standard deviation ``rsd``)."""
    texts = current_texts_of(spark, base).select(day_start().alias("window_start"),
                                                 words(clean_text("text")).alias("w"))
    exploded = texts.select("window_start", F.posexplode_outer("w").alias("pos", "word"))
    return exploded.groupBy("window_start").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_texts"),
        F.approx_count_distinct("word", rsd).cast("long").alias("n_words_approx"))


def approx_top_request_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent cleaned words per UTC day of request time.  Counts are
    exact (partial aggregation before the shuffle); the window keeps only each
    partition's top ``k`` per day before ranking."""
    texts = current_texts_of(spark, base).select(day_start().alias("window_start"),
                                                 clean_text("text").alias("clean"))
    top = top_words(texts, "clean", "window_start", k)
    return top.select("window_start", "word", F.col("n").alias("n_approx"))


def unknown_words(current: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Current words (one-letter included) not in the vocabulary, with occurrences."""
    counts = (current.select(F.explode(words(clean_text("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences")))
    return counts.join(F.broadcast(vocabulary.select(F.col("term").alias("word"))), "word", "left_anti")


LENGTH_DRIFT_SQL = f"""
WITH {CURRENT_TEXTS_CTE},
r AS (SELECT avg(length(text))::DOUBLE AS ref_mean FROM reviews WHERE text IS NOT NULL),
c AS (SELECT avg(length(text))::DOUBLE AS cur_mean FROM current_texts)
SELECT ref_mean, cur_mean,
       CASE WHEN ref_mean > 0 THEN round(abs(cur_mean - ref_mean) / ref_mean * 100, 1) ELSE 0 END AS pct,
       CASE WHEN (CASE WHEN ref_mean > 0 THEN round(abs(cur_mean - ref_mean) / ref_mean * 100, 1) ELSE 0 END) > 20
            THEN 'alert' ELSE 'ok' END AS status
FROM r, c"""


def length_drift(spark: SparkSession, base: str) -> DataFrame:
    """Mean raw length of API texts against the reviews, with the 20 % alert."""
    return drift.length_drift(read_table(spark, base, "reviews"), rq.current_lengths(requests_log(spark, base)),
                              current_length="length")


DOCUMENT_CONVERSATION_LENGTH_DRIFT_SQL = """
WITH r AS (SELECT avg(length(text))::DOUBLE AS ref_mean FROM documents WHERE text IS NOT NULL),
c AS (SELECT avg(length(text))::DOUBLE AS cur_mean FROM conversations WHERE text IS NOT NULL)
SELECT ref_mean, cur_mean,
       CASE WHEN ref_mean > 0 THEN round(abs(cur_mean - ref_mean) / ref_mean * 100, 1) ELSE 0 END AS pct,
       CASE WHEN (CASE WHEN ref_mean > 0 THEN round(abs(cur_mean - ref_mean) / ref_mean * 100, 1) ELSE 0 END) > 20
            THEN 'alert' ELSE 'ok' END AS status
FROM r, c"""


def document_conversation_length_drift(spark: SparkSession, base: str) -> DataFrame:
    """Length drift with documents as reference and conversation turns as current."""
    return drift.length_drift(read_table(spark, base, "documents"), read_table(spark, base, "conversations"))
