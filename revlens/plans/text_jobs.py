"""Review text jobs: cleaning, word statistics, samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import clean_text
from revlens.operators import words as wd
from revlens.operators.sampling import mark_test_rows, sample_rows
from revlens.sources.tables import read_table, spread

SEED = 42
REVIEW_COLUMNS = ["sentiment", "title", "text"]

# Cleaning stated in DuckDB's regular expressions (RE2), for the tests.
_WS = r"\t-\r\x1c-\x20\x85\p{Z}"
_WORD = r"\p{L}\p{N}_"


def clean_sql(col: str, keep_tags: bool = False) -> str:
    tail = f"[^{_WORD}]+" if keep_tags else f"[{_WORD}]+"
    c = f"lower({col})"
    c = f"regexp_replace({c}, 'http[^{_WS}]+', '', 'g')"
    c = f"regexp_replace({c}, '@{tail}', '', 'g')"
    c = f"regexp_replace({c}, '#{tail}', '', 'g')"
    c = f"regexp_replace({c}, '[^a-z]+', ' ', 'g')"
    return f"trim({c})"


def label_column(sentiment="sentiment"):
    """Raw label 1 -> negative, 2 -> positive; anything else null."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return F.when(s == 1, "negative").when(s == 2, "positive")


LABEL_SQL = "CASE sentiment WHEN 1 THEN 'negative' WHEN 2 THEN 'positive' END"


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a text and a label of 1 or 2, with ``label`` and ``clean``."""
    return (spread(reviews.where(F.col("text").isNotNull() & F.col("sentiment").isin(1, 2)))
            .withColumn("label", label_column())
            .withColumn("clean", clean_text("text")))


CLEAN_REVIEW_TEXTS_SQL = f"SELECT sentiment, title, text, {clean_sql('text')} AS clean FROM reviews"
CLEAN_TEXTS_KEEP_TAGS_SQL = f"SELECT sentiment, title, text, {clean_sql('text', True)} AS clean FROM reviews"
CLEAN_DOCUMENTS_SQL = f"SELECT doc_id, {clean_sql('text')} AS clean FROM documents"


def clean_review_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every review with its cleaned text."""
    return spread(read_table(spark, base, "reviews")).withColumn("clean", clean_text("text"))


def clean_texts_keep_tags(spark: SparkSession, base: str) -> DataFrame:
    """Every review cleaned so that mention and hashtag words survive."""
    return spread(read_table(spark, base, "reviews")).withColumn("clean", clean_text("text", keep_tags=True))


def clean_documents(spark: SparkSession, base: str) -> DataFrame:
    """The review cleaning applied to the shared multilingual documents."""
    return spread(read_table(spark, base, "documents")).select("doc_id", clean_text("text").alias("clean"))


DISTINCT_REVIEW_WORDS_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, {clean_sql('text')} AS clean FROM reviews WHERE text IS NOT NULL),
     w AS (SELECT rid, unnest(regexp_extract_all(clean, '[a-z]+')) AS word FROM c)
SELECT word, count(*) AS n_occurrences, count(DISTINCT rid) AS n_reviews FROM w GROUP BY word"""


def distinct_review_words(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct cleaned word with total occurrences and reviews containing it."""
    reviews = spread(read_table(spark, base, "reviews")).withColumn("clean", clean_text("text"))
    return wd.word_occurrences(reviews, "clean")


TOP_WORDS_BY_LABEL_SQL = f"""
WITH c AS (SELECT {LABEL_SQL} AS label, {clean_sql('text')} AS clean
           FROM reviews WHERE text IS NOT NULL AND sentiment IN (1, 2)),
     w AS (SELECT label, unnest(regexp_extract_all(clean, '[a-z]+')) AS word FROM c),
     n AS (SELECT label, word, count(*) AS n FROM w GROUP BY label, word),
     r AS (SELECT label, row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS rank, word, n FROM n)
SELECT label, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 100"""


def top_words_by_label(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent cleaned words of each sentiment class."""
    return wd.top_words(labelled_reviews(read_table(spark, base, "reviews")), "clean", "label", 100)


#: Words that a word cloud leaves out.
CLOUD_STOP_WORDS = "a an and are be but for i in is it my of on or that the they this to was we with you".split()

WORD_CLOUD_FREQUENCIES_SQL = f"""
WITH c AS (SELECT {LABEL_SQL} AS label, regexp_extract_all({clean_sql('text')}, '[a-z]+') AS w
           FROM reviews WHERE text IS NOT NULL AND sentiment IN (1, 2)),
stop AS (SELECT unnest({CLOUD_STOP_WORDS!r}) AS word),
words AS (SELECT label, word FROM (SELECT label, unnest(w) AS word FROM c) WHERE word NOT IN (SELECT word FROM stop)),
known AS (SELECT DISTINCT label, word FROM words),
base AS (SELECT k.label, k.word, coalesce(s.word, k.word) AS base
         FROM known k LEFT JOIN known s
           ON k.label = s.label AND k.word = s.word || 's' AND NOT k.word LIKE '%ss'),
single AS (SELECT label, base AS word, count(*) AS n FROM words JOIN base USING (label, word) GROUP BY ALL),
total AS (SELECT label, sum(n) AS total FROM single GROUP BY label),
next AS (SELECT label, unnest(list_transform(range(1, len(w)), lambda i: {{'a': w[i], 'b': w[i + 1]}})) AS p FROM c),
pair AS (SELECT next.label, x.base AS a, y.base AS b, count(*)::DOUBLE AS n
         FROM next JOIN base x ON next.label = x.label AND p.a = x.word JOIN base y ON next.label = y.label AND p.b = y.word
         WHERE x.base <> y.base GROUP BY ALL),
cells AS (SELECT pair.*, x.n::DOUBLE AS na, y.n::DOUBLE AS nb, total::DOUBLE AS t
          FROM pair JOIN single x ON pair.label = x.label AND a = x.word
          JOIN single y ON pair.label = y.label AND b = y.word JOIN total ON pair.label = total.label),
usual AS (SELECT label, a, b, n::BIGINT AS n FROM cells WHERE n > na * nb / t AND 2 * list_sum(list_transform(
            [[n, na * nb / t], [na - n, na * (t - nb) / t], [nb - n, (t - na) * nb / t],
             [t - na - nb + n, (t - na) * (t - nb) / t]],
            lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)) > 30),
left_over AS (SELECT label, word AS entry, sum(n) AS n FROM (
                SELECT * FROM single UNION ALL SELECT label, a, -n FROM usual UNION ALL SELECT label, b, -n FROM usual)
              GROUP BY ALL),
entries AS (SELECT * FROM left_over UNION ALL SELECT label, a || ' ' || b, n FROM usual),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, entry) AS rank FROM entries WHERE n > 0)
SELECT label, rank::INTEGER AS rank, entry, n::BIGINT AS n, n / max(n) OVER (PARTITION BY label) AS weight
FROM ranked WHERE rank <= 100"""


def word_cloud_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Per sentiment class, the words and word pairs that a word cloud of the cleaned reviews is
    drawn from, with their relative weights."""
    return wd.cloud_weights(labelled_reviews(read_table(spark, base, "reviews")), "clean", "label", CLOUD_STOP_WORDS)


MEAN_CLEAN_LENGTH_BY_LABEL_SQL = f"""
SELECT {LABEL_SQL} AS label, count(*) AS n, avg(length({clean_sql('text')})) AS mean_length
FROM reviews WHERE text IS NOT NULL AND sentiment IN (1, 2) GROUP BY 1"""


def mean_clean_length_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Mean cleaned-text length per sentiment class."""
    rows = labelled_reviews(read_table(spark, base, "reviews"))
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(F.length("clean")).cast("double").alias("mean_length"))


def sample_reviews(spark: SparkSession, base: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """A repeatable sample of ``n`` reviews without replacement (monitoring reference)."""
    return sample_rows(read_table(spark, base, "reviews"), n, seed, REVIEW_COLUMNS)


def split_reviews_train_test(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Every review flagged ``is_test`` (about 20 %) from the seed and its content."""
    return mark_test_rows(read_table(spark, base, "reviews"), seed, REVIEW_COLUMNS)
