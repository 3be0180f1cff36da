"""Jobs over the ``airline_posts`` table: selection, scores, best and worst
airlines, cleaning and tokenizing, label statistics and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import classify as C
from granary.operators import posts as P
from granary.operators.similar import similar_texts
from granary.operators.tfidf import tf_idf
from granary.sources.tables import read_table

# DuckDB building blocks shared by the oracle queries below.
PUNCT_SQL = "'!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~'"
SCORE_SQL = ("CASE airline_sentiment WHEN 'negative' THEN 1.0 WHEN 'neutral' THEN 2.5 WHEN 'positive' THEN 5.0 "
             "ELSE TRY_CAST(airline_sentiment AS DOUBLE) END")
SCORED_POSTS_CTE = f"""
scored AS (SELECT tweet_id, airline, {SCORE_SQL} AS score, text FROM airline_posts WHERE text IS NOT NULL),
means AS (SELECT airline, avg(score) AS mean_score, count(score)::BIGINT AS n FROM scored GROUP BY airline),
sides AS (
  (SELECT 'best' AS side, airline, mean_score FROM means WHERE mean_score IS NOT NULL
   ORDER BY mean_score DESC, airline LIMIT 1)
  UNION ALL
  (SELECT 'worst' AS side, airline, mean_score FROM means WHERE mean_score IS NOT NULL
   ORDER BY mean_score ASC, airline LIMIT 1)
)
"""

LABELED_POSTS_SQL = "SELECT tweet_id, airline, airline_sentiment, text FROM airline_posts WHERE text IS NOT NULL"
POST_SENTIMENT_SCORES_SQL = "WITH " + SCORED_POSTS_CTE + "SELECT tweet_id, airline, score FROM scored"
AIRLINE_MEAN_SCORES_SQL = "WITH " + SCORED_POSTS_CTE + "SELECT airline, mean_score, n FROM means"
BEST_WORST_AIRLINES_SQL = "WITH " + SCORED_POSTS_CTE + "SELECT side, airline, mean_score FROM sides"
EXTREME_AIRLINE_POSTS_SQL = "WITH " + SCORED_POSTS_CTE + """
SELECT s.side, p.tweet_id, p.airline, p.score, p.text FROM scored p JOIN sides s ON p.airline = s.airline
"""
CLEAN_POST_TEXT_SQL = (f"SELECT tweet_id, translate(text, {PUNCT_SQL}, '') AS clean_text "
                       "FROM airline_posts WHERE text IS NOT NULL")
WS = "[ \\t\\n\\v\\f\\r]"
POST_WHITESPACE_TOKENS_SQL = f"""
WITH c AS (SELECT tweet_id, lower(translate(text, {PUNCT_SQL}, '')) AS s FROM airline_posts WHERE text IS NOT NULL)
SELECT tweet_id, CASE WHEN regexp_full_match(s, '{WS}+') THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(regexp_replace(s, '{WS}+$', ''), '{WS}') END AS tokens
FROM c
"""
SENTIMENT_LABEL_INDEX_SQL = """
WITH c AS (SELECT airline_sentiment AS label, count(*)::BIGINT AS n FROM airline_posts WHERE text IS NOT NULL
           GROUP BY 1)
SELECT label, (row_number() OVER (ORDER BY n DESC, label) - 1)::DOUBLE AS label_index, n FROM c
"""
GOLD_CONFUSION_MATRIX_SQL = """
SELECT airline_sentiment_gold AS gold, airline_sentiment AS crowd, count(*)::BIGINT AS n
FROM airline_posts WHERE airline_sentiment_gold IS NOT NULL GROUP BY 1, 2
"""
GOLD_LABEL_METRICS_SQL = """
WITH conf AS (SELECT airline_sentiment_gold AS t, airline_sentiment AS p, count(*) AS c
              FROM airline_posts WHERE airline_sentiment_gold IS NOT NULL GROUP BY 1, 2),
truth AS (SELECT t, sum(c) AS actual, sum(CASE WHEN t = p THEN c ELSE 0 END) AS tp FROM conf GROUP BY t),
pred AS (SELECT p AS t, sum(c) AS predicted FROM conf GROUP BY p),
pc AS (SELECT truth.t, actual, tp,
              CASE WHEN coalesce(predicted, 0) > 0 THEN tp / predicted ELSE 0.0 END AS pr,
              tp / actual AS rc
       FROM truth LEFT JOIN pred ON truth.t = pred.t)
SELECT sum(actual)::BIGINT AS n, sum(tp) / sum(actual) AS accuracy,
       sum(pr * actual) / sum(actual) AS weighted_precision,
       sum(rc * actual) / sum(actual) AS weighted_recall,
       sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END * actual) / sum(actual) AS weighted_f1
FROM pc
"""
# Side of a key under the 4:1 split with seed 104729: md5 of 'seed:key', first 13 hex digits as a fraction.
SPLIT_SIDE_SQL = ("CASE WHEN ('0x' || substr(md5('104729:' || CAST(tweet_id AS VARCHAR)), 1, 13))::BIGINT "
                  "/ 4503599627370496.0 < 0.8 THEN 'train' ELSE 'test' END")
TRAIN_TEST_SPLIT_SQL = f"SELECT tweet_id, {SPLIT_SIDE_SQL} AS split FROM airline_posts WHERE text IS NOT NULL"
DATASET_COUNTS_SQL = f"""
WITH s AS (SELECT text, {SPLIT_SIDE_SQL} AS side FROM airline_posts)
SELECT count(*)::BIGINT AS raw_rows, count(text)::BIGINT AS nonnull_rows,
       count_if(text IS NOT NULL AND side = 'train')::BIGINT AS train_rows,
       count_if(text IS NOT NULL AND side = 'test')::BIGINT AS test_rows
FROM s
"""
POST_TF_IDF_SQL = f"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, tweet_id,
         regexp_split_to_array(lower(translate(text, {PUNCT_SQL}, '')), '{WS}') AS toks
  FROM airline_posts WHERE text IS NOT NULL),
t AS (SELECT doc, tweet_id, unnest(toks) AS term FROM docs),
tf AS (SELECT doc, tweet_id, term, count(*)::BIGINT AS tf FROM t WHERE term <> '' GROUP BY ALL),
dfreq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs)
SELECT tweet_id, tf.term, tf, ln((n + 1.0) / (df + 1.0)) AS idf, tf * ln((n + 1.0) / (df + 1.0)) AS weight
FROM tf JOIN dfreq USING (term), n
"""
SIMILAR_POSTS_SQL = f"""
WITH docs AS MATERIALIZED (
  SELECT text, regexp_split_to_array(lower(translate(text, {PUNCT_SQL}, '')), '{WS}') AS toks
  FROM (SELECT DISTINCT text FROM airline_posts WHERE text IS NOT NULL)),
t AS (SELECT text, unnest(toks) AS term FROM docs),
tf AS (SELECT text, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY ALL),
dfreq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT text, term, tf * ln(((SELECT count(*) FROM docs) + 1.0) / (df + 1.0)) AS w FROM tf JOIN dfreq USING (term)),
unit AS MATERIALIZED (SELECT text, term, w / sqrt(sum(w * w) OVER (PARTITION BY text)) AS w FROM w WHERE w > 0)
SELECT a.text AS text_a, b.text AS text_b, sum(a.w * b.w) AS similarity
FROM unit a JOIN unit b ON a.term = b.term AND a.text < b.text GROUP BY ALL HAVING sum(a.w * b.w) >= 0.4
"""


def airline_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airline_posts")


def labeled_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with text: tweet_id, airline, airline_sentiment, text."""
    return P.select_labeled_text(airline_posts(spark, base_dir))


def scored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.with_label_score(P.select_labeled_text(airline_posts(spark, base_dir)))


def post_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric score of each labelled post."""
    return scored_posts(spark, base_dir).select("tweet_id", "airline", "score")


def airline_mean_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment score per airline."""
    return P.group_mean_score(scored_posts(spark, base_dir))


def best_worst_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airlines with the highest and the lowest mean score."""
    return P.extreme_groups(P.group_mean_score(scored_posts(spark, base_dir)))


def extreme_airline_posts_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scored_posts(spark, base_dir)
    sides = P.extreme_groups(P.group_mean_score(scored))
    return P.rows_of_extreme_groups(scored, sides)


def extreme_airline_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of the best and worst airline, tagged by side."""
    return extreme_airline_posts_frame(spark, base_dir).select("side", "tweet_id", "airline", "score", "text")


def clean_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post text with ASCII punctuation deleted."""
    posts = airline_posts(spark, base_dir).where(F.col("text").isNotNull())
    return P.clean_text(posts).select("tweet_id", "clean_text")


def post_whitespace_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, lower-cased posts split at each whitespace character."""
    posts = airline_posts(spark, base_dir).where(F.col("text").isNotNull())
    return P.whitespace_tokens(posts).select("tweet_id", "tokens")


def sentiment_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment labels numbered by frequency."""
    posts = airline_posts(spark, base_dir).where(F.col("text").isNotNull())
    return C.label_index(posts, "airline_sentiment")


def gold_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of gold label against crowd label."""
    posts = airline_posts(spark, base_dir).where(F.col("airline_sentiment_gold").isNotNull())
    return C.confusion_matrix(posts, "airline_sentiment_gold", "airline_sentiment", "gold", "crowd")


def gold_label_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the crowd label with the gold label."""
    posts = airline_posts(spark, base_dir).where(F.col("airline_sentiment_gold").isNotNull())
    return C.classification_metrics(posts, "airline_sentiment_gold", "airline_sentiment")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test side of every post with text (4:1, seed 104729, by tweet_id)."""
    posts = airline_posts(spark, base_dir).where(F.col("text").isNotNull())
    return posts.select("tweet_id", C.split_side("tweet_id").alias("split"))


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw, non-null, train and test row counts."""
    return C.dataset_counts(airline_posts(spark, base_dir))


def post_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every term in every labelled post, in long form."""
    posts = airline_posts(spark, base_dir).where(F.col("text").isNotNull())
    return tf_idf(posts, "tweet_id", C.term_tokens("text"))


def similar_posts(spark: SparkSession, base_dir: str, min_similarity: float = 0.4) -> DataFrame:
    """Pairs of posts that say much the same, by the rare words they share."""
    return similar_texts(airline_posts(spark, base_dir), C.term_tokens("text"), min_similarity=min_similarity)
