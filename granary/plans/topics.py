"""Topic jobs over ``airline_posts``: the clauses of the best- and worst-rated
airlines' posts, each side's vocabulary and count vectors, and a three-topic
LDA model per side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import topics as TP
from granary.plans.posts import SCORED_POSTS_CTE, extreme_airline_posts_frame
from granary.session import cut_lineage, fresh_work_dir
from granary.sources.files import write_csv

WS = "[ \\t\\n\\v\\f\\r]"
# DuckDB: clauses of the extreme airlines' posts, one row per clause.
_CLAUSES_CTE = SCORED_POSTS_CTE + f""",
ext AS MATERIALIZED (SELECT row_number() OVER () AS rid, s.side, p.tweet_id, p.text
                     FROM scored p JOIN sides s ON p.airline = s.airline),
parts AS (SELECT rid, side, tweet_id, CASE WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[]
                                      ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS cl
          FROM ext),
clauses AS (
  SELECT rid, side, tweet_id, (generate_subscripts(cl, 1) - 1)::INTEGER AS clause_no, unnest(cl) AS clause
  FROM parts),
docs AS (
  SELECT rid, side, tweet_id, clause_no,
         list_filter(regexp_split_to_array(lower(clause), '{WS}'),
                     lambda w: length(w) >= 4 AND regexp_full_match(w, '\\p{{L}}+')) AS tokens
  FROM clauses),
counts AS (SELECT side, term, count(*)::BIGINT AS term_count
           FROM (SELECT side, unnest(tokens) AS term FROM docs) GROUP BY side, term),
vocab AS (SELECT side, term, (rk - 20)::INTEGER AS term_id, term_count FROM (
            SELECT *, row_number() OVER (PARTITION BY side ORDER BY term_count DESC, term) - 1 AS rk FROM counts)
          WHERE rk >= 20)
"""

POST_CLAUSE_TOKENS_SQL = "WITH " + _CLAUSES_CTE + "SELECT side, tweet_id, clause_no, tokens FROM docs"
TOPIC_VOCABULARY_SQL = "WITH " + _CLAUSES_CTE + "SELECT side, term, term_id, term_count FROM vocab"
CLAUSE_COUNT_VECTORS_SQL = "WITH " + _CLAUSES_CTE + """
SELECT d.side, d.tweet_id, d.clause_no, v.term_id, count(*)::BIGINT AS count
FROM (SELECT rid, side, tweet_id, clause_no, unnest(tokens) AS term FROM docs) d
JOIN vocab v ON v.side = d.side AND v.term = d.term
GROUP BY d.rid, d.side, d.tweet_id, d.clause_no, v.term_id
"""


def clause_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return TP.clause_documents(extreme_airline_posts_frame(spark, base_dir), keep=("side", "airline", "tweet_id"))


def post_clause_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma clauses of the best and worst airline's posts, tokenized for topics."""
    return clause_docs(spark, base_dir).select("side", "tweet_id", "clause_no", "tokens")


def topic_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each side's vocabulary after dropping its 20 most frequent terms."""
    return TP.build_vocabulary(clause_docs(spark, base_dir)).select("side", "term", "term_id", "term_count")


def clause_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form term counts of every clause against its side's vocabulary."""
    docs = clause_docs(spark, base_dir)
    docs = cut_lineage(docs)
    return TP.count_vectors_long(docs, TP.build_vocabulary(docs))


def extreme_topics_job(spark: SparkSession, posts_by_side: DataFrame, out_dir: str, k: int = 3,
                       max_iter: int = 10, n_terms: int = 10, seed: int = 104729) -> DataFrame:
    """Fit one LDA model per side over its clause documents and write each
    side's topics as header CSV under ``out_dir/<side>``.  Returns
    ``side, airline, topic, rank, term, weight``."""
    if posts_by_side.select("side").limit(1).count() == 0:
        raise ValueError("no airline has a mean score, so there is no best or worst side to model")
    topics = TP.extreme_group_topics(posts_by_side, k=k, max_iter=max_iter, n_terms=n_terms, seed=seed)
    for side in [r["side"] for r in topics.select("side").distinct().collect()]:
        write_csv(topics.where(F.col("side") == side), f"{out_dir}/{side}")
    return topics


def airline_extreme_topics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: three topics for the best- and for the worst-rated airline."""
    return extreme_topics_job(spark, extreme_airline_posts_frame(spark, base_dir),
                              out_dir or fresh_work_dir(spark, "airline_topics"))
