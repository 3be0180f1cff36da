"""Post-stream jobs over ``post_stream`` and the ``lexicon_lines`` word lists.

The post table, one file or a folder of files, is read as a file stream, run
over everything available and landed in a fresh work folder; the returned
frame reads that landing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from granary.functions.text import normalize_words, split_on_space
from granary.operators import lexicon as L
from granary.operators import sentiment as S
from granary.session import cut_lineage, fresh_work_dir, table_path
from granary.sources.tables import SCHEMAS, read_table
from granary.streaming import posts as ST

# DuckDB building blocks for the oracle queries.
_LEXICON_CTE = """
lex AS (SELECT DISTINCT lower(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS word,
               CASE list_name WHEN 'positive-words.txt' THEN 'positive' WHEN 'negative-words.txt' THEN 'negative'
               END AS polarity
        FROM lexicon_lines),
words AS (SELECT word, polarity FROM lex WHERE word <> '' AND NOT starts_with(word, ';') AND polarity IS NOT NULL),
vals AS (SELECT word, max(CASE WHEN polarity = 'positive' THEN 1 ELSE -1 END) AS value FROM words GROUP BY word)
"""
_TOKEN_RE = "[\\p{L}\\p{Nd}'']+"
_KEPT_CTE = f"""
kept AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, post_id, text FROM post_stream
  WHERE lang = 'en' AND list_contains(regexp_extract_all(lower(text), '{_TOKEN_RE}'), 'flight'))
"""
_SENTENCE_CTE = _LEXICON_CTE + "," + _KEPT_CTE + f""",
sent AS (
  SELECT rid, post_id, list_filter(list_transform(string_split(regexp_replace(text, '([.!?])\\s+', '\\1' || chr(1), 'g'),
                                                                chr(1)),
                                                   lambda s: trim(s, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
                                    lambda s: s <> '') AS sentences
  FROM kept),
one AS (SELECT rid, post_id, unnest(sentences) AS sentence, generate_subscripts(sentences, 1) AS sno FROM sent),
tok AS (SELECT rid, sno, unnest(regexp_extract_all(lower(sentence), '{_TOKEN_RE}')) AS word FROM one),
sc AS (SELECT o.rid, o.sno, coalesce(sum(v.value), 0) AS score
       FROM one o LEFT JOIN tok t ON t.rid = o.rid AND t.sno = o.sno LEFT JOIN vals v ON v.word = t.word
       GROUP BY o.rid, o.sno),
cls AS (SELECT rid, sno, 2 + greatest(-2, least(2, score)) AS c FROM sc),
per AS (SELECT rid, list(CASE WHEN c <= 1 THEN 0 WHEN c = 2 THEN 3 ELSE 5 END ORDER BY sno) AS scores
        FROM cls GROUP BY rid),
scored AS (SELECT k.post_id, coalesce(p.scores, []::INTEGER[]) AS scores FROM kept k LEFT JOIN per p USING (rid))
"""

LEXICON_WORDS_SQL = "WITH " + _LEXICON_CTE + "SELECT word, polarity FROM words"
LEXICON_SCORES_SQL = "WITH " + _LEXICON_CTE + f""",
posts AS (SELECT DISTINCT post_id, received_at, text FROM post_stream),
tok AS (SELECT post_id, received_at, unnest(regexp_extract_all(lower(text), '{_TOKEN_RE}')) AS word FROM posts)
SELECT p.post_id, p.received_at, coalesce(sum(v.value), 0)::INTEGER AS score
FROM posts p LEFT JOIN tok t ON t.post_id = p.post_id AND t.received_at = p.received_at
LEFT JOIN vals v ON v.word = t.word
GROUP BY p.post_id, p.received_at
"""
NORMALIZED_POST_WORDS_SQL = """
WITH posts AS (SELECT DISTINCT post_id, received_at, text FROM post_stream),
s AS (SELECT post_id, received_at, regexp_replace(text, ' +$', '') AS t FROM posts)
SELECT post_id, received_at,
       list_filter(list_transform(CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ' ') END,
                                  lambda w: lower(w)), lambda w: regexp_full_match(w, '[a-z]+')) AS words
FROM s
"""
POST_STREAM_FILTER_SQL = "WITH " + _KEPT_CTE + """
SELECT post_id, text, CASE WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END AS words
FROM kept
"""
SENTENCE_SENTIMENT_SQL = "WITH " + _SENTENCE_CTE + "SELECT post_id, scores FROM scored"
SENTIMENT_MESSAGES_SQL = "WITH " + _SENTENCE_CTE + """
SELECT NULL::VARCHAR AS key, 'List(' || array_to_string(scores, ', ') || ')' AS value FROM scored
"""
PUBLISH_POST_SENTIMENT_SQL = SENTIMENT_MESSAGES_SQL

def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.lexicon_words(read_table(spark, base_dir, "lexicon_lines"))


def _post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table as a streaming frame.

    The path is a pattern that only the table matches: a file source accepts
    a single file no other way, and a folder's files all belong to it."""
    path = table_path(base_dir, "post_stream")
    return ST.post_source(spark, f"{path[:-1]}[{path[-1]}]", SCHEMAS["post_stream"])


def lexicon_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The opinion word lists, cleaned: one row per word and polarity."""
    return lexicon(spark, base_dir)


def lexicon_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive minus negative word occurrences of every delivered post."""
    posts = read_table(spark, base_dir, "post_stream")
    return L.text_score_table(posts, ["post_id", "received_at"], "text", lexicon(spark, base_dir))


def normalized_post_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's space-separated words, lower-cased, plain a-z words only."""
    posts = read_table(spark, base_dir, "post_stream").dropDuplicates(["post_id", "received_at"])
    return posts.select("post_id", "received_at", normalize_words(split_on_space("text")).alias("words"))


def _drain(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    work = fresh_work_dir(spark, purpose)
    return ST.drain(stream, f"{work}/out", f"{work}/checkpoint")


def post_stream_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts mentioning a keyword, with their words, over the whole stream."""
    kept = ST.filter_posts(_post_stream(spark, base_dir)).select("post_id", "text", "words")
    return _drain(spark, kept, "post_stream_filter")


def _score_all(spark: SparkSession, stream: DataFrame, words: DataFrame, render: Callable[[DataFrame], DataFrame],
               schema: str, purpose: str) -> DataFrame:
    work = fresh_work_dir(spark, purpose)
    query = ST.start_scoring(ST.filter_posts(stream), words, render, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    columns = [field.split()[0] for field in schema.split(", ")]
    return spark.read.schema(schema).parquet(f"{work}/out").select(*columns)


def _post_scores(scored: DataFrame) -> DataFrame:
    return scored.select("post_id", "scores")


def sentence_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/3/5 class of every sentence of each kept post."""
    return _score_all(spark, _post_stream(spark, base_dir), lexicon(spark, base_dir), _post_scores,
                      "post_id bigint, scores array<int>", "sentence_sentiment")


def sentence_sentiment_of_feed(spark: SparkSession, feed: str, lexicon_lines: DataFrame,
                               max_files_per_trigger: int = 200) -> DataFrame:
    """Sentence classes of the kept posts in a folder of files, by word lists of any size.

    The folder is read oldest file first, at most ``max_files_per_trigger``
    files in a micro-batch, so that a long feed is worked off in steps."""
    stream = ST.post_source(spark, feed, SCHEMAS["post_stream"], max_files_per_trigger=max_files_per_trigger)
    return _score_all(spark, stream, cut_lineage(L.lexicon_words(lexicon_lines)), _post_scores,
                      "post_id bigint, scores array<int>", "sentence_sentiment_of_feed")


def keyword_sentiment_by_hour(spark: SparkSession, feed: str, lexicon_lines: DataFrame, out_dir: str,
                              keywords: tuple[str, ...] = ("delay", "flight", "weather"),
                              max_files_per_trigger: int = 200) -> DataFrame:
    """Entry job: how many English posts mention each keyword per hour, and how positive they are.

    Reads the posts that have arrived in the folder ``feed`` since the last
    run with the same ``out_dir``, which holds the progress and the results,
    and returns the trend over all posts so far."""
    stream = ST.post_source(spark, feed, SCHEMAS["post_stream"], max_files_per_trigger=max_files_per_trigger)
    ST.start_keyword_trend(stream, cut_lineage(L.lexicon_words(lexicon_lines)), keywords, f"{out_dir}/posts",
                           f"{out_dir}/checkpoint").awaitTermination()
    return ST.keyword_trend(spark, f"{out_dir}/posts")


def sentiment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outbound message (null key, ``List(...)`` value) per kept post."""
    return _score_all(spark, _post_stream(spark, base_dir), lexicon(spark, base_dir), S.to_messages,
                      "key string, value string", "sentiment_messages")


def publish_post_sentiment_job(spark: SparkSession, stream: DataFrame, words: DataFrame, sink: str,
                               checkpoint: str, trigger: str = "5 seconds") -> DataFrame:
    """Publish messages for everything available, stop, and return what the sink holds."""
    query = ST.start_scoring(stream, words, S.to_messages, sink, checkpoint,
                             trigger={"processingTime": trigger}, sink_format="json")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("key string, value string").json(sink).select("key", "value")


def publish_post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry job: stream the posts, score sentences and publish one message per kept post."""
    work = fresh_work_dir(spark, "publish_post_sentiment")
    return publish_post_sentiment_job(spark, ST.filter_posts(_post_stream(spark, base_dir)), lexicon(spark, base_dir),
                                      f"{work}/messages", f"{work}/checkpoint")
