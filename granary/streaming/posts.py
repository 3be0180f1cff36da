"""Structured Streaming of posts: read a post feed, keep English posts that
mention a keyword, score their sentences and publish one message per post.

Filtering is a per-row expression.  Scoring joins each micro-batch with the
word lexicon, and a replayed micro-batch overwrites its own output, so a
restarted query neither loses nor repeats posts.  On a cluster the sink can be
Kafka (``sink_format="kafka"``, needs the Spark Kafka connector).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from granary.functions.text import lexicon_tokens, mentions_any, split_on_space
from granary.operators.lexicon import text_score_table
from granary.operators.posts import filter_keywords, filter_language
from granary.operators.sentiment import sentence_scores

DEFAULT_KEYWORDS = ("flight",)


def post_source(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over files arriving in ``path`` (oldest first), which
    may be a pattern."""
    reader = spark.readStream.schema(schema).format(file_format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_post_source(spark: SparkSession, servers: str, topic: str, schema: T.StructType,
                      starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A streaming frame of posts published to a Kafka topic as JSON values
    (needs the Spark Kafka connector on the classpath); columns follow ``schema``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.from_json(F.col("value").cast("string"), schema).alias("post")).select("post.*")


def filter_posts(df: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS, lang: str = "en",
                 text: str = "text", lang_col: str = "lang") -> DataFrame:
    """Posts whose language tag is exactly ``lang`` and that contain a keyword
    as a whole, case-insensitive token; adds ``words`` (split at single spaces)."""
    kept = filter_keywords(filter_language(df, lang_col, lang), text, tuple(keywords))
    return kept.withColumn("words", split_on_space(text))


def read_post_stream(spark: SparkSession, source: str, schema: T.StructType,
                     keywords: Iterable[str] = DEFAULT_KEYWORDS, lang: str = "en", glob: str | None = None,
                     file_format: str = "parquet") -> DataFrame:
    """Streaming posts filtered by language and keywords, with their words."""
    return filter_posts(post_source(spark, source, schema, file_format, glob), keywords, lang)


def start_scoring(stream: DataFrame, words: DataFrame, render: Callable[[DataFrame], DataFrame], sink: str,
                  checkpoint: str, trigger: dict | None = None, sink_format: str = "parquet",
                  options: dict[str, str] | None = None) -> StreamingQuery:
    """Score the sentences of a post stream and write what ``render`` makes of it.

    ``render`` gets post_id, received_at and scores of one micro-batch in
    received_at order.  Files go to ``sink/batch_id=<n>``; for Kafka the
    servers and the topic are given in ``options``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = sentence_scores(batch.select("post_id", "received_at", "text"), words)
        writer = render(scored.orderBy("received_at", "post_id")).write.format(sink_format).options(**(options or {}))
        if sink_format == "kafka":
            writer.save()
        else:
            writer.mode("overwrite").save(f"{sink}/batch_id={batch_id}")

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(write_batch).start())


def start_keyword_trend(stream: DataFrame, words: DataFrame, keywords: Iterable[str], sink: str, checkpoint: str,
                        lang: str = "en", trigger: dict | None = None) -> StreamingQuery:
    """Follow how often posts mention each keyword and how positive they are.

    The stream's state holds the earliest delivery of every post.  Each
    micro-batch writes the posts whose deliveries it brought to
    ``sink/batch_id=<n>``, as they are known by then: post_id, hour (of
    created_at, in UTC), keywords (none if the post does not count) and score.
    A delivery that turns out to be earlier than the known one thus replaces
    what was written before; ``keyword_trend`` reads the latest state.
    """
    tokens = lexicon_tokens("text")
    mentioned = F.filter(F.array(*[F.when(mentions_any(tokens, [k]), F.lit(k)) for k in keywords]),
                         lambda k: k.isNotNull())
    counted = F.when(F.col("lang") == lang, mentioned).otherwise(F.array().cast("array<string>"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    posts = stream.select("post_id", "received_at", "text", hour.alias("hour"), counted.alias("keywords"))
    # Only texts that will be scored are kept in the state.
    text = F.when(F.size("keywords") > 0, F.col("text")).alias("text")
    first = posts.groupBy("post_id").agg(F.min_by(F.struct("hour", "keywords", text), "received_at").alias("post"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("post_id", "post.*").persist()
        scores = text_score_table(changed.where("text is not null"), ["post_id"], "text", words)
        (changed.drop("text").join(scores, "post_id", "left")
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
        changed.unpersist()

    return (first.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(write_batch).start())


def keyword_trend(spark: SparkSession, sink: str) -> DataFrame:
    """``hour, keyword, n, mean_score`` from what ``start_keyword_trend`` has written so far."""
    schema = "post_id bigint, hour timestamp, keywords array<string>, score int, batch_id bigint"
    latest = (spark.read.schema(schema).parquet(sink).groupBy("post_id")
              .agg(F.max_by(F.struct("hour", "keywords", "score"), "batch_id").alias("post")))
    return (latest.select("post.hour", F.explode("post.keywords").alias("keyword"), "post.score")
            .groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")))


def drain(stream: DataFrame, sink: str, checkpoint: str, sink_format: str = "parquet") -> DataFrame:
    """Run a streaming frame over everything available now into a file sink
    and return the sink as a batch frame."""
    spark = stream.sparkSession
    query = (stream.writeStream.outputMode("append").format(sink_format)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.schema(stream.schema).format(sink_format).load(sink)
