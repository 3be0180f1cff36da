"""Word statistics over text columns: counts, top-k, per-group top-k and
bounded-memory approximations.

Words follow the classic word-count rules (see ``granary.functions.text``):
lower-case, 24 punctuation marks become spaces, split on whitespace, keep
tokens of at least six code points, drop ten stop words.

All counting is ``explode`` + ``groupBy().count()``, so Spark runs a partial
(map-side) aggregation before the shuffle; the top-k steps compile to
``TakeOrderedAndProject`` or to a window with a partial group limit, so no
task ever holds more than a bounded number of candidates per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.text import LONG_STOP_WORDS, is_counted_word, raw_words, tokenize_words


def word_occurrences(df: DataFrame, text: str | Column, min_len: int = 6,
                     stop_words: Sequence[str] = LONG_STOP_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per counted word occurrence, with ``keep`` columns carried along.

    The split array is exploded before filtering so the length and stop-word
    tests run as ordinary (code-generated) predicates rather than lambdas.
    """
    exploded = df.select(*keep, F.explode(raw_words(text)).alias("word"))
    return exploded.where(is_counted_word(F.col("word"), min_len, stop_words))


def line_tokens(df: DataFrame, key: str, text: str, min_len: int = 6,
                stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """Each row's counted words in order (repeats kept; empty array when none)."""
    return df.select(key, tokenize_words(text, min_len, stop_words).alias("tokens"))


def word_counts(df: DataFrame, text: str, min_len: int = 6,
                stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """``word, n``: occurrences of every counted word."""
    return word_occurrences(df, text, min_len, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_counts(counts: DataFrame, k: int, value: str = "n", key: str = "word") -> DataFrame:
    """The ``k`` rows of highest ``value``, ties by ``key`` ascending."""
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def top_words(df: DataFrame, text: str, k: int = 20, min_len: int = 6,
              stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """``word, n`` of the ``k`` most frequent counted words (ties by word)."""
    return top_counts(word_counts(df, text, min_len, stop_words), k)


def top_words_per_group(df: DataFrame, group: str, text: str, k: int = 20, min_len: int = 6,
                        stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """``group, rank, word, n``: the ``k`` most frequent words of every group.

    Counting shuffles on ``(group, word)``, which spreads even a group holding
    a large share of the rows over many tasks.  The ranking window is cut at
    ``k`` with ``row_number() <= k``; Spark turns that into a partial group
    limit before the exchange, so each task forwards at most ``k`` rows per
    group and a hot group never lands whole in one task.
    """
    counts = (word_occurrences(df, text, min_len, stop_words, keep=[group])
              .groupBy(group, "word").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "n")


def approx_distinct_words(df: DataFrame, text: str, rsd: float = 0.01, min_len: int = 6,
                          stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate of the number of distinct counted words.

    The sketch has a fixed size set by ``rsd`` (relative standard deviation),
    so memory per task does not grow with the vocabulary.
    """
    occ = word_occurrences(df, text, min_len, stop_words)
    return occ.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_top_words(df: DataFrame, text: str, k: int = 20, tracked: int = 100_000, min_len: int = 6,
                     stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """``word, n_estimate``: the ``k`` most frequent words in bounded memory per task.

    Spark's frequent-items sketch follows at most ``tracked`` words at a time,
    however many there are; counts are exact as long as no more occur.
    """
    top = word_occurrences(df, text, min_len, stop_words).agg(
        F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n_estimate")))


def word_summaries(df: DataFrame, group: str, text: str, tracked: int = 100_000, min_len: int = 6,
                   stop_words: Sequence[str] = LONG_STOP_WORDS) -> DataFrame:
    """``group, summary``: a mergeable sketch of the frequent words of each group.

    A sketch follows ``tracked`` words at most and counts exactly as long as
    there are no more.  A group without words has an empty one.
    """
    words = df.select(group, F.explode_outer(raw_words(text)).alias("word"))
    counted = words.select(group, F.when(is_counted_word(F.col("word"), min_len, stop_words), F.col("word")).alias("word"))
    return counted.groupBy(group).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked}) FILTER (WHERE word IS NOT NULL)").alias("summary"))


def top_words_so_far(summaries: DataFrame, group: str, after: int | None = None, k: int = 20) -> DataFrame:
    """``group, word, n_estimate``: the ``k`` most frequent words of each group and all smaller ones together.

    With ``after``, only groups above it get a list; the summaries up to it
    are merged into one first.  The remaining ones are merged in order by one
    task, so ask for the groups that are new.
    """
    merged = F.expr("approx_top_k_combine(summary)")
    if after is not None:
        earlier = summaries.where(F.col(group) <= after)
        summaries = summaries.where(F.col(group) > after).unionByName(
            earlier.groupBy(F.lit(after).cast(earlier.schema[group].dataType).alias(group)).agg(merged.alias("summary")))
    running = summaries.select(group, merged.over(Window.orderBy(group)).alias("summary"))
    if after is not None:
        running = running.where(F.col(group) > after)
    top = running.select(group, F.explode(F.expr(f"approx_top_k_estimate(summary, {k})")).alias("t"))
    return top.select(group, F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n_estimate"))
