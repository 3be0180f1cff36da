"""Sentence-level sentiment on the 0/3/5 scale and outbound messages.

A sentence's class is ``2 + clamp(score, -2, 2)`` where the score is +1 per
positive and -1 per negative token; classes 0-1 map to 0, 2 to 3 and 3-4 to 5.
Tokens are joined with the lexicon, so its size does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.scores import lexicon_class, list_message, sentiment_bucket
from granary.functions.text import lexicon_tokens, split_sentences
from granary.operators.lexicon import word_values


def sentence_scores(df: DataFrame, words: DataFrame, text: str = "text", out: str = "scores") -> DataFrame:
    """Replaces ``text`` by ``out`` (``array<int>``): the mapped class of every sentence, in order.

    The other columns travel with the exploded tokens, so select only those
    that are needed; the text itself does not.  Repeated rows each give a row;
    a text without sentences gives an empty array.
    """
    row = [*(c for c in df.columns if c != text), "_row"]
    sentences = df.withColumn("_row", F.monotonically_increasing_id()).select(
        *row, F.posexplode_outer(split_sentences(text)).alias("_no", "_sentence"))
    tokens = sentences.select(*row, "_no", F.explode_outer(lexicon_tokens("_sentence")).alias("_word"))
    values = word_values(words).select(F.col("word").alias("_word"), F.col("value").alias("_value"))
    scored = (tokens.join(values, "_word", "left").groupBy(*row, "_no")
              .agg(F.coalesce(F.sum("_value"), F.lit(0)).alias("_score")))
    sentence = F.struct("_no", sentiment_bucket(lexicon_class("_score")).alias("value"))
    listed = F.array_sort(F.collect_list(F.when(F.col("_no").isNotNull(), sentence)))
    return scored.groupBy(*row).agg(F.transform(listed, lambda s: s["value"]).alias(out)).drop("_row")


def to_messages(df: DataFrame, scores: str = "scores") -> DataFrame:
    """``key, value``: a null key and ``List(5, 0, 3)`` per row."""
    return df.select(F.lit(None).cast("string").alias("key"), list_message(scores).alias("value"))
