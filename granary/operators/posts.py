"""Labelled-post operators: selection, label scores, per-group means, the best
and worst groups, and text cleaning.

Finding the best and worst group is one global aggregate over the per-group
means (``min`` over ``struct``), so there is no sort and no driver round trip;
the two winners are then attached by a broadcast join against a frame that
has exactly two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.scores import score_labels
from granary.functions.text import lexicon_tokens, mentions_any, strip_punctuation, tokenize_whitespace


def select_labeled_text(df: DataFrame, group: str = "airline", label: str = "airline_sentiment",
                        text: str = "text", key: str | None = "tweet_id") -> DataFrame:
    """Rows whose text is not null (empty text stays), with the key, group,
    label and text columns only."""
    cols = ([key] if key else []) + [group, label, text]
    return df.where(F.col(text).isNotNull()).select(*cols)


def with_label_score(df: DataFrame, label: str = "airline_sentiment", out: str = "score",
                     mapping: dict[str, float] | None = None) -> DataFrame:
    """Adds the numeric score of each label (see ``score_labels``)."""
    return df.withColumn(out, score_labels(label, mapping))


def group_mean_score(df: DataFrame, group: str = "airline", score: str = "score") -> DataFrame:
    """``group, mean_score, n``: mean of the non-null scores per group and their count."""
    return df.groupBy(group).agg(F.avg(score).alias("mean_score"), F.count(score).alias("n"))


def extreme_groups(means: DataFrame, group: str = "airline", mean: str = "mean_score") -> DataFrame:
    """``side, group, mean``: the highest-mean (``best``) and lowest-mean
    (``worst``) groups, ties by group ascending; groups without a mean take no part.

    With a single group both sides are that group.  Returns no rows when no
    group has a mean.
    """
    valid = means.where(F.col(mean).isNotNull())
    best = F.min(F.struct((-F.col(mean)).alias("k"), F.col(group).alias("g"), F.col(mean).alias("m")))
    worst = F.min(F.struct(F.col(mean).alias("k"), F.col(group).alias("g"), F.col(mean).alias("m")))
    picked = valid.agg(best.alias("best"), worst.alias("worst"))
    sides = picked.select(F.explode(F.array(
        F.struct(F.lit("best").alias("side"), F.col("best.g").alias(group), F.col("best.m").alias(mean)),
        F.struct(F.lit("worst").alias("side"), F.col("worst.g").alias(group), F.col("worst.m").alias(mean)),
    )).alias("s")).select("s.*")
    return sides.where(F.col(group).isNotNull())


def rows_of_extreme_groups(df: DataFrame, sides: DataFrame, group: str = "airline") -> DataFrame:
    """The rows of the best and worst groups, tagged with ``side``; a group that
    is both appears under both.  ``sides`` has at most two rows, so it is
    broadcast and the large side is never shuffled."""
    return df.join(F.broadcast(sides.select("side", group)), group, "inner")


def clean_text(df: DataFrame, text: str = "text", out: str = "clean_text") -> DataFrame:
    """Adds the text with ASCII punctuation deleted."""
    return df.withColumn(out, strip_punctuation(text))


def whitespace_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Adds the cleaned, lower-cased text split at each whitespace character."""
    return df.withColumn(out, tokenize_whitespace(strip_punctuation(text)))


def filter_language(df: DataFrame, lang_col: str = "lang", lang: str = "en") -> DataFrame:
    """Rows whose language tag equals ``lang`` exactly (no detection; null and other cases are out)."""
    return df.where(F.col(lang_col) == lang)


def filter_keywords(df: DataFrame, text: str = "text", keywords: tuple[str, ...] = ("flight",)) -> DataFrame:
    """Rows whose text holds a keyword as a whole, case-insensitive token (runs
    of letters, digits and apostrophes); a multi-word keyword needs all its words."""
    return df.where(mentions_any(lexicon_tokens(text), list(keywords)))
