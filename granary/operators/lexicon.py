"""Opinion lexicons: clean word lists into a table and score token arrays.

``lexicon_words`` turns raw list lines into ``(word, polarity)`` rows.
``word_values`` resolves each word to +1 or -1 (a word on both lists counts
as positive).  ``lexicon_score_table`` scores rows by exploding their tokens
and joining to that table, so it works for lexicons of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.text import lexicon_tokens, trim_whitespace

# Word-list file names and the polarity each one gives.
LIST_POLARITY = {"positive-words.txt": "positive", "negative-words.txt": "negative"}


def lexicon_words(lines: DataFrame, list_col: str = "list_name", line: str = "line",
                  list_polarity: dict[str, str] | None = None) -> DataFrame:
    """``word, polarity``: each line trimmed and lower-cased; blank lines and
    ``;`` comment lines ignored; one row per distinct (word, polarity)."""
    mapping = list_polarity or LIST_POLARITY
    polarity = None
    for name, pol in mapping.items():
        cond = F.col(list_col) == name
        polarity = F.when(cond, F.lit(pol)) if polarity is None else polarity.when(cond, F.lit(pol))
    word = F.lower(trim_whitespace(line))
    cleaned = lines.select(word.alias("word"), polarity.alias("polarity"))
    return (cleaned.where((F.col("word") != "") & ~F.col("word").startswith(";") & F.col("polarity").isNotNull())
            .distinct())


def word_values(words: DataFrame) -> DataFrame:
    """``word, value``: +1 for positive words (including words on both lists), -1 for negative ones."""
    value = F.when(F.col("polarity") == "positive", F.lit(1)).otherwise(F.lit(-1))
    return words.groupBy("word").agg(F.max(value).alias("value"))


def lexicon_score_table(df: DataFrame, keys: list[str], tokens: Column, words: DataFrame) -> DataFrame:
    """``keys, score``: sum of the word values of each row's tokens (0 when none match).

    Rows are first made distinct on ``keys`` (the only shuffle); exploding the
    tokens and joining the lexicon preserve that partitioning, so the final
    sum by ``keys`` needs no second exchange.  A small lexicon is broadcast by
    Spark's size check; a large one is joined by a shuffle instead.
    """
    rows = df.dropDuplicates(keys).select(*keys, tokens.alias("_tokens"))
    occ = rows.select(*keys, F.explode_outer("_tokens").alias("word"))
    scored = occ.join(word_values(words), "word", "left")
    return scored.groupBy(*keys).agg(F.coalesce(F.sum("value"), F.lit(0)).cast("int").alias("score"))


def text_score_table(df: DataFrame, keys: list[str], text: str, words: DataFrame) -> DataFrame:
    """``lexicon_score_table`` over the lower-cased letter/digit/apostrophe runs of ``text``."""
    return lexicon_score_table(df, keys, lexicon_tokens(text), words)
