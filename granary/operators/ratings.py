"""Rating exports: parse raw ``userId,movieId,rating,timestamp`` lines, set
malformed ones aside, average per item and rank.

Parsing is a handful of built-in string expressions evaluated once per line;
averaging is ``groupBy().agg(sum, count)``, so Spark merges partial
``(sum, count)`` pairs map-side and a movie holding a large share of the
votes never travels as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.text import trim_whitespace

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A whole number: optional sign and digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

HEADER_FIRST_FIELD = "userId"


def split_rating_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``fields``: the trimmed line split at commas, each field trimmed.
    Splitting on the single comma takes Java's non-regex fast path, which
    measured faster than one regex split that also swallows the spaces."""
    fields = F.transform(F.split(trim_whitespace(line), ","), lambda f: trim_whitespace(f))
    return lines.withColumn("fields", fields)


def _classified(lines: DataFrame, line: str = "line") -> DataFrame:
    df = split_rating_fields(lines, line)
    f = F.col("fields")
    n = F.size(f)
    header = F.get(f, 0) == F.lit(HEADER_FIRST_FIELD)
    movie = F.get(f, 1)
    rating = F.get(f, 2)
    reason = (F.when(header, F.lit("header"))
              .when(n < 3, F.lit("short"))
              .when(movie == "", F.lit("no_movie"))
              .when(~rating.rlike(PLAIN_DECIMAL), F.lit("bad_rating")))
    return df.withColumn("reason", reason)


def parse_ratings(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """Valid rating records: ``key, user_id, movie_id, rating, ts``.

    Headers (first field ``userId``) are skipped; a record needs three
    fields, a movie id and a plain decimal rating.  Ids stay strings; ``ts``
    is the fourth field when it is a whole number, else null.
    """
    df = _classified(lines, line).where(F.col("reason").isNull())
    f = F.col("fields")
    ts = F.get(f, 3)
    return df.select(
        key,
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("movie_id"),
        F.get(f, 2).cast("double").alias("rating"),
        F.when(ts.rlike(WHOLE_NUMBER), ts.try_cast("bigint")).alias("ts"),
    )


def quarantine_ratings(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """Lines that are neither headers nor valid records, with ``reason``:
    ``short``, ``no_movie`` or ``bad_rating`` (checked in that order)."""
    df = _classified(lines, line)
    return (df.where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
            .select(key, line, "reason"))


def mean_rating(df: DataFrame, item: str = "movie_id", rating: str = "rating",
                mean_name: str = "mean_rating") -> DataFrame:
    """``item, mean, n``: mean of the item's ratings (sum / count in double) and vote count."""
    return df.groupBy(item).agg((F.sum(rating) / F.count(rating)).alias(mean_name),
                                F.count(rating).alias("n"))


def top_rated(df: DataFrame, item: str = "movie_id", rating: str = "rating", k: int = 20,
              min_count: int = 1, mean_name: str = "mean_rating") -> DataFrame:
    """The ``k`` items of highest mean (ties by item ascending), optionally
    with a minimum vote count; by default a single vote can rank first."""
    means = mean_rating(df, item, rating, mean_name)
    if min_count > 1:
        means = means.where(F.col("n") >= min_count)
    return means.orderBy(F.col(mean_name).desc(), F.col(item).asc()).limit(k)


def approx_distinct_raters(df: DataFrame, item: str = "movie_id", user: str = "user_id",
                           method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """``item, raters``: number of distinct users per item, as a double.

    ``exact`` (default) is a two-phase distinct count: (item, user) pairs are
    de-duplicated map-side, shuffled on the pair and counted per item, so no
    task holds a whole audience and the answer has no error.  ``sketch``
    keeps one HyperLogLog++ sketch per item instead; its buffer is fixed per
    group (tens of kilobytes at tight ``rsd``), which pays off only for
    items with very large audiences, and hash collisions make it miss a 5%
    bound on groups of a handful of users.
    """
    if method == "sketch":
        agg = F.approx_count_distinct(user, rsd)
    elif method == "exact":
        agg = F.count_distinct(user)
    else:
        raise ValueError(f"unknown method {method!r}")
    return df.where(F.col(user).isNotNull()).groupBy(item).agg(agg.cast("double").alias("raters"))
