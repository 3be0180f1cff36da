"""Rating jobs over the ``rating_lines`` table (one raw export line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators import ratings as R
from granary.session import cut_lineage, fresh_work_dir
from granary.sources.files import write_text
from granary.sources.tables import read_table

# DuckDB: every line classified, with its trimmed comma fields.
_FIELDS_CTE = r"""
f AS (
  SELECT line_id, line,
         list_transform(string_split(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ','),
                        lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS fields
  FROM rating_lines
),
c AS (
  SELECT *,
    CASE WHEN fields[1] = 'userId' THEN 'header'
         WHEN len(fields) < 3 THEN 'short'
         WHEN fields[2] = '' THEN 'no_movie'
         WHEN NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
    END AS reason
  FROM f
),
v AS (
  SELECT line_id, fields[1] AS user_id, fields[2] AS movie_id, CAST(fields[3] AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(coalesce(fields[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS ts
  FROM c WHERE reason IS NULL
)
"""

PARSE_RATING_LINES_SQL = "WITH " + _FIELDS_CTE + "SELECT * FROM v"

RATING_LINE_QUARANTINE_SQL = "WITH " + _FIELDS_CTE + """
SELECT line_id, line, reason FROM c WHERE reason IS NOT NULL AND reason <> 'header'
"""

MOVIE_MEAN_RATINGS_SQL = "WITH " + _FIELDS_CTE + """
SELECT movie_id, sum(rating) / count(rating) AS mean_rating, count(rating)::BIGINT AS n FROM v GROUP BY movie_id
"""

TOP_RATED_MOVIES_SQL = MOVIE_MEAN_RATINGS_SQL + " ORDER BY mean_rating DESC, movie_id LIMIT 20"

# Distinct raters are counted exactly, so the exact SQL count is the expected estimate.
DISTINCT_RATERS_SQL = "WITH " + _FIELDS_CTE + """
SELECT movie_id, count(DISTINCT user_id)::DOUBLE AS raters FROM v GROUP BY movie_id
"""


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed movie ratings from the valid rating lines."""
    return R.parse_ratings(rating_lines(spark, base_dir))


def rating_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed rating lines with the reason they were set aside."""
    return R.quarantine_ratings(rating_lines(spark, base_dir))


def movie_mean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and vote count of every movie."""
    return R.mean_rating(R.parse_ratings(rating_lines(spark, base_dir)))


def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct users who rated each movie."""
    return R.approx_distinct_raters(R.parse_ratings(rating_lines(spark, base_dir)))


def top_rated_movies_job(spark: SparkSession, lines: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Parse raw rating lines, set malformed ones aside under ``out_dir/quarantine``,
    and write the ``k`` highest means as ``movie<TAB>mean`` lines under
    ``out_dir/report``.  Returns ``movie_id, mean_rating, n``."""
    R.quarantine_ratings(lines).write.parquet(f"{out_dir}/quarantine")
    top = cut_lineage(R.top_rated(R.parse_ratings(lines), k=k))
    write_text(top, f"{out_dir}/report", ["movie_id", "mean_rating"], single_file=True)
    return top


def top_rated_movies_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: the 20 movies with the highest mean rating, as a report."""
    return top_rated_movies_job(spark, rating_lines(spark, base_dir), out_dir or fresh_work_dir(spark, "top_rated_movies"))
