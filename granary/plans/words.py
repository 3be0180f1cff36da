"""Word-count jobs over the ``book_lines`` table.

Each job takes ``(spark, base_dir)``, where ``base_dir`` is the folder holding
the project's Parquet tables, and returns a DataFrame.  The SQL constants
state the same results for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import words as W
from granary.session import cut_lineage, fresh_work_dir
from granary.sources.files import read_lines, write_text
from granary.sources.tables import read_table

# DuckDB: the counted words of every book line, one row per occurrence.
_WORDS_CTE = r"""
toks AS (
  SELECT b.line_id, b.book_id, t.pos, t.word
  FROM book_lines b,
       LATERAL (SELECT unnest(w) AS word, generate_subscripts(w, 1) AS pos
                FROM (SELECT regexp_split_to_array(
                         translate(lower(b.line), '_|$#<>^=[]*/\,;.-:()?!"''', '                        '),
                         '[ \t\n\r\f]+') AS w)) t
),
words AS (
  SELECT * FROM toks
  WHERE length(word) > 5
    AND word NOT IN ('across','almost','because','cannot','either','however','likely','neither','rather','should')
)
"""

WORD_COUNTS_SQL = "WITH " + _WORDS_CTE + """
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word
"""

TOP_WORDS_SQL = "WITH " + _WORDS_CTE + """
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word ORDER BY n DESC, word LIMIT 20
"""

# The sketch of the bounded-memory top 20 counts exactly while it can follow every word.
APPROX_TOP_WORDS_SQL = "WITH " + _WORDS_CTE + """
SELECT word, count(*)::DOUBLE AS n_estimate FROM words GROUP BY word ORDER BY count(*) DESC, word LIMIT 20
"""

BOOK_LINE_TOKENS_SQL = "WITH " + _WORDS_CTE + """
SELECT b.line_id,
       coalesce((SELECT list(w.word ORDER BY w.pos) FROM words w WHERE w.line_id = b.line_id), []) AS tokens
FROM book_lines b
"""

TOP_WORDS_PER_BOOK_SQL = "WITH " + _WORDS_CTE + """,
counts AS (SELECT book_id, word, count(*)::BIGINT AS n FROM words GROUP BY book_id, word),
ranked AS (SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank, word, n
           FROM counts)
SELECT book_id, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 20
"""


def book_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_lines")


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every counted word over all book lines."""
    return W.word_counts(book_lines(spark, base_dir), "line")


def book_line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book line's counted words, in order."""
    return W.line_tokens(book_lines(spark, base_dir), "line_id", "line")


def top_words_per_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent counted words of each book."""
    return W.top_words_per_group(book_lines(spark, base_dir), "book_id", "line", k=20)


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent counted words in bounded memory per task."""
    return W.approx_top_words(book_lines(spark, base_dir), "line", k=20)


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct counted words."""
    return W.approx_distinct_words(book_lines(spark, base_dir), "line")


def top_words_report_job(spark: SparkSession, lines: DataFrame, out_dir: str, text: str = "line",
                         k: int = 20) -> DataFrame:
    """Write the ``k`` most frequent words as ``word<TAB>n`` lines, in rank order,
    and return the report as ``word, n``.

    The top-k result is checkpointed so the report and the returned frame
    come from one computation.
    """
    top = cut_lineage(W.top_words(lines, text, k))
    write_text(top, out_dir, ["word", "n"], single_file=True)
    return top


def top_words_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: the 20 most frequent counted words across all book lines,
    written as a word-tab-count report to ``out_dir`` (default: a fresh work folder)."""
    out = out_dir or fresh_work_dir(spark, "top_words_report")
    return top_words_report_job(spark, book_lines(spark, base_dir), out)


def add_books(spark: SparkSession, lines: DataFrame, store: str, k: int = 20) -> DataFrame:
    """Summarise the books that the folder ``store`` lacks and list the library's top words after each.

    Books arrive in ascending book_id.  Each is stored as one summary; lists
    are made from the summaries alone, so a later run reads only the lines of
    books above the last stored one.  Returns ``book_id, word, n_estimate``
    for the new books."""
    try:
        last = spark.read.parquet(store).agg(F.max("book_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    new = lines if last is None else lines.where(F.col("book_id") > last)
    W.word_summaries(new, "book_id", "line").write.mode("append").parquet(store)
    return W.top_words_so_far(spark.read.parquet(store), "book_id", last, k)


def top_words_as_books_arrive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: the library's 20 most frequent words after each new book, from
    the summaries in ``out_dir`` (default: a fresh work folder)."""
    return add_books(spark, book_lines(spark, base_dir), out_dir or fresh_work_dir(spark, "book-summaries"))


def top_words_of_text_folder(spark: SparkSession, path: str, out_dir: str, k: int = 20) -> DataFrame:
    """Same report over every line of a folder of text files (any Hadoop codec)."""
    return top_words_report_job(spark, read_lines(spark, path), out_dir, text="value", k=k)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a ``key<TAB>value`` report back into ``key, value`` strings."""
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 1).alias("key"),
                        F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 2).alias("value"))
