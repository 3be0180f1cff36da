"""URL filter: host and path rules matched by an equi-join on hash prefixes.

A URL is expanded into every pair of a host suffix and a path prefix.  The
expressions are joined with the rules on the first four bytes of their
SHA-256, the full digests are compared, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import read

#: (verdict, host, path): subdomains and longer paths are included.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Bytes of a digest that the join compares first.
PREFIX_BYTES = 4


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A rule list as rows of (verdict, host, path)."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#``
    or the end, with A-Z lower-cased; empty for null or when ``://`` is missing."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", host, path).cast("binary"), 256))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row with a ``url``.

    A rule fits its host and all subdomains when the path starts with the
    rule's path.  The longest rule wins; of equally long ones that with the
    longer host, then a block.  Without a fitting rule, ``rule`` is null and
    the verdict is ``default``.  Each row gives one row, repeated ones too.

    Every distinct URL is judged once, so a URL or host that fills a large
    part of the table costs one row in the join.  The rules decide which path
    lengths are tried: one expression for each distinct length among them.
    """
    spark = pages.sparkSession
    rules = rules.select(
        F.col("verdict").alias("rule_verdict"), F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_chars"), F.length("path").alias("path_chars"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    lengths = sorted(r[0] for r in rules.select("path_chars").distinct().collect() if r[0] is not None)
    urls = (pages.select("url").where(F.col("url").isNotNull()).distinct()
            .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))))
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    expressions = (urls.where("host != ''")
                   .select("url", "path", F.explode(suffixes).alias("suffix"))
                   .select("url", "path", "suffix", F.explode(tried).alias("n"))
                   .where("length(path) >= n")
                   .select("url", _digest(F.col("suffix"), F.expr("substring(path, 1, n)")).alias("digest")))
    short = lambda digest: F.substring(digest, 1, PREFIX_BYTES)
    hits = (expressions.withColumn("short", short("digest"))
            .join(rules.withColumn("short", short("rule_digest")), "short")
            .where(F.col("digest") == F.col("rule_digest"))
            .groupBy("url")
            .agg(F.max(F.struct(
                (F.col("host_chars") + F.col("path_chars")).alias("chars"), "host_chars",
                F.col("rule_verdict").alias("verdict"), "rule")).alias("best")))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select("url", F.struct(*kept).alias("page")).join(hits, "url", "left")
            .select("page.*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by the default rules."""
    pages = read(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
