"""Ingest jobs over ``archive_files`` (fetched files held as bytes) and the
CSV round trip of ``airline_posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import words as W
from granary.session import cut_lineage, fresh_work_dir
from granary.sources import archives as A
from granary.sources.files import read_csv, write_csv
from granary.sources.tables import SCHEMAS, read_table

# DuckDB: reading the CSV copy back must give the table itself.
POSTS_CSV_ROUND_TRIP_SQL = "SELECT * FROM airline_posts"


def archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_files")


def with_landed_name(status: DataFrame) -> DataFrame:
    """``file_id, file_name, status, landed, units`` from one status row per file."""
    return status.select("file_id", "file_name", "status", A.landed_name("file_name").alias("landed"), "units")


def fetch_status(files: DataFrame) -> DataFrame:
    """``file_id, file_name, status, landed, units`` for every fetched file."""
    return with_landed_name(A.inspect_files(files))


def archive_fetch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every fetched file: failed, empty, corrupt or ok, with its landed name."""
    return fetch_status(archive_files(spark, base_dir))


def land_compressed_job(files: DataFrame, out_dir: str) -> DataFrame:
    """Decompress the text files, land them as plain text under
    ``out_dir/landed/file=<name>/``, record each input's status under
    ``out_dir/status`` and return ``file_id, file, line_no, line``.  The decoded
    files are checkpointed once, so landing, status and the returned frame
    share one decompression.  Inputs are left as they are."""
    decoded = cut_lineage(A.decode_files(files))
    lines = A.readable_lines(decoded)
    A.land_text(lines, f"{out_dir}/landed")
    with_landed_name(decoded.where(F.col("status").isNotNull())).write.parquet(f"{out_dir}/status")
    return lines


def land_compressed_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: decompress fetched text files and land them as plain text."""
    return land_compressed_job(archive_files(spark, base_dir), out_dir or fresh_work_dir(spark, "land_compressed"))


def unzip_job(files: DataFrame, out_dir: str) -> DataFrame:
    """Expand every ZIP archive into member rows; unreadable archives are
    written to ``out_dir/unreadable`` and give no members."""
    entries = cut_lineage(A.expand_zip_entries(files))
    (entries.where(F.col("error").isNotNull()).select("file_id", "archive", "error")
     .write.parquet(f"{out_dir}/unreadable"))
    return (entries.where(F.col("error").isNull())
            .select("file_id", "archive", "entry_no", "member", "size", "content"))


def unzip_archives(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored file member of every fetched ZIP archive."""
    return unzip_job(archive_files(spark, base_dir), out_dir or fresh_work_dir(spark, "unzip_archives"))


def ingested_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 long words over the text landed from the fetched compressed files."""
    out = fresh_work_dir(spark, "ingested_top_words")
    land_compressed_job(archive_files(spark, base_dir), out)
    landed = spark.read.option("lineSep", "\n").text(f"{out}/landed")
    return W.top_words(landed, "value", 20)


def posts_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the labelled posts as header CSV and read them back with the declared schema."""
    out = fresh_work_dir(spark, "posts_csv")
    write_csv(read_table(spark, base_dir, "airline_posts"), out)
    return read_csv(spark, out, schema=SCHEMAS["airline_posts"])
