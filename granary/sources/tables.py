"""Declared schemas of the project's input tables and a reader that uses them.

Reading with a declared schema keeps jobs independent of footer inference and
fails fast when an upstream export changes shape.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from granary.session import table_path
from granary.sources.files import read_csv_columns

SCHEMAS: dict[str, T.StructType] = {
    "book_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "rating_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "airline_posts": T.StructType([
        T.StructField("tweet_id", T.LongType()),
        T.StructField("airline_sentiment", T.StringType()),
        T.StructField("airline_sentiment_confidence", T.DoubleType()),
        T.StructField("negativereason", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tweet_created", T.TimestampType()),
        T.StructField("tweet_location", T.StringType()),
        T.StructField("user_timezone", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]),
    "flights": T.StructType([
        T.StructField("fl_date", T.DateType()),
        T.StructField("op_carrier", T.StringType()),
        T.StructField("op_carrier_fl_num", T.IntegerType()),
        T.StructField("origin_airport_id", T.LongType()),
        T.StructField("origin_city_name", T.StringType()),
        T.StructField("dest_airport_id", T.LongType()),
        T.StructField("dest_city_name", T.StringType()),
        T.StructField("crs_dep_time", T.IntegerType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("cancelled", T.IntegerType()),
    ]),
    "post_stream": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user_handle", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "lexicon_lines": T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "wide_lexicon_lines": T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "service_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("airline", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "archive_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over the session's parallelism when its scan has
    fewer partitions than that (a small file with one row group is read by a
    single task).  Large inputs already arrive in many splits and are left
    alone, so this never adds a shuffle of big data."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


# Tables whose rows are long text, where tokenizing dominates the cost, so a
# scan with too few splits is worth spreading.  Light tables and inputs of
# iterative model fits are left as they are: for them the extra exchange or
# the extra tasks per iteration cost more than they save.
SPREAD_TABLES = frozenset({"book_lines"})


def read_table(spark: SparkSession, base_dir: str, name: str, spread_small: bool | None = None) -> DataFrame:
    """Read one of the project's tables with its declared schema.

    The table is ``<name>.parquet`` or, if there is none, ``<name>.csv``: a
    header CSV file, or a folder of them, whose columns are found by name.

    ``spread_small`` (default: only for ``SPREAD_TABLES``) spreads a scan
    with fewer splits than the session's parallelism over the cores."""
    path = table_path(base_dir, name)
    try:
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = read_csv_columns(spark, f"{path.removesuffix('.parquet')}.csv", SCHEMAS[name].fields)
    if spread_small is None:
        spread_small = name in SPREAD_TABLES
    return spread(df) if spread_small else df
