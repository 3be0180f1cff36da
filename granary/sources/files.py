"""Plain text and CSV readers and writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp layout used for CSV exchange; keeps microseconds and the offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Read-side stand-in for an unquoted empty field.  The writer puts nulls as
# nothing and empty strings as "", and the reader must keep them apart: an
# unquoted empty field becomes this marker, which is then read as null, while
# a quoted empty field stays the empty string.
_NULL_MARKER = "\u0000"


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row (``value``) per line of a text file or folder of files; codecs by extension."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, infer: bool = False,
             multi_line: bool = True, escape: str = '"') -> DataFrame:
    """Header CSV.  With a schema nothing is inferred; otherwise columns are
    inferred (``infer=True``) or read as strings.

    ``multi_line`` lets quoted fields span lines (each file is then read by
    one task, so write many files for parallel reads) and ``escape='"'``
    reads doubled quotes the way RFC 4180 writes them.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", escape).option("quote", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
              .option("nullValue", _NULL_MARKER).option("emptyValue", "")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_csv_columns(spark: SparkSession, path: str, fields: Sequence[T.StructField]) -> DataFrame:
    """The named columns of header CSV files, cast to their types.

    Columns are found by the names in the header, so their order and any
    further columns do not matter.  A value that does not fit its type is an
    error.
    """
    table = read_csv(spark, path)
    return table.select(*[F.col(f.name).cast(f.dataType) for f in fields])


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Header CSV sink that reads back losslessly with ``read_csv``.

    Fields holding the delimiter, quotes or line breaks are quoted, quotes are
    doubled, white space is kept, null is written as nothing and the empty
    string as ``""``.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def write_text_by_group(df: DataFrame, path: str, group: str, text: str, order: str,
                        codecs: Sequence[str] = ("none", "gzip", "bzip2")) -> None:
    """One text file per value of ``group``, under ``path/group=<value>/``, its lines by ``order``.

    The groups take turns at the compression codecs, by the hash of their
    value; each file's extension tells its codec.
    """
    turn = F.pmod(F.hash(group), F.lit(len(codecs)))
    for i, codec in enumerate(codecs):
        (df.where(turn == i).select(group, order, F.col(text).alias("value"))
         .repartition(group).sortWithinPartitions(group, order).select(group, "value")
         .write.mode("append").partitionBy(group).option("compression", codec).text(path))


def write_text(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t", mode: str = "error",
               single_file: bool = False) -> None:
    """Write ``cols`` joined by ``sep`` as one text line per row; a null
    is an empty field.

    ``single_file`` coalesces to one task so the file keeps the frame's row
    order; use it only for bounded results such as a top-k report.
    """
    lines = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)
