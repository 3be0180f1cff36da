"""Compressed-file ingest: check and decompress
``.bz2`` / ``.gz`` / plain text held in a binary column, and expand ZIP
archives into one row per member.

Spark has no SQL function that inflates bzip2, gzip or ZIP bytes held in a
column, so these operators use ``mapInArrow``: each task streams its own
files through the standard-library codecs and emits Arrow batches of bounded
size, so a large file never has to be decompressed into memory at once.  A
text file is decoded once: its lines are emitted as they are read, then its
status, and a join drops the lines of files that proved damaged.  The functions
passed to ``mapInArrow`` live in this module, so executors need the
``granary`` package on their Python path (ship it with ``--py-files``).

Inputs are never deleted, member names are data and never used as paths.
"""

from __future__ import annotations

import bz2
import gzip
import io
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.session import cut_lineage

CHUNK = 1 << 20
MAX_BATCH_LINES = 8192
MAX_BATCH_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 1_000_000

STATUS_SCHEMA = "file_id long, file_name string, status string, units long, error string"
DECODED_SCHEMA = "row long, file_id long, file_name string, line_no long, line string, status string, units long, " \
                 "error string"
ENTRIES_SCHEMA = ("file_id long, archive string, entry_no int, member string, size long, content binary, "
                  "error string")


def codec_of(file_name: Column | str) -> Column:
    """``bzip2``, ``gzip``, ``zip`` or ``none`` from the file name's suffix."""
    n = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(n.endswith(".bz2"), F.lit("bzip2")).when(n.endswith(".gz"), F.lit("gzip"))
            .when(n.endswith(".zip"), F.lit("zip")).otherwise(F.lit("none")))


def landed_name(file_name: Column | str) -> Column:
    """The name without a final ``.bz2`` or ``.gz``; for ``.zip`` the name up to its first dot."""
    n = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(n.endswith(".zip"), F.substring_index(n, ".", 1))
            .otherwise(F.regexp_replace(n, "\\.(bz2|gz)\\z", "")))


def _stream(codec: str, blob: bytes):
    """A binary file object over the decoded bytes of ``blob``."""
    raw = io.BytesIO(blob)
    if codec == "bzip2":
        return bz2.BZ2File(raw)
    if codec == "gzip":
        return gzip.GzipFile(fileobj=raw)
    return raw


def count_lines(codec: str, blob: bytes) -> int:
    """Lines of the decoded text (line feeds, no empty line after a final one);
    raises when the codec cannot decode the whole file."""
    n, last, total = 0, b"", 0
    with _stream(codec, blob) as f:
        while True:
            chunk = f.read(CHUNK)
            if not chunk:
                break
            n += chunk.count(b"\n")
            total += len(chunk)
            last = chunk[-1:]
    return n + (1 if total and last != b"\n" else 0)


def iter_lines(codec: str, blob: bytes) -> Iterator[str]:
    """Decoded UTF-8 lines (invalid bytes replaced), split at line feeds."""
    with _stream(codec, blob) as f:
        for raw in f:
            if raw.endswith(b"\n"):
                raw = raw[:-1]
            yield raw.decode("utf-8", errors="replace")


def check_file(codec: str, blob: bytes | None, http_status: int) -> tuple[str, int, str | None]:
    """``(status, units, error)`` of one fetched file."""
    if http_status != 200 or blob is None:
        return "failed", 0, None
    if len(blob) == 0:
        return "empty", 0, None
    try:
        if codec == "zip":
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                bad = zf.testzip()
                if bad is not None:
                    return "corrupt", 0, f"bad member {bad!r}"
                return "ok", sum(1 for i in zf.infolist() if not i.is_dir()), None
        return "ok", count_lines(codec, blob), None
    except Exception as exc:  # any decoder failure marks the file corrupt
        return "corrupt", 0, f"{type(exc).__name__}: {exc}"


def _inspect_batches(batches):
    import pyarrow as pa

    schema = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("status", pa.string()),
                        ("units", pa.int64()), ("error", pa.string())])
    for batch in batches:
        d = batch.to_pydict()
        checked = [check_file(*f) for f in zip(d["codec"], d["content"], d["http_status"])]
        status, units, error = zip(*checked) if checked else ((), (), ())
        yield pa.RecordBatch.from_pydict({"file_id": d["file_id"], "file_name": d["file_name"], "status": status,
                                          "units": units, "error": error}, schema=schema)


def inspect_files(files: DataFrame) -> DataFrame:
    """``file_id, file_name, status, units, error`` for every row of a fetched-file
    table (columns ``file_id, file_name, http_status, content``)."""
    src = files.select("file_id", "file_name", codec_of("file_name").alias("codec"), "http_status", "content")
    return src.mapInArrow(_inspect_batches, STATUS_SCHEMA)


def _decoded_batches(batches):
    import pyarrow as pa

    schema = pa.schema([("row", pa.int64()), ("file_id", pa.int64()), ("file_name", pa.string()),
                        ("line_no", pa.int64()), ("line", pa.string()), ("status", pa.string()),
                        ("units", pa.int64()), ("error", pa.string())])

    def rows(source, first, lines=(), status=None, units=None, error=None):
        n = len(lines) or 1
        numbers = range(first, first + n) if lines else [None]
        return pa.RecordBatch.from_pydict(
            {**{k: [v] * n for k, v in source.items()}, "line_no": numbers, "line": lines or [None],
             "status": [status] * n, "units": [units] * n, "error": [error] * n}, schema=schema)

    for batch in batches:
        for f in batch.to_pylist():
            source = {k: f[k] for k in ("row", "file_id", "file_name")}
            if f["codec"] == "zip" or f["http_status"] != 200 or not f["content"]:
                status, units, error = check_file(f["codec"], f["content"], f["http_status"])
                yield rows(source, 0, status=status, units=units, error=error)
                continue
            done, lines, size, status, error = 0, [], 0, "ok", None
            try:
                for line in iter_lines(f["codec"], f["content"]):
                    lines.append(line)
                    size += len(line)
                    if len(lines) >= MAX_BATCH_LINES or size >= MAX_BATCH_BYTES:
                        yield rows(source, done + 1, lines)
                        done, lines, size = done + len(lines), [], 0
            except (OSError, EOFError, ValueError, zlib.error) as exc:  # damaged or truncated
                done, lines, status, error = 0, [], "corrupt", f"{type(exc).__name__}: {exc}"
            if lines:
                yield rows(source, done + 1, lines)
            yield rows(source, 0, status=status, units=done + len(lines), error=error)


def decode_files(files: DataFrame) -> DataFrame:
    """Every fetched file decoded once: its lines (``line_no, line``) and then one
    row with its ``status, units, error``, all with ``row, file_id, file_name``.

    Lines leave the task while the file is still being read, so a file that
    turns out damaged has lines here too; ``readable_lines`` drops them.
    Write the frame once (``cut_lineage``) before reading both parts: ``row``
    numbers the input rows and holds for one computation only."""
    src = files.select(F.monotonically_increasing_id().alias("row"), "file_id", "file_name",
                       codec_of("file_name").alias("codec"), "http_status", "content")
    return src.mapInArrow(_decoded_batches, DECODED_SCHEMA)


def readable_lines(decoded: DataFrame) -> DataFrame:
    """``file_id, file, line_no, line`` of the files that decode to their end;
    ``file`` is the landed name."""
    damaged = decoded.where(F.col("status") == "corrupt").select("row")
    if damaged.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        damaged = F.broadcast(damaged)  # at most 8 MB of row numbers, so the text is not shuffled
    return (decoded.where(F.col("line_no").isNotNull()).join(damaged, "row", "left_anti")
            .select("file_id", landed_name("file_name").alias("file"), "line_no", "line"))


def decompress_text(files: DataFrame) -> DataFrame:
    """``file_id, file, line_no, line`` for every readable text file: HTTP 200,
    content present, name not ending in ``.zip``; codec by suffix; ``file`` is
    the landed name.  Zero-byte and corrupt files give no rows."""
    return readable_lines(cut_lineage(decode_files(files)))


def land_text(lines: DataFrame, out_dir: str) -> None:
    """Write each landed file's lines, in order, as plain text under
    ``out_dir/file=<landed name>/``, which must not exist yet.  Lines of one input file
    come from one task, so sorting within partitions keeps them in order without a shuffle."""
    (lines.sortWithinPartitions("file", "file_id", "line_no").select("file", "line")
     .write.partitionBy("file").option("lineSep", "\n").text(out_dir))


def _entry_batches(batches):
    import pyarrow as pa

    schema = pa.schema([("file_id", pa.int64()), ("archive", pa.string()), ("entry_no", pa.int32()),
                        ("member", pa.string()),
                        ("size", pa.int64()), ("content", pa.binary()), ("error", pa.string())])
    for batch in batches:
        d = batch.to_pydict()
        for fid, archive, blob in zip(d["file_id"], d["file_name"], d["content"]):
            buf = {k: [] for k in schema.names}
            size = 0
            try:
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    damaged = zf.testzip()  # reads every member, a piece at a time
                    if damaged is not None:
                        raise zipfile.BadZipFile(f"damaged member {damaged!r}")
                    for no, info in enumerate(zf.infolist(), start=1):
                        if info.is_dir():
                            continue
                        data = zf.read(info)
                        for k, v in (("file_id", fid), ("archive", archive), ("entry_no", no),
                                     ("member", info.filename),
                                     ("size", len(data)), ("content", data), ("error", None)):
                            buf[k].append(v)
                        size += len(data)
                        if size >= MAX_BATCH_BYTES:
                            yield pa.RecordBatch.from_pydict(buf, schema=schema)
                            buf = {k: [] for k in schema.names}
                            size = 0
            except Exception as exc:  # unreadable archive: one error row, no members
                buf = {k: [] for k in schema.names}
                for k, v in (("file_id", fid), ("archive", archive), ("entry_no", None), ("member", None),
                             ("size", None),
                             ("content", None), ("error", f"{type(exc).__name__}: {exc}")):
                    buf[k].append(v)
            if buf["file_id"]:
                yield pa.RecordBatch.from_pydict(buf, schema=schema)


def expand_zip_entries(files: DataFrame) -> DataFrame:
    """``file_id, archive, entry_no, member, size, content, error`` for every ZIP archive
    (HTTP 200, content present, name ending in ``.zip``).  Directory entries
    count in ``entry_no`` but give no row; an unreadable archive gives one row
    with ``error`` set and no members."""
    zips = files.where((F.col("http_status") == 200) & F.col("content").isNotNull()
                       & F.col("file_name").endswith(".zip"))
    return zips.select("file_id", "file_name", "content").mapInArrow(_entry_batches, ENTRIES_SCHEMA)


def expand_zip(files: DataFrame) -> DataFrame:
    """``file_id, archive, entry_no, member, size, content``: one row per stored file member."""
    entries = expand_zip_entries(files).where(F.col("error").isNull())
    return entries.select("file_id", "archive", "entry_no", "member", "size", "content")


def decompress_files(spark, path: str, out: str | None = None) -> DataFrame:
    """``file, line`` for every line of the text files under ``path``: Spark's
    text source picks the codec by extension (``.bz2`` and ``.gz`` included,
    ``.bz2`` splittable across tasks) and ``file`` is the file name without
    its compression suffix.  With ``out`` the lines are also landed as plain
    text under ``out/file=<name>/``.  Lines are split at line feeds only."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(landed_name(F.col("_metadata.file_name")).alias("file"), F.col("value").alias("line")))
    if out is not None:
        lines.write.partitionBy("file").option("lineSep", "\n").text(out)
    return lines
