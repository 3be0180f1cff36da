"""Streaming equals batch and resumes cleanly; ingest matches a Python model."""

from __future__ import annotations

import bz2
import datetime
import glob
import gzip
import io
import os
import re
import shutil
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from granary.operators import lexicon as L
from granary.operators import sentiment as S
from granary.plans import streams as PS
from granary.sources import archives as A
from granary.sources.tables import SCHEMAS
from granary.streaming import posts as ST


def test_sentence_fixture(spark):
    # Invented posts and a tiny lexicon.
    posts = [("en", "Good flight today. Bad food though. We landed."), ("en", "fine flight"),
             ("en", "good train"), ("fr", "good flight")]
    df = spark.createDataFrame(posts, "lang string, text string")
    kept = ST.filter_posts(df, ["flight"])
    words = spark.createDataFrame([("good", "positive"), ("fine", "positive"), ("bad", "negative"),
                                   ("fine", "negative")], "word string, polarity string")
    got = [r.value for r in S.to_messages(S.sentence_scores(kept, words)).collect()]
    assert sorted(got) == ["List(5)", "List(5, 0, 3)"]


def test_multiword_keyword_needs_all_words(spark):
    df = spark.createDataFrame([("en", "the Flight was late"), ("en", "flight on time")], "lang string, text string")
    assert ST.filter_posts(df, ["flight late"]).count() == 1


def test_stream_equals_batch_and_restart_is_clean(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="granary-stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    shutil.copy(os.path.join(sf_dir, "post_stream.parquet"), os.path.join(src, "part-0.parquet"))
    words = PS.lexicon(spark, sf_dir)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")

    def run():
        stream = ST.filter_posts(ST.post_source(spark, src, SCHEMAS["post_stream"]))
        return PS.publish_post_sentiment_job(spark, stream, words, sink, ckpt, trigger="1 second")

    first = sorted(r.value for r in run().collect())
    second = sorted(r.value for r in run().collect())
    assert first == second
    batch = ST.filter_posts(spark.read.parquet(src))
    expected = sorted(r.value for r in S.to_messages(S.sentence_scores(batch, words)).collect())
    assert first == expected
    shutil.copy(os.path.join(sf_dir, "post_stream.parquet"), os.path.join(src, "part-1.parquet"))
    third = sorted(r.value for r in run().collect())
    assert third == sorted(expected + expected)


def test_lexicon_table_scoring(spark):
    lines = [("positive-words.txt", 1, ";; comment"), ("positive-words.txt", 2, "  Good \t"),
             ("positive-words.txt", 3, ""), ("negative-words.txt", 1, "bad"), ("negative-words.txt", 2, "good")]
    lex = L.lexicon_words(spark.createDataFrame(lines, "list_name string, line_no int, line string"))
    assert sorted(map(tuple, lex.collect())) == [("bad", "negative"), ("good", "negative"), ("good", "positive")]
    posts = spark.createDataFrame([(1, "good good bad"), (1, "good good bad"), (2, "nothing")], "k long, text string")
    got = {r.k: r.score for r in L.text_score_table(posts, ["k"], "text", lex).collect()}
    assert got == {1: 1, 2: 0}


def _files(spark):
    # Invented file contents: prose lines, an archive with tricky member names, broken files.
    text = b"However, Sherlock's reasoning--SHOULD persist.\nsherlock couldn't reason; 1234567 e-mail@example\n"
    zbuf = io.BytesIO()
    with zipfile.ZipFile(zbuf, "w") as zf:
        zf.writestr("x.txt", "hello\n")
        zf.writestr("sub/", "")
        zf.writestr("sub/y.txt", "nested\n")
        zf.writestr("../z.txt", "escape\n")
    ebuf = io.BytesIO()
    with zipfile.ZipFile(ebuf, "w"):
        pass
    rows = [(1, "a.txt.bz2", 200, bz2.compress(text)), (2, "b.v1.zip", 200, zbuf.getvalue()),
            (3, "c.txt.gz", 200, gzip.compress(b"one\ntwo")), (4, "d.txt.bz2", 200, bz2.compress(text)[:40]),
            (5, "e.txt.bz2", 200, b""), (6, "f.v1.zip", 200, ebuf.getvalue()), (7, "g.txt", 404, None),
            (8, "h.txt", 200, "plain\n\nlast".encode()), (9, "i.v1.zip", 200, b"PK\x03\x04garbage")]
    return spark.createDataFrame([(a, f"file:///nowhere/{b}", b, c, d) for a, b, c, d in rows],
                                 "file_id long, url string, file_name string, http_status int, content binary")


def test_ingest_statuses_and_lines(spark):
    files = _files(spark)
    from granary.plans import ingest as PI

    status = {r.file_id: (r.status, r.landed, r.units) for r in PI.fetch_status(files).collect()}
    assert status == {1: ("ok", "a.txt", 2), 2: ("ok", "b", 3), 3: ("ok", "c.txt", 2), 4: ("corrupt", "d.txt", 0),
                      5: ("empty", "e.txt", 0), 6: ("ok", "f", 0), 7: ("failed", "g.txt", 0),
                      8: ("ok", "h.txt", 3), 9: ("corrupt", "i", 0)}
    out = tempfile.mkdtemp(prefix="granary-land-")
    lines = PI.land_compressed_job(files, out)
    got = sorted((r.file_id, r.file, r.line_no, r.line) for r in lines.collect())
    assert got[:2] == [(1, "a.txt", 1, "However, Sherlock's reasoning--SHOULD persist."),
                       (1, "a.txt", 2, "sherlock couldn't reason; 1234567 e-mail@example")]
    assert [g[1:] for g in got if g[0] == 8] == [("h.txt", 1, "plain"), ("h.txt", 2, ""), ("h.txt", 3, "last")]
    assert {g[0] for g in got} == {1, 3, 8}
    landed = spark.read.option("lineSep", "\n").text(os.path.join(out, "landed"))
    assert landed.where(F.col("file") == "a.txt").count() == 2
    entries = sorted((r.entry_no, r.member, r.size, bytes(r.content)) for r in A.expand_zip(files).collect())
    assert entries == [(1, "x.txt", 6, b"hello\n"), (3, "sub/y.txt", 7, b"nested\n"), (4, "../z.txt", 7, b"escape\n")]
    bad = A.expand_zip_entries(files).where(F.col("error").isNotNull()).select("file_id").collect()
    assert [r.file_id for r in bad] == [9]


def test_damaged_archive_of_any_size_gives_no_members(spark):
    # A made-up archive: a large member, then one whose bytes were altered.
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("large.bin", bytes(33 << 20))
        zf.writestr("broken.txt", "these bytes are changed below")
    content = packed.getvalue().replace(b"these bytes", b"those bytes")
    files = spark.createDataFrame([(1, "a.zip", 200, bytearray(content))],
                                  "file_id long, file_name string, http_status int, content binary")
    assert [(r.member, r.error is None) for r in A.expand_zip_entries(files).collect()] == [(None, False)]
    assert A.expand_zip(files).count() == 0


def test_ingested_words_match_python_model(spark, sf_dir):
    from collections import Counter

    from granary.functions.text import LONG_STOP_WORDS, WORD_BREAK_CHARS
    from granary.plans import ingest as PI

    rows = spark.read.parquet(os.path.join(sf_dir, "archive_files.parquet")).collect()
    table = str.maketrans(WORD_BREAK_CHARS, " " * len(WORD_BREAK_CHARS))
    counts = Counter()
    for r in rows:
        if r.http_status != 200 or r.content is None or r.file_name.endswith(".zip"):
            continue
        blob = bytes(r.content)
        try:
            data = bz2.decompress(blob) if r.file_name.endswith(".bz2") else (
                gzip.decompress(blob) if r.file_name.endswith(".gz") else blob)
        except Exception:
            continue
        for line in data.decode("utf-8", errors="replace").split("\n"):
            for w in re.split("[ \t\n\r\f]+", line.lower().translate(table)):
                if len(w) > 5 and w not in LONG_STOP_WORDS:
                    counts[w] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.word, r.n) for r in PI.ingested_top_words(spark, sf_dir).collect()]
    assert got == expected


def test_decompress_files_on_disk(spark):
    d = tempfile.mkdtemp(prefix="granary-files-")
    src = os.path.join(d, "in")
    os.makedirs(src)
    # Invented prose lines, compressed two ways and plain.
    with open(os.path.join(src, "a.txt.bz2"), "wb") as f:
        f.write(bz2.compress(b"However, Sherlock's reasoning--SHOULD persist.\nsherlock couldn't reason\n"))
    with open(os.path.join(src, "b.txt.gz"), "wb") as f:
        f.write(gzip.compress(b"one\ntwo\nthree"))
    with open(os.path.join(src, "c.txt"), "wb") as f:
        f.write(b"plain\r\n")
    lines = A.decompress_files(spark, src, os.path.join(d, "out"))
    got = sorted((r.file, r.line) for r in lines.collect())
    assert got == sorted([("a.txt", "However, Sherlock's reasoning--SHOULD persist."),
                          ("a.txt", "sherlock couldn't reason"), ("b.txt", "one"), ("b.txt", "two"),
                          ("b.txt", "three"), ("c.txt", "plain\r")])
    landed = spark.read.option("lineSep", "\n").text(os.path.join(d, "out"))
    assert landed.where(F.col("file") == "b.txt").count() == 3
    assert os.path.exists(os.path.join(src, "a.txt.bz2"))


def test_text_folder_report_round_trip(spark):
    from granary.plans import words as PW

    d = tempfile.mkdtemp(prefix="granary-report-")
    src = os.path.join(d, "books")
    os.makedirs(src)
    # Invented prose lines, one plain and one compressed file.
    with open(os.path.join(src, "one.txt"), "w") as f:
        f.write("However, Sherlock's reasoning--SHOULD persist.\n")
    with open(os.path.join(src, "two.txt.bz2"), "wb") as f:
        f.write(bz2.compress(b"sherlock couldn't reason; 1234567 e-mail@example\n"))
    out = os.path.join(d, "report")
    top = PW.top_words_of_text_folder(spark, src, out)
    back = [(r.key, int(r.value)) for r in PW.read_report(spark, out).collect()]
    assert back == [tuple(r) for r in top.collect()]
    assert back[0] == ("sherlock", 2) and len(back) == 7


STREAM_JOBS = ("post_stream_filter", "sentence_sentiment", "sentiment_messages", "publish_post_sentiment")


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_a_folder_of_part_files_gives_what_one_file_gives(spark, sf_dir, tmp_path, job):
    folder = str(tmp_path)
    spark.read.parquet(f"{sf_dir}/post_stream.parquet").repartition(5).write.parquet(f"{folder}/post_stream.parquet")
    shutil.copy(f"{sf_dir}/lexicon_lines.parquet", folder)
    whole, parts = getattr(PS, job)(spark, sf_dir), getattr(PS, job)(spark, folder)
    assert whole.columns == parts.columns and whole.count() > 0
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_messages_follow_the_time_of_arrival(spark, tmp_path):
    # Invented posts, stored in another order than they were received.
    at = lambda minute: datetime.datetime(2026, 1, 1, 0, minute)
    rows = [(i, at(minute), at(minute), "en", "x", "good flight. " * (minute + 1)) for i, minute in enumerate((3, 0, 2, 1))]
    spark.createDataFrame(rows, SCHEMAS["post_stream"]).coalesce(1).write.parquet(f"{tmp_path}/posts")
    words = spark.createDataFrame([("good", "positive")], "word string, polarity string")
    stream = ST.filter_posts(ST.post_source(spark, f"{tmp_path}/posts", SCHEMAS["post_stream"]))
    PS.publish_post_sentiment_job(spark, stream, words, f"{tmp_path}/sink", f"{tmp_path}/ckpt", trigger="1 second")
    files = sorted(glob.glob(f"{tmp_path}/sink/*/part-*"))
    assert [line.count("5") for f in files for line in open(f)] == [1, 2, 3, 4]


def test_lines_read_before_the_damage_are_dropped(spark):
    import gzip

    # Made-up text, long enough that lines leave the task before the cut-off end is reached.
    text = b"".join(b"line %d of a made-up file\n" % n for n in range(30_000))
    whole = gzip.compress(text)
    files = spark.createDataFrame(
        [(1, "a.txt.gz", 200, whole), (2, "b.txt.gz", 200, whole[:-40]), (3, "c.txt", 200, b"x\n\ny"),
         (3, "d.txt.bz2", 200, b"not bzip2"), (4, "e.txt", 404, None), (5, "f.txt", 200, b"")],
        "file_id long, file_name string, http_status int, content binary")
    decoded = A.cut_lineage(A.decode_files(files))
    lines = A.readable_lines(decoded)
    assert {r.file: r["count"] for r in lines.groupBy("file").count().collect()} == {"a.txt": 30_000, "c.txt": 3}
    assert [r.line for r in lines.where("file = 'c.txt'").orderBy("line_no").collect()] == ["x", "", "y"]
    columns = ["file_name", "status", "units"]
    status = sorted(map(tuple, decoded.where("status is not null").select(columns).collect()))
    assert status == sorted(map(tuple, A.inspect_files(files).select(columns).collect()))
    assert [s for _, s, _ in status] == ["ok", "corrupt", "ok", "corrupt", "failed", "empty"]
