"""Jobs that read files and write their results, on small made-up inputs."""

from __future__ import annotations

import bz2
import datetime
import gzip
import random
from collections import Counter
from itertools import combinations

import pytest

from granary.plans import baskets, streams, words
from granary.operators import baskets as B
from granary.sources.files import write_csv, write_text_by_group
from granary.sources.tables import SCHEMAS


@pytest.mark.parametrize("repeats", [1, 2])
def test_recommendations_match_every_rule_tried_on_every_basket(spark, tmp_path, repeats):
    rng = random.Random(5)
    names = ["Tea", "tea", "Milk, fresh", 'The "big" loaf', "Eggs", "Rice"]
    orders = {o: {n for i, n in enumerate(names) if rng.random() < 0.7 - i * 0.08} for o in range(60)}
    lines = [(o, names.index(n), 1, 0) for o, held in orders.items() for n in held] * repeats + [(999, 77, 1, 0)]
    write_csv(spark.createDataFrame(lines, SCHEMAS["order_lines"]), str(tmp_path / "lines"))
    write_csv(spark.createDataFrame([(i, n, 1, 1) for i, n in enumerate(names)] + [(50, None, 1, 1)],
                                    SCHEMAS["products"]), str(tmp_path / "products"))
    out = str(tmp_path / "out")
    found = baskets.basket_recommendations(spark, str(tmp_path / "lines"), str(tmp_path / "products"), out,
                                           min_support=0.1, min_confidence=0.5)

    held = [x for x in orders.values() if x]
    freq = {frozenset(s): sum(set(s) <= x for x in held)
            for n in range(1, 7) for s in combinations(names, n)}
    freq = {s: n for s, n in freq.items() if n * 10 >= len(held)}
    want = {}
    for s, n in freq.items():
        for y in s if len(s) > 1 else ():
            x, confidence = s - {y}, n / freq[s - {y}]
            for o, basket in orders.items() if confidence >= 0.5 else ():
                if x <= basket and y not in basket:
                    want.setdefault(o, {})[y] = max(confidence, want.get(o, {}).get(y, 0))
    want = {(o, y, c, i + 1) for o, ys in want.items()
            for i, (y, c) in enumerate(sorted(ys.items(), key=lambda p: (-p[1], p[0])))}
    assert len(want) > 20
    assert {tuple(r) for r in found.collect()} == want
    written = spark.read.csv(out, header=True, escape='"', schema=found.schema)
    assert {tuple(r) for r in written.collect()} == want


def _trend(posts):
    """The hourly trend by a plain program, from (post_id, created, received, lang, text)."""
    first = {}
    for p in sorted(posts, key=lambda p: p[2]):
        first.setdefault(p[0], p)
    hours = {}
    for _, created, _, lang, text in first.values():
        said = text.lower().replace(".", "").split()
        score = sum((w == "good") - (w == "bad") for w in said)
        for k in {"delay", "flight"} & set(said) if lang == "en" else ():
            hours.setdefault((created.replace(minute=0, second=0), k), []).append(score)
    return {key: (len(s), sum(s) / len(s)) for key, s in hours.items()}


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_keyword_trend_is_the_same_for_any_batches_and_after_a_stop(spark, tmp_path, batches):
    # Made-up posts.  Some are delivered again with another text, and the later delivery may arrive first.
    rng = random.Random(batches)
    start = datetime.datetime(2026, 2, 1)
    posts = []
    for i in range(140):
        created = start + datetime.timedelta(minutes=rng.randrange(300))
        text = " ".join(rng.choice(["good", "bad", "Flight", "delay", "x."]) for _ in range(4))
        posts.append((rng.randrange(90), created, created + datetime.timedelta(minutes=i + 1), rng.choice(["en", "en", "EN", None]),
                      text))
    rng.shuffle(posts)
    lexicon = spark.createDataFrame([("positive-words.txt", 1, "good"), ("negative-words.txt", 1, "Bad ")],
                                    SCHEMAS["lexicon_lines"])
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")

    def arrive(rows):
        spark.createDataFrame([(i, c, r, lang, "@x", text) for i, c, r, lang, text in rows],
                              SCHEMAS["post_stream"]).coalesce(1).write.mode("append").parquet(feed)

    def trend():
        found = streams.keyword_sentiment_by_hour(spark, feed, lexicon, out, ("delay", "flight"), max_files_per_trigger=1)
        return {(r.hour, r.keyword): (r.n, r.mean_score) for r in found.collect()}

    half = posts[:70]
    for i in range(batches):
        arrive(half[i::batches])
    assert trend() == _trend(half)
    assert len(list((tmp_path / "out" / "posts").glob("batch_id=*"))) >= batches
    assert trend() == _trend(half)
    arrive(posts[70:])
    assert trend() == _trend(posts)


def test_book_files_of_every_kind_give_one_report(spark, tmp_path):
    lines = [(i, i % 9, i // 9, f"Harbour lights {i % 4} lantern{i % 3}") for i in range(90)]
    books = str(tmp_path / "books")
    write_text_by_group(spark.createDataFrame(lines, SCHEMAS["book_lines"]), books, "book_id", "line", "line_no")
    files = [p for p in (tmp_path / "books").glob("book_id=*/part-*")]
    assert len(files) == 9 and {p.suffix for p in files} == {".txt", ".gz", ".bz2"}
    for p in files:
        read = {".txt": bytes, ".gz": gzip.decompress, ".bz2": bz2.decompress}[p.suffix](p.read_bytes())
        book = int(p.parent.name.split("=")[1])
        assert read.decode().splitlines() == [line for _, b, _, line in lines if b == book]
    top = words.top_words_of_text_folder(spark, books, str(tmp_path / "report"))
    assert [tuple(r) for r in top.collect()] == [("harbour", 90), ("lights", 90), ("lantern0", 30), ("lantern1", 30),
                                                 ("lantern2", 30)]
    report = [p for p in (tmp_path / "report").glob("part-*")]
    assert len(report) == 1 and report[0].read_text().startswith("harbour\t90\nlights\t90\n")


def test_top_words_follow_the_books_that_arrive(spark, tmp_path):
    # Made-up books: the third has no long words, the fifth arrives in a later run.
    rng = random.Random(9)
    text = {b: [" ".join(f"word{rng.randrange(40) ** 2 // 40:03}" for _ in range(30)) for _ in range(20)] for b in (1, 2, 4, 5)}
    text[3] = ["so it is", ""]
    lines = [(i, b, i, line) for b in text for i, line in enumerate(text[b])]
    store = str(tmp_path / "store")

    def check(found, books):
        lists = {}
        for r in found.collect():
            lists.setdefault(r.book_id, {})[r.word] = r.n_estimate
        assert lists.keys() == books
        for b, got in lists.items():
            counts = Counter(w for other in text if other <= b for line in text[other] for w in line.split() if len(w) > 5)
            assert sorted(got.values(), reverse=True) == sorted(counts.values(), reverse=True)[:20]
            assert all(counts[w] == n for w, n in got.items())

    table = spark.createDataFrame(lines, SCHEMAS["book_lines"])
    check(words.add_books(spark, table.where("book_id < 5"), store), {1, 2, 3, 4})
    # Lines of known books are not looked at again, whatever they say by now.
    changed = table.where("book_id = 5").union(table.where("book_id = 1").selectExpr("line_id", "book_id", "line_no", "'changed'"))
    check(words.add_books(spark, changed, store), {5})
    assert spark.read.parquet(store).count() == 5
    assert words.add_books(spark, changed, store).count() == 0
