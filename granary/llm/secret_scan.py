"""Secret scan: fixed patterns, and values that would be hard to guess.

Key-like strings are found by three patterns.  In addition, the value after a
credential word is reported when guessing it would take many tries.  The
number of tries is that of the cheapest way to build the value from common
words, dates, repeats, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import hex_digest, read, strings, texts

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "credential")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs are matched whole, so a minimum in the pattern equals a later check of the length.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, and the value that follows.
CONTEXT = re.compile(r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|login|auth|(?:api|access|private)[_-]?key)["']?\s*(?:[:=]|\bis\b)\s*["']?([^\s"']{6,})""")
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "credential", "login", "auth", "key")

#: Common parts of chosen passwords, most frequent first.
COMMON_WORDS = (
    "password pass qwerty admin welcome login letmein monkey dragon master hello freedom whatever "
    "sunshine princess football baseball shadow superman batman trustno michael jordan jennifer "
    "hunter ranger buster soccer hockey killer george andrew charlie thomas robert daniel secret "
    "summer winter spring autumn love flower ginger pepper cheese computer internet server root "
    "user test guest default change changeme example sample demo temp public private access key "
    "token dummy placeholder none null your the and my is"
).split()
#: Rows of keys and letters that people run along, forwards or backwards.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("@4301$5!7", "aaeoissit")
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:[0-2]\d|3[01])|(?:[0-2]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
YEAR = re.compile(r"(?:19|20)\d\d")

_STEPS = {a + b for row in WALKS for way in (row, row[::-1]) for a, b in zip(way, way[1:])}

#: Words of the documents that count as guessable, most frequent first.
CORPUS_WORDS = 20_000


class Guesser:
    """Costs of guessing a value, given words from the most likely one on."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        ranked = dict.fromkeys(words)
        self.cost = {word: log10(rank + 1) for rank, word in enumerate(ranked, 1)}
        self.longest = max(map(len, ranked), default=0)
        self.hard_to_guess = lru_cache(maxsize=10_000)(lambda value, min_cost: self(value) >= min_cost)

    def __call__(self, value: str) -> float:
        """Decimal logarithm of the tries that the cheapest guess of a value takes.

        best[i] is the least cost of the first i characters.  Each part that is
        not a single character adds a factor of two for the choice of its kind.
        """
        n, low = len(value), value.lower()
        if len(low) != n:  # a few letters have no lower case of one character
            low = value
        plain = low.translate(LOOKALIKES)
        single, part = log10(alphabet_of(value)), log10(2)
        best, way = [0.0] + [float("inf")] * n, [""] * (n + 1)

        def reach(j: int, cost: float, kind: str) -> None:
            if cost < best[j]:
                best[j], way[j] = cost, kind

        for i in range(n):
            here = best[i]
            reach(i + 1, here + single, "single")
            for j in range(i + 2, min(n, i + self.longest) + 1):
                if (cost := self.cost.get(plain[i:j])) is not None:
                    cost += part * (low[i:j] != plain[i:j]) + part * (value[i:j] != low[i:j])
                    reach(j, here + part + cost, "word")
            for date in filter(None, (DATE.match(value, i), YEAR.match(value, i))):
                reach(date.end(), here + part + (2 if len(date[0]) == 4 else 4.5), "date")
            for kind, goes_on in (("repeat", lambda x: low[x - 1] == low[x]), ("walk", lambda x: low[x - 1:x + 1] in _STEPS)):
                # Within a run, a part that starts where a single character or a
                # part of this run ended costs more than one that started there.
                if i and goes_on(i) and way[i] in ("single", kind):
                    continue
                j = i + 1
                while j < n and goes_on(j):
                    j += 1
                    if j - i >= 3:
                        reach(j, here + part + single + log10(j - i), kind)
        return best[n]


def alphabet_of(value: str) -> int:
    """Number of characters to try for each one of a value."""
    size = 26 * any(c.islower() for c in value) + 26 * any(c.isupper() for c in value)
    return max(10, size + 10 * any(c.isdigit() for c in value) + 30 * any(not c.isalnum() for c in value))


guess_cost = Guesser()


def frequent_words(docs: DataFrame, k: int = CORPUS_WORDS) -> list[str]:
    """The k most frequent words of three or more letters a-z in all texts, ties by name."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 3)
    top = words.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(k)
    return [row["word"] for row in top.collect()]


def find_secrets(text: str, min_cost: float = 10.0, guesser: Guesser = guess_cost) -> list[tuple[int, int, str]]:
    """All findings in a text as (start, end, kind), code points, end exclusive."""
    found = []
    low = text.lower()
    if any(hint in low for hint in CONTEXT_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(*m.span(1), "credential") for m in CONTEXT.finditer(text) if guesser.hard_to_guess(m[1], min_cost)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan_secrets(docs: DataFrame, min_cost: float = 10.0, words: list[str] | None = None) -> DataFrame:
    """Findings of every whole text of (doc_id, text).

    Returns doc_id and spans: kind, first and end (code points, end
    exclusive), by start and then in the order of ``KINDS``.  ``min_cost`` is
    the decimal logarithm of the tries from which a value counts as a secret.
    ``words`` are likely parts of values, tried after ``COMMON_WORDS``;
    without them the most frequent words of all texts are taken.
    Null and empty texts have no findings; every row gives one row.
    """
    words = [*COMMON_WORDS, *(frequent_words(docs) if words is None else words)]
    span = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = Guesser(words)
        for batch in batches:
            spans = [[{"kind": kind, "first": a, "end": b} for a, b, kind in find_secrets(text, min_cost, guesser)]
                     for text in strings(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(spans, span)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind: string, first: bigint, end: bigint>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["first"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents, counted by kind and listed."""
    found = scan_secrets(texts(read(spark, base_dir, "documents")))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "credential")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), hex_digest(_listed(base)).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
