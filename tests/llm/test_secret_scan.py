"""Secret patterns, guess costs and spans.  All credentials here are made up."""

from __future__ import annotations

import re
from math import log10

from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm.documents import texts
from granary.llm.secret_scan import (DATE, LOOKALIKES, WALKS, YEAR, alphabet_of, find_secrets, frequent_words, guess_cost,
                                     scan_secrets)


def plain_patterns(text):
    """The three patterns as stated: match first, then drop what is too short."""
    found = [(*m.span(), "assign") for m in re.finditer(
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


PART = st.sampled_from(["password", "API_KEY", "apikey", "Token", " = ", ":", '"', "'", "AKIA", "ABCDEFGH12345678", "é", "\n",
                        "0123456789abcdef", "deadbeef", "x", "-", "secret=", "ſecret=abcdefg"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PART, max_size=14).map("".join))
def test_patterns_find_what_their_plain_form_finds(text):
    assert sorted(x for x in find_secrets(text) if x[2] != "credential") == sorted(plain_patterns(text))


def test_easy_guesses_cost_less():
    easy = ["password", "P@ssw0rd", "qwertyuiop", "aaaaaaaaaaaa", "19991231", "changeme2024", "monkey123456"]
    hard = ["x9$Kq2!vRt7z", "da3fe1beadc3e135f8", "Zk3-pQ8_wL1+bN5"]
    assert max(map(guess_cost, easy)) < 9 < 15 < min(map(guess_cost, hard))
    assert guess_cost("") == 0 and guess_cost("x9" * 50_000) > 1000


def every_segmentation(value):
    """The least cost by trying all parts at all places, each priced on its own."""
    low, single, part = value.lower(), log10(alphabet_of(value)), log10(2)
    plain, steps = low.translate(LOOKALIKES), [row[::way] for row in WALKS for way in (1, -1)]

    def price(a, b):
        size, costs = b - a, []
        if size == 1:
            return single
        if plain[a:b] in guess_cost.cost:
            costs.append(part + guess_cost.cost[plain[a:b]] + part * (low[a:b] != plain[a:b]) + part * (value[a:b] != low[a:b]))
        if any(pattern.fullmatch(value[a:b]) for pattern in (DATE, YEAR)):
            costs.append(part + (2 if size == 4 else 4.5))
        pairs = list(zip(low[a:b], low[a + 1:b]))
        if size >= 3 and (all(x == y for x, y in pairs) or all(any(x + y in row for row in steps) for x, y in pairs)):
            costs.append(part + single + log10(size))
        return min(costs, default=float("inf"))

    best = [0.0]
    for b in range(1, len(value) + 1):
        best.append(min(best[a] + price(a, b) for a in range(b)))
    return best[-1]


VALUE_PART = st.sampled_from(["aab", "cdefg", "123", "3211", "qwe", "Pass", "w0rd", "2019", "1231", "-12-31", "x", "Z", "$", "7",
                              "dragon", "aaaa", "poiu", "love", "asas"])


@settings(max_examples=400, deadline=None)
@given(st.lists(VALUE_PART, max_size=7).map("".join))
def test_cost_is_the_least_of_all_segmentations(value):
    assert abs(guess_cost(value) - every_segmentation(value)) < 1e-9


def test_walks_after_a_doubled_letter_are_easy():
    assert guess_cost("aabcdefghijklm") < 5 and guess_cost("112345678901234") < 6
    assert guess_cost("a" * 100_000) < 8


def test_words_of_the_documents_are_easy_to_guess(spark):
    # Made-up texts whose own vocabulary appears in a password.
    rows = [(i, "harbour lantern harbour lantern") for i in range(3)] + [(9, "password is Harbourlantern"), (10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert frequent_words(docs, 2) == ["harbour", "lantern"]
    assert [r.spans for r in scan_secrets(docs).collect()] == [[]] * 5
    assert sum(len(r.spans) for r in scan_secrets(docs, words=[]).collect()) == 1


def test_only_hard_values_after_a_credential_word_are_added():
    text = "login: changeme, passphrase is 'x9$Kq2!vRt7z'"
    assert [(text[a:b], kind) for a, b, kind in find_secrets(text)] == [("x9$Kq2!vRt7z", "credential")]


def test_odd_rows(odd_docs, no_docs):
    assert [r.spans for r in scan_secrets(texts(odd_docs)).collect()] == [[]] * 10
    assert scan_secrets(texts(no_docs)).count() == 0
