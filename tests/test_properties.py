"""Tokenizers against short pure-Python models on random text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.functions import text as T

ALPHABET = "abcXYZéÇ09 \t\n\r\f\u000b,.;:!?'\"-_|$#<>^=[]*/\\()@%&+{}~"
WS = "[ \t\n\u000b\f\r]"


def java_split(s: str, sep: str) -> list[str]:
    if not s:
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_words(s: str) -> list[str]:
    s = s.lower().translate(str.maketrans(T.WORD_BREAK_CHARS, " " * len(T.WORD_BREAK_CHARS)))
    return [w for w in re.split("[ \t\n\r\f]+", s) if len(w) > 5 and w not in T.LONG_STOP_WORDS]


def model_alpha(s: str) -> list[str]:
    return [w for w in re.split(WS, s.lower()) if len(w) >= 4 and w.isalpha()]


def model_sentences(s: str) -> list[str]:
    parts = re.split("(?<=[.!?])[ \t\n\u000b\f\r]+", s)
    return [p.strip(T.TRIM_CHARS) for p in parts if p.strip(T.TRIM_CHARS)]


def model_lexicon(s: str) -> list[str]:
    return re.findall(r"(?:[^\W_]|')+", s.lower())


texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokenizers_match_models(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, s string")
    out = df.select("i", T.tokenize_words("s").alias("w"), T.tokenize_whitespace("s").alias("ws"),
                    T.split_clauses("s").alias("cl"), T.tokenize_alpha("s").alias("al"),
                    T.split_sentences("s").alias("se"), T.lexicon_tokens("s").alias("lx"),
                    T.split_on_space("s").alias("sp"), T.strip_punctuation("s").alias("pu")).collect()
    for r in out:
        s = batch[r.i]
        assert r.w == model_words(s)
        assert r.ws == java_split(s.lower(), WS)
        assert r.cl == java_split(s, ",")
        assert r.al == model_alpha(s)
        assert r.se == model_sentences(s)
        assert r.lx == model_lexicon(s)
        assert r.sp == java_split(s, " ")
        assert r.pu == "".join(c for c in s if c not in T.ASCII_PUNCTUATION)


def brute_force_itemsets(baskets: list[set[str]], min_support: float) -> dict[tuple[str, ...], int]:
    import math
    from itertools import combinations

    need = math.ceil(min_support * len(baskets))
    items = sorted(set().union(*baskets))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, size):
            n = sum(1 for b in baskets if set(combo) <= b)
            if n >= need:
                out[combo] = n
                found = True
        if not found:
            break
    return out


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sets(st.sampled_from("abcdefg"), min_size=1, max_size=5), min_size=8, max_size=25),
       st.sampled_from([0.2, 0.3, 0.5]))
def test_itemsets_and_rules_match_brute_force(spark, baskets, min_support):
    from granary.operators import baskets as B

    df = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)], "order_id long, items array<string>")
    itemsets, rules = B.mine_baskets(df, min_support, 0.22)
    want = brute_force_itemsets(baskets, min_support)
    assert {tuple(r["items"]): r["freq"] for r in itemsets.collect()} == want
    want_rules = {}
    for s, n in want.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = n / want[x]
            if conf >= 0.22:
                want_rules[(x, (y,))] = round(conf, 9)
    got_rules = {(tuple(r.antecedent), tuple(r.consequent)): round(r.confidence, 9) for r in rules.collect()}
    assert got_rules == want_rules
