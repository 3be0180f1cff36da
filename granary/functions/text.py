"""Tokenizers and string cleaners as ``Column -> Column`` expressions.

Everything here compiles to built-in Spark SQL expressions (``translate``,
``split``, ``regexp_*`` and array higher-order functions), so it runs in the
JVM on batch and streaming frames alike and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 24 characters the word counter turns into spaces before splitting.
WORD_BREAK_CHARS = "_|$#<>^=[]*/\\,;.-:()?!\"'"

# Token separators of the word counter: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \t\n\r\f]+"

# Stop words of the word counter.  Only entries longer than five characters
# can ever meet a counted token, so these ten are the whole effective list.
LONG_STOP_WORDS = (
    "across", "almost", "because", "cannot", "either",
    "however", "likely", "neither", "rather", "should",
)

# ASCII punctuation, as matched by Java's \p{Punct}.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
JAVA_WHITESPACE = "[ \t\n\u000b\f\r]"

# Whitespace removed by ``trim_whitespace``.
TRIM_CHARS = " \t\n\r\f\u000b"

# A lexicon token: a maximal run of letters, digits and apostrophes.
LEXICON_TOKEN = "[\\p{L}\\p{Nd}']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(text: Column | str) -> Column:
    """Remove spaces, tabs, CR, LF, FF and VT from both ends."""
    return F.trim(_col(text), F.lit(TRIM_CHARS))


def split_dropping_trailing(text: Column | str, separator: str) -> Column:
    """Split at every match of a one-character regex, dropping trailing empty strings.

    Leading and inner empty strings stay.  Text made only of separators gives
    an empty array; empty text has no separator and gives one empty string.
    """
    stripped = F.regexp_replace(_col(text), f"{separator}+\\z", "")
    only_separators = (stripped == "") & (_col(text) != "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(stripped, separator))


def word_break(text: Column | str) -> Column:
    """Lower-case and replace the 24 break characters by spaces."""
    return F.translate(F.lower(_col(text)), WORD_BREAK_CHARS, " " * len(WORD_BREAK_CHARS))


def raw_words(text: Column | str) -> Column:
    """The word counter's raw tokens, before the length and stop-word filters."""
    return F.split(word_break(text), WORD_SEPARATORS)


def is_counted_word(word: Column, min_len: int = 6, stop_words: Sequence[str] = LONG_STOP_WORDS) -> Column:
    """True for a token the word counter keeps: long enough and not a stop word."""
    keep = F.length(word) >= min_len
    if stop_words:
        keep = keep & ~word.isin(list(stop_words))
    return keep


def tokenize_words(text: Column | str, min_len: int = 6, stop_words: Sequence[str] = LONG_STOP_WORDS) -> Column:
    """Tokens of the word counter, in order: lower-cased, broken at the 24
    punctuation marks and at whitespace, at least ``min_len`` code points long,
    with stop words removed."""
    return F.filter(raw_words(text), lambda w: is_counted_word(w, min_len, stop_words))


def remove_stop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop listed words from a token array, keeping order and repeats."""
    listed = list(words)
    return F.filter(_col(tokens), lambda w: ~w.isin(listed))


def strip_punctuation(text: Column | str) -> Column:
    """Delete every ASCII punctuation character; nothing else changes."""
    return F.translate(_col(text), ASCII_PUNCTUATION, "")


def tokenize_whitespace(text: Column | str) -> Column:
    """Lower-case and split at each whitespace character (Java ``split`` rules)."""
    return split_dropping_trailing(F.lower(_col(text)), JAVA_WHITESPACE)


def split_clauses(text: Column | str) -> Column:
    """Split at commas into clauses; trailing empty clauses are dropped."""
    return split_dropping_trailing(_col(text), ",")


def tokenize_alpha(text: Column | str, min_len: int = 4) -> Column:
    """Lower-case, split at each whitespace character and keep tokens of at
    least ``min_len`` characters made only of Unicode letters."""
    parts = F.split(F.lower(_col(text)), JAVA_WHITESPACE)
    return F.filter(parts, lambda w: (F.length(w) >= min_len) & w.rlike("^\\p{L}+\\z"))


def split_on_space(text: Column | str) -> Column:
    """Split at each single space, keeping case; trailing empty strings dropped."""
    return split_dropping_trailing(_col(text), " ")


def normalize_words(tokens: Column | str, lower: bool = True, ascii_only: bool = True) -> Column:
    """Optionally lower-case each token, then optionally keep only tokens made wholly of a-z."""
    out = _col(tokens)
    if lower:
        out = F.transform(out, lambda w: F.lower(w))
    if ascii_only:
        out = F.filter(out, lambda w: w.rlike("^[a-z]+\\z"))
    return out


def lexicon_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of letters, digits and apostrophes."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LEXICON_TOKEN), 0)


def split_sentences(text: Column | str) -> Column:
    """Split after ``.``, ``!`` or ``?`` followed by whitespace; trim and drop empty sentences."""
    parts = F.split(_col(text), "(?<=[.!?])\\s+")
    trimmed = F.transform(parts, lambda s: trim_whitespace(s))
    return F.filter(trimmed, lambda s: s != "")


def keyword_terms(keywords: Iterable[str]) -> list[list[str]]:
    """Each keyword as its list of lower-cased tokens; a multi-word keyword needs all of them."""
    import re

    terms = []
    for kw in keywords:
        words = re.findall(r"(?:[^\W_]|')+", kw.lower())
        if words:
            terms.append(words)
    return terms


def mentions_any(tokens: Column | str, keywords: Iterable[str]) -> Column:
    """True when the token array holds every word of at least one keyword."""
    terms = keyword_terms(keywords)
    if not terms:
        return F.lit(False)
    toks = _col(tokens)
    cond = None
    for words in terms:
        each = None
        for w in words:
            c = F.array_contains(toks, w)
            each = c if each is None else (each & c)
        cond = each if cond is None else (cond | each)
    return cond
