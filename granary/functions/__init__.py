"""Column expressions: tokenizers, cleaners, scores and renderers."""

from granary.functions.scores import (
    LABEL_SCORES,
    format_itemset,
    format_rule,
    lexicon_class,
    list_message,
    score_labels,
    sentiment_bucket,
)
from granary.functions.text import (
    ASCII_PUNCTUATION,
    LONG_STOP_WORDS,
    WORD_BREAK_CHARS,
    lexicon_tokens,
    mentions_any,
    normalize_words,
    raw_words,
    remove_stop_words,
    split_clauses,
    split_on_space,
    split_sentences,
    strip_punctuation,
    tokenize_alpha,
    tokenize_whitespace,
    tokenize_words,
    trim_whitespace,
)

__all__ = [
    "ASCII_PUNCTUATION", "LABEL_SCORES", "LONG_STOP_WORDS", "WORD_BREAK_CHARS",
    "format_itemset", "format_rule", "lexicon_class", "lexicon_tokens", "list_message",
    "mentions_any", "normalize_words", "raw_words", "remove_stop_words", "score_labels",
    "sentiment_bucket", "split_clauses", "split_on_space", "split_sentences",
    "strip_punctuation", "tokenize_alpha", "tokenize_whitespace", "tokenize_words",
    "trim_whitespace",
]
