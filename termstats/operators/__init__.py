"""DataFrame-to-DataFrame operators of the word-frequency engine."""

from termstats.operators.counts import (
    corpus_counts_from_source_counts,
    input_word_count,
    word_counts,
    word_counts_by_source,
)
from termstats.operators.ranking import (
    listing_order,
    positions,
    sort_counts,
    sort_counts_by_source,
    top_words,
    top_words_by_source,
    top_words_with_ties,
)
from termstats.operators.rules import TokenRules
from termstats.operators.tokens import (
    drop_numbers,
    drop_short_words,
    drop_stop_words,
    fold_case,
    kept_words,
    non_numeric_tokens,
    scrub_patterns,
    tokenize,
)

__all__ = [
    "TokenRules",
    "corpus_counts_from_source_counts",
    "drop_numbers",
    "drop_short_words",
    "drop_stop_words",
    "fold_case",
    "kept_words",
    "listing_order",
    "non_numeric_tokens",
    "positions",
    "scrub_patterns",
    "sort_counts",
    "sort_counts_by_source",
    "tokenize",
    "top_words",
    "top_words_by_source",
    "top_words_with_ties",
    "word_counts",
    "word_counts_by_source",
]
