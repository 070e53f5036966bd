"""Word counts over a table of whole texts instead of a folder of files.

Each row holds a whole text and a grouping column that plays the role of the
file name (for example a source or collection). Texts are split into lines
at LF, CR or CRLF first, so patterns anchored to a line mean the same as for
files, and then follow the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstats.operators.counts import word_counts, word_counts_by_source
from termstats.operators.ranking import top_words, top_words_by_source
from termstats.operators.rules import TokenRules
from termstats.operators.tokens import kept_words
from termstats.sources.corpus import lines_from_texts, read_table, spread

# The standard configuration for text tables: ASCII punctuation blanked out,
# the standard stop list of 14 words, words of at least 3 bytes.
STANDARD_TEXT_RULES = TokenRules(
    skip_patterns=(r"\p{Punct}",),
    stop_words=("the", "of", "and", "that", "for", "was", "with", "this", "are", "que", "des", "die", "der", "und"),
    min_bytes=3,
)


def text_kept_words(texts: DataFrame, rules: TokenRules, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(work, word)`` kept words of a table of texts; ``work`` is the grouping column."""
    return kept_words(lines_from_texts(spread(texts), text_col, source_col), rules)


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 kept words of the ``documents`` table: ``rank, word, cnt``."""
    texts = read_table(spark, data_dir, "documents")
    return top_words(word_counts(text_kept_words(texts, STANDARD_TEXT_RULES)), 100)


def document_source_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 kept words of each source of the ``documents`` table: ``source, rank, word, cnt``."""
    texts = read_table(spark, data_dir, "documents")
    counts = word_counts_by_source(text_kept_words(texts, STANDARD_TEXT_RULES), "work")
    ranked = top_words_by_source(counts, 100)
    return ranked.withColumnRenamed("work", "source")
