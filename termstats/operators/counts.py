"""Counting operators. Each is a hash aggregate with a map-side partial count,
so a frequent word or a large work is pre-aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``(word, cnt)``: occurrences of each word over the whole corpus."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_by_source(tokens: DataFrame, by: str | Sequence[str] = "work", word: str = "word") -> DataFrame:
    """``(by..., word, cnt)``: occurrences of each word within each group (a work by default)."""
    keys = [by] if isinstance(by, str) else list(by)
    return tokens.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("cnt"))


def corpus_counts_from_source_counts(counts: DataFrame, by: str = "work") -> DataFrame:
    """Sum per-work counts by word: the corpus counts without a second scan."""
    return counts.groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))


def input_word_count(non_numeric: DataFrame) -> DataFrame:
    """``(input_words)``: the number of non-numeric tokens, stop and short words included."""
    return non_numeric.agg(F.count(F.lit(1)).alias("input_words"))
