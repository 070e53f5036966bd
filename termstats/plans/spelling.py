"""Likely misspellings: words that occur once and are one edit away from a common word.

No words are compared with each other. Each word is filed under keys made by leaving out one
character; two words one edit apart meet under exactly one key:

* a replaced character: both without the character at that place;
* a missing or extra one: one word itself, the other without that character.

What a key's common words have to offer, their number and the best of them, is summed up
before words are looked up, so a key that many words share costs one row. Words too long for
this are filed under their halves, of which one edit leaves one whole, and then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.plans.jobs import corpus_counts
from termstats.session import materialize

#: Words of up to so many characters are filed by what is left without one of them.
SHORT_WORD = 32


def _without(word: Column, i: Column) -> Column:
    return F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))


def _short_keys(word: str, kept: str, cut: str) -> Column:
    """Keys of a word: ``kept`` files the whole word, ``cut`` what deletions leave, and places file replacements."""
    w = F.col(word)
    places = F.sequence(F.lit(1), F.char_length(w))
    key = lambda kind, rest: F.struct(kind.alias("kind"), rest.alias("rest"))
    replaced = F.transform(places, lambda i: key(i.cast("string"), _without(w, i)))
    deleted = F.transform(F.array_distinct(F.transform(places, lambda i: _without(w, i))), lambda rest: key(F.lit(cut), rest))
    return F.explode(F.concat(replaced, deleted, F.array(key(F.lit(kept), w)))).alias("key")


def _best(cnt: Column, word: Column) -> Column:
    """Least for the greatest count, then the least word."""
    return F.min(F.struct((-cnt).alias("down"), word.alias("word")))


def _short_suggestions(rare: DataFrame, common: DataFrame) -> DataFrame:
    offers = common.select("word", "cnt", _short_keys("word", "common", "rare")).groupBy("key").agg(
        F.count("*").alias("n"), _best(F.col("cnt"), F.col("word")).alias("best")
    )
    return rare.select("word", _short_keys("word", "rare", "common")).join(offers, "key").select("word", "n", "best")


def _long_suggestions(rare: DataFrame, common: DataFrame) -> DataFrame:
    def halves(word: Column, n: Column) -> Column:
        half = (n / 2).cast("int")
        return F.array(
            F.struct(n.alias("n"), F.lit(True).alias("front"), F.substr(word, F.lit(1), half).alias("part")),
            F.struct(n.alias("n"), F.lit(False).alias("front"), F.substr(word, F.char_length(word) - (n - half) + 1).alias("part")),
        )

    w = F.col("word")
    filed = common.select(F.col("word").alias("other"), "cnt", F.explode(halves(w, F.char_length(w))).alias("key"))
    lengths = F.array(*[F.char_length(w) + d for d in (-1, 0, 1)])
    asked = rare.select("word", F.explode(F.flatten(F.transform(lengths, lambda n: halves(w, n)))).alias("key"))
    pairs = asked.join(filed, "key").where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "cnt").distinct()
    return pairs.select("word", F.lit(1).alias("n"), F.struct((-F.col("cnt")).alias("down"), F.col("other").alias("word")).alias("best"))


def suggestions(counts: DataFrame, short: int = SHORT_WORD) -> DataFrame:
    """``word, suggestion, suggestion_cnt, candidates`` for each word counted once that is one edit from a repeated one."""
    rare, common = counts.where("cnt = 1").select("word"), counts.where("cnt > 1")
    size = F.char_length("word")
    found = _short_suggestions(rare.where(size <= short), common.where(size <= short + 1)).unionByName(
        _long_suggestions(rare.where(size > short), common.where(size >= short))
    )
    return found.groupBy("word").agg(F.min("best").alias("best"), F.sum("n").alias("candidates")).select(
        "word", F.col("best.word").alias("suggestion"), (-F.col("best.down")).alias("suggestion_cnt"), "candidates"
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections for the words that occur once in the corpus."""
    return suggestions(materialize(corpus_counts(spark, data_dir)))
