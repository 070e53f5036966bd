"""The token rules on single lines and a two-file mini corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termstats.operators import (
    TokenRules,
    drop_numbers,
    drop_short_words,
    drop_stop_words,
    input_word_count,
    kept_words,
    tokenize,
    top_words,
    top_words_by_source,
    word_counts,
    word_counts_by_source,
)
from termstats.operators.tokens import non_numeric_tokens

PUNCT = r"\p{Punct}"


def kept(spark, line, **rules):
    df = spark.createDataFrame([(line,)], "line string")
    out = kept_words(df, TokenRules(**rules), token_no="token_no")
    return [r["word"] for r in out.orderBy("token_no").collect()]


@pytest.mark.parametrize(
    "line, rules, expected",
    [
        ("Fox fox The the", dict(case_sensitive=True, stop_words=("the",)), ["Fox", "fox", "The"]),
        ("The fox", dict(stop_words=("The",)), ["the", "fox"]),
        ("ACT one", dict(skip_patterns=("ACT",)), ["act", "one"]),
        ("o'clock", dict(skip_patterns=("o'c", "'")), ["lock"]),
        ("o'clock", dict(skip_patterns=("'", "o'c")), ["clock"]),
        ("3.14 1,000 well-met", dict(skip_patterns=(PUNCT,)), ["well", "met"]),
        ("aaa\x0bbbb ccc\xa0ddd", dict(), ["aaa\x0bbbb", "ccc\xa0ddd"]),
        ("123 -45 +678 - 3.14 1st", dict(), ["3.14", "1st"]),
        ("fox fox the", dict(stop_words=("the",)), ["fox", "fox"]),
        ("ab ré abc 中", dict(), ["ré", "abc", "中"]),
        ("ΟΔΟΣ İL", dict(), ["οδος", "i̇l"]),
    ],
)
def test_token_cases(spark, line, rules, expected):
    assert kept(spark, line, **rules) == expected


def test_null_line_gives_nothing(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert kept_words(df, TokenRules()).count() == 0


def test_step_operators_agree_with_composite(spark):
    rules = TokenRules(skip_patterns=(PUNCT,), stop_words=("the", "and"))
    lines = spark.createDataFrame(
        [("a.txt", "The red fox saw the Red hen."), ("a.txt", "Red-fox, red-hen: 2024 foxes!"), ("b.txt", None)],
        "work string, line string",
    )
    step = lines.withColumn("line", F.lower("line")).withColumn("line", F.regexp_replace("line", PUNCT, " "))
    step = drop_short_words(drop_stop_words(drop_numbers(tokenize(step)), list(rules.stop_words)), 3)
    composite = kept_words(lines, rules)
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, composite.collect()))
    stop_df = lines.sparkSession.createDataFrame([("the",), ("and",), (None,)], "word string")
    joined = drop_short_words(drop_stop_words(drop_numbers(tokenize(lines.withColumn(
        "line", F.regexp_replace(F.lower("line"), PUNCT, " ")))), stop_df))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, composite.collect()))


# The mini corpus: two small files of invented lines.
MINI = [
    ("a.txt", "The red fox saw the Red hen."),
    ("a.txt", "Red-fox, red-hen: 2024 foxes!"),
    ("b.txt", "A hen's egg and the owl"),
    ("b.txt", "OWL owl -17 3rd ré"),
]
MINI_RULES = TokenRules(skip_patterns=(PUNCT,), stop_words=("the", "and"))


def test_mini_corpus_counts(spark):
    lines = spark.createDataFrame(MINI, "work string, line string")
    non_numeric = non_numeric_tokens(lines, MINI_RULES)
    assert input_word_count(non_numeric).first()["input_words"] == 23
    tokens = kept_words(lines, MINI_RULES)
    assert tokens.count() == 17
    corpus = top_words(word_counts(tokens), 100)
    assert [(r.rank, r.word, r.cnt) for r in corpus.orderBy("rank").collect()] == [
        (1, "red", 4), (2, "hen", 3), (3, "owl", 3), (4, "fox", 2), (5, "3rd", 1),
        (6, "egg", 1), (7, "foxes", 1), (8, "ré", 1), (9, "saw", 1),
    ]
    per_work = top_words_by_source(word_counts_by_source(tokens), 2)
    assert [(r.work, r.rank, r.word, r.cnt) for r in per_work.orderBy("work", "rank").collect()] == [
        ("a.txt", 1, "red", 4), ("a.txt", 2, "fox", 2), ("b.txt", 1, "owl", 3), ("b.txt", 2, "3rd", 1),
    ]


def test_k_larger_than_vocabulary(spark):
    lines = spark.createDataFrame([("a", "alpha beta beta")], "work string, line string")
    ranked = top_words(word_counts(kept_words(lines, TokenRules())), 100).orderBy("rank").collect()
    assert [(r.rank, r.word) for r in ranked] == [(1, "beta"), (2, "alpha")]


def test_byte_order_mark_dropped_only_at_file_start(spark):
    bom = "\ufeff"
    df = spark.createDataFrame([(0, bom + "alpha"), (40, bom + "beta")], "byte_pos long, line string")
    out = kept_words(df, TokenRules(), byte_pos="byte_pos")
    assert sorted(r.word for r in out.collect()) == ["alpha", bom + "beta"]


def test_number_rule_is_anchored_to_the_whole_token(spark):
    # A digit run followed by a line separator is not a number token.
    assert kept(spark, "12\u2028 007 +12 -") == ["12\u2028"]
    assert kept(spark, "--5 5-5 +-1") == ["--5", "5-5", "+-1"]


def test_translate_fast_path_matches_regex_chain(spark):
    from pyspark.sql import functions as F

    from termstats.functions.text import scrub

    patterns = (r"\p{Punct}", "[“”‘’]", "o'c", "«|»", r"\.", "- ")
    line = "«O'clock» said—“I’m” a.b - c, d!"
    df = spark.createDataFrame([(line,)], "line string")
    chained = df.select(F.col("line").alias("s"))
    for p in patterns:
        chained = chained.select(F.regexp_replace("s", p, " ").alias("s"))
    fast = df.select(scrub("line", patterns).alias("s"))
    assert fast.first().s == chained.first().s
