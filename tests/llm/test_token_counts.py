"""Token counts against the tokenizer itself on whole texts."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from termstats.llm import token_counts

# Made up: contractions, digits, accents in two forms, marks after spaces, rare white space, special strings.
TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c ",
    "It's the DOG'S 2024th day, isn't it?",
    "café café ́x İstanbul ΣΣ straße",
    "a b c　d\x1ce\x85f​g",
    "<|endoftext|> not<|endoftext|>apart < |endoftext|> <|startoftext|>",
    "漢字かな " * 5 + "\U0001f600\U0001f600!!",
    "x" * 30_000,
    "the " * 20_000,
]


def test_equals_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "RANGE_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    rng = random.Random(4)
    letters = list("ab'sR1 .é́\t<|>9") + ["the ", "'ll "]
    texts = [*TEXTS, *("".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(300)), "the end", "the end"]
    rows = [(i if i != 4 else None, text, "p", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string, block int").repartition(5)
    with open(path, encoding="utf-8") as file:
        got = token_counts.count_tokens(docs, file.read()).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (i, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False))) for i, text, *_ in rows
    ]
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), encoding="utf-8") as file:
        assert token_counts.count_tokens(docs, file.read()).collect() == []
