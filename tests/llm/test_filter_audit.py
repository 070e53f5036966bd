"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from termstats.llm import filter_audit


def failures(rows):
    """For each row (id, text, part, ...) the letters of the filters that it fails."""
    out = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append(
            {
                letter
                for letter, failed in zip(
                    "ABCDE",
                    [
                        len(words) < 100,
                        100 * len(set(words)) < 80 * len(words),
                        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                        bool(re.search(r"[#$%&*|]", text)),
                        i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows),
                    ],
                )
                if failed
            }
        )
    return out


def expected(rows, labels):
    failed = failures(rows)
    result = {}
    for part in {r[2] or "" for r in rows}:
        for order in permutations("ABCDE"):
            left = [k for k, r in enumerate(rows) if (r[2] or "") == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [k for k in left if letter in failed[k]]
                left = [k for k in left if letter not in failed[k]]
                result[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(letter in failed[k] for k in everyone) - len(gone),
                    sum(failed[k] == {letter} for k in everyone),
                    sum(labels.get(rows[k][0], (0, 0))[0] == 1 for k in gone),
                    sum(labels.get(rows[k][0], (0, 0))[1] == 1 for k in gone),
                ]
    shares = {}
    for (part, order, step), values in result.items():
        shares[part, order[step - 1]] = shares.get((part, order[step - 1]), 0) + values[1]
    return {key: (*values, shares[key[0], key[1][key[2] - 1]]) for key, values in result.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"w{i}é" for i in range(400)]
    texts = [None, "", "A", "é" * 9 + "A", "é" * 8 + "AA", "#", " \t"]
    for _ in range(60):
        chosen = rng.sample(words, rng.choice([99, 100, 120]))
        chosen[: rng.choice([0, 19, 25, 40])] = ["w"] * rng.choice([0, 19, 25, 40])
        text = " ".join(chosen) + rng.choice(["", " |", " ~"])
        texts.append(text.upper() if rng.random() < 0.3 else text)
    texts += rng.choices(texts, k=60)
    rows = [(i, text, rng.choice(["en", "fr", None, ""]), "x", 1) for i, text in enumerate(texts)]
    rows += [(None, texts[9], "en", "x", 1), rows[7], rows[7], rows[-1]]
    rng.shuffle(rows)
    return rows


def test_every_order_and_step(spark, rows):
    rng = random.Random(9)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, n int").repartition(6)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.outcome_counts(filter_audit.judge(docs), marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(rows, labels)
    assert len(got) == 600 * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.outcome_counts(filter_audit.judge(docs), marks)).collect() == []
