"""Long-file operators against plain loops, with stretches far shorter than the files."""

from __future__ import annotations

import random

import pytest
from termstats.plans.spelling import suggestions


@pytest.fixture(scope="module")
def files():
    rng = random.Random(2)
    return {f"f{i}": sorted(rng.sample(range(900), n)) for i, n in enumerate([1, 2, 40, 300, 7])}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("short", [0, 4, 32])
def test_suggestions_equal_a_comparison_of_all_words(spark, short):
    rng = random.Random(5)
    words = {"".join(rng.choices("aeé\U0001f600", k=rng.randint(1, 8))) for _ in range(400)}
    counts = {w: rng.choice([1, 1, 2, 3]) for w in words}
    got = {r.word: tuple(r)[1:] for r in suggestions(spark.createDataFrame([*counts.items()], "word string, cnt long"), short).collect()}
    expected = {}
    for w in words:
        near = [(-n, o, n) for o, n in counts.items() if n > 1 and one_edit(w, o)]
        if counts[w] == 1 and near:
            expected[w] = (min(near)[1], min(near)[2], len(near))
    assert got == expected
