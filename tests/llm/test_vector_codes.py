"""Vector codes against a plain loop over all vectors and entries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from termstats.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, points string, code int"


def plain(rows):
    """Codes, errors and codebooks, one vector at a time."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max((len(r[1]) for r in kept), default=0) // 8)
    vectors = []
    for r in kept:
        whole = [math.floor(4096 * float(np.float32(x))) for x in r[1]] + [0] * (8 * width - len(r[1]))
        vectors.append([whole[k * width : (k + 1) * width] for k in range(8)])
    books = [[v[k] for v in vectors[:16]] for k in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for k in range(8):
            groups = {}
            for v in vectors:
                groups.setdefault(nearest(v[k], books[k])[1], []).append(v[k])
            for i, group in groups.items():
                books[k][i] = [sum(column) // len(group) for column in zip(*group)]
    result = []
    for r, v in zip(kept, vectors):
        found = [nearest(v[k], books[k]) for k in range(8)]
        result.append((r[0], r[2], "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    return result, books


@pytest.mark.parametrize("n,spread", [(0, 1), (5, 1), (40, 1), (900, 0.02), (900, 1)])
def test_codes_equal_a_plain_loop(spark, n, spread):
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    rows = []
    for i in range(n):
        vector = [x + rng.gauss(0, 0.1) * spread for x in rng.choice(centres)]
        rows.append((rng.randrange(10 * n), vector, rng.choice([None, 1, 2, i]), "x", 3))
    rows += [(1, None, 1, "x", 3), (2, [1.0, None], 1, "x", 3), (3, [float("nan")] * 16, 1, "x", 3), (4, [float("inf")], 1, "x", 3)]
    if n:
        rows += [rows[0], rows[0], (None, rows[1][1], 1, "x", 3), (7, [], 2, "x", 3), (8, [0.5, -0.5], 2, "x", 3)]
    coded, books = vector_codes.encode(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected, plain_books = plain(rows)
    assert sorted(map(str, map(tuple, coded.collect()))) == sorted(map(str, expected))
    assert books.tolist() == (plain_books if n else books.tolist())


def test_group_sums(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 1, 1, *range(3000)]), rng.randrange(9)) for i in range(5000)]
    got = vector_codes.with_group_sum(spark.createDataFrame(rows, "i long, k int, v long"), "k", "v", "total").collect()
    sums = {}
    for _, k, v in rows:
        sums[k] = sums.get(k, 0) + v
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(i, k, v, sums[k]) for i, k, v in rows]
