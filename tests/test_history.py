"""The daily ranking against a count of every day's snapshot."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from termstats.operators import TokenRules
from termstats.plans.changes import changes_by_day
from termstats.plans.history import count_changes, daily_top


@pytest.mark.parametrize("k", [3, 40])
def test_ranking_after_every_day(spark, k):
    rng = random.Random(k)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for day in [0, 1, 2, 5, 6, 9]:
        for path in rng.sample("abcd", 2):
            version = start + dt.timedelta(days=rng.randint(-3, day))
            for pos in range(rng.randint(1, 4)):
                line = " ".join(rng.choices(["owl", "hen", "fox", "cat", "dog", "elk", "ape"], [7, 6, 5, 4, 3, 2, 1], k=6))
                rows.append((f"/c/{path}", version, start + dt.timedelta(days=day, hours=rng.randrange(9)), pos, line))
    lines = spark.createDataFrame(rows, "path string, mtime timestamp, arrived_at timestamp, byte_pos long, line string")
    days = sorted({r[2].date() for r in rows})
    got = sorted(map(tuple, daily_top(count_changes(changes_by_day(lines), TokenRules()), days, k).collect()), key=lambda r: r[:2])
    expected, before = [], {}
    for day in days:
        seen = [r for r in rows if r[2].date() <= day]
        newest = {p: max(r[1] for r in seen if r[0] == p) for p, *_ in seen}
        snapshot = {}
        for path, version, at, pos, line in sorted(seen, key=lambda r: (r[2], r[4])):
            if version == newest[path]:
                snapshot[path, pos] = line
        counts = collections.Counter(w for line in snapshot.values() for w in line.split())
        ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
        expected += [(day, i, w, n, before.get(w)) for i, (w, n) in enumerate(ranked, 1)]
        before = {w: i for i, (w, _) in enumerate(ranked, 1)}
    assert got == expected
