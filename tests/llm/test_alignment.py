"""The banded alignment of benchmark passages against a full edit-distance table."""

import random

import numpy as np
import pyarrow as pa

from termstats.llm import decontamination
from termstats.llm.arrays import chunks


def fewest_edits(item: bytes, text: bytes, anywhere: bool) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, letter in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[j - 1] + 1))
    return min(row) if anywhere else row[-1]


def changed(rng: random.Random, item: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(item))
        item = item[:i] + rng.choice(["", "z", item[i] + "q"]) + item[i + 1 :]
    return item


def test_alignment_equals_full_table():
    rng, most = random.Random(4), 4
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    items = [letters(rng.randint(40, 70)) for _ in range(40)]
    texts = [(letters(2 * most) + changed(rng, item, rng.randint(0, most)) + letters(90))[: 70 + 4 * most + 2] for item in items]
    rows = lambda values: np.array([list(v.ljust(max(map(len, values))).encode()) for v in values], np.uint8)
    found = decontamination.align(rows(items), np.array([len(i) for i in items]), rows(texts))
    for item, text, cost, start, end in zip(items, texts, *found):
        assert cost == fewest_edits(item.encode(), text.encode(), True)
        assert cost == fewest_edits(item.encode(), text[start:end].encode(), False)


def test_passages_end_with_their_document():
    rng = random.Random(5)
    item = "".join(rng.choices("abcdefghijklmnop ", k=100))
    documents = ["", item[3:], item[:-3], item, item[:50], item[50:]]
    items = decontamination.Items.of([7], pa.array([item]))
    found = list(decontamination._matches(next(chunks(pa.array(documents))), items))
    assert [(d, start, end, edits) for d, _, start, end, edits in found] == [(1, 0, 97, 3), (2, 0, 97, 3), (3, 0, 100, 0)]
