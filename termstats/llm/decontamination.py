"""Finds benchmark passages in documents, also when a few characters were changed.

A passage of m characters with at most e edits still shares m + 1 - q (e + 1) of
its q-grams with the benchmark item, and all of them lie close to one diagonal of
the two texts. So q-grams of the document are looked up in the items', hits are
counted in overlapping bands of diagonals, and only bands with enough hits are
aligned, which gives the number of edits and the place. Letters match in either case,
as Unicode folds it, and any white space matches a space.

The benchmark is taken in blocks of bounded size, each compared with all documents.

Defined cases: a null or empty text holds no passage; items shorter than
``SHORTEST`` bytes allow no edits and ones shorter than a q-gram are skipped;
equal items are all reported; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import BYTE_CODES, LOWER, WHITE, Hasher, Texts, chunks, owners

Q = 10
#: Edits allowed in a hundred bytes of an item.
EDIT_PERCENT = 7
SHORTEST = 40
#: Bytes of benchmark text that are compared at a time.
BLOCK_BYTES = 4 << 20
SIEVE_BITS = 22
#: Bytes of items that are aligned together.
ALIGNED_BYTES = 1 << 15
#: Stands for the letters before and after a document; no UTF-8 text has this byte.
OUTSIDE = np.uint8(255)

FOLD = np.where(WHITE, np.uint8(32), LOWER)


def _packed(letters: np.ndarray) -> np.ndarray:
    """Rows of four bytes as one number each."""
    return letters.astype(np.int64) @ (1 << np.array([24, 16, 8, 0]))


@cache
def _folded_letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed UTF-8 bytes of all letters beyond ASCII that fold to others, in order, with those and their sizes."""
    letters = [c for c in map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]) if c.casefold() != c]
    folded = [c.casefold().encode() for c in letters]
    width = max(map(len, folded))
    rows = lambda texts, n: np.frombuffer(b"".join(t.ljust(n, b"\0") for t in texts), np.uint8).reshape(-1, n)
    keys = _packed(rows([c.encode() for c in letters], 4))
    order = np.argsort(keys)
    return keys[order], rows(folded, width)[order], np.array([len(f) for f in folded])[order]


def fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes without case, and where each of them, and their end, stood before."""
    keys, folded, sizes = _folded_letters()
    at = np.flatnonzero(data >= 0xC2)
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    steps = np.arange(4)
    letters = np.where(steps < size[:, None], data[np.minimum(at[:, None] + steps, len(data) - 1)], 0)
    entry = np.minimum(np.searchsorted(keys, _packed(letters)), len(keys) - 1)
    changes = keys[entry] == _packed(letters)
    at, size, entry = at[changes], size[changes], entry[changes]
    widths = np.ones(len(data) + 1, np.int64)
    resized = size != sizes[entry]
    for step in range(1, 4):
        widths[at[resized & (size > step)] + step] = 0
    widths[at[resized]] = sizes[entry[resized]]
    places = np.repeat(np.arange(len(data) + 1), widths)
    out, start = FOLD[data[places[:-1]]], np.cumsum(widths)[at] - widths[at]
    for step in range(folded.shape[1]):
        some = sizes[entry] > step
        out[start[some] + step] = folded[entry[some], step]
    return out, places


@dataclass
class Items:
    """Benchmark items and where each of their q-grams stands."""

    ids: list
    data: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Items:
        block = next(chunks(texts, 1 << 62))
        data, places = fold(block.data)
        bounds = np.searchsorted(places, block.bounds)
        grams = Hasher(BYTE_CODES[data]).windows(Q)
        item = owners(bounds)[: len(grams)]
        inside = np.arange(len(grams)) + Q <= bounds[item + 1]
        order = np.argsort(grams[inside], kind="stable")
        place = (np.arange(len(grams)) - bounds[item])[inside][order]
        grams, item = grams[inside][order], item[inside][order]
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[grams >> np.uint64(64 - SIEVE_BITS)] = True
        return cls(ids, data, bounds, grams, item, place, sieve)


def allowed(size: np.ndarray | int) -> np.ndarray | int:
    """Edits allowed in an item of so many bytes."""
    return np.where(size < SHORTEST, 0, size * EDIT_PERCENT // 100)


def align(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn each item into a part of its text, with the part's start and end.

    Row r aligns ``items[r, :sizes[r]]`` with ``texts[r]`` along the diagonals on which
    the longest item still ends inside the text; only these are computed.
    """
    width = texts.shape[1] - items.shape[1] + 1
    steps = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(items), width), np.int32)
    start = np.tile(steps, (len(items), 1))
    found = np.zeros((3, len(items)), np.int64)
    dropped, later = np.full_like(cost, 1 << 30), start.copy()
    for i in range(items.shape[1]):
        replaced = cost + (texts[:, i : i + width] != items[:, i : i + 1])
        # A dropped item letter moves the path to the diagonal before.
        dropped[:, :-1], later[:, :-1] = cost[:, 1:] + 1, start[:, 1:]
        best = np.minimum(replaced, dropped) - steps
        least = np.minimum.accumulate(best, axis=1)
        source = np.maximum.accumulate(np.where(best == least, steps, 0), axis=1)
        cost = least + steps
        start = np.take_along_axis(np.where(replaced <= dropped, start, later), source, 1)
        done = np.flatnonzero(sizes == i + 1)
        if len(done):
            end = cost[done].argmin(axis=1)
            found[:, done] = cost[done, end], start[done, end], end + i + 1
    return found[0], found[1], found[2]


def _matches(texts: Texts, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """Document, item, first byte, end and edits of each passage found."""
    data, origin = fold(texts.data)
    bounds = np.searchsorted(origin, texts.bounds)
    grams = Hasher(BYTE_CODES[data]).windows(Q)
    at = np.flatnonzero(items.sieve[grams >> np.uint64(64 - SIEVE_BITS)])
    low = np.searchsorted(items.grams, grams[at])
    count = np.searchsorted(items.grams, grams[at], "right") - low
    at, low, count = at[count > 0], low[count > 0], count[count > 0]
    hit = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(at, count)
    doc = np.searchsorted(bounds, at, "right") - 1
    item = items.item[hit]
    sizes = np.diff(items.bounds)
    edits = allowed(sizes)
    needed = np.maximum(sizes + 1 - Q * (edits + 1), 1)
    # An item with too few hits in the whole document has too few in every band.
    _, pair, total = np.unique(doc * len(sizes) + item, return_inverse=True, return_counts=True)
    enough = total[pair] >= needed[item]
    doc, item, diagonal = doc[enough], item[enough], (at - items.place[hit])[enough]
    band = diagonal // (edits[item] + 1)
    # A band and the next one together hold every diagonal range of this width.
    keys = np.stack([np.tile(doc, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
    groups, votes = np.unique(keys, axis=1, return_counts=True) if keys.size else (keys, np.zeros(0))
    groups = groups[:, votes >= needed[groups[1]]]
    last, together = None, max(1, ALIGNED_BYTES // int(sizes.max()))
    for some in range(0, groups.shape[1], together):
        d, i, b = groups[:, some : some + together]
        most, low, high = edits[i], bounds[d], bounds[d + 1]
        first = b * (most + 1) - most
        letters = np.arange(sizes[i].max())
        wanted = items.data[np.minimum(items.bounds[i][:, None] + letters, len(items.data) - 1)]
        places = first[:, None] + np.arange(len(letters) + 4 * most.max() + 2)
        inside = (places >= low[:, None]) & (places < high[:, None])
        stretch = np.where(inside, data[np.clip(places, 0, len(data) - 1)], OUTSIDE)
        cost, start, end = align(wanted, sizes[i], stretch)
        start, end = (origin[x] - texts.bounds[d] for x in (np.maximum(first + start, low), np.minimum(first + end, high)))
        good = cost <= most
        for place in zip(*(x[good].tolist() for x in (d, i, start, end, cost))):
            if last is None or last[:2] != place[:2] or place[2] >= last[3]:
                yield place
                last = place


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` (bytes) and ``edits`` of every benchmark passage in a document."""
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start bigint, end bigint, edits bigint"
    fields = ["doc_id", "item_id", "start", "end", "edits"]
    texts = docs.select(docs[id_col], docs[text_col].cast("string"))

    def against(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for part in chunks(batch.column(1)):
                    found = list(_matches(part, items))
                    if found:
                        doc, item, *rest = zip(*found)
                        ids = batch.column(0)[part.rows].take(pa.array(doc))
                        named = pa.array([items.ids[i] for i in item])
                        yield pa.RecordBatch.from_arrays([ids, named, *map(pa.array, rest)], names=fields)

        return texts.mapInArrow(run, schema)

    found = [against(Items.of(*block)) for block in _item_blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, pa.Array]]:
    """The ids and texts of the benchmark's items, a bounded number of bytes at a time."""
    ids, texts, size = [], [], 0
    rows = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
    for item, text in rows.where(F.octet_length("text") >= Q).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield ids, pa.array(texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, pa.array(texts)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items' ids and the fewest edits."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_passages(docs, benchmark).groupBy("doc_id")
    return found.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.count("*").alias("n_passages"), F.min("edits").alias("fewest_edits"))
