"""Removal of long word passages that occur more than once, by recompression.

The words of a document are rewritten in rounds. First a run of one word becomes
one symbol; then, in each round, a coin for every symbol decides which
neighbouring pairs become one. Names and coins are hashes of what a symbol stands
for, so equal passages turn into equal symbols everywhere but at their ends, and
no table of names is needed. For every symbol the span of words that its making
looked at is kept: whoever repeats that span repeats the symbol.

A symbol that occurs once thus rules out every window around its span. The few
windows that no such symbol rules out are compared by a hash of their words.

Defined cases: a null text has no words; a text shorter than the window keeps all
its words; of repeated passages no copy stays; ids may repeat, each row counts as
a document of its own; other columns are not read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import Hasher, Texts, covered, mix, window_starts
from termstats.llm.blocks import Blocks, repeated

ROUNDS = 6
MAX_SPAN = 14
FAR = 1 << 40


@dataclass
class Symbols:
    """Symbols in text order: their names, and the words [low, high) that decide them."""

    names: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    opens: np.ndarray  # the first symbol of a document

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Lowest word that the symbol before looked at, highest that the next one looked at."""
        before = np.concatenate([[-FAR], self.low[:-1]])
        before[self.opens] = -FAR
        after = np.concatenate([self.high[1:], [FAR]])
        after[:-1][self.opens[1:]] = FAR
        return before, after


def _runs(codes: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Each run of one word as a symbol; a run longer than MAX_SPAN stays as single words."""
    n = len(codes)
    opens = np.zeros(n + 1, bool)
    opens[bounds] = True
    heads = np.flatnonzero(opens[:n] | np.concatenate([[True], codes[1:] != codes[:-1]])[:n])
    sizes = np.diff(heads, append=n)
    long = np.repeat(sizes > MAX_SPAN, sizes)
    ends = np.repeat(heads + sizes, sizes)
    keep = long.copy()
    keep[heads] = True
    at = np.flatnonzero(keep)
    size = np.where(long[at], 1, np.repeat(sizes, sizes)[at])
    names = np.where(size > 1, mix(codes[at] + size.astype(np.uint64)), codes[at])
    # A short run ends where another word stands; in a long one, MAX_SPAN + 1 equal words show its length.
    low = np.where(long[at], np.minimum(at, ends[at] - MAX_SPAN - 1), at - 1)
    high = np.where(long[at], low + MAX_SPAN + 1, at + size + 1)
    first, last = opens[at], opens[at + size]
    low = np.where(first & ~long[at], -FAR, low)
    high = np.where(last & ~long[at], FAR, high)
    return Symbols(names, size, low, high, first)


def symbols(codes: np.ndarray, bounds: np.ndarray) -> Symbols:
    """The symbols of documents, given their words' codes and the documents' bounds."""
    s = _runs(codes, bounds)
    for number in range(ROUNDS):
        if len(s.names) < 2:
            break
        right = (mix(s.names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        joins = ~right[:-1] & right[1:] & ~s.opens[1:] & (s.sizes[:-1] + s.sizes[1:] <= MAX_SPAN)
        joined, second = np.append(joins, False), np.insert(joins, 0, False)
        before, after = s.neighbours()
        alone = ~joined & ~second
        low = np.where(alone & right, np.minimum(s.low, before), s.low)
        high = np.where(alone & ~right, np.maximum(s.high, after), s.high)
        at = np.flatnonzero(joined)
        names, sizes = s.names.copy(), s.sizes.copy()
        names[at] = mix(s.names[at] * np.uint64(3) + mix(s.names[at + 1]))
        sizes[at] += s.sizes[at + 1]
        low[at] = np.minimum(s.low[at], s.low[at + 1])
        high[at] = np.maximum(s.high[at], s.high[at + 1])
        s = Symbols(*(x[~second] for x in (names, sizes, low, high, s.opens)))
    return s


def _candidates(codes: np.ndarray, bounds: np.ndarray, found: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows that hold no symbol of a single occurrence."""
    if not len(codes):
        return np.zeros(0, np.int64)
    s = symbols(codes, bounds)
    once = ~repeated(s.names, found) & (s.high - s.low <= size)
    first, last = s.high[once] - size, s.low[once] + 1
    ruled_out = covered(np.maximum(first, 0), last, len(codes))
    return np.flatnonzero(window_starts(bounds, size) & ~ruled_out)


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages of ``window`` words that start in two places.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    """
    blocks = Blocks(docs, id_col, text_col)

    def names(texts: Texts, _: np.ndarray) -> np.ndarray:
        codes = texts.word_codes(lower=False)
        return symbols(codes, texts.word_bounds).names if len(codes) else codes

    def windows(texts: Texts, found: np.ndarray) -> np.ndarray:
        codes = texts.word_codes(lower=False)
        at = _candidates(codes, texts.word_bounds, found, window)
        return Hasher(codes).of(at, at + window)

    def cut(key: tuple, texts: Texts, found: np.ndarray, ids: pa.Array) -> pa.Table:
        codes = texts.word_codes(lower=False)
        bounds = texts.word_bounds
        at = np.flatnonzero(window_starts(bounds, window)) if len(codes) else np.zeros(0, np.int64)
        again = at[repeated(Hasher(codes).of(at, at + window), found)]
        gone = covered(again, again + window, len(codes))
        starts, ends = texts.words
        data, kept = texts.data.tobytes(), []
        for a, b in zip(bounds, bounds[1:]):
            stay = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join([data[s:e] for s, e in zip(starts[stay].tolist(), ends[stay].tolist())]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        return pa.table({"doc_id": ids, "n_words": np.diff(bounds), "n_removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    seen = blocks.shared(windows, blocks.shared(names))
    kind = docs.schema[id_col].dataType.simpleString()
    return blocks.apply(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string", seen)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 35-word passages that occur elsewhere, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
