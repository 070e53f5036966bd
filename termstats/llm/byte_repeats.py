"""Removal of long byte strings that occur more than once.

Defined cases: a null text has no bytes; a text shorter than the window keeps all
its bytes; of repeated strings no copy stays, so what is kept may break a
character and is binary; ids may repeat; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import BYTE_CODES, Hasher, Texts, covered, window_starts
from termstats.llm.blocks import Blocks, among, lead, repeated

#: One place in ``SAMPLED`` starts an anchor, chosen by its first ``SEED`` bytes; its name covers ``ANCHOR`` bytes.
SAMPLED, SEED, ANCHOR = 64, 12, 64


class _Bytes:
    """Anchors and window hashes of a block's texts."""

    def __init__(self, texts: Texts, window: int):
        self.texts, self.window, self.n = texts, window, len(texts.data)
        self.hasher = Hasher(BYTE_CODES[texts.data])
        chosen = np.flatnonzero(self.hasher.windows(SEED) % np.uint64(SAMPLED) == 0)
        fits = window_starts(texts.bounds, ANCHOR)
        self.anchors = chosen[fits[chosen]] if len(chosen) else chosen
        self.names = self.hasher.of(self.anchors, self.anchors + ANCHOR)

    def candidates(self, names: np.ndarray) -> np.ndarray:
        """Starts of the windows in which every anchor occurs again."""
        once = self.anchors[~repeated(self.names, names)]
        ruled_out = covered(np.maximum(once + ANCHOR - self.window, 0), once + 1, self.n)
        return np.flatnonzero(window_starts(self.texts.bounds, self.window) & ~ruled_out)

    def stretches(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of consecutive candidate starts, cut at anchors: first and one past the last."""
        cut = np.zeros(self.n + 1, bool)
        cut[self.anchors] = True
        new = np.concatenate([[True], np.diff(at) != 1])[: len(at)] | cut[at]
        heads = np.flatnonzero(new)
        return at[heads], at[heads] + np.diff(heads, append=len(at))

    def hash(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Names of all that the windows starting in [first, stop) cover."""
        return self.hasher.of(first, stop + self.window - 1)


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings of ``window`` bytes that start in two places.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``.
    """
    if window < ANCHOR + SEED:
        raise ValueError(f"the window must be at least {ANCHOR + SEED} bytes")
    blocks = Blocks(docs, id_col, text_col)

    def names(texts: Texts, _: np.ndarray) -> np.ndarray:
        return _Bytes(texts, window).names

    def stretches(texts: Texts, found: np.ndarray) -> np.ndarray:
        own = _Bytes(texts, window)
        return own.hash(*own.stretches(own.candidates(found)))

    def windows(texts: Texts, found: np.ndarray) -> np.ndarray:
        """Windows of the stretches that no other block holds, or that this block holds first."""
        own = _Bytes(texts, window)
        at = own.candidates(found)
        first, stop = own.stretches(at)
        codes = own.hash(first, stop)
        sends = np.repeat(~among(codes, found) | among(lead(codes), found), stop - first)
        return own.hash(at[sends], at[sends] + 1)

    def cut(key: tuple, texts: Texts, found: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
        own = _Bytes(texts, window)
        at = own.candidates(found)
        first, stop = own.stretches(at)
        whole = np.repeat(among(own.hash(first, stop), found), stop - first)
        again = at[whole | repeated(own.hash(at, at + 1), found)]
        return _kept(texts, covered(again, again + window, own.n), ids)

    found = blocks.shared(names)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    found = found.union(blocks.shared(stretches, found))
    return blocks.apply(cut, schema, found.union(blocks.shared(windows, found)))


def _kept(texts: Texts, gone: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
    """The documents' remaining bytes, given which bytes go."""
    bounds = texts.bounds
    new = gone.copy()
    new[1:] &= ~gone[:-1]
    opens = bounds[:-1][np.diff(bounds) > 0]
    new[opens] = gone[opens]
    places = np.concatenate([[0], np.cumsum(~gone)])[bounds].astype(np.int32)
    buffers = [None, pa.py_buffer(places), pa.py_buffer(texts.data[~gone])]
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(bounds),
            "n_removed": texts.total(gone),
            "n_spans": texts.total(new),
            "kept": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        }
    )


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur elsewhere, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), window=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
