"""Byte-level BPE: texts to token ids and back.

A text is first cut into slices as the vocabulary's split pattern asks: common
English endings after an apostrophe, runs of letters, of digits or of other
characters, each with one space before it, and white space. Where a slice begins
depends only on the classes of neighbouring characters, so the cuts of a whole
chunk of documents come from comparisons of shifted class arrays. Each distinct
slice is merged once per task and then taken from a cache of bounded size.

Defined cases: a null or empty text has no tokens and decodes to no bytes; other
columns are passed through untouched whatever their names; text that looks like
a special token is ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from termstats.llm.arrays import Texts, chunks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_SLICES = 600_000
SHORT = 48
DECODED_ROWS = 500

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's White_Space characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def slice_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where slices begin, given code points of texts one after another and the texts' bounds."""
    n = len(points)
    kind = np.concatenate([_classes()[points], np.full(3, 255, np.uint8)])
    points = np.concatenate([points, np.zeros(3, points.dtype)])
    opens = np.zeros(n + 3, bool)
    opens[bounds] = True
    opens[n:] = True

    fresh = opens.copy()  # a text or a run of one class begins
    fresh[1:] |= kind[1:] != kind[:-1]
    after_space = np.zeros(n + 3, bool)
    after_space[1:] = (points[:-1] == 32) & ~opens[1:]
    white = kind == SPACE
    starts = fresh & (white | ~after_space)
    # The last white character before a word stands alone or joins the word.
    starts[:-1] |= white[:-1] & ~white[1:] & ~opens[1:]

    lone = np.flatnonzero(starts[:n] & (points[:n] == ord("'")) & (kind[1 : n + 1] == LETTER) & ~opens[1 : n + 1])
    for ending in ENDINGS:
        hit = lone
        for k, letter in enumerate(ending, 1):
            hit = hit[(points[hit + k] == ord(letter)) & ~opens[hit + k]]
        starts[hit + 1] = False
        starts[hit + len(ending) + 1] = True
    return np.flatnonzero(starts[:n])


class Merger(dict):
    """Token ids by slice; a slice not seen before is merged and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_SLICES:
            self.clear()
        data = piece.encode()
        ids = self[piece] = self._merge_short(data) if len(data) <= SHORT else self._merge(data)
        return ids

    def _merge_short(self, data: bytes) -> tuple[int, ...]:
        """As ``_merge``, faster for the few pairs of an ordinary word."""
        ranks = self.ranks
        if data in ranks:
            return (ranks[data],)
        none = len(ranks)
        cuts = list(range(len(data) + 1))
        pairs = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(data[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = ranks.get(data[cuts[i - 1] : cuts[i + 1]], none)
        return tuple([ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])])

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Join the pair of lowest rank, leftmost first, until no neighbours form a token."""
        ranks = self.ranks
        if data in ranks:
            return (ranks[data],)
        n = len(data)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := data[i : i + 2]) in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, i, stop = heapq.heappop(waiting)
            j = end[i]
            if not i < j < stop or end[j] != stop:
                continue  # one of the two has been merged since
            end[i], end[j] = stop, 0
            if stop < n:
                before[stop] = i
                if (pair := data[i : end[stop]]) in ranks:
                    heapq.heappush(waiting, (ranks[pair], i, end[stop]))
            if (h := before[i]) >= 0 and (pair := data[h:stop]) in ranks:
                heapq.heappush(waiting, (ranks[pair], h, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i : end[i]]])
            i = end[i]
        return tuple(ids)


def _encode(texts: Texts, merger: Merger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, the tokens of each slice, and the bounds of each text's slices."""
    whole = texts.data.tobytes().decode()
    points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    bounds = heads[texts.bounds]
    starts = slice_starts(points, bounds)
    cuts = [*starts.tolist(), len(points)]
    merged = [merger[whole[a:b]] for a, b in zip(cuts, cuts[1:])]
    sizes = np.fromiter(map(len, merged), np.int64, len(merged))
    ids = np.fromiter(chain.from_iterable(merged), np.int32, int(sizes.sum()))
    return ids, sizes, np.searchsorted(starts, bounds)


def _with(batch: pa.RecordBatch, rows: slice, name: str, values: pa.Array) -> pa.RecordBatch:
    part = batch.slice(rows.start, rows.stop - rows.start)
    return pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, name])


def _extended(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` and a column with the token ids of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger(shared.value)
        for batch in batches:
            for texts in chunks(batch.column(at)):
                ids, sizes, bounds = _encode(texts, merger)
                offsets = np.concatenate([[0], np.cumsum(sizes)])[bounds].astype(np.int32)
                yield _with(batch, texts.rows, ids_col, pa.ListArray.from_arrays(offsets, ids))

    return docs.mapInArrow(run, _extended(docs, ids_col, ArrayType(IntegerType())))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` and a column with the bytes that its ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    at = tokens.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_id = sorted(shared.value.items(), key=lambda item: item[1])
        sizes = np.zeros(tokens_by_id[-1][1] + 2, np.int64)
        for token, rank in tokens_by_id:
            sizes[rank + 1] = len(token)
        heads, sizes = np.cumsum(sizes)[:-1], sizes[1:]
        letters = np.frombuffer(b"".join(token for token, _ in tokens_by_id), np.uint8)
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                rows = slice(first, min(first + DECODED_ROWS, len(batch)))
                column = batch.column(at)[rows]
                ids = column.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))])
                places = np.concatenate([[0], np.cumsum(sizes[ids])])
                data = letters[np.repeat(heads[ids] - places[:-1], sizes[ids]) + np.arange(places[-1])]
                buffers = [None, pa.py_buffer(places[ends].astype(np.int32)), pa.py_buffer(data)]
                yield _with(batch, rows, bytes_col, pa.Array.from_buffers(pa.binary(), len(column), buffers))

    return tokens.mapInArrow(run, _extended(tokens, bytes_col, BinaryType()))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode(docs, ranks).drop("text")
    return decode(tokens, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
