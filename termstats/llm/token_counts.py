"""Token counts of texts without their token ids.

Texts are cut into pre-tokens, which no token crosses: at white space, and between ASCII
characters where letters, digits and other signs meet. Documents are tallied in blocks of
some megabytes: a block lists its distinct pre-tokens once and notes how often each document
holds them. The lists are dealt by hash over ranges, and whoever owns a range counts the
tokens of each of its pre-tokens once and answers every block. A document then sums
frequency times count. A pre-token that all documents hold costs one word a block.

The cuts suit tokenizers that fold case and take runs of letters, single digits and runs of
other signs apart, English endings after an apostrophe included.

Defined cases: a null or empty text has no bytes and no tokens; repeated rows are counted
each by itself; an empty table gives an empty result; only the id and text columns are
read, so other columns may have any name; a special token's string in a text is one token,
as the tokenizers library has it by default.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import LOWER, Texts, WHITE, chunks
from termstats.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
ENCODED_AT_ONCE = 2000
BLOCK_BYTES = 16 << 20
#: Bytes of text for each range of pre-tokens.
RANGE_BYTES = 64 << 20

SIGN, LETTER, DIGIT, SPACE, WIDE = range(5)
_KINDS = np.full(256, SIGN, np.uint8)
_KINDS[WHITE] = SPACE
_KINDS[48:58] = DIGIT
_KINDS[65:91] = _KINDS[97:123] = LETTER
_KINDS[128:] = WIDE


class Places(dict):
    """Numbers pre-tokens in the order in which they are first asked for."""

    def __missing__(self, pre_token: bytes) -> int:
        place = self[pre_token] = len(self)
        return place


def pack(values: np.ndarray) -> bytes:
    """Numbers below 2 ** 32 as four planes of bytes, of which the higher ones compress to little."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")[:, 0].astype(np.int64)


def pre_tokens(texts: Texts) -> list[list[bytes]]:
    """The pre-tokens of each text, in lower case."""
    data, bounds = texts.data, texts.bounds
    kind = _KINDS[data]
    left, right = kind[:-1], kind[1:]
    cut = ((left != right) | (right == DIGIT)) & (left < SPACE) & (right < SPACE)
    cut &= (data[:-1] != ord("'")) | (right != LETTER)
    folded = LOWER[data]
    if data.tobytes().find(b"<|") >= 0:
        # Here a special token may stand, which is one token only as it is written.
        for a, b in zip(bounds, bounds[1:]):
            if data[a:b].tobytes().find(b"<|") >= 0:
                folded[a:b] = data[a:b]
                cut[a : b - 1] = False
    at = np.flatnonzero(cut) + 1
    spaced = np.insert(folded, at, ord(" ")).tobytes()
    ends = (bounds + np.searchsorted(at, bounds)).tolist()
    return [spaced[a:b].split() for a, b in zip(ends, ends[1:])]


class Block:
    """Documents whose pre-tokens are tallied together."""

    def __init__(self) -> None:
        self.places, self.found, self.sizes, self.ids, self.n_bytes = Places(), [], [], [], []

    def add(self, texts: Texts, ids: pa.Array) -> None:
        words = pre_tokens(texts)
        self.sizes += map(len, words)
        self.found.append(np.fromiter((self.places[w] for row in words for w in row), np.int32, sum(map(len, words))))
        self.ids.append(ids)
        self.n_bytes.append(np.diff(texts.bounds))

    def row(self, ranges: int) -> dict[str, pa.Array]:
        """The block's parts; its tally is each document's number of pre-tokens, the steps between these, and their frequencies."""
        words, width = list(self.places), max(len(self.places), 1)
        part = np.array([crc32(w) % ranges for w in words], np.int64)
        order = np.argsort(part, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        documents = np.repeat(np.arange(len(self.sizes)), self.sizes)
        entries, times = np.unique(documents * width + rank[np.concatenate(self.found)], return_counts=True)
        document, place = np.divmod(entries, width)
        held = np.bincount(document, minlength=len(self.sizes))
        steps = np.where(np.diff(document, prepend=-1) > 0, place, np.diff(place, prepend=0))
        starts = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist()
        lists = [
            {"part": int(part[order[a]]), "words": b" ".join(words[i] for i in order[a:b].tolist())}
            for a, b in zip(starts, [*starts[1:], len(words)])
        ]
        return {
            "ids": pa.concat_arrays(self.ids),
            "n_bytes": pa.array(np.concatenate(self.n_bytes)),
            "lists": pa.array(lists, pa.struct([("part", pa.int32()), ("words", pa.binary())])),
            "tally": pa.array([pack(held), pack(steps), pack(times)], pa.binary()),
        }


def pre_token_frequencies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per block of documents: ids, sizes, its distinct pre-tokens by range, and its packed tally."""
    docs = docs.select(docs[id_col], docs[text_col].cast("string").alias("text"))
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES

    def packed(block: Block) -> pa.RecordBatch:
        row = block.row(ranges)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row.values()]
        return pa.RecordBatch.from_arrays(lists, names=list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = Block(), 0
        for batch in batches:
            for texts in chunks(batch.column(1)):
                if size and size + len(texts.data) > BLOCK_BYTES:
                    yield packed(block)
                    block, size = Block(), 0
                block.add(texts, batch.column(0)[texts.rows])
                size += len(texts.data)
        if block.ids:
            yield packed(block)

    ids_type = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(
        run, f"ids array<{ids_type}>, n_bytes array<bigint>, lists array<struct<part: int, words: binary>>, tally array<binary>"
    )


def count_pieces(lists: DataFrame, tokenizer_json: str) -> DataFrame:
    """For each block's list of pre-tokens (``part, block, words``), the number of tokens of each, packed."""

    def count(table: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        places, held = Places(), []
        for words in table["words"]:
            held.append([places[w] for w in words.as_py().split(b" ")])
        distinct, pieces = list(places), []
        for first in range(0, len(distinct), ENCODED_AT_ONCE):
            part = [w.decode() for w in distinct[first : first + ENCODED_AT_ONCE]]
            pieces += map(len, tokenizer.encode_batch(part, add_special_tokens=False))
        pieces = np.array(pieces, np.int64)
        answers = pa.array([pack(pieces[h]) for h in held], pa.binary())
        return pa.table({"block": table["block"], "part": table["part"], "pieces": answers})

    return lists.groupBy("part").applyInArrow(count, "block bigint, part int, pieces binary")


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text under a tokenizer given as its JSON."""
    spark = docs.sparkSession
    path = scratch_path(spark, "pre-tokens")
    tallied = pre_token_frequencies(docs, id_col, text_col)
    tallied.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    lists = spark.read.parquet(path).select("block", F.explode("lists").alias("list")).select("block", "list.*")

    def total(tallies: pa.Table, counted: pa.Table) -> pa.Table:
        answers = [unpack(p.as_py()) for p in counted.sort_by("part")["pieces"]]
        costs = np.concatenate([np.zeros(0, np.int64), *answers])
        ids, n_bytes, packed = (tallies[name].combine_chunks().flatten() for name in ("ids", "n_bytes", "tally"))
        held, steps, times = (unpack(p.as_py()) for p in packed)
        ends = np.cumsum(held)
        walked = np.concatenate([[0], np.cumsum(steps)])
        place = walked[1:] - np.repeat(walked[ends - held], held)
        sums = np.concatenate([[0], np.cumsum(costs[place] * times)])
        n_tokens = sums[ends] - sums[ends - held]
        return pa.table({"doc_id": ids, "n_bytes": n_bytes, "n_tokens": n_tokens})

    ids_type = docs.schema[id_col].dataType.simpleString()
    by_block = spark.read.parquet(path).drop("lists").groupBy("block")
    return by_block.cogroup(count_pieces(lists, tokenizer_json).groupBy("block")).applyInArrow(
        total, f"doc_id {ids_type}, n_bytes bigint, n_tokens bigint"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a model's context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
