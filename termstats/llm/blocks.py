"""Which codes of a corpus occur in more than one place, found without hot keys.

Documents are dealt into blocks of a few megabytes by a hash of their id. A
block sends each of its distinct 64-bit codes once, packed into one array per
range of codes. Whoever owns a range learns which codes several blocks hold and
tells those blocks. So a code that a third of all documents hold costs one entry
per block, and no task ever gathers the documents of a frequent code.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.llm.arrays import Texts, chunks, mix

BLOCK_BYTES = 3 << 20
#: Codes that one range holds on average, for codes of one in ``UNIT_BYTES`` bytes of text.
RANGE_BYTES = 64 << 20

Codes = Callable[[Texts, np.ndarray], np.ndarray]
Run = Callable[[tuple, Texts, np.ndarray, pa.ChunkedArray], pa.Table]


class Blocks:
    """The documents of a table by block; ``doc_id`` and ``text`` are all they carry."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
        docs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
        size = self.size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = 1 + size // BLOCK_BYTES
        self.range_bits = (size // RANGE_BYTES).bit_length()
        block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(self.count)).cast("int")
        self.docs = docs.select("doc_id", "text", block.alias("block"))

    def shared(self, codes: Codes, known: DataFrame | None = None) -> DataFrame:
        """For each block, those of its codes that other blocks hold as well.

        ``codes`` takes a block's texts and what an earlier call (``known``) found for the block.
        The first of the blocks that hold a code also gets its ``lead`` code.
        """
        bits = self.range_bits

        def send(key: tuple, texts: Texts, found: np.ndarray, ids: pa.Array) -> pa.Table:
            own = np.unique(codes(texts, found))
            part = (own >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(own), np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            pieces = [x.tobytes() for x in np.split(own, cuts[1:])] if len(own) else []
            block = np.full(len(pieces), key[0].as_py(), np.int32)
            return pa.table({"part": part[cuts].astype(np.int32), "block": block, "codes": pa.array(pieces, pa.binary())})

        def meet(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            codes, sizes = _unpacked(table)
            order = np.argsort(codes, kind="stable")
            ordered = codes[order]
            same = ordered[1:] == ordered[:-1]
            found = np.zeros(len(codes), bool)
            found[order[1:][same]] = found[order[:-1][same]] = True
            leads = np.zeros(len(codes), bool)
            leads[order[:-1][same & ~np.append(False, same)[:-1]]] = True
            ends = np.cumsum(sizes)
            pieces = [
                np.concatenate([codes[a:b][found[a:b]], lead(codes[a:b][leads[a:b]])]).tobytes()
                for a, b in zip(ends - sizes, ends)
            ]
            return pa.table({"block": table["block"], "codes": pa.array(pieces, pa.binary())})

        sent = self.apply(send, "part int, block int, codes binary", known)
        return sent.groupBy("part").applyInArrow(meet, "block int, codes binary")

    def apply(self, run: Run, schema: str, known: DataFrame | None = None) -> DataFrame:
        """``run(key, texts, found, ids)`` for each block; ``found`` is sorted, and empty without ``known``."""
        if known is None:
            nothing = np.zeros(0, np.uint64)
            alone = lambda key, table: run(key, whole_texts(table), nothing, table["doc_id"])
            return self.docs.groupBy("block").applyInArrow(alone, schema)

        def both(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
            return run(key, whole_texts(table), np.sort(_unpacked(found)[0]), table["doc_id"])

        return self.docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(both, schema)


def lead(codes: np.ndarray) -> np.ndarray:
    """What the first holder of shared codes is told besides."""
    return mix(codes + np.uint64(1))


def whole_texts(table: pa.Table) -> Texts:
    """All texts of one block."""
    return next(chunks(table["text"].combine_chunks(), 1 << 62))


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a column of packed arrays, and how many each row holds."""
    rows = [np.frombuffer(x, np.uint64) for x in table["codes"].to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *rows]), np.array([len(x) for x in rows], np.int64)


def among(codes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which codes the sorted array ``found`` holds."""
    if not len(found):
        return np.zeros(len(codes), bool)
    return found[np.minimum(np.searchsorted(found, codes), len(found) - 1)] == codes


def repeated(codes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which codes occur again, in this block or in others as ``found`` says."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    again = among(ordered, found)
    same = ordered[1:] == ordered[:-1]
    again[1:] |= same
    again[:-1] |= same
    out = np.empty(len(codes), bool)
    out[order] = again
    return out
