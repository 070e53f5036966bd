"""How document filters interact: what each removes in every order of application.

Five filters judge a text: A under 100 words, B under 80 % distinct words, C over 10 %
capitals, D a symbol of ``SYMBOLS``, E the same text under a smaller id. Each document is
judged once by all of them. The documents of one part (a language) with the same outcomes
are only counted, so a part becomes a 2x2x2x2x2 table of counts with one axis per filter.
What a filter removes at some step of some order is then a contraction of that table:
earlier filters pass, it fails, later ones may do either.

Defined cases: a null text is empty; a null part is the empty string; a document without
labels counts as neither good nor toxic, and of several label rows for one id the greatest
values hold; rows that share the smallest id of a text are all kept by E, and so is a row
without an id, which does not count as an earlier one either; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termstats.llm.arrays import chunks

FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: For each order and step: the filter applied, and whether each filter was applied before.
STEPS = [(order, step, FILTERS.index(order[step]), [f in order[:step] for f in FILTERS]) for order in ORDERS for step in range(5)]

# What a contraction selects along an axis of (passed, failed).
ANY, PASSED, FAILED = np.array([[1, 1], [1, 0], [0, 1]])

_CAPITALS = np.isin(np.arange(256), list(string.ascii_uppercase.encode()))
_SYMBOLS = np.isin(np.arange(256), list(SYMBOLS.encode()))
_HEADS = np.arange(256) & 0xC0 != 0x80


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (bits of the filters A to D, A lowest) and a digest of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(2)):
                data, ends = texts.data.tobytes(), texts.bounds.tolist()
                each = [data[a:b] for a, b in zip(ends, ends[1:])]
                words = [text.split() for text in each]
                n = np.array([len(w) for w in words])
                distinct = np.array([len(set(w)) for w in words])
                capitals = texts.total(_CAPITALS[texts.data])
                failed = [
                    n < 100,
                    100 * distinct < 80 * n,
                    100 * capitals > 10 * texts.total(_HEADS[texts.data]),
                    texts.total(_SYMBOLS[texts.data]) > 0,
                ]
                bits = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
                digests = pa.array([hashlib.sha256(text).digest() for text in each], pa.binary())
                columns = [batch.column(0)[texts.rows], batch.column(1)[texts.rows], pa.array(bits), digests]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "failed", "digest"])

    part = F.coalesce(docs[part_col].cast("string"), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col], part, docs[text_col].cast("string")).mapInArrow(
        run, f"doc_id {kind}, part string, failed int, digest binary"
    )


def outcome_counts(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and the filters they fail, E included: ``n``, and of these ``good`` and ``toxic``."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "failed", "digest",
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("bad"),
    )
    alike = ["digest", "part", "failed", "good", "bad"]
    # Copies are counted before anything is gathered by text, so a text that many documents share is a few rows.
    by_id = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    copies = by_id.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))["n"].alias("n_first"),
    )
    least = F.min("first").over(Window.partitionBy("digest"))
    kept = F.col("unnamed") + F.when(F.col("first") == least, F.col("n_first")).otherwise(0)
    kept = copies.withColumn("kept", kept)
    sides = F.explode(
        F.array(
            F.struct(F.col("failed").alias("bits"), F.col("kept").alias("docs")),
            F.struct((F.col("failed") + 16).alias("bits"), (F.col("n") - F.col("kept")).alias("docs")),
        )
    )
    return (
        kept.select("part", "good", "bad", sides.alias("side"))
        .groupBy("part", F.col("side.bits").alias("failed"))
        .agg(
            F.sum("side.docs").alias("n"),
            F.sum(F.when(F.col("good"), F.col("side.docs")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("bad"), F.col("side.docs")).otherwise(0)).alias("toxic"),
        )
    )


def _contract(table: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of the table's cells under each row of choices, one (passed, failed) pair per axis."""
    return np.einsum("edcbam,sa,sb,sc,sd,se->sm", table, *choices.transpose(1, 0, 2), optimize=True)


def interactions(table: np.ndarray) -> dict[str, np.ndarray]:
    """The audit's columns for one part, a row per entry of ``STEPS``.

    ``table`` has axes E, D, C, B, A and then (documents, good ones, toxic ones).
    """
    now = np.array([f for _, _, f, _ in STEPS])
    before = np.array([b for *_, b in STEPS])
    own = np.arange(5) == now[:, None]

    def choose(others: np.ndarray, this: np.ndarray) -> np.ndarray:
        return np.where(own[..., None], this, others)

    earlier_pass = np.where(before[..., None], PASSED, ANY)
    removed = _contract(table, choose(earlier_pass, FAILED))
    failing = _contract(table, choose(np.broadcast_to(ANY, earlier_pass.shape), FAILED))[:, 0]
    alone = _contract(table, choose(np.broadcast_to(PASSED, earlier_pass.shape), FAILED))[:, 0]
    return {
        "kept": _contract(table, choose(earlier_pass, PASSED))[:, 0],
        "removed": removed[:, 0],
        "redundant": failing - removed[:, 0],
        "unique_fails": alone,
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": np.bincount(now, removed[:, 0]).astype(np.int64)[now],
    }


def audit(counts: DataFrame) -> DataFrame:
    """For each part, order and step: what the step's filter removes, alone and beside the others."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((32, 3), np.int64)
        cells[rows["failed"]] = rows[["n", "good", "toxic"]]
        order, step = zip(*[(order, step + 1) for order, step, *_ in STEPS])
        keys = {"part": rows["part"].iloc[0], "filter_order": order, "step": step}
        return pd.DataFrame(keys | interactions(cells.reshape(2, 2, 2, 2, 2, 3)))

    longs = ", ".join(f"{c} bigint" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInPandas(run, f"part string, filter_order string, step int, {longs}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language, with the share of labelled good and toxic ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(outcome_counts(judge(docs), labels))
