"""Quality rules as a ledger of bits.

Each document is measured once. A rule compares two measurements and owns one
bit, so ``ledger`` holds the measurements and one integer of failed rules per
document. A policy is a named, versioned set of rules; applying one, or asking
what a rule alone rejects, is bit arithmetic on the stored ledger and needs no
second look at the texts.

Defined cases: a null text has no words and fails the rules that ask for words;
repeated rows are measured each by itself; an empty table gives an empty
ledger; only the id and text columns are read, so other columns may have any
name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import BYTE_CODES, WHITE, Hasher, Texts, chunks, covered, mix, owners, window_starts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_letters",
    "n_ended_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """``failed`` is a condition on the measurements; its outcome is kept in ``bit``."""

    name: str
    bit: int
    failed: Column


def _share_above(part: str, whole: str, percent: int) -> Column:
    return 100 * F.col(part) > percent * F.col(whole)


def rules() -> tuple[Rule, ...]:
    """All rules; a bit keeps its meaning for as long as ledgers that hold it exist."""
    return (
        Rule("too_few_words", 0, F.col("n_words") < 20),
        Rule("repeated_passages", 1, _share_above("n_repeat_words", "n_words", 30)),
        Rule("symbols", 2, _share_above("n_symbols", "n_words", 20)),
        Rule("capitals", 3, _share_above("n_upper", "n_letters", 40)),
        Rule("shouting", 4, _share_above("n_ended_words", "n_words", 30)),
        Rule("repeated_lines", 5, _share_above("n_dup_lines", "n_lines", 50)),
        Rule("word_length", 6, (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
    )


#: Which rules reject a document, by policy version.
POLICIES = {
    "base-1": ("too_few_words", "repeated_passages"),
    "strict-1": (
        "too_few_words",
        "repeated_passages",
        "symbols",
        "capitals",
        "shouting",
        "repeated_lines",
        "word_length",
    ),
}


def mask(policy: str) -> int:
    bits = {rule.name: rule.bit for rule in rules()}
    return sum(1 << bits[name] for name in POLICIES[policy])


_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | (np.arange(256) >= 97) & (np.arange(256) <= 122)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_BREAK = np.arange(256) == 10


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another one, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    later[order[1:][same]] = True
    return shared, later


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    data, bounds, n = texts.data, texts.bounds, len(texts)
    starts, ends = texts.words
    word_bounds = texts.word_bounds
    n_words = np.diff(word_bounds)
    codes = texts.word_codes(lower=False)
    owner = owners(word_bounds)

    first = np.flatnonzero(window_starts(word_bounds, REPEAT_WINDOW)) if len(owner) else np.zeros(0, np.int64)
    windows = Hasher(codes).windows(REPEAT_WINDOW)[first]
    shared, _ = _again(mix(windows ^ mix(owner[first].astype(np.uint64))))
    repeated = covered(first[shared], first[shared] + REPEAT_WINDOW, len(owner))

    cuts = np.union1d(np.flatnonzero(_BREAK[data]), bounds[1:])
    heads = np.concatenate([[0], cuts[:-1] + _BREAK[data[np.minimum(cuts[:-1], len(data) - 1)]]]) if len(data) else cuts[:0]
    cuts = cuts[: len(heads)]
    has_word = np.searchsorted(starts, cuts) > np.searchsorted(starts, heads)
    heads, cuts = heads[has_word], cuts[has_word]
    line_owner = np.searchsorted(bounds, heads, "right") - 1
    lines = Hasher(BYTE_CODES[data]).of(heads, cuts)
    _, later = _again(mix(lines ^ mix(line_owner.astype(np.uint64))))
    per_doc = lambda owner, flags: np.bincount(owner[flags], minlength=n)
    ended = data[ends - 1] == ord("!") if len(ends) else np.zeros(0, bool)
    return {
        "n_words": n_words,
        "word_chars": texts.total(_STARTS_CHARACTER[data] & ~WHITE[data]),
        "n_symbols": texts.total(_SYMBOL[data]),
        "n_upper": texts.total(_UPPER[data]),
        "n_letters": texts.total(_LETTER[data]),
        "n_ended_words": per_doc(owner, ended),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_dup_lines": per_doc(line_owner, later),
        "n_repeat_words": per_doc(owner, repeated),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each document and its measurements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                values = _measure(texts)
                columns = [batch.column(0)[texts.rows], *(pa.array(values[k], pa.int64()) for k in MEASURES)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *MEASURES])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{k} bigint" for k in MEASURES)
    return docs.select(docs[id_col], docs[text_col].cast("string")).mapInArrow(run, schema)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements and ``failures``, the bits of the rules that the document fails."""
    bits = [F.when(rule.failed, F.lit(1 << rule.bit)).otherwise(0) for rule in rules()]
    return measure(docs, id_col, text_col).withColumn("failures", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail no other rule.

    ``only`` is what dropping the rule would let back in.
    """
    chosen = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    by_bits = entries.groupBy(chosen.alias("bits")).agg(F.count("*").alias("n"))
    named = [rule for rule in rules() if rule.name in POLICIES[policy]]
    return (
        by_bits.select("bits", "n", F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("bigint").alias("bit")) for r in named])).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = entries.withColumns({"base_failed": ~passes("base-1"), "kept": passes("strict-1")})
    return judged.select(*first, *[c for c in judged.columns if c not in first])
