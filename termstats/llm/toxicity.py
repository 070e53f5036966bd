"""Toxicity of texts by two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models give the probability of a word's letters, each from up to five letters
before it. They differ only in what their own class has shown at the longest
context; below it both back off to the same counts, so a letter sequence that
neither class knows speaks for neither. A text's raw score is the difference of
the two log-likelihoods per word, and a logistic curve turns it into 0 to 1.

The models are fitted on a bounded sample of labelled texts (``SAMPLE_PER_CLASS``
for each class, equal texts once); a quarter of it fits the curve instead.

Defined cases: a null or empty text has the raw score 0; rows without a label, or
labelled both ways, are not learned from; without examples of both classes every
score is 0; repeated rows are scored each; other columns are not read.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from termstats.llm.arrays import BYTE_CODES, LOWER, Hasher, Texts, chunks
from termstats.llm.blocks import among

SAMPLE_PER_CLASS = 3000
CONTEXT = 5
#: Neutral words added to each text, so that a few odd words do not decide over a short one.
PRIOR_WORDS = 15
#: Log-ratio of a word that counts as none: the many small ones of common words only add noise.
WEAK = 5.0
#: Share of toxic texts that the curve expects.
TOXIC_SHARE = 0.3
DISCOUNT = 0.75
WORD = r"[ \t-\r]+"


@dataclass
class Model:
    """Log-ratios by letter sequence and by context, and the curve's slope and offset."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    slope: float = 0.0
    offset: float = -100.0


class _Letters:
    """Each letter of some words, and each word's end, with the letters before it."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts
        bounds = np.concatenate([[0], np.cumsum(sizes + 2)])
        letters = np.full(bounds[-1], 3, np.uint8)
        letters[bounds[:-1]] = 2
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters[np.repeat(bounds[:-1] + 1, sizes) + inside] = LOWER[data[np.repeat(starts, sizes) + inside]]
        self.hasher = Hasher(BYTE_CODES[letters])
        self.word = np.repeat(np.arange(len(starts)), sizes + 1)
        self.place = np.arange(1, sizes.sum() + len(starts) + 1) + self.word
        self.reach = np.minimum(self.place - bounds[self.word], CONTEXT)

    def before(self, reach: np.ndarray | int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.hasher.of(self.place[rows] - reach, self.place[rows])

    def upto(self, reach: np.ndarray | int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.hasher.of(self.place[rows] - reach, self.place[rows] + 1)


def _backoff(letters: _Letters) -> np.ndarray:
    """Probability of each letter given less than its full context, from both classes together."""
    p = np.full(len(letters.place), 1 / 256)
    for reach in range(CONTEXT):
        rows = np.flatnonzero(letters.reach > reach)
        _, first = np.unique(letters.upto(reach + 1, rows), return_index=True)
        grams, gram = np.unique(letters.upto(reach, rows), return_inverse=True)
        _, context = np.unique(letters.before(reach, rows), return_inverse=True)
        seen = np.bincount(gram[first], minlength=len(grams))[gram]
        total = np.bincount(context[first])[context]
        _, one = np.unique(gram, return_index=True)
        kinds = np.bincount(context[one])[context]
        p[rows] = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * p[rows]) / total
    return p


def fit(words: pa.Array, toxic: np.ndarray, ordinary: np.ndarray) -> Model:
    """The two models, given distinct words and how many texts of each class use them."""
    texts = next(chunks(words, 1 << 62))
    letters = _Letters(texts.data, texts.bounds[:-1], texts.bounds[1:])
    shared = _backoff(letters)
    grams, first, gram = np.unique(letters.upto(letters.reach), return_index=True, return_inverse=True)
    contexts, context = np.unique(letters.before(letters.reach), return_inverse=True)
    owner, p = context[first], []
    backoffs = []
    for counts in (toxic, ordinary):
        seen = np.bincount(gram, counts[letters.word], len(grams))
        total = np.bincount(context, counts[letters.word], len(contexts))
        kinds = np.bincount(owner, seen > 0, len(contexts))
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        p.append(np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[owner] + backoff[owner] * shared[first])
        backoffs.append(backoff)
    ratio = lambda pair: np.log(pair[0] / pair[1]).astype(np.float32)
    return Model(grams, ratio(p), contexts, ratio(backoffs))


def _raw(texts: Texts, model: Model) -> np.ndarray:
    """Log-likelihood difference per word, by text."""
    starts, ends = texts.words
    if not len(starts) or not len(model.grams):
        return np.zeros(len(texts))
    _, first, word = np.unique(texts.word_codes(lower=True), return_index=True, return_inverse=True)
    letters = _Letters(texts.data, starts[first], ends[first])
    grams, contexts = letters.upto(letters.reach), letters.before(letters.reach)
    at = np.minimum(np.searchsorted(model.grams, grams), len(model.grams) - 1)
    value = np.where(model.grams[at] == grams, model.gram_ratio[at], 0)
    rest = np.flatnonzero(model.grams[at] != grams)
    rest = rest[among(contexts[rest], model.contexts)]
    value[rest] = model.context_ratio[np.searchsorted(model.contexts, contexts[rest])]
    by_word = np.bincount(letters.word, value, len(first))
    by_word = np.sign(by_word) * np.maximum(np.abs(by_word) - WEAK, 0)
    sums = np.concatenate([[0], np.cumsum(by_word[word])])
    return np.diff(sums[texts.word_bounds]) / (np.diff(texts.word_bounds) + PRIOR_WORDS)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` and a column with each text's score, from 0 (ordinary) to 1 (toxic)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in chunks(batch.column(at)):
                values = 1 / (1 + np.exp(-np.clip(model.slope * _raw(texts, model) + model.offset, -700, 700)))
                part = batch.slice(texts.rows.start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], names=[*part.schema.names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def _curve(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve."""
    weight = np.where(toxic, TOXIC_SHARE / toxic.sum(), (1 - TOXIC_SHARE) / (~toxic).sum())
    scale = raw.std() or 1.0
    x = np.stack([raw / scale, np.ones(len(raw))])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(b @ x, -30, 30)))
        slope = x @ (weight * (toxic - p)) - 1e-3 * b * [1, 0]
        b += np.linalg.solve((x * weight * p * (1 - p)) @ x.T + np.diag([1e-3, 1e-9]), slope)
    return b[0] / scale, b[1]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    known = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    known = known.where("toxic = most").select("doc_id", "toxic")
    pick = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
    chosen = docs.select("doc_id", "text").join(F.broadcast(pick(0).union(pick(1))), "doc_id")
    by_text = chosen.where("text is not null").groupBy(F.xxhash64("text").alias("key"))
    sample = by_text.agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    fits = F.pmod("key", F.lit(4)) > 0
    # Once per text, so that an odd word which one text keeps repeating does not pass for a mark of its class.
    words = F.explode(F.array_distinct(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), WORD)))
    counts = sample.where(fits).select(words.alias("word"), "toxic").where("word != ''").groupBy("word")
    counts = counts.agg(F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("ordinary"))
    model = Model(*(np.zeros(0, kind) for kind in _KINDS))
    for row in counts.coalesce(1).mapInArrow(_fit_sample, "part binary").toLocalIterator():
        parts = pickle.loads(row.part)
        model = Model(*(np.frombuffer(x, kind) for x, kind in zip(parts, _KINDS)))
    if not len(model.grams):
        return model
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_raw(texts, shared.value)), batch.column(1)[texts.rows]], names=["raw", "toxic"])

    held = sample.where(~fits).select("text", F.col("toxic").cast("int")).mapInArrow(rate, "raw double, toxic int").toArrow()
    is_toxic = held["toxic"].to_numpy() > 0
    model.slope, model.offset = _curve(held["raw"].to_numpy(), is_toxic) if 0 < is_toxic.sum() < len(is_toxic) else (10.0, -1.0)
    return model


_KINDS = (np.uint64, np.float32, np.uint64, np.float32)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fits in one task, since the sample is bounded, and keeps the work off the driver."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None:
        return
    toxic, ordinary = rows["toxic"].to_numpy(), rows["ordinary"].to_numpy()
    if toxic.sum() and ordinary.sum():
        model = fit(rows["word"].combine_chunks(), toxic, ordinary)
        parts = [getattr(model, k).tobytes() for k in ("grams", "gram_ratio", "contexts", "context_ratio")]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(parts)], pa.binary())], names=["part"])


def part(divisor: int) -> Column:
    """The share of documents, by id, that a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(part(5) != 0))
    scored = score(docs, model, score_col="score")
    return scored.select("doc_id", (part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
