"""Log-probability of texts under a word model that can spell.

A word's pieces come from an existing vocabulary. Its order gives the pieces' weights,
together with how often they stand in the training texts. The probabilities of all ways to split the word into pieces are added up by
a forward recursion in log space, so any word has a probability. Training counts
refine it: the share of a word's count is added, less a discount that pays for the
spelling, and the result is averaged with the word's share after the word before it.
No piece crosses a word's end, so a text's log-probability is the sum over its words.

Counts of words and pairs are exact, cover all training texts and grow with them. They
stay distributed: blocks of documents send their counts, one packed array per range of
codes, and get back the totals of their own words and pairs.

Defined cases: a null or empty text is one end token; repeated rows are scored
each; without training texts every known count is 0; other columns are not read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import BYTE_CODES, LOWER, Hasher, Texts, chunks, mix, owners
from termstats.llm.blocks import Blocks, whole_texts
from termstats.llm.bpe import VOCABULARY, load_ranks
from termstats.session import materialize

LONGEST_PIECE = 12
BEGIN_BITS = 22
DISCOUNT = 0.7
#: Weight of what followed the word before in training; the rest is for the word by itself.
FOLLOWS = 0.5
#: Probability that a word ends after a piece.
ENDS = 0.2
#: Places of words that are handled at once, which bounds the memory of a task.
PLACES = 1 << 20
#: Each block's codes go to ranges that hold this much text's codes on average.
RANGE_BYTES = 8 << 20
#: Codes of words have the highest bit, those of pairs do not. Pairs, which only weigh in the model, get 47 bits.
WORD = np.uint64(1 << 63)
PAIR = np.uint64((1 << 63) - (1 << 16))
END = np.uint64(0xD851F42D4C957F2D)


@dataclass
class Pieces:
    """Hashes of a vocabulary's pieces in order, and their log-weights; the last weight ends a word."""

    codes: np.ndarray
    weights: np.ndarray
    #: Whether any piece's hash begins with these bits; most slices of words are ruled out by it.
    begins: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Pieces:
        """Weights as Zipf's law gives them to the vocabulary's order."""
        pieces = [p for p in sorted(ranks, key=ranks.get) if len(p) <= LONGEST_PIECE and p == p.lower()]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        codes = Hasher(BYTE_CODES[np.frombuffer(b"".join(pieces), np.uint8)]).of(bounds[:-1], bounds[1:])
        order = np.argsort(codes)
        weights = np.append(1 / (order + 10.0), 1.0)
        begins = np.zeros(1 << BEGIN_BITS, bool)
        begins[codes >> np.uint64(64 - BEGIN_BITS)] = True
        return cls(codes[order], np.log(weights / weights.sum()), begins)

    def within(self, words: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size, where pieces of that size start in the words, and which they are."""
        hasher = Hasher(BYTE_CODES[words.data])
        starts, ends = np.arange(len(words.data)), np.repeat(words.bounds[1:], np.diff(words.bounds))
        for size in range(1, LONGEST_PIECE + 1):
            at = starts[starts + size <= ends]
            codes = hasher.of(at, at + size)
            likely = self.begins[codes >> np.uint64(64 - BEGIN_BITS)]
            at, codes = at[likely], codes[likely]
            piece = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found = self.codes[piece] == codes
            yield size, at[found], piece[found]


class Lattice:
    """All splits of some words into pieces; words are taken from the longest to the shortest."""

    def __init__(self, words: Texts, pieces: Pieces):
        self.order = np.argsort(-np.diff(words.bounds), kind="stable")
        self.first, self.sizes = words.bounds[:-1][self.order], np.diff(words.bounds)[self.order]
        # Row i holds the pieces that end with byte i, the longest first.
        self.weight = np.full((len(words.data), LONGEST_PIECE), -np.inf, np.float32)
        for size, at, piece in pieces.within(words):
            self.weight[at + size - 1, LONGEST_PIECE - size] = pieces.weights[piece]
        self.end = pieces.weights[-1]

    def scores(self) -> np.ndarray:
        """Log-probability of each word, in the given order."""
        longest = int(self.sizes.max(initial=0))
        active = np.searchsorted(-self.sizes, -np.arange(longest + 1), "right")
        # Column j + LONGEST_PIECE of a row stands for the place before the word's byte j.
        total = np.full((len(self.first), longest + 1 + LONGEST_PIECE), -np.inf, np.float32)
        total[:, LONGEST_PIECE] = 0
        for j in range(1, longest + 1):
            n = active[j]
            terms = total[:n, j : j + LONGEST_PIECE] + self.weight[self.first[:n] + j - 1]
            most = terms.max(axis=1)
            total[:n, j + LONGEST_PIECE] = most + np.log(np.exp(terms - most[:, None]).sum(axis=1))
        out = np.empty(len(self.first))
        out[self.order] = total[np.arange(len(self.first)), self.sizes + LONGEST_PIECE] + self.end
        return out


def spell(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Log-probability of each word by its pieces; words of like length go together."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(-sizes, kind="stable")
    out, first = np.empty(len(words)), 0
    while first < len(words):
        some = order[first : first + max(1, PLACES // (int(sizes[order[first]]) + LONGEST_PIECE))]
        out[some] = Lattice(next(chunks(words.take(pa.array(some)), 1 << 62)), pieces).scores()
        first += len(some)
    return out


def suit(pieces: Pieces, docs: DataFrame) -> Pieces:
    """Weights halfway, in logs, between the vocabulary's and how often pieces stand in words of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.codes))
        for batch in batches:
            for texts in chunks(batch.column(0)):
                _, first, seen = np.unique(texts.word_codes(lower=True), return_index=True, return_counts=True)
                words = next(chunks(_cut(texts, first), 1 << 62))
                owner = owners(words.bounds)
                for _, at, piece in shared.value.within(words):
                    counts += np.bincount(piece, seen[owner[at]], len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used].astype(np.int64))], names=["piece", "n"])

    # One row for each piece of the vocabulary at most.
    sums = docs.select("text").mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(pieces.codes), 0.1)
    counts[sums["piece"].to_numpy()] += sums["n"].to_numpy()
    weights = np.sqrt(counts) * np.exp(pieces.weights[:-1] / 2)
    weights = np.append(weights / weights.sum() * (1 - ENDS), ENDS)
    return Pieces(pieces.codes, np.log(weights), pieces.begins)


def _cut(texts: Texts, words: np.ndarray) -> pa.Array:
    """The given words in lower case."""
    starts, ends = (x[words].tolist() for x in texts.words)
    data = LOWER[texts.data].tobytes()
    return pa.array([data[a:b] for a, b in zip(starts, ends)], pa.binary())


@dataclass
class Tokens:
    """A block's words with an end after each text, and the distinct codes of words and pairs."""

    bounds: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        words = np.insert(texts.word_codes(lower=True) | WORD, texts.word_bounds[1:], END)
        # The end of the text before stands in front of a text's first word.
        pairs = mix(np.roll(words, 1) * np.uint64(3) + mix(words)) & PAIR
        codes, first, place = np.unique(np.concatenate([words, pairs]), return_index=True, return_inverse=True)
        return cls(texts.word_bounds + np.arange(len(texts) + 1), codes, first, place[: len(words)], place[len(words) :])


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all 64-bit values, then their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _pack(counts: np.ndarray) -> bytes:
    """Checkpoints are not compressed by themselves, and counts are mostly zero bytes."""
    return zlib.compress(_planes(counts), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return _values(zlib.decompress(packed))


def count(blocks: Blocks, n_ranges: int) -> DataFrame:
    """For each block and range, the training counts of the block's codes in order.

    ``tokens`` and ``kinds`` add up to the number of training tokens and of distinct ones.
    """

    def send(key: tuple, texts: Texts, _: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
        tokens = Tokens.of(texts)
        learned = pc.struct_field(ids.combine_chunks(), "learned").to_numpy(zero_copy_only=False).astype(bool)
        learned = learned[owners(tokens.bounds)]
        seen = sum(np.bincount(x[learned], minlength=len(tokens.codes)) for x in (tokens.word, tokens.pair))
        part = ((tokens.codes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        packed = lambda x, pack: pa.array([pack(piece) for piece in np.split(x, cuts[1:])], pa.binary())
        block = np.full(len(cuts), key[0].as_py(), np.int32)
        return pa.table({"part": part[cuts], "block": block, "codes": packed(tokens.codes, _planes), "seen": packed(seen, _pack)})

    def meet(table: pa.Table) -> pa.Table:
        codes = [_values(x).view(np.uint64) for x in table["codes"].to_pylist()]
        seen = [_unpack(x) for x in table["seen"].to_pylist()]
        cuts = np.cumsum([len(x) for x in codes])[:-1]
        kinds, place = np.unique(np.concatenate(codes), return_inverse=True)
        # Sums of floats are exact up to 2 ** 53.
        total = np.bincount(place, np.concatenate(seen), len(kinds)).astype(np.int64)
        words = total[(kinds & WORD).astype(bool)]
        once = np.arange(len(codes)) == 0
        pieces = [_pack(x) for x in np.split(total[place], cuts)]
        columns = [table["part"], table["block"], pa.array(pieces, pa.binary()), once * words.sum(), once * np.count_nonzero(words)]
        return pa.table(columns, names=["part", "block", "seen", "tokens", "kinds"])

    sent = blocks.apply(send, "part int, block int, codes binary, seen binary")
    return sent.groupBy("part").applyInArrow(meet, "part int, block int, seen binary, tokens bigint, kinds bigint")


def score(docs: DataFrame, training: Column, ranks: dict[bytes, int]) -> DataFrame:
    """Scores of ``docs`` (``doc_id``, ``text``), learned from the rows for which ``training`` holds."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    labelled = docs.select(F.struct("doc_id", F.coalesce(training, F.lit(False)).alias("learned")).alias("doc_id"), "text")
    blocks = Blocks(labelled)
    counts = materialize(count(blocks, 1 + blocks.size // RANGE_BYTES))
    n_tokens, n_kinds = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    pieces = docs.sparkSession.sparkContext.broadcast(suit(Pieces.of(ranks), docs.where(training)))
    freed = DISCOUNT * n_kinds / n_tokens if n_tokens else 1.0

    def rate(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        texts = whole_texts(table)
        tokens = Tokens.of(texts)
        seen = np.concatenate([_unpack(x) for x in found.sort_by("part")["seen"].to_pylist()])
        # Distinct words by their first place, the end among them.
        words = np.flatnonzero((tokens.codes & WORD).astype(bool))
        ends = tokens.codes[words] == END
        at = tokens.first[words[~ends]]
        at -= np.searchsorted(tokens.bounds[1:], at, "right")
        spelled = np.full(len(words), pieces.value.weights[-1])
        spelled[~ends] = spell(_cut(texts, at), pieces.value)
        alone = np.full(len(tokens.codes), -np.inf)
        own = np.maximum(seen[words] - DISCOUNT, 0) / max(n_tokens, 1)
        with np.errstate(divide="ignore"):
            alone[words] = np.logaddexp(np.log(own), np.log(freed) + spelled)
            before = seen[np.roll(tokens.word, 1)]
            follows = np.log(FOLLOWS * seen[tokens.pair] / np.maximum(before, 1))
            value = np.logaddexp(follows, np.log(np.where(before > 0, 1 - FOLLOWS, 1)) + alone[tokens.word])
        own = seen[tokens.word]
        base = np.log10((own + 0.1) / (n_tokens + 0.1 * (n_kinds + 1)))
        total = lambda x: np.add.reduceat(x, tokens.bounds[:-1])
        ids = pc.struct_field(table["doc_id"].combine_chunks(), "doc_id")
        columns = [ids, np.diff(tokens.bounds), total((own > 0).astype(np.int64)), total(base), total(value) / np.log(10)]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    schema = f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    rated = blocks.docs.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(rate, schema)
    return rated.select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's log-probability, learned from nine tenths of the documents."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score(docs, ~held_out, ranks)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
