"""Groups of documents that share most of their word shingles.

A document is the set of its shingles. Equal sets are one node. All sets order
their shingles alike, frequent ones last; two similar sets then share some of the
first few, their prefixes. Nodes that share enough of a prefix with the least node
of their shingles form a family, as do the few pairs that meet only elsewhere.
Families are small compared with the corpus, and only within them are whole sets
compared, a few hundred nodes at a time by one matrix product.

Defined cases: a text of fewer words than a shingle is one shingle; a null or
blank text has none and is similar to nothing; repeated rows are links like any
equal texts; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.arrays import Hasher, Texts, chunks, mix
from termstats.operators.components import connected_components
from termstats.session import materialize

SLOT_BITS = 20
#: Nodes of a family that are compared with as many others at a time.
SIDE = 256


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words; sets are similar from ``percent`` per cent shared on."""

    words: int = 5
    percent: int = 80

    @property
    def meets(self) -> int:
        """Prefix shingles that similar but different sets share: three, or all that the threshold ensures."""
        return max(1, min(3, self.percent // (100 - self.percent) if self.percent < 100 else 3))

    def prefix(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size, size - -(-size * self.percent // 100) + self.meets)


@dataclass
class _Sets:
    """The distinct shingles of each text: their codes, and where each text's begin."""

    codes: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, words: int, level: np.ndarray | None = None) -> _Sets:
        bounds = texts.word_bounds
        n = np.diff(bounds)
        count = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
        owner = np.repeat(np.arange(len(texts)), count)
        at = bounds[owner] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        codes = Hasher(texts.word_codes(lower=True)).of(at, np.minimum(at + words, bounds[owner + 1]))
        rank = np.zeros(len(codes), np.uint8) if level is None else level[codes >> np.uint64(64 - SLOT_BITS)]
        order = np.lexsort((codes, rank, owner))
        codes, owner = codes[order], owner[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        codes, owner = codes[new], owner[new]
        return cls(codes, owner, np.bincount(owner, minlength=len(texts)))

    def keys(self) -> np.ndarray:
        """One code for each whole set."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.codes))])
        ends = np.cumsum(self.sizes)
        return mix(sums[ends] - sums[ends - self.sizes] + self.sizes.astype(np.uint64))


def _levels(texts: DataFrame, like: Likeness) -> np.ndarray:
    """How frequent the shingles of each slot of codes are, in powers of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.concatenate([np.zeros(0, np.uint64), *(_Sets.of(part, like.words).codes for part in chunks(batch.column(0)))])
            found, n = np.unique(codes, return_counts=True)
            slots = (found[n > 1] >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n[n > 1])], names=["slot", "n"])

    sums = texts.select("text").mapInArrow(run, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    level = np.zeros(1 << SLOT_BITS, np.uint8)
    level[sums["slot"].to_numpy()] = np.log2(sums["n"].to_numpy()).astype(np.uint8)
    return level


def _prefixes(texts: DataFrame, like: Likeness, kind: str) -> DataFrame:
    level = texts.sparkSession.sparkContext.broadcast(_levels(texts, like))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                sets = _Sets.of(part, like.words, level.value)
                take = like.prefix(sets.sizes)
                ends = np.cumsum(sets.sizes)
                place = np.arange(len(sets.codes)) - (ends - sets.sizes)[sets.owner]
                bounds = np.concatenate([[0], np.cumsum(take)]).astype(np.int32)
                prefix = pa.ListArray.from_arrays(bounds, sets.codes[place < take[sets.owner]].view(np.int64))
                columns = [batch.column(0)[part.rows], batch.column(2)[part.rows], pa.array(sets.keys().view(np.int64)), pa.array(sets.sizes.astype(np.int64)), prefix]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "node", "size", "prefix"])

    return texts.mapInArrow(run, f"doc_id {kind}, version bigint, node bigint, size bigint, prefix array<bigint>")


def _families(nodes: DataFrame, like: Likeness) -> DataFrame:
    """``node`` and ``component``: nodes that share enough prefix shingles, directly or through others."""
    entries = nodes.select("node", "size", F.explode("prefix").alias("shingle"))
    hubs = entries.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    met = entries.join(hubs.select("shingle", "hub"), "shingle").where("node != hub").groupBy("node", "hub").count()
    near = materialize(met.where(F.col("count") >= like.meets).select("node", "hub"))
    families = materialize(connected_components(near, "node", "hub"))

    named = entries.join(families, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
    open_ = named.join(split, "shingle")
    other = open_.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "component")])
    fits = (F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component"))
    fits &= (100 * F.col("size") >= like.percent * F.col("other_size")) & (100 * F.col("other_size") >= like.percent * F.col("size"))
    rest = open_.join(other, (open_["shingle"] == other["shingle"]) & fits).groupBy("node", "other_node").count()
    rest = rest.where(F.col("count") >= like.meets).select("node", F.col("other_node").alias("hub"))
    return connected_components(near.union(rest), "node", "hub")


def _links(members: DataFrame, like: Likeness) -> DataFrame:
    """Links between similar nodes, as many as hold together what is linked, from ``component``, ``node`` and ``text``."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / SIDE).cast("int").alias("sides"))
    dealt = members.join(sizes, "component").withColumn("side", F.pmod(F.xxhash64("node"), F.col("sides")).cast("int"))
    # Side i meets side j in the pair (i, j), i <= j.
    pairs = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda j: F.struct(F.least("side", j).alias("low"), F.greatest("side", j).alias("high")))
    dealt = dealt.select("component", "node", "text", F.explode(pairs).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = _Sets.of(next(chunks(table["text"].combine_chunks(), 1 << 62)), like.words)
        _, column = np.unique(sets.codes, return_inverse=True)
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        for first in range(0, int(column.max(initial=-1)) + 1, 8192):
            inside = (column >= first) & (column < first + 8192)
            held = np.zeros((len(nodes), 8192), np.float32)
            held[sets.owner[inside], column[inside] - first] = 1
            shared += held @ held.T
        union = sets.sizes[:, None] + sets.sizes[None, :] - shared
        alike = 100 * shared >= like.percent * union
        label, left, right = np.arange(len(nodes)), [], []
        for i, j in zip(*np.nonzero(np.triu(alike, 1))):
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                left.append(i)
                right.append(j)
        return pa.table({"a": nodes[np.array(left, int)], "b": nodes[np.array(right, int)]})

    return dealt.groupBy("component", "pair").applyInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, like: Likeness, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``size`` and ``first``, the group's first id and version."""
    text = docs[text_col].cast("string")
    texts = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version"))
    sets = materialize(_prefixes(texts, like, docs.schema[id_col].dataType.simpleString()))
    place = F.struct("doc_id", "version")
    nodes = sets.where("size > 0").groupBy("node").agg(F.any_value("size").alias("size"), F.any_value("prefix").alias("prefix"), F.min(place).alias("place"))
    chosen = _families(nodes, like).join(nodes, "node").select("component", "node", "place")
    same = texts["doc_id"].eqNullSafe(chosen["place.doc_id"]) & (texts["version"] == chosen["place.version"])
    members = chosen.join(texts, same).groupBy("component", "node").agg(F.any_value("text").alias("text"))
    links = connected_components(_links(members, like), "a", "b")
    named = sets.select("doc_id", "version", "node", "size").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("size > 0").groupBy("component").agg(F.min(place).alias("first"))
    return named.join(least, "component", "left").select("doc_id", "version", "size", F.when(F.col("size") > 0, F.col("first")).alias("first"))


def similar_groups(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id of the documents linked with it."""
    grouped = _grouped(docs, like, id_col, text_col)
    least = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return grouped.select("doc_id", F.col("size").alias("n_shingles"), least.alias("component_id"))


def first_of_groups(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each group; of repeated rows one stays."""
    later = _grouped(docs, like, id_col, text_col).where(F.struct("doc_id", "version") != F.col("first"))
    later = later.select("doc_id", "version").distinct()
    version = F.xxhash64(docs[text_col].cast("string"))
    same = docs[id_col].eqNullSafe(later["doc_id"]) & (version == later["version"])
    return docs.join(later, same, "left_anti").dropDuplicates([id_col, text_col])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), Likeness(words=3, percent=90))
