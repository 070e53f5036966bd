"""Short codes for vectors: each of eight parts is replaced by the nearest entry of a codebook.

Components become integers (4096 to the unit, rounded down) and all later arithmetic is exact, so codes
do not depend on how rows are spread. Codebooks are found by Lloyd's rounds: assign every
part to its nearest entry, then move each entry to the mean of its parts.

Vectors are stored once in blocks that hold a tree over each part: halves along the widest
side, with the bounding box and the sum of every leaf. The entries form a tree as well. A
round walks both at once and drops a pair of nodes when another group of entries is nearer
to all points of the node. A node with one entry left adds its cached sum as a whole; the
points of leaves that stay uncertain are compared one by one. Only the codebooks, at most
16 entries a part, and their sums pass through Spark's driver.

Defined cases: rows without a vector or with null, NaN or infinite components are dropped; a
vector shorter than the longest, or than a multiple of eight, is taken as ending in zeros;
with fewer than 16 vectors there are fewer entries; the first entries are taken by id, then
by vector, null ids last; repeated rows count each time; only the named columns are read.
Components beyond 16,384 either way are refused, as their distances would not fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.session import scratch_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 26
BLOCK = 4096
LEAF = 16
#: A label held by more than one row in so many is summed apart; there are fewer such labels than this.
FREQUENT = 1000


def _cuts(n: int, level: int) -> np.ndarray:
    """Bounds of a level's nodes among n ordered points."""
    return np.arange((1 << level) + 1) * n >> level


def _depth(n: int, leaf: int) -> int:
    return max(n // leaf, 1).bit_length() - 1


def _order(points: np.ndarray, depth: int) -> np.ndarray:
    """The points' order in their tree."""
    order = np.arange(len(points))
    for level in range(depth):
        cuts, placed = _cuts(len(points), level), points[order]
        sides = np.maximum.reduceat(placed, cuts[:-1]) - np.minimum.reduceat(placed, cuts[:-1])
        node = np.repeat(np.arange(len(sides)), np.diff(cuts))
        order = order[np.lexsort((placed[np.arange(len(points)), sides.argmax(1)[node]], node))]
    return order


@dataclass
class Boxes:
    """Bounding boxes of a tree's nodes, root first, and what the last level's nodes hold."""

    low: list[np.ndarray]
    high: list[np.ndarray]

    @classmethod
    def above(cls, low: np.ndarray, high: np.ndarray) -> Boxes:
        """All levels over the leaves' boxes."""
        lows, highs = [low], [high]
        while len(lows[0]) > 1:
            lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
            highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
        return cls(lows, highs)


@dataclass
class Book:
    """The entries of one part's codebook and a tree over them."""

    entries: np.ndarray
    order: np.ndarray
    boxes: Boxes

    @classmethod
    def of(cls, entries: np.ndarray) -> Book:
        # Padding with the last entry fills the tree's last level; a copy never changes a minimum.
        width = 1 << (len(entries) - 1).bit_length()
        padded = np.minimum(np.arange(width), len(entries) - 1)
        order = padded[_order(entries[padded], _depth(width, 1))]
        return cls(entries, order, Boxes.above(entries[order], entries[order]))


@dataclass
class Tree:
    """One part of a block's vectors in tree order, with each leaf's box and sum."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> tuple[np.ndarray, Tree]:
        depth = _depth(len(points), LEAF)
        order = _order(points, depth)
        placed, starts = points[order], _cuts(len(points), depth)[:-1]
        return order, cls(placed, *(f.reduceat(placed, starts) for f in (np.minimum, np.maximum, np.add)))


def _nearest(tree: Tree, book: Book) -> tuple[list[tuple[np.ndarray, np.ndarray, int]], np.ndarray, np.ndarray]:
    """Nodes assigned whole as (nodes, entries, level); then the other points and their entries."""
    boxes, depth, last = Boxes.above(tree.low, tree.high), len(tree.low).bit_length() - 1, len(book.boxes.low) - 1
    whole, nodes, groups = [], np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(depth, last) + 1):
        if 0 < step <= depth:
            nodes, groups = (nodes[:, None] * 2 + [0, 1]).ravel(), np.repeat(groups, 2)
        if 0 < step <= last:
            nodes, groups = np.repeat(nodes, 2), (groups[:, None] * 2 + [0, 1]).ravel()
        order = np.argsort(nodes, kind="stable")
        nodes, groups = nodes[order], groups[order]
        at, of = min(step, depth), min(step, last)
        over, under = boxes.high[at][nodes] - book.boxes.low[of][groups], book.boxes.high[of][groups] - boxes.low[at][nodes]
        least = (np.maximum(np.maximum(-over, -under), 0) ** 2).sum(1)
        most = (np.maximum(over, under) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(nodes, prepend=-1))
        sizes = np.diff(starts, append=len(nodes))
        near = least <= np.repeat(np.minimum.reduceat(most, starts), sizes)
        nodes, groups = nodes[near], groups[near]
        if of == last:
            alone = np.bincount(nodes)[nodes] == 1
            whole.append((nodes[alone], book.order[groups[alone]], at))
            nodes, groups = nodes[~alone], groups[~alone]
        if not len(nodes):
            return whole, np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = _cuts(len(tree.points), depth)
    sizes = np.diff(cuts)[nodes]
    places = np.arange(sizes.sum()) + np.repeat(cuts[nodes] - np.cumsum(sizes) + sizes, sizes)
    entries = np.repeat(book.order[groups], sizes)
    # The entry in the lowest digits settles ties.
    ranked = ((tree.points[places] - book.entries[entries]) ** 2).sum(1) * ENTRIES + entries
    best = np.full(len(tree.points), np.iinfo(np.int64).max)
    np.minimum.at(best, places, ranked)
    left = np.unique(places)
    return whole, left, best[left] % ENTRIES


def sums_by_entry(tree: Tree, book: Book) -> np.ndarray:
    """For each entry, the sum of its points and, last, their number."""
    n, depth = len(tree.points), len(tree.low).bit_length() - 1
    out = np.zeros((len(book.entries), tree.points.shape[1] + 1), np.int64)
    whole, left, entries = _nearest(tree, book)
    np.add.at(out, entries, np.column_stack([tree.points[left], np.ones(len(left), np.int64)]))
    for nodes, entries, level in whole:
        sums = tree.sums.reshape(1 << level, 1 << (depth - level), -1).sum(1)[nodes]
        np.add.at(out, entries, np.column_stack([sums, np.diff(_cuts(n, level))[nodes]]))
    return out


def entry_of_each(tree: Tree, book: Book) -> np.ndarray:
    """The nearest entry of every point, in tree order."""
    out = np.zeros(len(tree.points), np.int64)
    whole, left, entries = _nearest(tree, book)
    out[left] = entries
    for nodes, entries, level in whole:
        cuts = _cuts(len(out), level)
        sizes = np.diff(cuts)[nodes]
        out[np.arange(sizes.sum()) + np.repeat(cuts[nodes] - np.cumsum(sizes) + sizes, sizes)] = np.repeat(entries, sizes)
    return out


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number components by row, part and place."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // SCALE}")
    out = np.zeros((len(vectors), PARTS * width), np.int64)
    out[np.arange(PARTS * width) < sizes[:, None]] = scaled
    return out.reshape(len(vectors), PARTS, width)


def _stored(kept: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors with their trees, written once."""
    names = ("orders", "points", "low", "high", "sums")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                vectors, cells = _integers(part.column(2), width), []
                for k in range(PARTS):
                    order, tree = Tree.of(vectors[:, k])
                    narrow = (order, tree.points, tree.low, tree.high)
                    cells.append([*(x.astype(np.int32).tobytes() for x in narrow), tree.sums.tobytes()])
                rows = [pa.array([x.to_pylist()], pa.list_(x.type)) for x in part.columns[:2]]
                rows += [pa.array([x], pa.list_(pa.binary())) for x in zip(*cells)]
                yield pa.RecordBatch.from_arrays(rows, names=["ids", "labels", *names])

    ids, labels = (kept.schema[i].dataType.simpleString() for i in (0, 1))
    schema = f"ids array<{ids}>, labels array<{labels}>, " + ", ".join(f"{n} array<binary>" for n in names)
    path = scratch_path(kept.sparkSession, "vector-trees")
    kept.mapInArrow(run, schema).write.parquet(path)
    return kept.sparkSession.read.parquet(path)


def _trees(row: dict, width: int) -> list[Tree]:
    def read(name: str, k: int, kind: type) -> np.ndarray:
        return np.frombuffer(row[name][k], kind).reshape(-1, width).astype(np.int64)

    return [Tree(*(read(n, k, np.int32) for n in ("points", "low", "high")), read("sums", k, np.int64)) for k in range(PARTS)]


def _improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = [Book.of(b) for b in books]
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                total += [sums_by_entry(tree, book) for tree, book in zip(_trees(row, width), built)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    parts = blocks.select("points", "low", "high", "sums").mapInArrow(run, "cell bigint, total bigint")
    sums = np.zeros((*books.shape[:2], width + 1), np.int64)
    for cell, total in parts.groupBy("cell").agg(F.sum("total")).collect():
        sums.flat[cell] = total
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)


def _coded(blocks: DataFrame, books: np.ndarray, schema: str) -> DataFrame:
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = [Book.of(b) for b in books]
        for batch in batches:
            for i in range(len(batch)):
                ids, labels = (batch.column(k)[i : i + 1].flatten() for k in (0, 1))
                row = batch.slice(i, 1).select(["orders", "points", "low", "high", "sums"]).to_pylist()[0]
                codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for k, (tree, book) in enumerate(zip(_trees(row, width), built)):
                    order, nearest = np.frombuffer(row["orders"][k], np.int32), entry_of_each(tree, book)
                    codes[order, k] = nearest
                    error[order] += ((tree.points - book.entries[nearest]) ** 2).sum(1)
                digits = codes.tobytes().hex()
                code = [digits[j : j + 2 * PARTS] for j in range(0, len(digits), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(code, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"]
                )

    return blocks.mapInArrow(run, schema)


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every kept vector, and the codebooks by part, entry and place."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    width = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 0) // PARTS) or 1
    ids, labels = (kept.schema[i].dataType.simpleString() for i in (0, 1))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    books = _integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), width).transpose(1, 0, 2)
    if not first:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), books
    blocks = _stored(kept, width)
    for _ in range(ROUNDS):
        books = _improved(blocks, books)
    return _coded(blocks, books, f"vec_id {ids}, label {labels}, code string, error bigint"), books


def with_group_sum(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``rows`` and the sum of ``value`` over the rows with the same ``key``, nulls together.

    Sums of frequent keys are few and broadcast, the others are joined by key, so no task gathers a frequent key.
    """
    sums = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(out), F.count("*").alias("_n"))
    limit = rows.count() // FREQUENT
    frequent = F.broadcast(sums.where(F.col("_n") > limit)).select("_key", F.col(out).alias("_sum"), F.lit(True).alias("_found"))
    some = rows.join(frequent, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    found = some.where("_found").withColumnRenamed("_sum", out)
    rare = some.where("_found is null").drop("_sum")
    rare = rare.join(sums.where(F.col("_n") <= limit).drop("_n"), F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    return found.drop("_found").unionByName(rare.drop("_found"))


def document_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    coded, books = encode(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    path = scratch_path(spark, "vector-codes")
    coded.write.parquet(path)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    summed = with_group_sum(spark.read.parquet(path), "label", "error", "label_error")
    return summed.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label")
