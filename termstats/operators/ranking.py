"""Sorting, top-k and ranking operators.

The order of a listing is count descending, then word ascending by code
point (Spark compares strings by UTF-8 bytes, which is code-point order), so
every ranking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termstats.session import materialize, shuffle_parts


# Largest segment table of ``positions`` that is broadcast.
BROADCAST_SEGMENTS = 1_000_000


def listing_order(cnt: str = "cnt", word: str = "word") -> list[Column]:
    return [F.col(cnt).desc(), F.col(word).asc()]


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def sort_counts(counts: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """The whole vocabulary in listing order (a range-partitioned total sort)."""
    return counts.orderBy(*(order or listing_order()))


def sort_counts_by_source(
    counts: DataFrame, by: str | Sequence[str] = "work", order: Sequence[Column] | None = None
) -> DataFrame:
    """Each group's vocabulary in listing order, groups in name order.

    Range partitioning on (group, order) lets one large group span several
    partitions instead of landing in one task.
    """
    keys = [F.col(k).asc() for k in _keys(by)] + list(order or listing_order())
    return counts.repartitionByRange(*keys).sortWithinPartitions(*keys)


def top_words(counts: DataFrame, k: int = 100, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``k`` rows of the listing, numbered from 1: ``(rank, ...)``.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window
    then runs over at most ``k`` rows.
    """
    order = list(order or listing_order())
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", *[c for c in counts.columns])


def top_words_by_source(
    counts: DataFrame, k: int = 100, by: str | Sequence[str] = "work", order: Sequence[Column] | None = None
) -> DataFrame:
    """First ``k`` rows of each group's listing; the rank restarts at 1 per group.

    The filter on ``row_number`` plans as a partial ``WindowGroupLimit`` before
    the shuffle, so each task ships at most ``k`` rows per group.
    """
    keys = _keys(by)
    order = list(order or listing_order())
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select(*keys, "rank", *[c for c in counts.columns if c not in keys])


def top_words_with_ties(
    counts: DataFrame, k: int = 100, by: str | Sequence[str] = "work", cnt: str = "cnt"
) -> DataFrame:
    """Rank = 1 + number of the group's words with a strictly greater count; keep rank <= k.

    Tied words share a rank and a tie at the cut is kept whole.
    """
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy(F.col(cnt).desc())
    return counts.withColumn("rank", F.rank().over(w).cast("long")).where(F.col("rank") <= k)


def positions(
    df: DataFrame,
    order: Sequence[Column],
    by: str | Sequence[str] | None = None,
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row 1.. in ``order`` within its ``by`` group, without gaps.

    Unlike ``row_number`` over a window, no group is gathered into one task:
    rows are range-partitioned on (group, order) and sorted, each partition
    numbers its rows locally, and a small table of per-partition segment
    sizes supplies the offsets. ``order`` must be a total order within a group
    for the numbering to be deterministic.
    """
    spark = df.sparkSession
    keys = _keys(by)
    n = num_partitions or shuffle_parts(spark)
    sort_keys = [F.col(k).asc() for k in keys] + list(order)
    # The numbering is read twice (segment sizes, then offsets); a reliable
    # checkpoint fixes the partition contents so both reads agree even if
    # the range bounds would be sampled again after a failure.
    tagged = materialize(
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    seg = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    seg = seg.select(
        F.col("_pid").alias("_seg_pid"), *[F.col(k).alias(f"_seg_{k}") for k in keys], "_start", "_offset"
    )
    cond = F.col("_pid") == F.col("_seg_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_seg_{k}"))
    # One row per (partition, group) segment: at most partitions + groups rows.
    # Broadcast it when that count is known to be small; otherwise join by shuffle.
    if not keys or seg.count() <= BROADCAST_SEGMENTS:
        seg = F.broadcast(seg)
    out = tagged.join(seg, cond).drop("_seg_pid", *[f"_seg_{k}" for k in keys])
    pos = (F.col("_local") - F.col("_start") + F.col("_offset") + 1).cast("long")
    return out.withColumn(name, pos).drop("_pid", "_local", "_start", "_offset")
