"""Ranked search over works, answered from a stored word index.

The index is a folder of three tables: ``postings`` (each word's works, with its count there
and the work's length, laid out by a hash of the word), ``words`` (corpus counts) and
``totals`` (the number of works and their mean length). A search reads the few postings
folders that its words hash to and nothing of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.operators.counts import corpus_counts_from_source_counts
from termstats.operators.ranking import top_words, top_words_by_source
from termstats.plans import catalog as C
from termstats.plans.jobs import stored_work_counts
from termstats.session import scratch_path

BUCKETS = 64
#: Most distinct words of one call; they are held in memory.
MAX_SEARCH_WORDS = 10_000
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def _bucket(word: Column, buckets: int | Column) -> Column:
    return F.pmod(F.xxhash64(word), buckets).cast("int")


def write_index(by_work: DataFrame, path: str, buckets: int = BUCKETS, mode: str = "errorifexists") -> None:
    """Store the index of per-work word counts (``work, word, cnt``) under ``path``."""
    lengths = by_work.groupBy("work").agg(F.sum("cnt").alias("length"))
    postings = by_work.join(lengths, "work").withColumn("bucket", _bucket(F.col("word"), F.lit(buckets)))
    # A range split keeps a word's works together, yet lets a word that all works hold span several files.
    order = ["bucket", "word", "work"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode).partitionBy("bucket").parquet(f"{path}/postings")
    corpus_counts_from_source_counts(by_work).write.mode(mode).parquet(f"{path}/words")
    totals = lengths.agg(F.count("*").alias("works"), F.avg("length").alias("mean_length"), F.lit(buckets).alias("buckets"))
    totals.write.mode(mode).parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, searches: DataFrame, k: int = C.STANDARD_K) -> DataFrame:
    """``search, rank, work, score``: the ``k`` best works for each search by BM25.

    ``searches`` holds a row ``search, word`` for each word; a repeated word counts once. Works
    without any of the words are not ranked, and a search without known words has no rows.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    asked = searches.where("word is not null").select("search", "word").distinct()
    words = C.collect_bounded(asked.select("word", _bucket(F.col("word"), F.lit(totals["buckets"])).alias("b")).distinct(), MAX_SEARCH_WORDS, "search words")
    postings = spark.read.parquet(f"{path}/postings").where(
        F.col("bucket").isin(sorted({r["b"] for r in words})) & F.col("word").isin(sorted({r["word"] for r in words}))
    )
    holders = postings.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(totals["works"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    longer = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(totals["mean_length"])
    weight = rarity * F.col("cnt") * (SATURATION + 1) / (F.col("cnt") + SATURATION * longer)
    # The searches' words are at most MAX_SEARCH_WORDS, and so are the holders' rows.
    hits = postings.join(F.broadcast(holders), "word").withColumn("weight", weight).join(asked, "word")
    scores = hits.groupBy("search", "work").agg(F.sum("weight").alias("score"))
    best = [F.round("score", 6).desc(), F.col("work").asc()]
    return top_words_by_source(scores, k, by="search", order=best)


def words_at(spark: SparkSession, path: str, searches: Sequence[Sequence[int]]) -> DataFrame:
    """Searches made of the words at given places of the index's corpus listing; missing places are left out."""
    places = [(number, place) for number, search in enumerate(searches, 1) for place in search]
    wanted = spark.createDataFrame(places, "search bigint, rank bigint")
    listing = top_words(spark.read.parquet(f"{path}/words"), max(place for _, place in places))
    return listing.join(wanted, "rank").select("search", "word")


def ranked_work_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best works for two searches, one of three and one of two words of different frequency."""
    path = scratch_path(spark, "word-index")
    write_index(stored_work_counts(spark, data_dir), path)
    return search(spark, path, words_at(spark, path, [(10, 100, 1000), (200, 2000)]))
