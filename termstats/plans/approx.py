"""Approximate counts for corpora too large to count exactly.

* Distinct words per work: HyperLogLog++ (``approx_count_distinct``), a small
  fixed sketch per group, merged across partitions.
* Top words: a Misra-Gries heavy-hitter summary of at most ``capacity``
  counters per task, built in one pass over the words and summed across
  tasks. Every estimate undercounts by at most N / (capacity + 1).
* Count quantiles: Greenwald-Khanna summaries (``percentile_approx``).
* Sampled top words: counts over a Bernoulli sample of lines, scaled up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.operators.ranking import top_words
from termstats.plans import catalog as C
from termstats.plans.jobs import corpus_counts

# Relative standard deviation of the distinct-count sketches; errors of 5%
# are five standard deviations away.
DISTINCT_RSD = 0.01

# Counters per Misra-Gries summary: the undercount bound is N / 2001, a
# quarter of the 0.002 N slack a top-100 cut needs.
HEAVY_HITTER_CAPACITY = 2000

QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_work(kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct kept words per work, plus a work-null row for the corpus."""
    per_work = kept.groupBy("work").agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))
    corpus = kept.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words")).select(
        F.lit(None).cast("string").alias("work"), "distinct_words"
    )
    return per_work.unionByName(corpus)


def heavy_hitter_summaries(words: DataFrame, capacity: int = HEAVY_HITTER_CAPACITY, col: str = "word") -> DataFrame:
    """One Misra-Gries summary per task: ``(word, est)`` rows, at most ``capacity`` per task.

    Each Arrow batch is counted with pandas and folded into the running
    summary: counts are added, and when more than ``capacity`` remain the
    (capacity+1)-th largest is subtracted from all and only the ``capacity``
    largest stay, those that reach zero among them. A task holds at most ``capacity`` counters plus one batch. The
    task function is self-contained, so executors need only pandas.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas

        summary = pandas.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[col].value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = (summary - cut).nlargest(capacity)
        yield pandas.DataFrame({"word": summary.index.astype(object), "est": summary.values.astype("int64")})

    return words.select(F.col(col)).mapInPandas(summarize, schema="word string, est long")


def approx_top(words: DataFrame, k: int = 100, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Top k words by summed Misra-Gries estimates: ``rank, word, est_cnt``."""
    merged = heavy_hitter_summaries(words, capacity).groupBy("word").agg(F.sum("est").cast("long").alias("est_cnt"))
    order = [F.col("est_cnt").desc(), F.col("word").asc()]
    return top_words(merged, k, order=order)


def count_quantiles(counts: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the per-word counts, with the exact maximum and vocabulary size."""
    summary = counts.agg(
        F.percentile_approx("cnt", list(qs), accuracy).alias("vals"),
        F.max("cnt").cast("long").alias("max_cnt"),
        F.count(F.lit(1)).alias("words"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("v"))
    return summary.select(F.explode(pairs).alias("p"), "max_cnt", "words").select(
        F.col("p.q").alias("q"), F.col("p.v").cast("long").alias("cnt_at_q"), "max_cnt", "words"
    )


def sampled_top(lines: DataFrame, rules, fraction: float = 0.1, seed: int = 42, k: int = 100) -> DataFrame:
    """Top k words estimated from a Bernoulli sample of lines: ``rank, word, est_cnt, sample_cnt``."""
    sample = C.line_rows(lines).sample(withReplacement=False, fraction=fraction, seed=seed)
    kept = C.kept_words(sample, rules, col="line", byte_pos="byte_pos")
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("sample_cnt"))
    est = counts.withColumn("est_cnt", F.round(F.col("sample_cnt") / F.lit(fraction)).cast("long"))
    order = [F.col("sample_cnt").desc(), F.col("word").asc()]
    return top_words(est, k, order=order).select("rank", "word", "est_cnt", "sample_cnt")


# ---------------------------------------------------------------------------
# Views over a corpus folder under the standard rules.


def approx_distinct_words_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    return approx_distinct_by_work(C.kept_rows(C.corpus_lines(spark, data_dir), rules, numbered=False))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = C.standard_rules(spark, data_dir)
    return approx_top(C.kept_rows(C.corpus_lines(spark, data_dir), rules, numbered=False))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_quantiles(corpus_counts(spark, data_dir))


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_top(C.corpus_lines(spark, data_dir), C.standard_rules(spark, data_dir))
