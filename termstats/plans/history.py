"""The corpus's most frequent words after every day of arrivals.

A day changes counts only through the lines that it changes: words of lines that come in are
added, those of lines that go out are taken away. So the history costs one pass over the
change log, not a count of the whole corpus for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termstats.functions.dates import utc_day
from termstats.operators.ranking import top_words, top_words_by_source
from termstats.operators.rules import TokenRules
from termstats.plans import catalog as C
from termstats.plans.changes import changes_by_day
from termstats.session import materialize

#: Most days of a history; each stands for one number in memory.
MAX_DAYS = 100_000


def count_changes(changes: DataFrame, rules: TokenRules) -> DataFrame:
    """``arrival_day, word, cnt``: by how much each day changes a word's count in the current corpus."""
    place = ["arrival_day", "path", "byte_pos"]
    sides = F.explode(F.array(F.struct("line", F.lit(1).alias("step")), F.struct(F.col("old_line").alias("line"), F.lit(-1).alias("step"))))
    lines = changes.select(*place, sides.alias("side")).select(*place, "side.*")
    kept = C.kept_rows(lines, rules, numbered=False)
    return kept.groupBy("arrival_day", "word").agg(F.sum("step").alias("cnt")).where("cnt != 0")


def daily_top(steps: DataFrame, days: list, k: int = C.STANDARD_K) -> DataFrame:
    """``arrival_day, rank, word, cnt, previous_rank`` for each of the given days, in order.

    A count holds until its next change. Such a stretch is spread over its days only if the count
    reaches, on one of them, the least of ``k`` words chosen beforehand, which no ranked word is below.
    """
    spark = steps.sparkSession
    calendar = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "arrival_day date, i int")
    by_word = Window.partitionBy("word").orderBy("i")
    stretches = materialize(
        steps.join(F.broadcast(calendar), "arrival_day")
        .select("word", "i", F.sum("cnt").over(by_word).alias("cnt"), F.coalesce(F.lead("i").over(by_word), F.lit(len(days))).alias("end"))
        .where("cnt > 0")
    )
    spread = lambda rows: rows.select("word", "cnt", F.explode(F.sequence("i", F.col("end") - 1)).alias("i"))
    chosen = top_words(stretches.where(F.col("end") == len(days)).select("word", "cnt"), k).select("word")
    floors = spread(stretches.join(F.broadcast(chosen), "word")).groupBy("i").agg(F.count("*").alias("n"), F.min("cnt").alias("cnt"))
    least = {r["i"]: r["cnt"] for r in floors.where(F.col("n") == k).collect()}
    floor = F.array(*[F.lit(int(least.get(i, 0))).cast("bigint") for i in range(len(days))])
    able = F.col("cnt") >= F.array_min(F.slice(floor, F.col("i") + 1, F.col("end") - F.col("i")))
    ranked = materialize(top_words_by_source(spread(stretches.where(able)), k, by="i"))
    before = ranked.select("word", (F.col("i") + 1).alias("i"), F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["word", "i"], "left").join(F.broadcast(calendar), "i").select("arrival_day", "rank", "word", "cnt", "previous_rank")


def daily_top_words_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus top 100 after every day on which rows arrived."""
    lines = C.corpus_lines(spark, data_dir)
    days = C.collect_bounded(lines.select(utc_day("arrived_at").alias("day")).distinct(), MAX_DAYS, "arrival days")
    steps = count_changes(changes_by_day(lines), C.standard_rules(spark, data_dir))
    return daily_top(steps, sorted(r["day"] for r in days))
