"""Plays by speaker: whose words a line holds, and who answers whom.

A line that starts with a name in capitals and a full stop opens a speech, which runs to the
next such line of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions import text as T
from termstats.operators.counts import word_counts_by_source
from termstats.operators.ranking import top_words_by_source
from termstats.operators.rules import TokenRules
from termstats.operators.sequences import carry_forward, number_rows, with_neighbours
from termstats.plans import catalog as C
from termstats.plans.versions import current_snapshot
from termstats.session import materialize

# Two or more capitals, a full stop, then a space or the line's end.
OPENING_PATTERN = r"\A(\p{Lu}{2,})\.(?: |\z)"


def opened_speeches(snapshot: DataFrame) -> DataFrame:
    """The snapshot with ``opens``, the speaker whom a line names, null where it opens no speech.

    Opening lines lose the speaker's name and its full stop.
    """
    text = T.strip_bom("line", "byte_pos")
    name = F.when(text.rlike(OPENING_PATTERN), F.regexp_extract(text, OPENING_PATTERN, 1))
    rest = F.substr(text, F.char_length("opens") + 2)
    return snapshot.withColumn("opens", name).withColumn("line", F.when(F.col("opens").isNull(), F.col("line")).otherwise(rest))


def speaker_counts(snapshot: DataFrame, rules: TokenRules) -> DataFrame:
    """``work, speaker, word, cnt``: kept words of each speaker."""
    spoken = carry_forward(opened_speeches(snapshot), "path", "byte_pos", "opens", "speaker").drop("opens")
    kept = C.kept_rows(spoken.where(F.col("speaker").isNotNull()), rules, numbered=False)
    return word_counts_by_source(kept, ["work", "speaker"])


def exchanges(snapshot: DataFrame) -> DataFrame:
    """``work, speaker, answered_by, exchanges``: how often another speaker's speech follows in the same file."""
    openings = C.line_rows(opened_speeches(snapshot)).where(F.col("opens").isNotNull())
    openings = materialize(openings.select("path", "work", "byte_pos", F.col("opens").alias("speaker")))
    speeches = with_neighbours(number_rows(openings, "path", "byte_pos"), "path", "pos", {"answered_by": ("speaker", 1)})
    return speeches.where("speaker != answered_by").groupBy("work", "speaker", "answered_by").agg(F.count("*").alias("exchanges"))


def stored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(current_snapshot(C.corpus_lines(spark, data_dir, spread_scan=False)))


def speaker_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent kept words of every speaker of every work."""
    counts = speaker_counts(stored_snapshot(spark, data_dir), C.standard_rules(spark, data_dir))
    return top_words_by_source(counts, C.STANDARD_K, by=["work", "speaker"])


def speaker_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character network of every play."""
    return exchanges(current_snapshot(C.corpus_lines(spark, data_dir, spread_scan=False)))
