"""Loaders of the two configuration lists: skip patterns and stop words.

Both lists are small and fixed in size; they are loaded as DataFrames and
turned into Python tuples only after a size check, because each entry
becomes part of a Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termstats.functions import text as T

# Largest list that is turned into expressions. Patterns become one
# regexp_replace each and stop words one IN set.
MAX_PATTERNS = 10_000
MAX_STOP_WORDS = 1_000_000


def _line_array(value: F.Column, drop_last_line: bool = False) -> F.Column:
    """The lines of a whole file as an array; a final line break opens no empty line."""
    parts = F.split(value, T.LINE_BREAK_PATTERN)
    n = F.size(parts)
    lines = F.when((n > 0) & (F.element_at(parts, -1) == ""), F.slice(parts, 1, n - 1)).otherwise(parts)
    if drop_last_line:
        lines = F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0)))
    return lines


def _file_lines(spark: SparkSession, paths: Sequence[str], drop_last_line: bool = False) -> DataFrame:
    """Lines of each file with ``(file_order, line_no, line)``, exactly as written."""
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for i, p in enumerate(paths):
        whole = spark.read.text(p, wholetext=True)
        frames.append(
            whole.select(
                F.lit(i).alias("file_order"),
                F.posexplode(_line_array(F.col("value"), drop_last_line)).alias("pos", "line"),
            ).select("file_order", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def require_compilable(rows: DataFrame) -> None:
    """Fail, naming file and line, if a non-empty pattern of ``(pattern_file, line_no, pattern)`` rows does not compile."""
    bad = (
        rows.where((F.col("pattern") != "") & ~T.regex_compiles(F.col("pattern")))
        .orderBy("pattern_file", "line_no")
        .limit(1)
        .collect()
    )
    if bad:
        r = bad[0]
        raise ValueError(f"skip pattern file {r.pattern_file} line {r.line_no} does not compile: {r.pattern!r}")


def pattern_file_rows(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(pattern_file, line_no, pattern)`` rows of pattern files, exactly as written."""
    names = F.create_map(*[x for i, p in enumerate(paths) for x in (F.lit(i), F.lit(p))])
    return _file_lines(spark, list(paths)).select(
        names[F.col("file_order")].alias("pattern_file"), "line_no", F.col("line").alias("pattern")
    )


def distinct_patterns(rows: DataFrame) -> DataFrame:
    """``(seq, pattern)``: non-empty patterns at their first occurrence, numbered from 1.

    ``rows`` has ``file_order, line_no, pattern``; order is file by file,
    line by line.
    """
    first = (
        rows.where(F.col("pattern") != "")
        .groupBy("pattern")
        .agg(F.min(F.struct("file_order", "line_no")).alias("at"))
    )
    w = Window.orderBy("at")
    return first.select(F.row_number().over(w).cast("long").alias("seq"), "pattern")


def load_skip_patterns(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union pattern files, one regex per line: ``(seq, pattern)`` in first-seen order."""
    rows = _file_lines(spark, paths).withColumnRenamed("line", "pattern")
    return distinct_patterns(rows)


def load_stop_words(spark: SparkSession, path: str, drop_last_line: bool = False) -> DataFrame:
    """One stop word per line, exactly as written: ``(word)``.

    A missing file is an error and an empty file an empty list. With
    ``drop_last_line`` the file's last line is left out, as a loader that
    tests for a following line before adding the current one does.
    """
    rows = _file_lines(spark, [path], drop_last_line)
    return rows.where(F.col("line") != "").select(F.col("line").alias("word")).distinct()


def collect_patterns(patterns: DataFrame) -> tuple[str, ...]:
    """The ordered patterns of a ``(seq, pattern)`` frame as a tuple, after a size check."""
    rows = patterns.orderBy("seq").limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} skip patterns")
    return tuple(r["pattern"] for r in rows)


def collect_stop_words(words: DataFrame) -> tuple[str, ...]:
    """The stop words of a ``(word)`` frame as a sorted tuple, after a size check."""
    rows = words.select("word").distinct().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
    return tuple(sorted(r["word"] for r in rows))
