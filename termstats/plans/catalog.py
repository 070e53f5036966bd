"""The corpus catalog: the tables of a corpus folder and its standard rules.

A corpus folder holds ``corpus_lines`` (one row per delivered line),
``skip_patterns`` and ``stop_lists`` (the lines of the regex and stop-word
files) and ``works`` (the catalog of works). The standard rules fold case,
blank out the patterns of ``punctuation.txt``, drop numbers, drop the words
of ``short.txt`` and drop words under 3 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions import text as T
from termstats.operators.rules import TokenRules
from termstats.operators.tokens import kept_word_array, kept_words, non_numeric_tokens, prepare_line
from termstats.session import deal_shuffles, file_system
from termstats.sources.corpus import corpus_line_rows, read_table, spread
from termstats.sources.lists import MAX_PATTERNS, MAX_STOP_WORDS, require_compilable

STANDARD_SKIP_FILES = ("punctuation.txt",)
STANDARD_STOP_LISTS = ("short.txt",)
STANDARD_MIN_BYTES = 3
STANDARD_K = 100

#: Stored bytes that one task reads at most. Text is stored compressed, and a task that counts
#: words within works holds most of its distinct ones, several times as many bytes.
TASK_BYTES = 32 << 20
#: Bytes of a file that stay together when a large corpus is spread.
STRETCH = 1 << 16
#: Stored bytes for each part of a shuffle, so that a task after it holds no more of a larger corpus.
SHUFFLE_BYTES = 16 << 20

# Columns of a kept-word row.
KEPT_COLUMNS = ["work", "path", "mtime", "arrived_at", "byte_pos", "token_no", "word"]


def corpus_lines(spark: SparkSession, data_dir: str, spread_scan: bool = True) -> DataFrame:
    """The ``corpus_lines`` table.

    With ``spread_scan`` a scan with fewer splits than cores is spread by a
    hash of (path, byte_pos) before any regex work, and one with splits of more
    than ``TASK_BYTES`` by stretches of files, so that a task counts few works;
    queries that only group raw lines read it as it is. The session deals its
    shuffles into more parts where the table has more than ``SHUFFLE_BYTES`` for each.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    stored = _table_stamp(spark, data_dir, "corpus_lines")[1]
    deal_shuffles(spark, -(-stored // SHUFFLE_BYTES))
    if not spread_scan:
        return lines
    pieces = -(-stored // TASK_BYTES)
    if pieces <= spark.sparkContext.defaultParallelism:
        return spread(lines, ["path", "byte_pos"])
    return spread(lines, ["path", F.floor(F.col("byte_pos") / STRETCH)], pieces)


def skip_pattern_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skip_patterns")


def stop_list_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_lists")


def works_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "works")


def rules_from_tables(
    spark: SparkSession,
    data_dir: str,
    skip_files: Sequence[str] = STANDARD_SKIP_FILES,
    stop_lists: Sequence[str] = STANDARD_STOP_LISTS,
    case_sensitive: bool = False,
    drop_last_line: bool = False,
    min_bytes: int = STANDARD_MIN_BYTES,
) -> TokenRules:
    """Token rules whose lists come from the ``skip_patterns`` and ``stop_lists`` tables.

    Both tables are small configuration tables; their selected rows are
    collected once (with a size check) and ordered on the driver. The loaded
    lists are remembered for as long as both tables keep the same file status
    (size and modification time), so repeated queries skip the reload.
    """
    key = (
        _table_stamp(spark, data_dir, "skip_patterns"),
        _table_stamp(spark, data_dir, "stop_lists"),
        tuple(skip_files),
        tuple(stop_lists),
        drop_last_line,
    )
    if key not in _LISTS:
        table = skip_pattern_table(spark, data_dir)
        require_compilable(
            table.where(F.col("pattern_file").isin(list(skip_files))).select("pattern_file", "line_no", "pattern")
        )
        patterns = patterns_in_order(table, skip_files)
        words = stop_word_lines(stop_list_table(spark, data_dir), stop_lists, drop_last_line)
        _LISTS[key] = (patterns, words)
    patterns, words = _LISTS[key]
    return TokenRules(case_sensitive=case_sensitive, skip_patterns=patterns, stop_words=words, min_bytes=min_bytes)


_LISTS: dict[tuple, tuple[tuple[str, ...], tuple[str, ...]]] = {}


def _table_stamp(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Path, size and modification time of a table's file or folder, as seen by the cluster file system."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    hpath, fs = file_system(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (path, int(summary.getLength()), int(summary.getFileCount()), int(status.getModificationTime()))


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Rows of a small table, failing instead of pulling more than ``limit`` rows to the driver."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} rows of {what}")
    return rows


def patterns_in_order(table: DataFrame, files: Sequence[str]) -> tuple[str, ...]:
    """Distinct non-empty patterns of the named files: file order, then line order, first occurrence kept."""
    sel = table.where(F.col("pattern_file").isin(list(files))).select("pattern_file", "line_no", "pattern")
    rows = {(r[0], r[1]): r[2] for r in collect_bounded(sel, MAX_PATTERNS, "skip patterns")}
    rank = {f: i for i, f in enumerate(files)}
    ordered = [rows[key] for key in sorted(rows, key=lambda fk: (rank[fk[0]], fk[1]))]
    return tuple(dict.fromkeys(p for p in ordered if p))


def stop_word_lines(table: DataFrame, lists: Sequence[str], drop_last_line: bool = False) -> tuple[str, ...]:
    """Words of the named stop lists exactly as written, optionally without each list's last line."""
    sel = table.where(F.col("list_name").isin(list(lists))).select("list_name", "line_no", "word")
    rows = {(r[0], r[1]): r[2] for r in collect_bounded(sel, MAX_STOP_WORDS, "stop words")}
    if drop_last_line:
        last: dict[str, int] = {}
        for name, line_no in rows:
            last[name] = max(last.get(name, line_no), line_no)
        rows = {k: v for k, v in rows.items() if k[1] != last[k[0]]}
    return tuple(sorted({w for w in rows.values() if w}))


def standard_rules(spark: SparkSession, data_dir: str) -> TokenRules:
    return rules_from_tables(spark, data_dir)


def legacy_rules(spark: SparkSession, data_dir: str) -> TokenRules:
    """The legacy skip file and the English stop list without its last line."""
    return rules_from_tables(spark, data_dir, skip_files=("legacy.txt",), stop_lists=("english.txt",), drop_last_line=True)


def line_rows(lines: DataFrame) -> DataFrame:
    """Rows of a line table with ``work``; hidden works are dropped."""
    return corpus_line_rows(lines)


def kept_rows(lines: DataFrame, rules: TokenRules, numbered: bool = True, keep_line: bool = False) -> DataFrame:
    """Kept words of a line table: one row per kept word per input row.

    With ``numbered`` the words of a row carry ``token_no`` from 1.
    """
    rows = line_rows(lines)
    return kept_words(
        rows, rules, col="line", byte_pos="byte_pos", token_no="token_no" if numbered else None, keep_line=keep_line
    )


def kept_word_lists(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """One row per input row with the array ``words`` of its kept words in line order."""
    rows = line_rows(lines)
    return rows.withColumn("words", kept_word_array("line", rules, "byte_pos")).drop("line")


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return df.first()[0]


def non_numeric_rows(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Tokens of a line table after number removal, before stop-word and length rules."""
    return non_numeric_tokens(line_rows(lines), rules, col="line", byte_pos="byte_pos")


def kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept words of the corpus under the standard rules, numbered within each row."""
    rules = standard_rules(spark, data_dir)
    return kept_rows(corpus_lines(spark, data_dir), rules).select(*KEPT_COLUMNS)


def all_tokens(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Every token of every kept-work row, before any filter."""
    rows = line_rows(lines)
    return rows.select(
        "work", F.explode(T.split_tokens(prepare_line("line", rules, "byte_pos"))).alias("word")
    )
