"""Corpus sources: folders of text files, tables of lines, tables of texts.

Every source yields at least ``work`` and ``line`` columns, where ``work`` is
the base name of the file a line comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.functions import text as T


def spread(df: DataFrame, keys: list[str | Column] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A single large Parquet row group or one big text file is read by one
    task; hash-repartitioning on ``keys`` (all columns by default) lets the
    regex-heavy tokenizing run on every core. Hashing, unlike round-robin,
    needs no sort to stay deterministic on retry. Scans that already have
    enough splits are left alone, so a large corpus pays no extra shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= (min_partitions or cores):
        return df
    want = min_partitions or 2 * cores
    # Hash a precomputed 64-bit key, so the key columns themselves are not
    # shuffled unless later steps need them.
    hashed = df.withColumn("_spread", F.xxhash64(*(keys or df.columns)))
    return hashed.repartition(want, "_spread").drop("_spread")


def scan_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Read every text file of a folder, one row per line: ``(path, line)``, with paths as the files are named.

    Lines end at LF, CR or CRLF; a leading byte order mark is removed and
    undecodable bytes become U+FFFD. Files whose names start with ``_`` or
    ``.`` are skipped.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(path)
    return raw.select(
        T.decode_file_name(F.col("_metadata.file_path")).alias("path"),
        T.decode_file_name(F.col("_metadata.file_name")).alias("_name"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    ).where(~T.is_hidden_name("_name")).drop("_name")


def read_text_corpus(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Lines of a folder of text files tagged with their work: ``(path, work, line)``.

    ``work`` is the file name, kept exactly (spaces, ``+``, ``%``, case).
    """
    return tag_source(scan_lines(spark, path, recursive)).select("path", "work", "line")


def lines_from_texts(texts: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Split a table of whole texts into lines: ``(work, line)``.

    The grouping column plays the role of the file name.
    """
    return texts.select(
        F.col(source_col).alias("work"),
        F.explode(F.split(F.col(text_col), T.LINE_BREAK_PATTERN)).alias("line"),
    )


def tag_source(lines: DataFrame, path_col: str = "path", out: str = "work") -> DataFrame:
    """Label each line with the base name of its file."""
    return lines.withColumn(out, T.base_name(path_col))


def corpus_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/corpus_lines.parquet"


def corpus_line_rows(lines: DataFrame, keep_hidden: bool = False) -> DataFrame:
    """Rows of a line table tagged with ``work``; hidden works are dropped.

    Every row is a line: repeated deliveries are kept, so they count.
    """
    tagged = tag_source(lines)
    if keep_hidden:
        return tagged
    return tagged.where(~T.is_hidden_name("work"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
