"""Command-line entry point of the count jobs.

    python -m termstats corpus  INPUT LISTING REPORT [--skip F ...] [--stop FILE] [options]
    python -m termstats works   INPUT LISTING REPORT [--skip F ...] [--stop FILE] [options]
    python -m termstats both    INPUT OUTPUT_ROOT    [--skip F ...] [--stop FILE] [options]
    python -m termstats view    MODULE.FUNCTION DATA_DIR OUTPUT [--overwrite]
    python -m termstats stream  JOB SOURCE_DIR DATA_DIR CHECKPOINT OUTPUT [--continuous]
    python -m termstats save     DATA_DIR LISTINGS
    python -m termstats report   LISTINGS OUTPUT [-k N]
    python -m termstats compare  OLD_LISTINGS NEW_LISTINGS OUTPUT
    python -m termstats snapshot ARRIVALS TARGET
    python -m termstats index    DATA_DIR INDEX
    python -m termstats search   INDEX WORD [WORD ...]

INPUT is a folder of text files (one work per file), or with ``--table`` a
Parquet table of ``(path, line)`` rows such as ``corpus_lines``. ``view`` runs
one query of ``termstats.plans`` (e.g. ``vocabulary.word_document_frequency``)
over a corpus folder of Parquet tables and writes its rows as Parquet.
``stream`` runs a streaming job of ``termstats.streaming.jobs`` over the files
landing in SOURCE_DIR, with the standard rules of DATA_DIR's list tables. ``save`` counts a
corpus folder into text listings; ``report`` and ``compare`` read only such listings.
``snapshot`` merges a Parquet table of arriving lines into a stored snapshot and logs what
changed. ``index`` stores a word index, which is all that ``search`` reads. Skip files
hold one Java regex per line; the stop file one word per line. Outputs that
exist make the job fail unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession

from termstats.operators.rules import TokenRules
from termstats.plans import changes, jobs, saved, search
from termstats.sources.corpus import read_text_corpus, spread
from termstats.sources.lists import (
    collect_patterns,
    collect_stop_words,
    load_skip_patterns,
    load_stop_words,
    pattern_file_rows,
    require_compilable,
)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="termstats", description="Word-frequency jobs on Spark")
    p.add_argument("job", choices=["corpus", "works", "both"])
    p.add_argument("input")
    p.add_argument("outputs", nargs="+", help="LISTING REPORT, or OUTPUT_ROOT for 'both'")
    p.add_argument("--skip", nargs="*", default=[], help="skip-pattern files, applied in order")
    p.add_argument("--stop", default=None, help="stop-word file")
    p.add_argument("--drop-last-stop-line", action="store_true", help="leave out the stop file's last line")
    p.add_argument("--case-sensitive", action="store_true")
    p.add_argument("--min-bytes", type=int, default=3)
    p.add_argument("-k", type=int, default=100)
    p.add_argument("--table", action="store_true", help="INPUT is a Parquet table of (path, line) rows")
    p.add_argument("--overwrite", action="store_true")
    return p


def rules_from_files(spark: SparkSession, args: argparse.Namespace) -> TokenRules:
    if args.skip:
        # Refuse the run before any corpus data is read, naming file and line.
        require_compilable(pattern_file_rows(spark, args.skip))
    patterns = collect_patterns(load_skip_patterns(spark, args.skip)) if args.skip else ()
    words = collect_stop_words(load_stop_words(spark, args.stop, args.drop_last_stop_line)) if args.stop else ()
    return TokenRules(args.case_sensitive, patterns, words, args.min_bytes)


def run_view(spark: SparkSession, argv: list[str]) -> int:
    p = argparse.ArgumentParser(prog="termstats view")
    p.add_argument("query", help="MODULE.FUNCTION of termstats.plans")
    p.add_argument("data_dir")
    p.add_argument("output")
    p.add_argument("--overwrite", action="store_true")
    a = p.parse_args(argv)
    module_name, _, function_name = a.query.partition(".")
    module = importlib.import_module(f"termstats.plans.{module_name}")
    view = getattr(module, function_name)
    view(spark, a.data_dir).write.mode("overwrite" if a.overwrite else "errorifexists").parquet(a.output)
    return 0


def run_stream(spark: SparkSession, argv: list[str]) -> int:
    from termstats.plans.catalog import standard_rules
    from termstats.streaming import jobs as streams

    p = argparse.ArgumentParser(prog="termstats stream")
    p.add_argument("job", choices=sorted(streams.JOBS))
    p.add_argument("source_dir")
    p.add_argument("data_dir")
    p.add_argument("checkpoint")
    p.add_argument("output")
    p.add_argument("--files-per-batch", type=int, default=4)
    p.add_argument("--continuous", action="store_true", help="keep running, polling for new files")
    a = p.parse_args(argv)
    q = streams.start(spark, a.job, a.source_dir, standard_rules(spark, a.data_dir), a.checkpoint, a.output,
                      a.files_per_batch, available_now=not a.continuous)
    q.awaitTermination()
    return 0


def save_run(spark: SparkSession, data_dir: str, listings: str) -> None:
    saved.save_listings(jobs.stored_work_counts(spark, data_dir), listings)


def compare_runs(spark: SparkSession, old: str, new: str, output: str) -> None:
    saved.compare_runs(saved.saved_counts(spark, old), saved.saved_counts(spark, new)).write.parquet(output)


def apply_arrivals(spark: SparkSession, arrivals: str, target: str) -> None:
    changes.apply_to_snapshot(spark, target, spark.read.parquet(arrivals))


def store_index(spark: SparkSession, data_dir: str, index: str) -> None:
    search.write_index(jobs.stored_work_counts(spark, data_dir), index)


def print_search(spark: SparkSession, index: str, *words: str) -> None:
    asked = spark.createDataFrame([(1, word) for word in words], "search bigint, word string")
    for r in search.search(spark, index, asked).orderBy("rank").collect():
        print(f"{r['rank']}: {r['work']},{r['score']:.6f}")


# Commands whose arguments are all paths or words.
PLAIN = {"save": save_run, "compare": compare_runs, "snapshot": apply_arrivals, "index": store_index, "search": print_search}


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] in PLAIN:
        PLAIN[argv[0]](SparkSession.builder.appName(f"termstats-{argv[0]}").getOrCreate(), *argv[1:])
        return 0
    if argv and argv[0] == "report":
        p = argparse.ArgumentParser(prog="termstats report")
        p.add_argument("listings")
        p.add_argument("output")
        p.add_argument("-k", type=int, default=100)
        a = p.parse_args(argv[1:])
        saved.write_saved_reports(SparkSession.builder.appName("termstats-report").getOrCreate(), a.listings, a.output, a.k)
        return 0
    if argv and argv[0] in ("view", "stream"):
        spark = SparkSession.builder.appName(f"termstats-{argv[0]}").getOrCreate()
        return run_view(spark, argv[1:]) if argv[0] == "view" else run_stream(spark, argv[1:])
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"termstats-{args.job}").getOrCreate()
    rules = rules_from_files(spark, args)
    lines = spread(spark.read.parquet(args.input)) if args.table else read_text_corpus(spark, args.input)
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.job == "both":
        result = jobs.run_combined_job(lines, rules, args.outputs[0], k=args.k, mode=mode)
    elif len(args.outputs) != 2:
        raise SystemExit("corpus and works jobs take LISTING and REPORT paths")
    elif args.job == "corpus":
        result = jobs.run_corpus_job(lines, rules, args.outputs[0], args.outputs[1], k=args.k, mode=mode)
    else:
        result = jobs.run_work_job(lines, rules, args.outputs[0], args.outputs[1], k=args.k, mode=mode)
    print(json.dumps({"job": args.job, "input_words": result.input_words}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
