"""Invariants of the counts and the shape of the physical plans."""

from __future__ import annotations

from conftest import corpus_dir
from termstats.plans import catalog as C


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark):
    data_dir = corpus_dir("odd")
    rules = C.standard_rules(spark, data_dir)
    lines = C.corpus_lines(spark, data_dir, spread_scan=False)
    from termstats.operators.counts import word_counts
    from termstats.operators.ranking import top_words

    a = top_words(word_counts(C.kept_rows(lines, rules, numbered=False)), 100).collect()
    b = top_words(word_counts(C.kept_rows(lines.repartition(13), rules, numbered=False)), 100).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
