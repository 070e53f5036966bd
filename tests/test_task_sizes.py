"""What one task holds does not grow with the corpus."""

from __future__ import annotations

import random
import re

from termstats.plans import catalog as C
from termstats.plans.changes import snapshot_change_feed


def test_large_corpus_is_read_in_small_pieces(spark, small_dir, monkeypatch):
    expected = sorted(map(repr, C.corpus_lines(spark, small_dir, spread_scan=False).collect()))
    monkeypatch.setattr(C, "TASK_BYTES", 1000, raising=False)
    lines = C.corpus_lines(spark, small_dir)
    assert lines.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert sorted(map(repr, lines.collect())) == expected


def test_lines_are_laid_out_once_for_the_change_feed(spark, small_dir, capsys):
    snapshot_change_feed(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not re.search(r"hashpartitioning\([^)]*byte_pos", plan)
