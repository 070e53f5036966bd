"""The stored word index: what a search reads, and searches with odd words."""

from __future__ import annotations

from termstats.plans.search import search, write_index


def test_search_reads_only_its_words_folders(spark, tmp_path):
    rows = [(f"work {w}", f"word{i}", 1 + (w * i) % 5) for w in range(6) for i in range(40) if (w + i) % 3]
    path = str(tmp_path / "index")
    write_index(spark.createDataFrame(rows, "work string, word string, cnt long"), path, buckets=8)
    asked = spark.createDataFrame([(1, "word7"), (1, "word7"), (1, None), (2, "absent"), (3, "word7"), (3, "word8")], "search long, word string")
    found = search(spark, path, asked, k=3)
    ranks = [(r.search, r.rank) for r in found.collect()]
    assert sorted(ranks) == [(1, 1), (1, 2), (1, 3), (3, 1), (3, 2), (3, 3)]
    plan = search(spark, path, asked.where("search = 1"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
