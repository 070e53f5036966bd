"""Queries without an exact SQL statement, checked against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import corpus_dir, duck_rows
from termstats.operators.ranking import listing_order, positions
from termstats.plans import approx, duckdb_sql
from termstats.plans import catalog as C


def test_positions_match_row_number_on_a_skewed_group(spark):
    rnd = random.Random(3)
    rows = [("big", f"w{i}", rnd.randint(1, 5)) for i in range(3000)]
    rows += [(f"g{j}", f"w{i}", rnd.randint(1, 5)) for j in range(20) for i in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "work string, word string, cnt long")
    got = positions(df, listing_order(), by="work", num_partitions=7)
    w = Window.partitionBy("work").orderBy(*listing_order())
    expected = df.withColumn("pos", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, got.select("work", "word", "cnt", "pos").collect())) == sorted(
        map(tuple, expected.select("work", "word", "cnt", "pos").collect())
    )
    flat = positions(df, [F.col("work").asc(), *listing_order()], num_partitions=5)
    assert sorted(r.pos for r in flat.collect()) == list(range(1, df.count() + 1))


def test_sampled_top_words_scale_the_sample(spark):
    data_dir = corpus_dir("sf0.001")
    rows = approx.sampled_top_words(spark, data_dir).collect()
    assert rows and all(r.est_cnt == round(r.sample_cnt / 0.1) for r in rows)


def test_kept_tokens_row_count_matches_duckdb(spark):
    data_dir = corpus_dir("sf0.001")
    assert C.kept_tokens(spark, data_dir).count() == len(duck_rows(data_dir, duckdb_sql.KEPT_TOKENS_SQL))
