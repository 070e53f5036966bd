"""Days and months are those of UTC in any session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termstats.plans import approx, vocabulary

# 2026-02-01 01:00 and 2026-01-31 23:00 UTC; both fall on 31 January in New York.
ARRIVALS = [(1769907600, "w", "early"), (1769900400, "w", "late")]


@pytest.fixture(params=["UTC", "America/New_York"])
def kept(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    rows = spark.createDataFrame(ARRIVALS, "at long, work string, word string")
    yield rows.select(F.timestamp_seconds("at").alias("arrived_at"), "work", "word")
    spark.conf.set("spark.sql.session.timeZone", before)


def test_months(kept):
    rows = vocabulary.monthly_top(kept).select(F.col("arrival_month").cast("string"), "word").collect()
    assert sorted(map(tuple, rows)) == [("2026-01-01", "late"), ("2026-02-01", "early")]


def test_days(kept):
    rows = vocabulary.new_words_by_day(vocabulary.first_seen(kept)).select(F.col("arrival_day").cast("string"), "vocabulary").collect()
    assert sorted(map(tuple, rows)) == [("2026-01-31", 1), ("2026-02-01", 2)]


def test_weeks_start_at_midnight(kept):
    starts = vocabulary.sliding_week_top(kept).select(F.unix_seconds("window_start").alias("s")).distinct().collect()
    assert len(starts) == 8 and all(r.s % 86_400 == 0 for r in starts)


def test_top_of_words_seen_once(spark):
    words = spark.range(5000).select(F.concat(F.lit("w"), "id").alias("word"))
    assert approx.approx_top(words).count() == 100
