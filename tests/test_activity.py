"""Running listener totals and next titles: agreement with the current summary, shares, and heavy listeners.

The plays are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from encore.plans import activity, summaries
from encore.schemas import USER_REPLAYS
from encore.sources.catalog import read_table
from tests.oracle import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 3, 2, 10)


def test_last_day_equals_the_listener_summary(spark, sf001):
    assert read_table(spark, sf001, "user_replays").where("ingested_at is null").count() == 0
    order = Window.partitionBy("user_email").orderBy(F.desc("landed_day"))
    days = activity.backfill_user_listening(spark, sf001)
    last = days.withColumn("n", F.row_number().over(order)).where("n = 1").drop("n", "landed_day")
    assert_same_rows(rows_of_spark(last), rows_of_spark(summaries.user_listening_patterns(spark, sf001)))


def test_shares_add_up(spark, sf001):
    sums = activity.next_song_transitions(spark, sf001).groupBy("song_title").agg(F.sum("share").alias("s"))
    assert sums.count() > 100 and sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
