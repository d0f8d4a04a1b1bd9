"""Listening activity over time: per day, hour and week, per listener, and by signup cohort.

All calendar buckets are UTC.  Distinct-listener counts are exact; Spark spreads each distinct
count over (bucket, listener) pairs before combining, so a busy day is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import clean_number, utc_date, utc_hour_start, utc_week_start


def daily_plays(replays: DataFrame) -> DataFrame:
    return (replays.where(F.col("played_at").isNotNull())
            .groupBy(utc_date("played_at").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_email").alias("listeners"),
                 F.count_distinct("song_title").alias("titles")))


def hourly_active_users(replays: DataFrame) -> DataFrame:
    return (replays.where(F.col("played_at").isNotNull())
            .groupBy(utc_hour_start("played_at").alias("hour_start"))
            .agg(F.count_distinct("user_email").alias("active_users"), F.count(F.lit(1)).alias("plays")))


def weekly_active_users(replays: DataFrame) -> DataFrame:
    return (replays.where(F.col("played_at").isNotNull())
            .groupBy(utc_week_start("played_at").alias("week_start"))
            .agg(F.count_distinct("user_email").alias("active_users"), F.count(F.lit(1)).alias("plays")))


def user_first_last_play(replays: DataFrame) -> DataFrame:
    return (replays.where(F.col("user_email").isNotNull() & F.col("played_at").isNotNull())
            .groupBy("user_email")
            .agg(F.min("played_at").alias("first_played_at"), F.max("played_at").alias("last_played_at"),
                 F.count_distinct(utc_date("played_at")).alias("active_days"), F.count(F.lit(1)).alias("plays")))


def new_vs_returning_listeners(replays: DataFrame) -> DataFrame:
    """Per day: listeners whose first day it is versus listeners who played on an earlier day."""
    days = (replays.where(F.col("user_email").isNotNull() & F.col("played_at").isNotNull())
            .select("user_email", utc_date("played_at").alias("play_date"))
            .distinct())
    first = F.min("play_date").over(Window.partitionBy("user_email"))
    return (days.withColumn("first_day", first)
            .groupBy("play_date")
            .agg(F.count_if(F.col("play_date") == F.col("first_day")).alias("new_listeners"),
                 F.count_if(F.col("play_date") > F.col("first_day")).alias("returning_listeners")))


def user_song_play_counts(replays: DataFrame) -> DataFrame:
    return (replays.where(F.col("user_email").isNotNull() & F.col("song_title").isNotNull())
            .groupBy("user_email", "song_title")
            .agg(F.count(F.lit(1)).alias("plays"), F.sum(clean_number("replay_duration")).alias("listen_seconds"),
                 F.max("played_at").alias("last_played_at")))


def top_songs_by_plays(replays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most replayed titles (ties by title) with distinct listeners; a bounded top-k sort."""
    order = [F.desc("plays"), F.asc("song_title")]
    head = (replays.where(F.col("song_title").isNotNull())
            .groupBy("song_title")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_email").alias("listeners"))
            .orderBy(*order).limit(k))
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                       "song_title", "plays", "listeners")


def signup_cohort_retention(users: DataFrame, replays: DataFrame) -> DataFrame:
    """Per signup-week cohort and week of play: cohort size and members active that week."""
    members = (users.where(F.col("user_email").isNotNull() & F.col("signup_at").isNotNull())
               .groupBy("user_email").agg(F.min("signup_at").alias("signup_at"))
               .select("user_email", utc_week_start("signup_at").alias("cohort_week")))
    sizes = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (replays.where(F.col("user_email").isNotNull() & F.col("played_at").isNotNull())
              .select("user_email", utc_week_start("played_at").alias("activity_week"))
              .distinct())
    return (active.join(members, "user_email", "inner")
            .groupBy("cohort_week", "activity_week")
            .agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_week", "inner")
            .select("cohort_week", "activity_week", "cohort_users", "active_users"))


def listening_by_landing_day(replays: DataFrame) -> DataFrame:
    """Listener totals as they stood after each day on which rows of the listener landed.

    A title counts from the day its first row of that listener landed, so running distinct counts are
    running sums; each listener then has one row per day, however many replays.
    """
    duration = clean_number("replay_duration")
    titles = (replays.where(F.col("ingested_at").isNotNull())
              .groupBy("user_email", "song_title", utc_date("ingested_at").alias("landed_day"))
              .agg(F.count(F.lit(1)).alias("plays"), F.sum(duration).alias("seconds"), F.count(duration).alias("timed")))
    firsts = (titles.where(F.col("song_title").isNotNull()).groupBy("user_email", "song_title")
              .agg(F.min("landed_day").alias("landed_day"))
              .select("user_email", "landed_day", F.lit(1).alias("new"), F.lit(0).alias("plays"), F.lit(0.0).alias("seconds"),
                      F.lit(0).alias("timed")))
    days = (titles.select("user_email", "landed_day", F.lit(0).alias("new"), "plays", "seconds", "timed").unionByName(firsts)
            .groupBy("user_email", "landed_day").agg(*(F.sum(c).alias(c) for c in ("new", "plays", "seconds", "timed"))))
    so_far = Window.partitionBy("user_email").orderBy("landed_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = F.sum("timed").over(so_far)
    return days.select("landed_day", "user_email", F.sum("plays").over(so_far).alias("total_plays"),
                       F.sum("new").over(so_far).alias("unique_songs"),
                       F.when(timed > 0, F.sum("seconds").over(so_far) / timed).alias("avg_duration"))
