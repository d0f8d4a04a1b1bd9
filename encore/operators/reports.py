"""Reports for the people around the catalogue: charts, label statements, listener profiles and title clean-up.

Replays are first reduced to counts per (title, something), so a hit title or a household account enters each
join and window as a few rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import matched_email
from encore.functions.timebuckets import utc_date, utc_week_start
from encore.operators.listening import listener_genre_plays

_REPLAY = ["user_email", "song_title", "replay_duration", "played_at", "ingested_at"]


def weekly_song_chart(replays: DataFrame, k: int = 100) -> DataFrame:
    """Each week's ``k`` most played titles with their place a week earlier, best place so far and weeks on the chart.

    Weeks start on Monday, UTC.  Ties go to the smaller title.  Earlier charts never depend on later plays.
    """
    plays = (replays.where(F.col("played_at").isNotNull() & F.col("song_title").isNotNull())
             .groupBy(utc_week_start("played_at").alias("week_start"), "song_title", "user_email").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("week_start", "song_title").agg(F.sum("n").alias("plays"), F.count("user_email").alias("listeners")))
    ranked = Window.partitionBy("week_start").orderBy(F.desc("plays"), "song_title")
    chart = plays.withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= k)
    history = Window.partitionBy("song_title").orderBy("week_start")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", F.col("position").cast("bigint").alias("position"), "song_title", "plays", "listeners",
        F.when(week_before, F.lag("position").over(history)).cast("bigint").alias("previous_position"),
        F.min("position").over(so_far).cast("bigint").alias("peak_position"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"))


def title_labels(songs: DataFrame, albums: DataFrame) -> DataFrame:
    """(song_title, label, labels): the distinct labels each title was released on, and how many there are."""
    tracks = songs.where(F.col("song_title").isNotNull()).select("song_title", "album_name", "artist_name").distinct()
    releases = albums.where(F.col("label").isNotNull()).select("album_name", "artist_name", "label").distinct()
    pairs = tracks.join(releases, ["album_name", "artist_name"]).select("song_title", "label").distinct()
    return pairs.withColumn("labels", F.count(F.lit(1)).over(Window.partitionBy("song_title")))


def label_play_statement(replays: DataFrame, songs: DataFrame, albums: DataFrame) -> DataFrame:
    """Per month and record label: its plays, and its credits, of which each play gives one in all.

    A play is split equally among the labels of its title, and goes to the null label if there are none.
    Copies of one replay row are one play.
    """
    month = F.trunc(utc_date("played_at"), "month")
    plays = (replays.select(*_REPLAY).distinct()
             .groupBy(month.alias("month"), "song_title").agg(F.count(F.lit(1)).alias("plays")))
    credited = (plays.join(title_labels(songs, albums), "song_title", "left")
                .groupBy("month", "label", F.coalesce("labels", F.lit(1)).alias("labels")).agg(F.sum("plays").alias("plays"))
                .groupBy("month", "label").agg(F.sum("plays").alias("plays"), F.sum(F.col("plays") / F.col("labels")).alias("credits")))
    return credited.withColumn("share", F.col("credits") / F.sum("credits").over(Window.partitionBy("month")))


def listener_profiles(users: DataFrame, replays: DataFrame, playlists: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per listener over all spellings of the email: latest account, plays, playlists and favourite genre."""
    def known(df: DataFrame) -> DataFrame:
        return df.withColumn("user_email", matched_email("user_email")).where(F.col("user_email") != "")

    newest = F.struct(F.col("signup_at").isNotNull(), "signup_at", "user_id")
    accounts = (known(users).groupBy("user_email")
                .agg(F.count(F.lit(1)).alias("accounts"), F.max_by(F.struct("user_id", "country", "plan"), newest).alias("account")))
    replays = known(replays)
    plays = (replays.groupBy("user_email", "song_title").agg(F.count(F.lit(1)).alias("n"), F.max("played_at").alias("last"))
             .groupBy("user_email").agg(F.sum("n").alias("plays"), F.count("song_title").alias("distinct_titles"),
                                        F.max("last").alias("last_played_at")))
    lists = (known(playlists).select("user_email", "playlist_name").distinct()
             .groupBy("user_email").agg(F.count("playlist_name").alias("playlists")))
    genres = (listener_genre_plays(replays, songs, artists.where(F.col("genres").rlike(r"\S")))
              .groupBy("user_email").agg(F.min_by("genre", F.struct(-F.col("play_count"), "genre")).alias("top_genre")))
    joined = accounts.join(plays, "user_email", "full").join(lists, "user_email", "full").join(genres, "user_email", "left")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("accounts", "plays", "distinct_titles", "playlists")}
    return joined.select(F.col("user_email").alias("email"), counts["accounts"], "account.user_id", "account.country", "account.plan",
                         counts["plays"], counts["distinct_titles"], "last_played_at", counts["playlists"], "top_genre")


def title_key(title: Column) -> Column:
    """The form in which titles are equal whatever their case, outer white space and way of composing characters."""
    @F.pandas_udf("string")
    def of(titles: pd.Series) -> pd.Series:
        return titles.map(lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()).strip(), na_action="ignore")

    return of(title)


def catalogue_titles(replays: DataFrame, songs: DataFrame) -> DataFrame:
    """(song_title, catalogue_title, plays) for each replayed title: the catalogue's spelling of it, or null.

    A title that the catalogue holds as it is stays.  Otherwise the spelling with the most song rows is taken,
    ties to the smallest.
    """
    def counted(df: DataFrame, n: str) -> DataFrame:
        return df.where(F.col("song_title").isNotNull()).groupBy("song_title").agg(F.count(F.lit(1)).alias(n))

    spellings = counted(songs, "n")
    usual = (spellings.groupBy(title_key(F.col("song_title")).alias("key"))
             .agg(F.min_by("song_title", F.struct(-F.col("n"), "song_title")).alias("usual")))
    exact = spellings.select("song_title", F.col("song_title").alias("exact"))
    return (counted(replays, "plays").join(exact, "song_title", "left")
            .withColumn("key", title_key(F.col("song_title"))).join(usual, "key", "left")
            .select("song_title", F.coalesce("exact", "usual").alias("catalogue_title"), "plays"))


def with_catalogue_titles(replays: DataFrame, titles: DataFrame) -> DataFrame:
    """The replays with each title in the catalogue's spelling where ``titles`` has one; all else stays."""
    changed = titles.where("catalogue_title != song_title").select("song_title", "catalogue_title")
    title = F.coalesce("catalogue_title", "song_title").alias("song_title")
    return replays.join(changed, "song_title", "left").select(*[title if c == "song_title" else c for c in replays.columns])
