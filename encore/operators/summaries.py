"""The five listening summaries and the top-k artist ranking.

Every measure is read through ``clean_number``; every count of distinct values is exact.
The summaries take and return DataFrames and do no I/O, so they compose into the load job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import clean_number
from encore.operators.joins import replay_title_totals, title_genre_weights

# Columns of the per-(listener, title) replay totals that both listener summaries can start from.
LISTENER_TITLE_COLUMNS = ("user_email", "song_title", "plays", "duration_sum", "duration_n")


def top_artists_order() -> list:
    """Order of the artist ranking: mean popularity descending with nulls last, then name by code point."""
    return [F.desc_nulls_last("avg_popularity"), F.asc_nulls_first("artist_name")]


def artist_popularity(songs: DataFrame) -> DataFrame:
    """Per songs.artist_name (null is a group): mean cleaned popularity, distinct titles and albums."""
    return (songs
            .groupBy("artist_name")
            .agg(F.avg(clean_number("popularity")).alias("avg_popularity"),
                 F.count_distinct("song_title").alias("total_songs"),
                 F.count_distinct("album_name").alias("total_albums")))


def top_artists(songs: DataFrame, limit: int | None = None) -> DataFrame:
    """Artists ranked by the mean cleaned popularity of their song rows.

    One row per songs.artist_name (null is a group) with the distinct non-null titles and
    albums.  The artists table is not read.  ``limit`` keeps only the first rows of the ranking.
    """
    ranked = artist_popularity(songs).orderBy(*top_artists_order())
    return ranked.limit(limit) if limit is not None else ranked


def top_artists_top_k(songs: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` artists of the ranking with their 1-based rank.

    The sort is a bounded top-k (each task keeps k rows), and the rank is numbered over
    those k rows only.
    """
    head = top_artists(songs, limit=k)
    return head.select(F.row_number().over(Window.orderBy(*top_artists_order())).cast("bigint").alias("rank"),
                       "artist_name", "avg_popularity", "total_songs", "total_albums")


def user_listening_patterns(replays: DataFrame) -> DataFrame:
    """Per listener (exact email, null a group): replays, distinct titles and mean cleaned duration."""
    return (replays
            .groupBy("user_email")
            .agg(F.count(F.lit(1)).alias("total_plays"),
                 F.count_distinct("song_title").alias("unique_songs"),
                 F.avg(clean_number("replay_duration")).alias("avg_duration")))


def listener_title_totals(replays: DataFrame) -> DataFrame:
    """Replays reduced to one row per (listener, title), nulls included, with plays and duration sums.

    Both listener summaries can be computed from this table, so a load that needs both scans
    and shuffles the replays once.
    """
    return replay_title_totals(replays, "user_email", keep_null_titles=True)


def user_listening_from_totals(totals: DataFrame) -> DataFrame:
    """``user_listening_patterns`` from per-(listener, title) totals: each non-null title row is one
    distinct title, and the mean is the summed durations over their count."""
    return (totals.groupBy("user_email")
            .agg(F.sum("plays").alias("total_plays"),
                 F.count("song_title").alias("unique_songs"),
                 F.try_divide(F.sum("duration_sum"), F.sum("duration_n")).alias("avg_duration")))


def user_favorite_genres_from_totals(totals: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """``user_favorite_genres`` from per-(listener, title) totals joined to per-(title, genre) weights."""
    weights = title_genre_weights(songs, artists)
    w = F.col("weight")
    return (totals.where(F.col("song_title").isNotNull()).join(weights, "song_title", "inner")
            .groupBy("user_email", F.col("genres").alias("genre"))
            .agg(F.sum(F.col("plays") * w).alias("play_count"),
                 F.try_divide(F.sum(F.col("duration_sum") * w), F.sum(F.col("duration_n") * w))
                 .alias("avg_listen_duration")))


def playlist_analytics(playlists: DataFrame) -> DataFrame:
    """Per listener: distinct playlist names, mean cleaned song count, summed cleaned minutes.

    Rows sharing a name count once as a playlist but all feed the mean and the sum.
    """
    return (playlists
            .groupBy("user_email")
            .agg(F.count_distinct("playlist_name").alias("total_playlists"),
                 F.avg(clean_number("songs_number")).alias("avg_songs_per_playlist"),
                 F.sum(clean_number("total_time")).alias("total_playlist_duration")))


def genre_popularity(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Per raw genre string over artist-song matches: distinct songs and artists, mean popularities.

    The artist mean is taken over matches, so an artist weighs by its number of song rows;
    artists without songs vanish.  Both sides are first reduced to counts and sums per (artist, genre)
    and (artist, title), which then weigh each other.
    """
    popularity = clean_number("popularity")
    a = artists.where(F.col("artist_name").isNotNull()).groupBy("artist_name", F.col("genres").alias("genre")).agg(
        F.count(F.lit(1)).alias("a_rows"), F.sum(popularity).alias("a_sum"), F.count(popularity).alias("a_n"))
    s = songs.where(F.col("artist_name").isNotNull()).groupBy("artist_name", "song_title").agg(
        F.count(F.lit(1)).alias("s_rows"), F.sum(popularity).alias("s_sum"), F.count(popularity).alias("s_n"))
    return (a.join(s, "artist_name", "inner").groupBy("genre")
            .agg(F.count_distinct("song_title").alias("total_songs"),
                 F.count_distinct("artist_name").alias("total_artists"),
                 F.try_divide(F.sum(F.col("s_sum") * F.col("a_rows")), F.sum(F.col("s_n") * F.col("a_rows"))).alias("avg_song_popularity"),
                 F.try_divide(F.sum(F.col("a_sum") * F.col("s_rows")), F.sum(F.col("a_n") * F.col("s_rows"))).alias("avg_artist_popularity")))


def user_favorite_genres(replays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and mean cleaned duration for every (listener, raw genre string) pair.

    A replay counts once per (song row of its title, artist row of that song's artist) match.
    Replays are first reduced per (listener, title) and the catalog per (title, genre) to a
    match weight, so the join carries distinct pairs rather than raw rows.  Both sums are
    weighted by the match count, which gives exactly the counts and means over raw triples.
    """
    return user_favorite_genres_from_totals(replay_title_totals(replays, "user_email"), songs, artists)
