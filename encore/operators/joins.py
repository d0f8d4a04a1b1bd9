"""The name- and title-based joins behind the genre summaries.

Songs, artists and replays are joined on exact names and titles, which nothing makes unique:
repeated rows and shared titles multiply matches, and null names never match.  Where a join
only feeds counts and sums, one side is first reduced to a weight per key (eager aggregation),
so the join carries one row per distinct key combination instead of one per raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import clean_number


def artist_songs(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Every pair of an artists row and a songs row with the same exact artist name, raw values."""
    a = artists.select("artist_name", "genres", F.col("popularity").alias("artist_popularity"))
    s = songs.select("artist_name", "song_title", "album_name", F.col("popularity").alias("song_popularity"))
    return a.join(s, "artist_name", "inner").select(
        "artist_name", "genres", "artist_popularity", "song_title", "album_name", "song_popularity")


def replay_genres(replays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every replay joined to each song row of its exact title and each artist row of that song's artist."""
    s = songs.select("song_title", "artist_name", "album_name")
    a = artists.select("artist_name", "genres")
    catalog = s.join(a, "artist_name", "inner")
    r = replays.select("user_email", "song_title", "replay_duration", "played_at")
    return r.join(catalog, "song_title", "inner").select(
        "user_email", "song_title", "replay_duration", "played_at", "artist_name", "album_name", "genres")


def title_genre_weights(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """For each title and raw genre string, how many (song row, artist row) matches link them.

    A replay of title t reaches genre g exactly ``weight`` times in the three-way join, so
    counts over replay triples can be computed as weighted sums over this small table.
    """
    s = songs.select("song_title", "artist_name").where(F.col("song_title").isNotNull())
    a = artists.select("artist_name", "genres")
    return (s.join(a, "artist_name", "inner")
            .groupBy("song_title", "genres")
            .agg(F.count(F.lit(1)).alias("weight")))


def title_artist_weights(songs: DataFrame) -> DataFrame:
    """For each title and credited artist, the number of songs rows holding that pair."""
    return (songs.where(F.col("song_title").isNotNull() & F.col("artist_name").isNotNull())
            .groupBy("song_title", "artist_name")
            .agg(F.count(F.lit(1)).alias("weight")))


def replay_title_totals(replays: DataFrame, *keys: str, keep_null_titles: bool = False) -> DataFrame:
    """Replays reduced to one row per (keys..., song_title) with their plays and duration sums.

    ``plays`` counts rows, ``duration_sum`` and ``duration_n`` sum and count the cleaned
    durations that are not null.  Null titles are dropped (they never match a song row) unless
    ``keep_null_titles``.
    """
    d = clean_number("replay_duration")
    if not keep_null_titles:
        replays = replays.where(F.col("song_title").isNotNull())
    return (replays
            .groupBy(*keys, "song_title")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.sum(d).alias("duration_sum"),
                 F.count(d).alias("duration_n")))
