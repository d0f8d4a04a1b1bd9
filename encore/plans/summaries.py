"""Jobs computing the five listening summaries from a source folder.

Each job reads its raw tables with declared schemas, computes the summary, stages it as a CSV
file with a header row (a new version under ``stage_root``/<summary>, or under a new folder),
logs the row count and returns the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.operators import joins as join_ops
from encore.operators import summaries as ops
from encore.plans._staging import stage_and_reload
from encore.sources.catalog import read_table

# The cleaned value of a raw measure, as DuckDB SQL: digits and dots only, read as a double.
CLEAN = "TRY_CAST(regexp_replace({x}, '[^0-9.]', '', 'g') AS DOUBLE)"


def _clean(x: str) -> str:
    return CLEAN.format(x=x)


TOP_ARTISTS_SQL = f"""
SELECT artist_name,
       AVG({_clean('popularity')}) AS avg_popularity,
       COUNT(DISTINCT song_title) AS total_songs,
       COUNT(DISTINCT album_name) AS total_albums
FROM songs
GROUP BY artist_name
ORDER BY avg_popularity DESC NULLS LAST, artist_name ASC NULLS FIRST
"""

TOP_ARTISTS_TOP_K_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_popularity DESC NULLS LAST, artist_name ASC NULLS FIRST) AS BIGINT) AS rank,
       artist_name, avg_popularity, total_songs, total_albums
FROM ({TOP_ARTISTS_SQL}) t
QUALIFY rank <= 10
"""

USER_LISTENING_PATTERNS_SQL = f"""
SELECT user_email,
       COUNT(*) AS total_plays,
       COUNT(DISTINCT song_title) AS unique_songs,
       AVG({_clean('replay_duration')}) AS avg_duration
FROM user_replays
GROUP BY user_email
"""

PLAYLIST_ANALYTICS_SQL = f"""
SELECT user_email,
       COUNT(DISTINCT playlist_name) AS total_playlists,
       AVG({_clean('songs_number')}) AS avg_songs_per_playlist,
       SUM({_clean('total_time')}) AS total_playlist_duration
FROM playlists
GROUP BY user_email
"""

GENRE_POPULARITY_SQL = f"""
SELECT a.genres AS genre,
       COUNT(DISTINCT s.song_title) AS total_songs,
       COUNT(DISTINCT a.artist_name) AS total_artists,
       AVG({_clean('s.popularity')}) AS avg_song_popularity,
       AVG({_clean('a.popularity')}) AS avg_artist_popularity
FROM artists a JOIN songs s ON a.artist_name = s.artist_name
GROUP BY a.genres
"""

USER_FAVORITE_GENRES_SQL = f"""
SELECT r.user_email, a.genres AS genre,
       COUNT(*) AS play_count,
       AVG({_clean('r.replay_duration')}) AS avg_listen_duration
FROM user_replays r
JOIN songs s ON r.song_title = s.song_title
JOIN artists a ON s.artist_name = a.artist_name
GROUP BY r.user_email, a.genres
"""

ARTIST_SONGS_SQL = """
SELECT a.artist_name, a.genres, a.popularity AS artist_popularity,
       s.song_title, s.album_name, s.popularity AS song_popularity
FROM artists a JOIN songs s ON a.artist_name = s.artist_name
"""

REPLAY_GENRES_SQL = """
SELECT r.user_email, r.song_title, r.replay_duration, r.played_at,
       s.artist_name, s.album_name, a.genres
FROM user_replays r
JOIN songs s ON r.song_title = s.song_title
JOIN artists a ON s.artist_name = a.artist_name
"""


def top_artists(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Artists ranked by mean cleaned song popularity, staged as CSV and returned in rank order.

    The staged file holds the unordered aggregate; the ranking order is applied when it is read.
    """
    songs = read_table(spark, root, "songs")
    return stage_and_reload(spark, "top_artists", ops.artist_popularity(songs), schemas.TOP_ARTISTS,
                            order=ops.top_artists_order(), stage_root=stage_root)


def top_artists_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` artists of the popularity ranking with their rank."""
    return ops.top_artists_top_k(read_table(spark, root, "songs"), k)


def user_listening_patterns(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Per-listener replays, distinct titles and mean cleaned duration, staged as CSV."""
    replays = read_table(spark, root, "user_replays")
    return stage_and_reload(spark, "user_listening_patterns", ops.user_listening_patterns(replays),
                            schemas.USER_LISTENING_PATTERNS, stage_root=stage_root)


def playlist_analytics(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Per-listener playlist names, mean song count and summed minutes, staged as CSV."""
    playlists = read_table(spark, root, "playlists")
    return stage_and_reload(spark, "playlist_analytics", ops.playlist_analytics(playlists),
                            schemas.PLAYLIST_ANALYTICS, stage_root=stage_root)


def genre_popularity(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Per raw genre string: distinct songs and artists and mean popularities, staged as CSV."""
    artists = read_table(spark, root, "artists")
    songs = read_table(spark, root, "songs")
    return stage_and_reload(spark, "genre_popularity", ops.genre_popularity(artists, songs),
                            schemas.GENRE_POPULARITY, stage_root=stage_root)


def user_favorite_genres(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Plays and mean cleaned duration per (listener, raw genre string), staged as CSV."""
    replays = read_table(spark, root, "user_replays")
    songs = read_table(spark, root, "songs")
    artists = read_table(spark, root, "artists")
    return stage_and_reload(spark, "user_favorite_genres", ops.user_favorite_genres(replays, songs, artists),
                            schemas.USER_FAVORITE_GENRES, stage_root=stage_root)


def artist_songs(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of an artist row and a song row with the same exact artist name."""
    return join_ops.artist_songs(read_table(spark, root, "artists"), read_table(spark, root, "songs"))


def replay_genres(spark: SparkSession, root: str) -> DataFrame:
    """Every replay with each song row of its title and each artist row of that song's artist."""
    return join_ops.replay_genres(read_table(spark, root, "user_replays"), read_table(spark, root, "songs"),
                                  read_table(spark, root, "artists"))
