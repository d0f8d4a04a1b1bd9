"""Jobs relating plays to artists, albums, genres, countries and plans through exact titles and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import listening as ops
from encore.sources.catalog import read_table

_TRIPLES = """user_replays r JOIN songs s ON r.song_title = s.song_title
JOIN artists a ON s.artist_name = a.artist_name"""

_LATEST_USER = """SELECT user_email, country, plan FROM users WHERE user_email IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_email ORDER BY signup_at DESC NULLS LAST, user_id DESC) = 1"""

_CLEAN = "TRY_CAST(regexp_replace({x}, '[^0-9.]', '', 'g') AS DOUBLE)"

ARTIST_PLAY_COUNTS_SQL = """
SELECT s.artist_name, COUNT(*) AS plays, COUNT(DISTINCT r.user_email) AS listeners,
       COUNT(DISTINCT s.song_title) AS titles
FROM user_replays r JOIN songs s ON r.song_title = s.song_title
WHERE s.artist_name IS NOT NULL GROUP BY 1
"""

USER_TOP_GENRE_SQL = f"""
WITH g AS (SELECT r.user_email, a.genres AS genre, COUNT(*) AS play_count FROM {_TRIPLES} GROUP BY 1, 2)
SELECT user_email, genre, play_count, COUNT(*) OVER (PARTITION BY user_email) AS genres_played
FROM g
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_email ORDER BY play_count DESC, genre ASC NULLS LAST) = 1
"""

GENRE_SHARE_OF_PLAYS_SQL = f"""
WITH g AS (SELECT a.genres AS genre, COUNT(*) AS plays, COUNT(DISTINCT r.user_email) AS listeners
           FROM {_TRIPLES} GROUP BY 1)
SELECT genre, plays, plays / SUM(plays) OVER () AS share, listeners FROM g
"""

ARTIST_RANK_IN_GENRE_SQL = f"""
WITH p AS (SELECT genres AS genre, artist_name, AVG({_CLEAN.format(x='popularity')}) AS popularity
           FROM artists WHERE artist_name IS NOT NULL GROUP BY 1, 2)
SELECT genre, artist_name, popularity,
       CAST(DENSE_RANK() OVER (PARTITION BY genre ORDER BY popularity DESC NULLS LAST) AS BIGINT) AS rank
FROM p
"""

ALBUM_SUMMARY_SQL = f"""
WITH tp AS (SELECT song_title, COUNT(*) AS title_plays FROM user_replays WHERE song_title IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT album_name, artist_name FROM albums WHERE album_name IS NOT NULL AND artist_name IS NOT NULL),
a AS (
  SELECT s.album_name, s.artist_name, COUNT(*) AS song_rows, COUNT(DISTINCT s.song_title) AS distinct_titles,
         AVG({_CLEAN.format(x='s.popularity')}) AS avg_popularity,
         CAST(COALESCE(SUM(tp.title_plays), 0) AS BIGINT) AS plays
  FROM songs s LEFT JOIN tp ON s.song_title = tp.song_title
  WHERE s.album_name IS NOT NULL GROUP BY 1, 2
)
SELECT a.*, l.album_name IS NOT NULL AS listed
FROM a LEFT JOIN l ON a.album_name = l.album_name AND a.artist_name = l.artist_name
"""

COUNTRY_GENRE_PLAYS_SQL = f"""
WITH u AS ({_LATEST_USER})
SELECT u.country, a.genres AS genre, COUNT(*) AS plays, COUNT(DISTINCT r.user_email) AS listeners
FROM {_TRIPLES} LEFT JOIN u ON r.user_email = u.user_email
GROUP BY 1, 2
"""

RELEASE_YEAR_PLAYS_SQL = """
WITH y AS (
  SELECT album_name, artist_name,
         MIN(CASE WHEN TRY_CAST(regexp_extract(release_date, '([0-9]{4})', 1) AS INT) BETWEEN 1900 AND 2100
                  THEN TRY_CAST(regexp_extract(release_date, '([0-9]{4})', 1) AS INT) END) AS release_year
  FROM albums GROUP BY 1, 2
)
SELECT y.release_year, COUNT(*) AS plays, COUNT(DISTINCT r.user_email) AS listeners
FROM user_replays r JOIN songs s ON r.song_title = s.song_title
LEFT JOIN y ON s.album_name = y.album_name AND s.artist_name = y.artist_name
GROUP BY 1
"""

GENRE_SPLIT_POPULARITY_SQL = r"""
WITH ag AS (
  SELECT artist_name, unnest(list_distinct(list_filter(
           list_transform(string_split_regex(regexp_replace(coalesce(genres, ''), '[\[\]''"]', '', 'g'), '[,;]'),
                          lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
           lambda x: x <> ''))) AS genre
  FROM artists
), g AS (SELECT genre, COUNT(DISTINCT artist_name) AS artists FROM ag GROUP BY 1),
p AS (
  SELECT ag.genre, COUNT(*) AS plays, COUNT(DISTINCT r.user_email) AS listeners
  FROM user_replays r JOIN songs s ON r.song_title = s.song_title JOIN ag ON s.artist_name = ag.artist_name
  GROUP BY 1
)
SELECT g.genre, g.artists, COALESCE(p.plays, 0) AS plays, COALESCE(p.listeners, 0) AS listeners
FROM g LEFT JOIN p USING (genre)
"""

PLAYLIST_DURATION_BY_PLAN_SQL = rf"""
WITH u AS ({_LATEST_USER}),
p AS (
  SELECT p.user_email, p.songs_number, p.total_time,
         NULLIF(lower(regexp_replace(u.plan, '^\s+|\s+$', '', 'g')), '') AS plan
  FROM playlists p LEFT JOIN u ON p.user_email = u.user_email
)
SELECT plan, COUNT(*) AS playlist_rows, COUNT(DISTINCT user_email) AS listeners,
       AVG({_CLEAN.format(x='songs_number')}) AS avg_songs, AVG({_CLEAN.format(x='total_time')}) AS avg_minutes
FROM p GROUP BY plan
"""


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and played titles per credited artist."""
    return ops.artist_play_counts(*_t(spark, root, "user_replays", "songs"))


def user_top_genre(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's most played raw genre string."""
    return ops.user_top_genre(*_t(spark, root, "user_replays", "songs", "artists"))


def genre_share_of_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each raw genre string's share of all plays that reach a genre."""
    return ops.genre_share_of_plays(*_t(spark, root, "user_replays", "songs", "artists"))


def artist_rank_in_genre(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by cleaned popularity within their raw genre string."""
    return ops.artist_rank_in_genre(*_t(spark, root, "artists"))


def album_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per album of an artist: song rows, titles, mean popularity, plays, and whether it is listed."""
    return ops.album_summary(*_t(spark, root, "songs", "albums", "user_replays"))


def country_genre_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per listener country and raw genre string."""
    return ops.country_genre_plays(*_t(spark, root, "user_replays", "songs", "artists", "users"))


def release_year_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners by album release year."""
    return ops.release_year_plays(*_t(spark, root, "user_replays", "songs", "albums"))


def genre_split_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Artists, plays and listeners per single genre after splitting genre lists."""
    return ops.genre_split_popularity(*_t(spark, root, "artists", "songs", "user_replays"))


def playlist_duration_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Playlist rows, listeners and mean cleaned lengths per subscription plan."""
    return ops.playlist_duration_by_plan(*_t(spark, root, "playlists", "users"))
