"""The load stated in DuckDB SQL: the five filled, de-duplicated batches and what they imply.

The batches are stated as common table expressions ``b1`` .. ``b5`` (one per target table, in
load order) over the raw tables, and the prior targets are the summary tables of the same folder.
Keys are filled ('' and null become '0'); among rows whose filled keys coincide, the last row in
load order wins.  Measures are in their summary (wide) types.
"""

from __future__ import annotations

_CLEAN = "TRY_CAST(regexp_replace({x}, '[^0-9.]', '', 'g') AS DOUBLE)"


def _c(x: str) -> str:
    return _CLEAN.format(x=x)


def _fill(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN '0' ELSE {x} END"


# The filled, de-duplicated batches b1..b5 and their source summaries q1..q5.
BATCHES_SQL = f"""
q1 AS (SELECT artist_name AS k1, AVG({_c('popularity')}) AS popularity_score,
              COUNT(DISTINCT song_title) AS total_songs, COUNT(DISTINCT album_name) AS total_albums
       FROM songs GROUP BY artist_name),
b1 AS (SELECT {_fill('k1')} AS artist_name, COALESCE(popularity_score, 0) AS popularity_score, total_songs, total_albums
       FROM q1
       QUALIFY ROW_NUMBER() OVER (PARTITION BY {_fill('k1')}
                                  ORDER BY popularity_score IS NULL DESC, popularity_score ASC,
                                           k1 IS NOT NULL DESC, k1 DESC) = 1),
q2 AS (SELECT user_email AS k1, COUNT(*) AS total_plays, COUNT(DISTINCT song_title) AS unique_songs,
              AVG({_c('replay_duration')}) AS avg_duration
       FROM user_replays GROUP BY user_email),
b2 AS (SELECT {_fill('k1')} AS user_email, total_plays, unique_songs, COALESCE(avg_duration, 0) AS avg_duration
       FROM q2
       QUALIFY ROW_NUMBER() OVER (PARTITION BY {_fill('k1')} ORDER BY k1 IS NOT NULL DESC, k1 DESC) = 1),
q3 AS (SELECT user_email AS k1, COUNT(DISTINCT playlist_name) AS total_playlists,
              AVG({_c('songs_number')}) AS avg_songs_per_playlist, SUM({_c('total_time')}) AS total_duration
       FROM playlists GROUP BY user_email),
b3 AS (SELECT {_fill('k1')} AS user_email, total_playlists, COALESCE(avg_songs_per_playlist, 0) AS avg_songs_per_playlist,
              COALESCE(total_duration, 0) AS total_duration
       FROM q3
       QUALIFY ROW_NUMBER() OVER (PARTITION BY {_fill('k1')} ORDER BY k1 IS NOT NULL DESC, k1 DESC) = 1),
q4 AS (SELECT a.genres AS k1, COUNT(DISTINCT s.song_title) AS total_songs, COUNT(DISTINCT a.artist_name) AS total_artists,
              AVG({_c('s.popularity')}) AS avg_song_popularity, AVG({_c('a.popularity')}) AS avg_artist_popularity
       FROM artists a JOIN songs s ON a.artist_name = s.artist_name GROUP BY a.genres),
b4 AS (SELECT {_fill('k1')} AS genre, total_songs, total_artists, COALESCE(avg_song_popularity, 0) AS avg_song_popularity,
              COALESCE(avg_artist_popularity, 0) AS avg_artist_popularity
       FROM q4
       QUALIFY ROW_NUMBER() OVER (PARTITION BY {_fill('k1')} ORDER BY k1 IS NOT NULL DESC, k1 DESC) = 1),
q5 AS (SELECT r.user_email AS k1, a.genres AS k2, COUNT(*) AS play_count, AVG({_c('r.replay_duration')}) AS avg_listen_duration
       FROM user_replays r JOIN songs s ON r.song_title = s.song_title JOIN artists a ON s.artist_name = a.artist_name
       GROUP BY r.user_email, a.genres),
b5 AS (SELECT {_fill('k1')} AS user_email, {_fill('k2')} AS genre, play_count,
              COALESCE(avg_listen_duration, 0) AS avg_listen_duration
       FROM q5
       QUALIFY ROW_NUMBER() OVER (PARTITION BY {_fill('k1')}, {_fill('k2')}
                                  ORDER BY k1 IS NOT NULL DESC, k1 DESC, k2 IS NOT NULL DESC, k2 DESC) = 1)
"""

# The batches narrowed to the target types: counts to int, averages to single precision,
# the playlist minutes rounded half away from zero.
NARROWED_SQL = """
n1 AS (SELECT artist_name, CAST(popularity_score AS FLOAT) AS popularity_score, CAST(total_songs AS INT) AS total_songs,
              CAST(total_albums AS INT) AS total_albums FROM b1),
n2 AS (SELECT user_email, CAST(total_plays AS INT) AS total_plays, CAST(unique_songs AS INT) AS unique_songs,
              CAST(avg_duration AS FLOAT) AS avg_duration FROM b2),
n3 AS (SELECT user_email, CAST(total_playlists AS INT) AS total_playlists,
              CAST(avg_songs_per_playlist AS FLOAT) AS avg_songs_per_playlist,
              CAST(sign(total_duration) * floor(abs(total_duration) + 0.5) AS INT) AS total_duration FROM b3),
n4 AS (SELECT genre, CAST(total_songs AS INT) AS total_songs, CAST(total_artists AS INT) AS total_artists,
              CAST(avg_song_popularity AS FLOAT) AS avg_song_popularity,
              CAST(avg_artist_popularity AS FLOAT) AS avg_artist_popularity FROM b4),
n5 AS (SELECT user_email, genre, CAST(play_count AS INT) AS play_count,
              CAST(avg_listen_duration AS FLOAT) AS avg_listen_duration FROM b5)
"""

REFRESH_SUMMARIES_SQL = f"""
WITH {BATCHES_SQL}
SELECT 'artist_summary' AS table_name, (SELECT COUNT(*) FROM b1) AS batch_rows,
       (SELECT COUNT(*) FROM (SELECT artist_name FROM b1 UNION SELECT artist_name FROM artist_summary)) AS total_rows
UNION ALL SELECT 'user_listening_summary', (SELECT COUNT(*) FROM b2),
       (SELECT COUNT(*) FROM (SELECT user_email FROM b2 UNION SELECT user_email FROM user_listening_summary))
UNION ALL SELECT 'playlist_summary', (SELECT COUNT(*) FROM b3),
       (SELECT COUNT(*) FROM (SELECT user_email FROM b3 UNION SELECT user_email FROM playlist_summary))
UNION ALL SELECT 'genre_popularity_summary', (SELECT COUNT(*) FROM b4),
       (SELECT COUNT(*) FROM (SELECT genre FROM b4 UNION SELECT genre FROM genre_popularity_summary))
UNION ALL SELECT 'user_favorite_genres_summary', (SELECT COUNT(*) FROM b5),
       (SELECT COUNT(*) FROM (SELECT user_email, genre FROM b5
                              UNION SELECT user_email, genre FROM user_favorite_genres_summary))
"""

KEY_COLLISIONS_SQL = f"""
WITH {BATCHES_SQL}
SELECT 'top_artists' AS summary_name, {_fill('k1')} AS key_value, CAST(NULL AS VARCHAR) AS key_value2,
       COUNT(*) AS source_rows FROM q1 GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'user_listening_patterns', {_fill('k1')}, NULL, COUNT(*) FROM q2 GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'playlist_analytics', {_fill('k1')}, NULL, COUNT(*) FROM q3 GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'genre_popularity', {_fill('k1')}, NULL, COUNT(*) FROM q4 GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'user_favorite_genres', {_fill('k1')}, {_fill('k2')}, COUNT(*) FROM q5 GROUP BY 2, 3 HAVING COUNT(*) > 1
"""

_FLOAT_MAX = "3.4028234663852886e38"


def _int_bad(x: str) -> str:
    return f"({x} < -2147483648 OR {x} > 2147483647)"


def _float_bad(x: str) -> str:
    return f"(isnan({x}) OR abs({x}) > {_FLOAT_MAX})"


CONFORM_VIOLATIONS_SQL = f"""
WITH {BATCHES_SQL},
v AS (
  SELECT 'top_artists' AS summary_name, artist_name AS key_value, CAST(NULL AS VARCHAR) AS key_value2,
         unnest([CASE WHEN length(artist_name) > 255 THEN {{'c': 'artist_name', 'r': 'too_long'}} END,
                 CASE WHEN {_int_bad('total_songs')} THEN {{'c': 'total_songs', 'r': 'int_range'}} END,
                 CASE WHEN {_int_bad('total_albums')} THEN {{'c': 'total_albums', 'r': 'int_range'}} END,
                 CASE WHEN {_float_bad('popularity_score')} THEN {{'c': 'popularity_score', 'r': 'float_range'}} END]) AS x
  FROM b1
  UNION ALL
  SELECT 'user_listening_patterns', user_email, NULL,
         unnest([CASE WHEN length(user_email) > 255 THEN {{'c': 'user_email', 'r': 'too_long'}} END,
                 CASE WHEN {_int_bad('total_plays')} THEN {{'c': 'total_plays', 'r': 'int_range'}} END,
                 CASE WHEN {_int_bad('unique_songs')} THEN {{'c': 'unique_songs', 'r': 'int_range'}} END,
                 CASE WHEN {_float_bad('avg_duration')} THEN {{'c': 'avg_duration', 'r': 'float_range'}} END])
  FROM b2
  UNION ALL
  SELECT 'playlist_analytics', user_email, NULL,
         unnest([CASE WHEN length(user_email) > 255 THEN {{'c': 'user_email', 'r': 'too_long'}} END,
                 CASE WHEN {_int_bad('total_playlists')} THEN {{'c': 'total_playlists', 'r': 'int_range'}} END,
                 CASE WHEN isnan(total_duration) OR {_int_bad('sign(total_duration) * floor(abs(total_duration) + 0.5)')}
                      THEN {{'c': 'total_duration', 'r': 'int_range'}} END,
                 CASE WHEN {_float_bad('avg_songs_per_playlist')}
                      THEN {{'c': 'avg_songs_per_playlist', 'r': 'float_range'}} END])
  FROM b3
  UNION ALL
  SELECT 'genre_popularity', genre, NULL,
         unnest([CASE WHEN length(genre) > 255 THEN {{'c': 'genre', 'r': 'too_long'}} END,
                 CASE WHEN {_int_bad('total_songs')} THEN {{'c': 'total_songs', 'r': 'int_range'}} END,
                 CASE WHEN {_int_bad('total_artists')} THEN {{'c': 'total_artists', 'r': 'int_range'}} END,
                 CASE WHEN {_float_bad('avg_song_popularity')} THEN {{'c': 'avg_song_popularity', 'r': 'float_range'}} END,
                 CASE WHEN {_float_bad('avg_artist_popularity')}
                      THEN {{'c': 'avg_artist_popularity', 'r': 'float_range'}} END])
  FROM b4
  UNION ALL
  SELECT 'user_favorite_genres', user_email, genre,
         unnest([CASE WHEN length(user_email) > 255 THEN {{'c': 'user_email', 'r': 'too_long'}} END,
                 CASE WHEN length(genre) > 255 THEN {{'c': 'genre', 'r': 'too_long'}} END,
                 CASE WHEN {_int_bad('play_count')} THEN {{'c': 'play_count', 'r': 'int_range'}} END,
                 CASE WHEN {_float_bad('avg_listen_duration')} THEN {{'c': 'avg_listen_duration', 'r': 'float_range'}} END])
  FROM b5
)
SELECT summary_name, key_value, key_value2, x.c AS column_name, x.r AS reason FROM v WHERE x IS NOT NULL
"""

FOREIGN_KEY_ORPHANS_SQL = f"""
WITH {BATCHES_SQL},
pu AS (SELECT user_email FROM b2 UNION SELECT user_email FROM user_listening_summary),
pg AS (SELECT genre FROM b4 UNION SELECT genre FROM genre_popularity_summary),
f AS (SELECT b5.user_email, b5.genre,
             b5.user_email NOT IN (SELECT user_email FROM pu) AS no_user,
             b5.genre NOT IN (SELECT genre FROM pg) AS no_genre
      FROM b5)
SELECT user_email, genre, CASE WHEN no_user AND no_genre THEN 'both' WHEN no_user THEN 'user' ELSE 'genre' END AS missing
FROM f WHERE no_user OR no_genre
"""

SUMMARY_CHANGE_LOG_SQL = f"""
WITH {BATCHES_SQL}, {NARROWED_SQL},
c AS (
  SELECT 'artist_summary' AS table_name, COALESCE(n.artist_name, p.artist_name) AS key_value,
         CAST(NULL AS VARCHAR) AS key_value2, n.artist_name IS NOT NULL AS in_batch, p.artist_name IS NOT NULL AS in_prior,
         n.popularity_score IS NOT DISTINCT FROM p.popularity_score AND n.total_songs IS NOT DISTINCT FROM p.total_songs
           AND n.total_albums IS NOT DISTINCT FROM p.total_albums AS same
  FROM n1 n FULL OUTER JOIN artist_summary p ON n.artist_name = p.artist_name
  UNION ALL
  SELECT 'user_listening_summary', COALESCE(n.user_email, p.user_email), NULL, n.user_email IS NOT NULL,
         p.user_email IS NOT NULL,
         n.total_plays IS NOT DISTINCT FROM p.total_plays AND n.unique_songs IS NOT DISTINCT FROM p.unique_songs
           AND n.avg_duration IS NOT DISTINCT FROM p.avg_duration
  FROM n2 n FULL OUTER JOIN user_listening_summary p ON n.user_email = p.user_email
  UNION ALL
  SELECT 'playlist_summary', COALESCE(n.user_email, p.user_email), NULL, n.user_email IS NOT NULL, p.user_email IS NOT NULL,
         n.total_playlists IS NOT DISTINCT FROM p.total_playlists
           AND n.avg_songs_per_playlist IS NOT DISTINCT FROM p.avg_songs_per_playlist
           AND n.total_duration IS NOT DISTINCT FROM p.total_duration
  FROM n3 n FULL OUTER JOIN playlist_summary p ON n.user_email = p.user_email
  UNION ALL
  SELECT 'genre_popularity_summary', COALESCE(n.genre, p.genre), NULL, n.genre IS NOT NULL, p.genre IS NOT NULL,
         n.total_songs IS NOT DISTINCT FROM p.total_songs AND n.total_artists IS NOT DISTINCT FROM p.total_artists
           AND n.avg_song_popularity IS NOT DISTINCT FROM p.avg_song_popularity
           AND n.avg_artist_popularity IS NOT DISTINCT FROM p.avg_artist_popularity
  FROM n4 n FULL OUTER JOIN genre_popularity_summary p ON n.genre = p.genre
  UNION ALL
  SELECT 'user_favorite_genres_summary', COALESCE(n.user_email, p.user_email), COALESCE(n.genre, p.genre),
         n.user_email IS NOT NULL, p.user_email IS NOT NULL,
         n.play_count IS NOT DISTINCT FROM p.play_count AND n.avg_listen_duration IS NOT DISTINCT FROM p.avg_listen_duration
  FROM n5 n FULL OUTER JOIN user_favorite_genres_summary p ON n.user_email = p.user_email AND n.genre = p.genre
)
SELECT table_name, key_value, key_value2,
       CASE WHEN NOT in_prior THEN 'inserted' WHEN NOT in_batch THEN 'kept' WHEN same THEN 'restamped' ELSE 'updated' END
         AS change
FROM c
"""

def _drift(table: str, n: str, keys: list[str], measures: list[str]) -> str:
    k2 = f"n.{keys[1]}" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    on = " AND ".join(f"n.{k} = p.{k}" for k in keys)
    rows = ", ".join(f"{{'c': '{m}', 'o': CAST(p.{m} AS DOUBLE), 'v': CAST(n.{m} AS DOUBLE)}}" for m in measures)
    return (f"SELECT '{table}' AS table_name, n.{keys[0]} AS key_value, {k2} AS key_value2, unnest([{rows}]) AS x "
            f"FROM {n} n JOIN {table} p ON {on}")


SUMMARY_VALUE_DRIFT_SQL = f"""
WITH {BATCHES_SQL}, {NARROWED_SQL},
d AS (
  {_drift('artist_summary', 'n1', ['artist_name'], ['popularity_score', 'total_songs', 'total_albums'])}
  UNION ALL {_drift('user_listening_summary', 'n2', ['user_email'], ['total_plays', 'unique_songs', 'avg_duration'])}
  UNION ALL {_drift('playlist_summary', 'n3', ['user_email'],
                    ['total_playlists', 'avg_songs_per_playlist', 'total_duration'])}
  UNION ALL {_drift('genre_popularity_summary', 'n4', ['genre'],
                    ['total_songs', 'total_artists', 'avg_song_popularity', 'avg_artist_popularity'])}
  UNION ALL {_drift('user_favorite_genres_summary', 'n5', ['user_email', 'genre'],
                    ['play_count', 'avg_listen_duration'])}
)
SELECT table_name, key_value, key_value2, x.c AS column_name, x.o AS old_value, x.v AS new_value
FROM d WHERE x.o IS DISTINCT FROM x.v
"""

STALE_SUMMARY_KEYS_SQL = f"""
WITH {BATCHES_SQL}
SELECT 'artist_summary' AS table_name, artist_name AS key_value, CAST(NULL AS VARCHAR) AS key_value2, last_updated
FROM artist_summary p WHERE NOT EXISTS (SELECT 1 FROM b1 WHERE b1.artist_name = p.artist_name)
UNION ALL SELECT 'user_listening_summary', user_email, NULL, last_updated
FROM user_listening_summary p WHERE NOT EXISTS (SELECT 1 FROM b2 WHERE b2.user_email = p.user_email)
UNION ALL SELECT 'playlist_summary', user_email, NULL, last_updated
FROM playlist_summary p WHERE NOT EXISTS (SELECT 1 FROM b3 WHERE b3.user_email = p.user_email)
UNION ALL SELECT 'genre_popularity_summary', genre, NULL, last_updated
FROM genre_popularity_summary p WHERE NOT EXISTS (SELECT 1 FROM b4 WHERE b4.genre = p.genre)
UNION ALL SELECT 'user_favorite_genres_summary', user_email, genre, last_updated
FROM user_favorite_genres_summary p
WHERE NOT EXISTS (SELECT 1 FROM b5 WHERE b5.user_email = p.user_email AND b5.genre = p.genre)
"""


def load_table_sql(table: str, run_ts: str) -> str:
    """The target ``table`` after a refresh stamped ``run_ts`` ('YYYY-MM-DD HH:MM:SS'): prior rows whose
    key is not in the batch, plus the narrowed batch."""
    n, keys = {
        "artist_summary": ("n1", ["artist_name"]),
        "user_listening_summary": ("n2", ["user_email"]),
        "playlist_summary": ("n3", ["user_email"]),
        "genre_popularity_summary": ("n4", ["genre"]),
        "user_favorite_genres_summary": ("n5", ["user_email", "genre"]),
    }[table]
    match = " AND ".join(f"b.{k} = p.{k}" for k in keys)
    return f"""
WITH {BATCHES_SQL}, {NARROWED_SQL}
SELECT * FROM {table} p WHERE NOT EXISTS (SELECT 1 FROM {n} b WHERE {match})
UNION ALL SELECT *, TIMESTAMP '{run_ts}' AS last_updated FROM {n}
"""
