"""Jobs reporting data-quality problems in the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from encore.operators import quality as ops
from encore.schemas import RAW_TABLES
from encore.sources.catalog import read_table
from encore.sources.versions import new_version_path, publish_version
from encore.sources.workspace import fresh_dir

log = logging.getLogger("encore")

RAW_MEASURE_TABLES = ("songs", "artists", "user_replays", "playlists")

_MEASURE_TEXTS_SQL = """
SELECT popularity AS raw FROM songs WHERE popularity IS NOT NULL
UNION SELECT popularity FROM artists WHERE popularity IS NOT NULL
UNION SELECT replay_duration FROM user_replays WHERE replay_duration IS NOT NULL
UNION SELECT songs_number FROM playlists WHERE songs_number IS NOT NULL
UNION SELECT total_time FROM playlists WHERE total_time IS NOT NULL
"""

CLEAN_NUMBER_VALUES_SQL = f"""
SELECT raw, TRY_CAST(regexp_replace(raw, '[^0-9.]', '', 'g') AS DOUBLE) AS value
FROM ({_MEASURE_TEXTS_SQL}) t
"""

STRIP_NON_NUMERIC_SQL = f"""
SELECT raw, regexp_replace(raw, '[^0-9.]', '', 'g') AS stripped
FROM ({_MEASURE_TEXTS_SQL}) t
"""

MEASURE_PARSE_FAILURES_SQL = """
WITH m AS (
  SELECT 'songs' AS table_name, 'popularity' AS column_name, popularity AS raw FROM songs
  UNION ALL SELECT 'artists', 'popularity', popularity FROM artists
  UNION ALL SELECT 'user_replays', 'replay_duration', replay_duration FROM user_replays
  UNION ALL SELECT 'playlists', 'songs_number', songs_number FROM playlists
  UNION ALL SELECT 'playlists', 'total_time', total_time FROM playlists
)
SELECT table_name, column_name, raw, COUNT(*) AS occurrences
FROM m
WHERE raw IS NOT NULL AND TRY_CAST(regexp_replace(raw, '[^0-9.]', '', 'g') AS DOUBLE) IS NULL
GROUP BY table_name, column_name, raw
"""

ORPHAN_REPLAYS_SQL = """
SELECT song_title, COUNT(*) AS plays, COUNT(DISTINCT user_email) AS listeners
FROM user_replays r
WHERE song_title IS NULL OR NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_title = r.song_title)
GROUP BY song_title
"""

ARTISTS_WITHOUT_SONGS_SQL = """
SELECT artist_name, COUNT(*) AS artist_rows
FROM artists a
WHERE artist_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.artist_name = a.artist_name)
GROUP BY artist_name
"""

SONGS_WITHOUT_ARTIST_SQL = """
SELECT artist_name, COUNT(*) AS song_rows, COUNT(DISTINCT song_title) AS distinct_titles
FROM songs s
WHERE artist_name IS NULL OR NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_name = s.artist_name)
GROUP BY artist_name
"""

TITLE_FANOUT_SQL = """
WITH s AS (
  SELECT song_title, COUNT(*) AS song_rows, COUNT(DISTINCT artist_name) AS distinct_artists
  FROM songs WHERE song_title IS NOT NULL GROUP BY song_title HAVING COUNT(*) >= 2
), r AS (
  SELECT song_title, COUNT(*) AS replays FROM user_replays WHERE song_title IS NOT NULL GROUP BY song_title
)
SELECT s.song_title, s.song_rows, s.distinct_artists, COALESCE(r.replays, 0) AS replays,
       s.song_rows * COALESCE(r.replays, 0) AS joined_rows
FROM s LEFT JOIN r ON s.song_title = r.song_title
"""

DUPLICATE_REPLAYS_SQL = """
SELECT user_email, song_title, replay_duration, played_at, ingested_at, COUNT(*) AS copies
FROM user_replays
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

EMAIL_CASE_DUPLICATES_SQL = """
WITH raw AS (
  SELECT user_email AS raw FROM user_replays WHERE user_email IS NOT NULL
  UNION SELECT user_email FROM users WHERE user_email IS NOT NULL
  UNION SELECT user_email FROM playlists WHERE user_email IS NOT NULL
)
SELECT lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS normalized_email,
       COUNT(*) AS spellings,
       list_sort(list(raw)) AS spelling_list
FROM raw
GROUP BY 1
HAVING COUNT(*) >= 2
"""

PLAYLIST_NAME_REPEATS_SQL = """
SELECT user_email, playlist_name, COUNT(*) AS rows, MAX(updated_at) AS latest_update
FROM playlists
GROUP BY user_email, playlist_name
HAVING COUNT(*) >= 2
"""

LATE_REPLAYS_SQL = """
SELECT CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS play_date,
       COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(played_at) > 3600000000) AS late_rows,
       CAST(floor(MAX(epoch_us(ingested_at) - epoch_us(played_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM user_replays
WHERE played_at IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY 1
"""


TRY_DOUBLE_SQL = rf"""
WITH t AS (SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS x FROM ({_MEASURE_TEXTS_SQL}) m)
SELECT raw,
       CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE)
            WHEN regexp_full_match(lower(x), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
            WHEN regexp_full_match(lower(x), '[+]?inf(inity)?') THEN CAST('inf' AS DOUBLE)
            WHEN regexp_full_match(lower(x), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS value
FROM t
"""


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    blank = f"COUNT(*) FILTER (WHERE regexp_full_match({column}, '[ \\t\\r\\n]*'))" if is_text else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, "
            f"COUNT(*) - COUNT({column}) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
            f"COUNT(DISTINCT {column}) AS distinct_count FROM {table}")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, f.name, f.dataType.typeName() == "string")
    for table, schema in RAW_TABLES.items() for f in schema.fields)


ARTIST_PROFILE_CONFLICTS_SQL = """
SELECT artist_name, COUNT(*) AS artist_rows,
       COUNT(DISTINCT genres) + MAX(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS genre_variants,
       COUNT(DISTINCT popularity) + MAX(CASE WHEN popularity IS NULL THEN 1 ELSE 0 END) AS popularity_variants,
       COALESCE(list_sort(list(DISTINCT genres) FILTER (WHERE genres IS NOT NULL)), []::VARCHAR[]) AS genre_list
FROM artists WHERE artist_name IS NOT NULL
GROUP BY artist_name
HAVING COUNT(DISTINCT genres) + MAX(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) > 1
    OR COUNT(DISTINCT popularity) + MAX(CASE WHEN popularity IS NULL THEN 1 ELSE 0 END) > 1
"""

LISTENERS_WITHOUT_ACCOUNT_SQL = """
SELECT 'user_replays' AS table_name, user_email, COUNT(*) AS rows FROM user_replays r
WHERE user_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_email = r.user_email)
GROUP BY user_email
UNION ALL
SELECT 'playlists', user_email, COUNT(*) FROM playlists p
WHERE user_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_email = p.user_email)
GROUP BY user_email
"""


def _tables(spark: SparkSession, root: str, names=RAW_MEASURE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def clean_number_values(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned number for every distinct raw measure text of the four raw tables."""
    return ops.clean_number_values(_tables(spark, root))


def strip_non_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw measure text reduced to its ASCII digits and dots."""
    return ops.strip_non_numeric_values(_tables(spark, root))


def try_double(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw measure text read strictly as a number, null when not one as written."""
    return ops.try_double_values(_tables(spark, root))


def measure_parse_failures(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Measure texts that clean to nothing, per table and column, after quarantining their rows.

    The failing raw rows are written as a new version of the quarantine table (one row each,
    with the whole row as JSON) and the report is computed from that version.
    """
    path = new_version_path(quarantine or fresh_dir(spark, "quarantine") + "/measure_failures")
    ops.measure_failures(_tables(spark, root)).write.mode("errorifexists").parquet(path)
    publish_version(spark, path)
    log.info("quarantined unreadable measures at %s", path)
    return ops.measure_parse_failures(spark.read.parquet(path))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values per column of the six raw tables."""
    names = ("songs", "artists", "user_replays", "playlists", "users", "albums")
    return ops.column_profile(_tables(spark, root, names))


def orphan_replays(spark: SparkSession, root: str) -> DataFrame:
    """Replayed titles that match no song row, with plays and listeners."""
    return ops.orphan_replays(read_table(spark, root, "user_replays"), read_table(spark, root, "songs"))


def artists_without_songs(spark: SparkSession, root: str) -> DataFrame:
    """Artists that no song row credits."""
    return ops.artists_without_songs(read_table(spark, root, "artists"), read_table(spark, root, "songs"))


def songs_without_artist(spark: SparkSession, root: str) -> DataFrame:
    """Song rows whose artist is null or unlisted, grouped by credited name."""
    return ops.songs_without_artist(read_table(spark, root, "songs"), read_table(spark, root, "artists"))


def title_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several song rows and the replays they multiply."""
    return ops.title_fanout(read_table(spark, root, "songs"), read_table(spark, root, "user_replays"))


def duplicate_replays(spark: SparkSession, root: str) -> DataFrame:
    """Replay rows delivered more than once, identical in every column."""
    return ops.duplicate_rows(read_table(spark, root, "user_replays"))


def email_case_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Emails spelled several ways differing only in case or surrounding white space."""
    return ops.email_case_duplicates(*(read_table(spark, root, n) for n in ("user_replays", "users", "playlists")))


def playlist_name_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Playlist names a listener holds in several rows."""
    return ops.playlist_name_repeats(read_table(spark, root, "playlists"))


def late_replays(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per day of play: replays landing more than the threshold after they happened."""
    return ops.late_replays(read_table(spark, root, "user_replays"), threshold_seconds)


def artist_profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist names whose rows disagree on genre list or popularity."""
    return ops.artist_profile_conflicts(read_table(spark, root, "artists"))


def listeners_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Emails in replays or playlists with no users row, which get no country or plan."""
    return ops.listeners_without_account(read_table(spark, root, "users"),
                                         user_replays=read_table(spark, root, "user_replays"),
                                         playlists=read_table(spark, root, "playlists"))
