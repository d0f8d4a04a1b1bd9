"""Jobs landing each entity's raw files as its raw table under the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.catalog import table_path
from encore.sources.ingest import ingest_raw
from encore.sources.workspace import fresh_dir


def _land(spark: SparkSession, root: str, entity: str, dest: str | None) -> DataFrame:
    return ingest_raw(spark, entity, table_path(root, entity), dest or f"{fresh_dir(spark, 'raw')}/{entity}")


def ingest_users(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land listener files as the raw users table."""
    return _land(spark, root, "users", dest)


def ingest_artists(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land artist files as the raw artists table."""
    return _land(spark, root, "artists", dest)


def ingest_songs(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land song files as the raw songs table."""
    return _land(spark, root, "songs", dest)


def ingest_playlists(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land playlist files as the raw playlists table."""
    return _land(spark, root, "playlists", dest)


def ingest_albums(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land album files as the raw albums table."""
    return _land(spark, root, "albums", dest)


INGEST_USERS_SQL = "SELECT user_id, user_email, display_name, country, birth_date, plan, signup_at FROM users"
INGEST_ARTISTS_SQL = "SELECT artist_name, genres, popularity FROM artists"
INGEST_SONGS_SQL = "SELECT song_title, artist_name, album_name, popularity FROM songs"
INGEST_PLAYLISTS_SQL = "SELECT user_email, playlist_name, songs_number, total_time, updated_at FROM playlists"
INGEST_ALBUMS_SQL = "SELECT album_name, artist_name, release_date, total_tracks, label, album_type FROM albums"
