"""Declared schemas for the raw tables and specifications of the keyed summary tables.

Raw tables are read with these schemas rather than inferred ones, so numbers that arrive
as text stay text until ``clean_number`` reads them, and keys such as '007' stay strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()

SONGS = T.StructType([
    T.StructField("song_title", S),
    T.StructField("artist_name", S),
    T.StructField("album_name", S),
    T.StructField("popularity", S),
])

ARTISTS = T.StructType([
    T.StructField("artist_name", S),
    T.StructField("genres", S),
    T.StructField("popularity", S),
])

USER_REPLAYS = T.StructType([
    T.StructField("user_email", S),
    T.StructField("song_title", S),
    T.StructField("replay_duration", S),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PLAYLISTS = T.StructType([
    T.StructField("user_email", S),
    T.StructField("playlist_name", S),
    T.StructField("songs_number", S),
    T.StructField("total_time", S),
    T.StructField("updated_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_email", S),
    T.StructField("display_name", S),
    T.StructField("country", S),
    T.StructField("birth_date", S),
    T.StructField("plan", S),
    T.StructField("signup_at", T.TimestampType()),
])

ALBUMS = T.StructType([
    T.StructField("album_name", S),
    T.StructField("artist_name", S),
    T.StructField("release_date", S),
    T.StructField("total_tracks", S),
    T.StructField("label", S),
    T.StructField("album_type", S),
])

RAW_TABLES: dict[str, T.StructType] = {
    "songs": SONGS,
    "artists": ARTISTS,
    "user_replays": USER_REPLAYS,
    "playlists": PLAYLISTS,
    "users": USERS,
    "albums": ALBUMS,
}

# Raw text columns that hold numbers; every read of them goes through clean_number.
MEASURE_COLUMNS: list[tuple[str, str]] = [
    ("songs", "popularity"),
    ("artists", "popularity"),
    ("user_replays", "replay_duration"),
    ("playlists", "songs_number"),
    ("playlists", "total_time"),
]

# Result schemas of the five summaries, before the load narrows them.
TOP_ARTISTS = T.StructType([
    T.StructField("artist_name", S),
    T.StructField("avg_popularity", T.DoubleType()),
    T.StructField("total_songs", T.LongType()),
    T.StructField("total_albums", T.LongType()),
])

USER_LISTENING_PATTERNS = T.StructType([
    T.StructField("user_email", S),
    T.StructField("total_plays", T.LongType()),
    T.StructField("unique_songs", T.LongType()),
    T.StructField("avg_duration", T.DoubleType()),
])

PLAYLIST_ANALYTICS = T.StructType([
    T.StructField("user_email", S),
    T.StructField("total_playlists", T.LongType()),
    T.StructField("avg_songs_per_playlist", T.DoubleType()),
    T.StructField("total_playlist_duration", T.DoubleType()),
])

GENRE_POPULARITY = T.StructType([
    T.StructField("genre", S),
    T.StructField("total_songs", T.LongType()),
    T.StructField("total_artists", T.LongType()),
    T.StructField("avg_song_popularity", T.DoubleType()),
    T.StructField("avg_artist_popularity", T.DoubleType()),
])

USER_FAVORITE_GENRES = T.StructType([
    T.StructField("user_email", S),
    T.StructField("genre", S),
    T.StructField("play_count", T.LongType()),
    T.StructField("avg_listen_duration", T.DoubleType()),
])

SUMMARY_SCHEMAS: dict[str, T.StructType] = {
    "top_artists": TOP_ARTISTS,
    "user_listening_patterns": USER_LISTENING_PATTERNS,
    "playlist_analytics": PLAYLIST_ANALYTICS,
    "genre_popularity": GENRE_POPULARITY,
    "user_favorite_genres": USER_FAVORITE_GENRES,
}


@dataclass(frozen=True)
class TableSpec:
    """A keyed summary table: its schema, keys, the summary feeding it and how columns map.

    ``renames`` maps summary column names to target column names; ``int_columns`` and
    ``float_columns`` are narrowed on load; ``rounded`` columns are doubles rounded half away
    from zero before becoming ints; ``parents`` lists (key column, parent table) foreign keys.
    """

    name: str
    summary: str
    keys: tuple[str, ...]
    schema: T.StructType
    int_columns: tuple[str, ...]
    float_columns: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    rounded: tuple[str, ...] = ()
    parents: tuple[tuple[str, str], ...] = ()

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name not in self.keys and f.name != "last_updated")


def _target(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + [T.StructField("last_updated", T.TimestampType())])


ARTIST_SUMMARY = TableSpec(
    name="artist_summary",
    summary="top_artists",
    keys=("artist_name",),
    schema=_target([("artist_name", S), ("popularity_score", T.FloatType()),
                    ("total_songs", T.IntegerType()), ("total_albums", T.IntegerType())]),
    int_columns=("total_songs", "total_albums"),
    float_columns=("popularity_score",),
    renames={"avg_popularity": "popularity_score"},
)

USER_LISTENING_SUMMARY = TableSpec(
    name="user_listening_summary",
    summary="user_listening_patterns",
    keys=("user_email",),
    schema=_target([("user_email", S), ("total_plays", T.IntegerType()),
                    ("unique_songs", T.IntegerType()), ("avg_duration", T.FloatType())]),
    int_columns=("total_plays", "unique_songs"),
    float_columns=("avg_duration",),
)

PLAYLIST_SUMMARY = TableSpec(
    name="playlist_summary",
    summary="playlist_analytics",
    keys=("user_email",),
    schema=_target([("user_email", S), ("total_playlists", T.IntegerType()),
                    ("avg_songs_per_playlist", T.FloatType()), ("total_duration", T.IntegerType())]),
    int_columns=("total_playlists", "total_duration"),
    float_columns=("avg_songs_per_playlist",),
    renames={"total_playlist_duration": "total_duration"},
    rounded=("total_duration",),
)

GENRE_POPULARITY_SUMMARY = TableSpec(
    name="genre_popularity_summary",
    summary="genre_popularity",
    keys=("genre",),
    schema=_target([("genre", S), ("total_songs", T.IntegerType()), ("total_artists", T.IntegerType()),
                    ("avg_song_popularity", T.FloatType()), ("avg_artist_popularity", T.FloatType())]),
    int_columns=("total_songs", "total_artists"),
    float_columns=("avg_song_popularity", "avg_artist_popularity"),
)

USER_FAVORITE_GENRES_SUMMARY = TableSpec(
    name="user_favorite_genres_summary",
    summary="user_favorite_genres",
    keys=("user_email", "genre"),
    schema=_target([("user_email", S), ("genre", S), ("play_count", T.IntegerType()),
                    ("avg_listen_duration", T.FloatType())]),
    int_columns=("play_count",),
    float_columns=("avg_listen_duration",),
    parents=(("user_email", "user_listening_summary"), ("genre", "genre_popularity_summary")),
)

# Parents come before the child: the child's foreign keys are checked against them.
TARGETS: tuple[TableSpec, ...] = (
    ARTIST_SUMMARY,
    USER_LISTENING_SUMMARY,
    PLAYLIST_SUMMARY,
    GENRE_POPULARITY_SUMMARY,
    USER_FAVORITE_GENRES_SUMMARY,
)

TARGETS_BY_NAME: dict[str, TableSpec] = {t.name: t for t in TARGETS}

ALL_TABLES: dict[str, T.StructType] = {**RAW_TABLES, **{t.name: t.schema for t in TARGETS}}

# Largest key length the target tables accept, in characters.
MAX_KEY_LENGTH = 255
