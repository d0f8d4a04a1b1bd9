"""A small hand-worked dataset that pins nulls, weighting and title fan-out.

Every row here is made up for the tests.
"""

from __future__ import annotations

from encore import schemas

ARTISTS = [
    ("Ada", "rock", "80"),
    ("Bo", "rock", "40%"),
    ("Cy", "pop, rock", "n/a"),
    ("Di", None, "-10"),
    ("Ed", "jazz", "55"),
    (None, "folk", "1"),
]

SONGS = [
    ("Home", "Ada", "A1", "90"),
    ("Home", "Ada", "A2", "70 pts"),
    ("Rain", "Ada", "A1", "1.2.3"),
    ("Home", "Bo", "B1", "20"),
    ("Sun", "Cy", None, ""),
    ("Moon", "Di", "D1", "-5"),
    ("Lost", "Zed", "Z1", "60"),
    ("Anon", None, None, "10"),
]

REPLAYS = [
    ("u1@example.com", "Home", "100", None, None),
    ("u1@example.com", "Rain", "3:20", None, None),
    ("u1@example.com", "Ghost", "30s", None, None),
    ("u2@example.com", "Sun", None, None, None),
    ("u2@example.com", "Sun", "n/a", None, None),
    ("u3@example.com", "Moon", "45.5", None, None),
    ("u3@example.com", None, "4.5", None, None),
    (None, "Rain", "10", None, None),
]

PLAYLISTS = [
    ("u1@example.com", "Gym", "10 songs", "30.25", None),
    ("u1@example.com", "Gym", "20", "1,000.5", None),
    ("u1@example.com", "Chill", "none", None, None),
    ("u2@example.com", "Mix", None, "n/a", None),
    ("u4@example.com", None, "3", "2.5", None),
]

EXPECTED = {
    "top_artists": [
        ("Ada", 80.0, 2, 2), ("Zed", 60.0, 1, 1), ("Bo", 20.0, 1, 1),
        (None, 10.0, 1, 0), ("Di", 5.0, 1, 1), ("Cy", None, 1, 0),
    ],
    "user_listening_patterns": [
        ("u1@example.com", 3, 3, 150.0), ("u2@example.com", 2, 1, None),
        ("u3@example.com", 2, 1, 25.0), (None, 1, 1, 10.0),
    ],
    "playlist_analytics": [
        ("u1@example.com", 2, 15.0, 1030.75), ("u2@example.com", 1, None, None), ("u4@example.com", 0, 3.0, 2.5),
    ],
    "genre_popularity": [
        ("rock", 2, 2, 60.0, 70.0), ("pop, rock", 1, 1, None, None), (None, 1, 1, 5.0, 10.0),
    ],
    "user_favorite_genres": [
        ("u1@example.com", "rock", 4, 155.0), ("u2@example.com", "pop, rock", 2, None),
        ("u3@example.com", None, 1, 45.5), (None, "rock", 1, 10.0),
    ],
}


def frames(spark):
    """The golden tables as DataFrames keyed by table name."""
    return {
        "artists": spark.createDataFrame(ARTISTS, schemas.ARTISTS),
        "songs": spark.createDataFrame(SONGS, schemas.SONGS),
        "user_replays": spark.createDataFrame(REPLAYS, schemas.USER_REPLAYS),
        "playlists": spark.createDataFrame(PLAYLISTS, schemas.PLAYLISTS),
    }


def write_tables(spark, root: str, tables=None) -> str:
    """Write the golden tables (or ``tables``) as ``<root>/<name>.parquet``."""
    for name, df in (tables or frames(spark)).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
