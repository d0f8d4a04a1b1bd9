"""Listening statistics that reach artists, albums, genres and countries through song titles.

Replays reach songs by exact title and artists by exact name; repeated rows multiply.  Each
statistic first reduces the replays to one row per (title, listener) with a play count, and the
catalog to one row per (title, target) with a match weight, then joins those.  Plays are sums
of count x weight, which equals counting the raw join rows, and listeners are exact distinct
counts over the reduced pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import clean_number, split_genres
from encore.operators.joins import title_artist_weights, title_genre_weights
from encore.operators.ranking import global_row_number, share_of_total
from encore.sources.workspace import stored

# Release years outside this range are treated as unknown.
FIRST_YEAR, LAST_YEAR = 1900, 2100


def title_listener_plays(replays: DataFrame) -> DataFrame:
    """Replays with a title reduced to (song_title, user_email, plays); null emails form one group."""
    return (replays.where(F.col("song_title").isNotNull())
            .groupBy("song_title", "user_email")
            .agg(F.count(F.lit(1)).alias("plays")))


def _reach(replays: DataFrame, weights: DataFrame, target: str | list[str]) -> DataFrame:
    """Per target: plays over (replay, catalog match) pairs and distinct non-null listeners."""
    targets = [target] if isinstance(target, str) else target
    return (title_listener_plays(replays).join(weights, "song_title", "inner")
            .groupBy(*targets)
            .agg(F.sum(F.col("plays") * F.col("weight")).alias("plays"),
                 F.count_distinct("user_email").alias("listeners")))


def artist_play_counts(replays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays, listeners and played titles per credited artist, through exact titles."""
    weights = title_artist_weights(songs)
    return (title_listener_plays(replays).join(weights, "song_title", "inner")
            .groupBy("artist_name")
            .agg(F.sum(F.col("plays") * F.col("weight")).alias("plays"),
                 F.count_distinct("user_email").alias("listeners"),
                 F.count_distinct("song_title").alias("titles")))


def listener_genre_plays(replays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per (listener, raw genre string) over replay-song-artist triples."""
    per_pair = title_listener_plays(replays)
    return (per_pair.join(title_genre_weights(songs, artists), "song_title", "inner")
            .groupBy("user_email", F.col("genres").alias("genre"))
            .agg(F.sum(F.col("plays") * F.col("weight")).alias("play_count")))


def user_top_genre(replays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each listener's most played raw genre string (ties: smallest string, null last)."""
    lg = listener_genre_plays(replays, songs, artists)
    rank_key = F.struct(-F.col("play_count"), F.col("genre").isNull(), F.coalesce("genre", F.lit("")))
    return (lg.groupBy("user_email")
            .agg(F.min_by(F.struct("genre", "play_count"), rank_key).alias("top"),
                 F.count(F.lit(1)).alias("genres_played"))
            .select("user_email", "top.genre", "top.play_count", "genres_played"))


def genre_share_of_plays(replays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each raw genre string's plays, share of all genre-reaching plays, and listeners.

    The per-genre rows are kept and their total is read once as a scalar.
    """
    per_genre = _reach(replays, title_genre_weights(songs, artists), "genres").withColumnRenamed("genres", "genre")
    return share_of_total(per_genre, "plays").select("genre", "plays", "share", "listeners")


def artist_rank_in_genre(artists: DataFrame) -> DataFrame:
    """Artists densely ranked by mean cleaned popularity within their raw genre string.

    The means are written once, so both uses of a mean see the same number.  The distinct values of all
    genres are numbered in one sort over many tasks; a value's rank is its number less that of its
    genre's first.
    """
    per_artist = stored(artists.where(F.col("artist_name").isNotNull())
                        .groupBy(F.col("genres").alias("genre"), "artist_name")
                        .agg(F.avg(clean_number("popularity")).alias("popularity")), "genre-artists")
    values = per_artist.select(F.col("genre").alias("_genre"), F.col("popularity").alias("_popularity")).distinct()
    numbered = stored(global_row_number(values, [F.asc_nulls_first("_genre"), F.desc_nulls_last("_popularity")], "_at"), "ranking")
    firsts = numbered.groupBy(F.col("_genre").alias("_of")).agg(F.min("_at").alias("_first"))
    ranked = numbered.join(firsts, F.col("_genre").eqNullSafe(F.col("_of"))).withColumn("rank", F.col("_at") - F.col("_first") + 1)
    cond = F.col("genre").eqNullSafe(F.col("_genre")) & F.col("popularity").eqNullSafe(F.col("_popularity"))
    return per_artist.join(ranked, cond, "inner").select("genre", "artist_name", "popularity", "rank")


def album_summary(songs: DataFrame, albums: DataFrame, replays: DataFrame) -> DataFrame:
    """Per (album, artist) of songs: rows, titles, mean popularity, plays, and whether albums lists it."""
    title_plays = (replays.where(F.col("song_title").isNotNull())
                   .groupBy("song_title").agg(F.count(F.lit(1)).alias("title_plays")))
    listed = (albums.where(F.col("album_name").isNotNull() & F.col("artist_name").isNotNull())
              .select("album_name", "artist_name").distinct().withColumn("listed", F.lit(True)))
    per_album = (songs.where(F.col("album_name").isNotNull())
                 .join(title_plays, "song_title", "left")
                 .groupBy("album_name", "artist_name")
                 .agg(F.count(F.lit(1)).alias("song_rows"),
                      F.count_distinct("song_title").alias("distinct_titles"),
                      F.avg(clean_number("popularity")).alias("avg_popularity"),
                      F.coalesce(F.sum("title_plays"), F.lit(0)).alias("plays")))
    return (per_album.join(listed, ["album_name", "artist_name"], "left")
            .select("album_name", "artist_name", "song_rows", "distinct_titles", "avg_popularity", "plays",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def latest_user_attribute(users: DataFrame, column: str) -> DataFrame:
    """Per exact email: ``column`` of the users row with the latest signup, ties to larger user_id."""
    order = F.struct(F.col("signup_at").isNotNull(), F.col("signup_at"), F.col("user_id"))
    return (users.where(F.col("user_email").isNotNull())
            .groupBy("user_email")
            .agg(F.max_by(F.col(column), order).alias(column)))


def country_genre_plays(replays: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and listeners per (listener country as stored, raw genre string)."""
    lg = listener_genre_plays(replays, songs, artists)
    country = latest_user_attribute(users, "country")
    return (lg.join(country, "user_email", "left")
            .groupBy("country", "genre")
            .agg(F.sum("play_count").alias("plays"), F.count("user_email").alias("listeners")))


def _release_year(col: str) -> Column:
    year = F.regexp_extract(F.col(col), "([0-9]{4})", 1)
    y = F.when(year != "", year.cast("int"))
    return F.when((y >= FIRST_YEAR) & (y <= LAST_YEAR), y)


def release_year_plays(replays: DataFrame, songs: DataFrame, albums: DataFrame) -> DataFrame:
    """Plays and listeners by the release year of the album each played song row belongs to."""
    years = (albums.groupBy("album_name", "artist_name")
             .agg(F.min(_release_year("release_date")).alias("release_year")))
    weights = (songs.where(F.col("song_title").isNotNull())
               .join(years, ["album_name", "artist_name"], "left")
               .groupBy("song_title", "release_year")
               .agg(F.count(F.lit(1)).alias("weight")))
    return _reach(replays, weights, "release_year")


def genre_split_popularity(artists: DataFrame, songs: DataFrame, replays: DataFrame) -> DataFrame:
    """Per single genre after splitting genre lists: named artists, plays and listeners."""
    artist_genres = (artists.select("artist_name", F.explode(F.array_distinct(split_genres("genres"))).alias("genre")))
    per_genre_artists = (artist_genres.groupBy("genre")
                         .agg(F.count_distinct("artist_name").alias("artists")))
    weights = (songs.where(F.col("song_title").isNotNull() & F.col("artist_name").isNotNull())
               .select("song_title", "artist_name")
               .join(artist_genres.where(F.col("artist_name").isNotNull()), "artist_name", "inner")
               .groupBy("song_title", "genre")
               .agg(F.count(F.lit(1)).alias("weight")))
    reach = _reach(replays, weights, "genre")
    return (per_genre_artists.join(reach, "genre", "left")
            .select("genre", "artists", F.coalesce("plays", F.lit(0)).alias("plays"),
                    F.coalesce("listeners", F.lit(0)).alias("listeners")))


def playlist_duration_by_plan(playlists: DataFrame, users: DataFrame) -> DataFrame:
    """Playlist rows, listeners and mean cleaned song count and minutes per subscription plan."""
    plans = latest_user_attribute(users, "plan")
    plan = F.lower(F.regexp_replace("plan", r"^\s+|\s+$", ""))
    plans = plans.select("user_email", F.when(plan != "", plan).alias("plan"))
    return (playlists.join(plans, "user_email", "left")
            .groupBy("plan")
            .agg(F.count(F.lit(1)).alias("playlist_rows"), F.count_distinct("user_email").alias("listeners"),
                 F.avg(clean_number("songs_number")).alias("avg_songs"),
                 F.avg(clean_number("total_time")).alias("avg_minutes")))
