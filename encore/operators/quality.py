"""Data-quality reports over the raw tables: unreadable measures, profiles, broken links, copies.

Reports that relate two tables aggregate the large side first (one row per title or name) and
only then join, so a title played by millions joins as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import clean_number, normalize_email, strip_non_numeric, try_double
from encore.functions.timebuckets import utc_date
from encore.schemas import MEASURE_COLUMNS

# A blank string: empty or only spaces, tabs and line breaks.
BLANK_PATTERN = "^[ \\t\\r\\n]*$"


def measure_texts(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null raw measure text of the four raw tables as (table_name, column_name, raw)."""
    parts = [tables[t].where(F.col(c).isNotNull())
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("raw"))
             for t, c in MEASURE_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def distinct_measure_texts(tables: dict[str, DataFrame]) -> DataFrame:
    return measure_texts(tables).select("raw").distinct()


def clean_number_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The cleaned number of every distinct raw measure text."""
    return distinct_measure_texts(tables).select("raw", clean_number("raw").alias("value"))


def strip_non_numeric_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw measure text reduced to its ASCII digits and dots."""
    return distinct_measure_texts(tables).select("raw", strip_non_numeric("raw").alias("stripped"))


def try_double_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw measure text read strictly as a number."""
    return distinct_measure_texts(tables).select("raw", try_double("raw").alias("value"))


def measure_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose measure text is present but cleans to nothing, with the whole row as JSON."""
    parts = [tables[t].where(F.col(c).isNotNull() & clean_number(c).isNull())
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                     F.to_json(F.struct(*tables[t].columns)).alias("row_json"))
             for t, c in MEASURE_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def measure_parse_failures(failures: DataFrame) -> DataFrame:
    """Failing raw texts per table and column with the number of rows holding them."""
    return (failures.groupBy("table_name", "column_name", "raw")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blank strings and exact distinct values for every column of every table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
            blank = F.count_if(c.rlike(BLANK_PATTERN)) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
            aggs.append(blank.alias(f"b_{f.name}"))
            aggs.append(F.count_distinct(c).alias(f"d_{f.name}"))
        wide = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_count"),
                                  F.col(f"b_{f.name}").alias("blank_count"), F.col(f"d_{f.name}").alias("distinct_count"))
                         for f in df.schema.fields])
        parts.append(wide.select(F.lit(name).alias("table_name"), "row_count", F.explode(rows).alias("c"))
                     .select("table_name", "c.column_name", "row_count", "c.null_count", "c.blank_count",
                             "c.distinct_count"))
    return reduce(DataFrame.unionByName, parts)


def orphan_replays(replays: DataFrame, songs: DataFrame) -> DataFrame:
    """Replayed titles matching no song row (null titles always), with plays and listeners."""
    per_title = (replays.groupBy("song_title")
                 .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_email").alias("listeners")))
    known = songs.select("song_title").where(F.col("song_title").isNotNull()).distinct()
    return per_title.join(known, "song_title", "left_anti")


def artists_without_songs(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Named artists that no song row credits, with how many artists rows they have."""
    per_name = (artists.where(F.col("artist_name").isNotNull())
                .groupBy("artist_name").agg(F.count(F.lit(1)).alias("artist_rows")))
    credited = songs.select("artist_name").where(F.col("artist_name").isNotNull()).distinct()
    return per_name.join(credited, "artist_name", "left_anti")


def songs_without_artist(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Song rows whose artist is null or absent from artists, grouped by the credited name."""
    per_name = (songs.groupBy("artist_name")
                .agg(F.count(F.lit(1)).alias("song_rows"), F.count_distinct("song_title").alias("distinct_titles")))
    listed = artists.select("artist_name").where(F.col("artist_name").isNotNull()).distinct()
    return per_name.join(listed, "artist_name", "left_anti")


def title_fanout(songs: DataFrame, replays: DataFrame) -> DataFrame:
    """Titles held by several song rows and how many replays each multiplies in title joins."""
    shared = (songs.where(F.col("song_title").isNotNull())
              .groupBy("song_title")
              .agg(F.count(F.lit(1)).alias("song_rows"), F.count_distinct("artist_name").alias("distinct_artists"))
              .where(F.col("song_rows") >= 2))
    plays = (replays.where(F.col("song_title").isNotNull())
             .groupBy("song_title").agg(F.count(F.lit(1)).alias("replays")))
    return (shared.join(plays, "song_title", "left")
            .select("song_title", "song_rows", "distinct_artists",
                    F.coalesce("replays", F.lit(0)).alias("replays"),
                    (F.col("song_rows") * F.coalesce("replays", F.lit(0))).alias("joined_rows")))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that hold at least two rows."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def email_case_duplicates(*email_columns: DataFrame) -> DataFrame:
    """Emails spelled several ways that differ only in letter case or surrounding white space."""
    raw = reduce(DataFrame.unionByName,
                 [df.select(F.col("user_email").alias("raw")).where(F.col("raw").isNotNull()) for df in email_columns])
    return (raw.distinct()
            .groupBy(normalize_email("raw").alias("normalized_email"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.array_sort(F.collect_list("raw")).alias("spelling_list"))
            .where(F.col("spellings") >= 2))


def playlist_name_repeats(playlists: DataFrame) -> DataFrame:
    """(listener, playlist name) pairs held by two or more rows, with the latest update."""
    return (playlists.groupBy("user_email", "playlist_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("latest_update"))
            .where(F.col("rows") >= 2))


def late_replays(replays: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC day of play: rows, rows landed more than ``threshold_seconds`` late, worst delay."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("played_at")
    return (replays.where(F.col("played_at").isNotNull() & F.col("ingested_at").isNotNull())
            .select(utc_date("played_at").alias("play_date"), delay.alias("delay"))
            .groupBy("play_date")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("delay") > F.lit(threshold_seconds * 1_000_000)).alias("late_rows"),
                 F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def artist_profile_conflicts(artists: DataFrame) -> DataFrame:
    """Artist names whose rows disagree on genre list or popularity text (re-scraped profiles).

    Such names count once per row in genre statistics, so their rows weigh each genre group.
    Null counts as one value of a column; genre_list holds the distinct non-null genre lists.
    """
    null_genre = F.max(F.col("genres").isNull().cast("int"))
    null_pop = F.max(F.col("popularity").isNull().cast("int"))
    return (artists.where(F.col("artist_name").isNotNull())
            .groupBy("artist_name")
            .agg(F.count(F.lit(1)).alias("artist_rows"),
                 (F.count_distinct("genres") + null_genre).alias("genre_variants"),
                 (F.count_distinct("popularity") + null_pop).alias("popularity_variants"),
                 F.array_sort(F.collect_set("genres")).alias("genre_list"))
            .where((F.col("genre_variants") > 1) | (F.col("popularity_variants") > 1)))


def listeners_without_account(users: DataFrame, **activity: DataFrame) -> DataFrame:
    """Emails active in the given tables (name=DataFrame) that match no users row exactly, with rows."""
    accounts = users.select("user_email").where(F.col("user_email").isNotNull()).distinct()
    parts = [df.where(F.col("user_email").isNotNull())
             .groupBy("user_email").agg(F.count(F.lit(1)).alias("rows"))
             .join(accounts, "user_email", "left_anti")
             .select(F.lit(name).alias("table_name"), "user_email", "rows")
             for name, df in activity.items()]
    return reduce(DataFrame.unionByName, parts)
