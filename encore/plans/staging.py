"""Staging the five summaries as CSV files and proving they read back unchanged."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import schemas
from encore.operators.compare import matched_rows
from encore.plans.refresh import RawTables
from encore.operators import summaries as Q
from encore.sources.stage import read_stage, stage
from encore.sources.workspace import fresh_dir

log = logging.getLogger("encore")

REPORT_SCHEMA = T.StructType([
    T.StructField("summary_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_equal", T.LongType()),
])


def stage_round_trip(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType, root: str) -> tuple:
    """Stage ``df`` as the current CSV file of ``root``, read it back with ``schema``, count matching rows."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written, path = stage(df, root, name)
        back = read_stage(spark, path, schema)
        row = back.agg({"*": "count"}).collect()[0]
        equal = matched_rows(df, back).collect()[0]["rows_equal"]
        return (name, written, int(row[0]), int(equal))
    finally:
        df.unpersist()


def stage_summaries_csv(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Stage each summary as CSV with a header in its own folder and report the round trip.

    The five round trips are independent and run as concurrent Spark jobs.
    """
    raw = RawTables.read(spark, root)
    stage_root = stage_root or fresh_dir(spark, "stage")
    summaries = {
        "top_artists": Q.artist_popularity(raw.songs),
        "user_listening_patterns": Q.user_listening_patterns(raw.user_replays),
        "playlist_analytics": Q.playlist_analytics(raw.playlists),
        "genre_popularity": Q.genre_popularity(raw.artists, raw.songs),
        "user_favorite_genres": Q.user_favorite_genres(raw.user_replays, raw.songs, raw.artists),
    }
    with ThreadPoolExecutor(max_workers=len(summaries)) as pool:
        rows = list(pool.map(lambda item: stage_round_trip(spark, item[0], item[1], schemas.SUMMARY_SCHEMAS[item[0]],
                                                           f"{stage_root}/{item[0]}"), summaries.items()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
