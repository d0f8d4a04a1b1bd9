"""Jobs giving approximate answers with stated error bounds, and per-listener samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx as ops
from encore.sources.catalog import read_table
from encore.sources.workspace import stored

# Titles with at least this share of all replays are reported as heavy hitters.
HEAVY_HITTER_SHARE = 0.01


def approx_listeners_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Estimated listeners per artist (about 0.8% standard error) with exact plays."""
    return ops.approx_listeners_per_artist(read_table(spark, root, "user_replays"), read_table(spark, root, "songs"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated listeners per UTC day (about 0.4% standard error) with exact plays."""
    return ops.approx_daily_active_users(read_table(spark, root, "user_replays"))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned duration per raw genre string."""
    return ops.approx_duration_quantiles(*(read_table(spark, root, n) for n in ("user_replays", "songs", "artists")))


def approx_heavy_hitter_titles(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Titles holding at least ``share`` of all replays with a title, with their play counts.

    Counts are exact (a partial aggregation per title); the total is read once as a scalar from
    the per-title counts, which are kept so the replays are scanned only once.
    """
    per_title = ops.title_play_counts(read_table(spark, root, "user_replays"))
    per_title = stored(per_title, "title-plays")
    total = per_title.agg(F.sum("plays_estimate")).first()[0] or 0
    return per_title.where(F.col("plays_estimate") >= F.lit(share * total))


def sample_replays_by_user(spark: SparkSession, root: str, m: int = 20, seed: int = 7) -> DataFrame:
    """At most ``m`` random replays per listener, values unchanged."""
    return ops.sample_per_key(read_table(spark, root, "user_replays"), "user_email", m, seed)
