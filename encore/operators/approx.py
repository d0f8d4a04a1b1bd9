"""Approximate distinct counts and quantiles with mergeable sketches, plus per-listener sampling.

Sketches are built once per song title and merged per artist or genre after the title join,
so a title played by millions enters the join as one small binary value.  Merging is exact
for the sketch (a union), so the estimate equals sketching the joined rows directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import clean_number, utc_date
from encore.operators.joins import title_artist_weights, title_genre_weights

# HLL sketch size (log2 of buckets): 2^14 buckets give about 0.8% relative standard error.
LISTENER_LG_K = 14
# Per-day sketches use 2^16 buckets, about 0.4% relative standard error.
DAILY_LG_K = 16
# KLL sketch size: normalized rank error well under 0.1% at this size.
QUANTILE_K = 4000


def approx_listeners_per_artist(replays: DataFrame, songs: DataFrame) -> DataFrame:
    """Estimated distinct listeners and exact plays per credited artist, through exact titles."""
    per_title = (replays.where(F.col("song_title").isNotNull())
                 .groupBy("song_title")
                 .agg(F.hll_sketch_agg("user_email", LISTENER_LG_K).alias("sketch"),
                      F.count(F.lit(1)).alias("plays")))
    return (per_title.join(title_artist_weights(songs), "song_title", "inner")
            .groupBy("artist_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners_estimate"),
                 F.sum(F.col("plays") * F.col("weight")).alias("plays")))


def approx_daily_active_users(replays: DataFrame) -> DataFrame:
    """Estimated distinct listeners and exact plays per UTC day of play."""
    return (replays.where(F.col("played_at").isNotNull())
            .groupBy(utc_date("played_at").alias("play_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_email", DAILY_LG_K)).alias("active_users_estimate"),
                 F.count(F.lit(1)).alias("plays")))


def repeated_sketch(sketch: str, times: str) -> Column:
    """A KLL sketch of ``times`` copies of the sketched values, built by repeated doubling.

    Merging a sketch with itself doubles every value's count, so the binary digits of
    ``times`` select which doublings to merge: log2(times) merges instead of ``times`` copies.
    """
    w = F.col(times)
    bits = F.sequence(F.lit(0), F.floor(F.log2(w)).cast("int"))
    start = F.struct(F.col(sketch).alias("cur"), F.lit(None).cast("binary").alias("acc"))

    def step(state: Column, bit: Column) -> Column:
        chosen = (F.floor(w / F.pow(F.lit(2.0), bit)) % 2) == 1
        added = F.when(state["acc"].isNull(), state["cur"]).otherwise(
            F.kll_sketch_merge_double(state["acc"], state["cur"]))
        return F.struct(F.kll_sketch_merge_double(state["cur"], state["cur"]).alias("cur"),
                        F.when(chosen, added).otherwise(state["acc"]).alias("acc"))

    return F.when(w == 1, F.col(sketch)).otherwise(F.aggregate(bits, start, step, lambda state: state["acc"]))


def approx_duration_quantiles(replays: DataFrame, songs: DataFrame, artists: DataFrame,
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of cleaned replay duration per raw genre string, with exact counts.

    A KLL sketch of each title's durations is merged into every genre the title reaches, weighted
    by its number of (song row, artist row) matches, so values carry the same multiplicity as in
    the join.
    """
    d = clean_number("replay_duration")
    per_title = (replays.where(F.col("song_title").isNotNull())
                 .select("song_title", d.alias("d")).where(F.col("d").isNotNull())
                 .groupBy("song_title")
                 .agg(F.kll_sketch_agg_double("d", QUANTILE_K).alias("sketch"), F.count(F.lit(1)).alias("n")))
    reached = (per_title.join(title_genre_weights(songs, artists), "song_title", "inner")
               .select("genres", repeated_sketch("sketch", "weight").alias("sketch"),
                       (F.col("n") * F.col("weight")).alias("n")))
    merged = (reached.groupBy(F.col("genres").alias("genre"))
              .agg(F.kll_merge_agg_double("sketch", QUANTILE_K).alias("sketch"), F.sum("n").alias("n")))
    names = [f"p{round(q * 100)}" for q in quantiles]
    return merged.select("genre", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n)
                                         for q, n in zip(quantiles, names)])


def title_play_counts(replays: DataFrame) -> DataFrame:
    """Exact plays per non-null title."""
    return (replays.where(F.col("song_title").isNotNull())
            .groupBy("song_title").agg(F.count(F.lit(1)).alias("plays_estimate")))


def sample_per_key(df: DataFrame, key: str, m: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``m`` rows per non-null key, chosen uniformly at random without replacement.

    A row's draw comes from the seed, its values and its number among identical rows, so the same seed
    and rows give the same sample however the input is split.  Each key keeps its ``m`` smallest draws;
    Spark applies the limit inside each task before the shuffle, so a heavy key sends at most ``m``
    rows per task.
    """
    columns = df.columns
    copies = df.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    order = Window.partitionBy(key).orderBy(F.xxhash64(F.lit(seed), F.struct(*columns), "_copy"), *columns)
    return rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= m).select(*columns)
