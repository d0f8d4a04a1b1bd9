"""Approximate answers checked against exact brute-force values computed with plain Spark."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from encore.functions import clean_number, utc_date
from encore.operators import joins
from encore.plans import approx
from encore.sources.catalog import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001):
    import os
    return os.path.join(os.path.dirname(sf001), request.param)


def test_listeners_per_artist_within_bound(spark, root):
    got = {r.artist_name: (r.listeners_estimate, r.plays) for r in approx.approx_listeners_per_artist(spark, root).collect()}
    replays, songs = read_table(spark, root, "user_replays"), read_table(spark, root, "songs")
    pairs = replays.join(songs.select("song_title", "artist_name"), "song_title").where(F.col("artist_name").isNotNull())
    exact = {r.artist_name: (r.l, r.p) for r in pairs.groupBy("artist_name")
             .agg(F.count_distinct("user_email").alias("l"), F.count(F.lit(1)).alias("p")).collect()}
    assert got.keys() == exact.keys()
    for name, (est, plays) in got.items():
        l, p = exact[name]
        assert plays == p
        assert abs(est - l) <= max(0.05 * l, 2), (name, est, l)


def test_daily_active_users_within_bound(spark, root):
    got = {r.play_date: (r.active_users_estimate, r.plays) for r in approx.approx_daily_active_users(spark, root).collect()}
    replays = read_table(spark, root, "user_replays").where(F.col("played_at").isNotNull())
    exact = {r.d: (r.l, r.p) for r in replays.groupBy(utc_date("played_at").alias("d"))
             .agg(F.count_distinct("user_email").alias("l"), F.count(F.lit(1)).alias("p")).collect()}
    assert got.keys() == exact.keys()
    for day, (est, plays) in got.items():
        l, p = exact[day]
        assert plays == p and abs(est - l) <= max(0.03 * l, 2)


def test_duration_quantiles_rank_bound(spark, root):
    got = {r.genre: r for r in approx.approx_duration_quantiles(spark, root).collect()}
    t = {n: read_table(spark, root, n) for n in ("user_replays", "songs", "artists")}
    triples = (joins.replay_genres(t["user_replays"], t["songs"], t["artists"])
               .select("genres", clean_number("replay_duration").alias("d")).where(F.col("d").isNotNull()))
    values = {}
    for r in triples.groupBy("genres").agg(F.sort_array(F.collect_list("d")).alias("v")).collect():
        values[r.genres] = r.v
    assert got.keys() == values.keys()
    for genre, vs in values.items():
        n = len(vs)
        row = got[genre]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            tol = max(0.01 * n, 1)
            lo = next(i for i, v in enumerate(vs) if v == est) + 1
            hi = n - next(i for i, v in enumerate(reversed(vs)) if v == est)
            assert lo - tol <= target <= hi + tol, (genre, q, est, lo, hi, target)


def test_heavy_hitters_exact_counts(spark, root):
    got = {r.song_title: r.plays_estimate for r in approx.approx_heavy_hitter_titles(spark, root).collect()}
    replays = read_table(spark, root, "user_replays").where(F.col("song_title").isNotNull())
    total = replays.count()
    counts = {r.song_title: r["count"] for r in replays.groupBy("song_title").count().collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[t] >= 0.005 * total and abs(c - counts[t]) <= 0.001 * total for t, c in got.items())


def test_sample_is_sub_multiset_and_sized(spark, root):
    sample = approx.sample_replays_by_user(spark, root, m=20, seed=3)
    replays = read_table(spark, root, "user_replays")
    per_user = {r.user_email: r["count"] for r in replays.where(F.col("user_email").isNotNull())
                .groupBy("user_email").count().collect()}
    got = {r.user_email: r["count"] for r in sample.groupBy("user_email").count().collect()}
    assert got == {u: min(n, 20) for u, n in per_user.items()}
    from collections import Counter
    have = Counter(map(tuple, replays.collect()))
    taken = Counter(map(tuple, sample.collect()))
    assert all(have[row] >= n for row, n in taken.items())
    again = approx.sample_replays_by_user(spark, root, m=20, seed=3)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_repeated_sketch_multiplies_counts(spark):
    from encore.operators.approx import repeated_sketch
    values = spark.createDataFrame([(float(i),) for i in range(1, 11)], "d double")
    sketch = values.agg(F.kll_sketch_agg_double("d").alias("s"))
    for times in (1, 2, 3, 6, 7, 16):
        row = (sketch.withColumn("w", F.lit(times))
               .select(repeated_sketch("s", "w").alias("r"))
               .select(F.kll_sketch_get_n_double("r").alias("n"),
                       F.kll_sketch_get_quantile_double("r", F.lit(0.5)).alias("median")).first())
        assert row.n == 10 * times and row.median == 5.0


def test_sample_does_not_depend_on_the_split(spark):
    from encore.operators.approx import sample_per_key
    rows = [(f"u{i % 3}", f"t{i % 40}") for i in range(600)]  # many identical rows
    samples = [sorted(map(tuple, sample_per_key(spark.createDataFrame(rows[::step], "u string, t string").repartition(n), "u", 7, 3)
                          .collect())) for step, n in ((1, 1), (-1, 9))]
    assert samples[0] == samples[1] and len(samples[0]) == 21
