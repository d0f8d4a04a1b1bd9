"""Physical plans stay declarative: pruned scans, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from encore.operators import listening
from encore.operators import summaries as Q
from encore.sources.catalog import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _builders(spark, root):
    t = {n: read_table(spark, root, n) for n in ("songs", "artists", "user_replays", "playlists", "users")}
    return {
        "top_artists": Q.top_artists(t["songs"]),
        "user_listening_patterns": Q.user_listening_patterns(t["user_replays"]),
        "playlist_analytics": Q.playlist_analytics(t["playlists"]),
        "genre_popularity": Q.genre_popularity(t["artists"], t["songs"]),
        "user_favorite_genres": Q.user_favorite_genres(t["user_replays"], t["songs"], t["artists"]),
        "country_genre_plays": listening.country_genre_plays(t["user_replays"], t["songs"], t["artists"], t["users"]),
    }


@pytest.mark.parametrize("name", ["top_artists", "user_listening_patterns", "playlist_analytics", "genre_popularity",
                                  "user_favorite_genres", "country_genre_plays"])
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(_builders(spark, sf0001)[name])
    assert not [f for f in FORBIDDEN if f in plan]


def test_replay_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(_builders(spark, sf0001)["user_listening_patterns"])
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("played_at" not in s and "ingested_at" not in s for s in scans)


def test_favorite_genres_joins_pre_aggregated_replays(spark, sf0001):
    plan = _plan(_builders(spark, sf0001)["user_favorite_genres"])
    assert "IsNotNull(song_title)" in plan
    assert plan.count("HashAggregate") >= 4


def test_top_k_is_bounded_sort(spark, sf0001):
    plan = _plan(Q.top_artists_top_k(read_table(spark, sf0001, "songs"), 5))
    assert "TakeOrderedAndProject" in plan


def test_hot_title_join_is_split_at_run_time(spark, sf01):
    """With one title dominating the replays, adaptive execution splits its join partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = {n: read_table(spark, sf01, n) for n in ("user_replays", "songs", "artists")}
        df = Q.user_favorite_genres(t["user_replays"], t["songs"], t["artists"])
        df.collect()
        assert "SortMergeJoin(skew=true)" in _plan(df, "simple")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
