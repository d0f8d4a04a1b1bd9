"""Golden results for the five summaries, the top-k ranking and the raw joins."""

from __future__ import annotations

from encore.operators import joins, summaries
from tests import golden
from tests.oracle import assert_same_rows, rows_of_spark


def test_top_artists_order(spark):
    t = golden.frames(spark)
    got = rows_of_spark(summaries.top_artists(t["songs"]))
    assert got == golden.EXPECTED["top_artists"]


def test_top_artists_limit_and_rank(spark):
    t = golden.frames(spark)
    got = rows_of_spark(summaries.top_artists_top_k(t["songs"], k=3))
    assert got == [(i + 1, *r) for i, r in enumerate(golden.EXPECTED["top_artists"][:3])]
    assert len(summaries.top_artists_top_k(t["songs"], k=100).collect()) == 6


def test_user_listening_patterns(spark):
    t = golden.frames(spark)
    got = rows_of_spark(summaries.user_listening_patterns(t["user_replays"]))
    assert_same_rows(got, golden.EXPECTED["user_listening_patterns"])


def test_playlist_analytics(spark):
    t = golden.frames(spark)
    got = rows_of_spark(summaries.playlist_analytics(t["playlists"]))
    assert_same_rows(got, golden.EXPECTED["playlist_analytics"])


def test_genre_popularity_weights_artists_by_song_rows(spark):
    t = golden.frames(spark)
    got = rows_of_spark(summaries.genre_popularity(t["artists"], t["songs"]))
    assert_same_rows(got, golden.EXPECTED["genre_popularity"])


def test_user_favorite_genres_fans_out_over_titles(spark):
    t = golden.frames(spark)
    got = rows_of_spark(summaries.user_favorite_genres(t["user_replays"], t["songs"], t["artists"]))
    assert_same_rows(got, golden.EXPECTED["user_favorite_genres"])


def test_user_favorite_genres_matches_plain_join(spark):
    """The pre-aggregated plan equals counting over the raw three-way join."""
    from pyspark.sql import functions as F

    from encore.functions import clean_number
    t = golden.frames(spark)
    plain = (joins.replay_genres(t["user_replays"], t["songs"], t["artists"])
             .groupBy("user_email", F.col("genres").alias("genre"))
             .agg(F.count(F.lit(1)), F.avg(clean_number("replay_duration"))))
    fast = summaries.user_favorite_genres(t["user_replays"], t["songs"], t["artists"])
    assert_same_rows(rows_of_spark(fast), rows_of_spark(plain))


def test_artist_songs_multiset(spark):
    t = golden.frames(spark)
    rows = joins.artist_songs(t["artists"], t["songs"]).collect()
    # Ada has 3 song rows, Bo 1, Cy 1, Di 1; Ed, Zed and the null name match nothing.
    assert len(rows) == 6
    assert {r.artist_name for r in rows} == {"Ada", "Bo", "Cy", "Di"}


def test_replay_genres_fan_out(spark):
    t = golden.frames(spark)
    rows = joins.replay_genres(t["user_replays"], t["songs"], t["artists"]).collect()
    # u1 Home -> 3 song rows; u1 Rain, u2 Sun x2, u3 Moon, null Rain -> 1 each; Ghost and null titles drop.
    assert len(rows) == 8
