"""Properties of the summaries and load steps over random small tables.

The generated rows are made up for the test; they draw names and titles from tiny alphabets so
that nulls, empty strings, repeated rows, shared titles and key collisions are common.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import clean_number
from encore.operators import joins
from encore.operators import load as L
from encore.operators import summaries as Q

NAMES = st.one_of(st.none(), st.sampled_from(["", "0", "a", "b", "A", "b "]))
TITLES = st.one_of(st.none(), st.sampled_from(["", "x", "y", "X", "z"]))
MEASURES = st.one_of(st.none(), st.sampled_from(["", "5", "10 s", "3:20", "n/a", "1.5", "-2", "1.2.3"]))

REPLAYS = st.lists(st.tuples(NAMES, TITLES, MEASURES), min_size=0, max_size=25)
SONGS = st.lists(st.tuples(TITLES, NAMES, NAMES, MEASURES), min_size=0, max_size=12)
ARTISTS = st.lists(st.tuples(NAMES, st.one_of(st.none(), st.sampled_from(["pop", "rock", ""])), MEASURES),
                   min_size=0, max_size=8)

SETTINGS = settings(max_examples=12, deadline=None)


def _frames(spark, replays, songs, artists):
    r = spark.createDataFrame([(*row, None, None) for row in replays], schemas.USER_REPLAYS)
    s = spark.createDataFrame(songs, schemas.SONGS)
    a = spark.createDataFrame(artists, schemas.ARTISTS)
    return r, s, a


def _rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_listener_plays_sum_to_replay_rows(spark):
    @SETTINGS
    @given(REPLAYS)
    def check(replays):
        r, _, _ = _frames(spark, replays, [], [])
        total = Q.user_listening_patterns(r).agg(F.coalesce(F.sum("total_plays"), F.lit(0))).first()[0]
        assert total == len(replays)

    check()


def test_favorite_genres_equal_plain_join_and_ignore_partitioning(spark):
    @SETTINGS
    @given(REPLAYS, SONGS, ARTISTS)
    def check(replays, songs, artists):
        r, s, a = _frames(spark, replays, songs, artists)
        plain = (joins.replay_genres(r, s, a).groupBy("user_email", F.col("genres").alias("genre"))
                 .agg(F.count(F.lit(1)).alias("play_count"),
                      F.avg(clean_number("replay_duration")).alias("avg_listen_duration")))
        fast = Q.user_favorite_genres(r.repartition(3), s.repartition(2), a)
        assert _rows(fast) == _rows(plain)
        assert _rows(Q.user_favorite_genres(r.coalesce(1), s.coalesce(1), a.coalesce(1))) == _rows(plain)

    check()


def test_batches_have_unique_filled_keys(spark):
    @SETTINGS
    @given(REPLAYS, SONGS, ARTISTS)
    def check(replays, songs, artists):
        r, s, a = _frames(spark, replays, songs, artists)
        for spec, summary in ((schemas.ARTIST_SUMMARY, Q.artist_popularity(s)),
                              (schemas.USER_LISTENING_SUMMARY, Q.user_listening_patterns(r)),
                              (schemas.USER_FAVORITE_GENRES_SUMMARY, Q.user_favorite_genres(r, s, a))):
            batch = L.prepare_batch(summary, spec)
            keys = [tuple(row) for row in batch.select(*spec.keys).collect()]
            assert len(keys) == len(set(keys))
            assert all(k not in (None, "") for key in keys for k in key)

    check()


def test_upsert_is_idempotent(spark):
    @SETTINGS
    @given(REPLAYS, REPLAYS)
    def check(old_replays, new_replays):
        import datetime as dt
        spec = schemas.USER_LISTENING_SUMMARY
        stamp = dt.datetime(2026, 1, 1)
        old, _, _ = _frames(spark, old_replays, [], [])
        new, _, _ = _frames(spark, new_replays, [], [])
        prior = L.stamp(L.conform(L.prepare_batch(Q.user_listening_patterns(old), spec), spec), stamp)
        batch = L.stamp(L.conform(L.prepare_batch(Q.user_listening_patterns(new), spec), spec), stamp)
        once = L.upsert(prior, batch, spec.keys)
        twice = L.upsert(once, batch, spec.keys)
        assert _rows(once) == _rows(twice)
        keys = [r.user_email for r in once.collect()]
        assert len(keys) == len(set(keys))
        assert set(keys) == {r.user_email for r in prior.collect()} | {r.user_email for r in batch.collect()}

    check()


def test_listener_summaries_from_shared_totals_equal_direct(spark):
    @SETTINGS
    @given(REPLAYS, SONGS, ARTISTS)
    def check(replays, songs, artists):
        r, s, a = _frames(spark, replays, songs, artists)
        totals = Q.listener_title_totals(r)
        assert _rows(Q.user_listening_from_totals(totals)) == _rows(Q.user_listening_patterns(r))
        assert _rows(Q.user_favorite_genres_from_totals(totals, s, a)) == _rows(Q.user_favorite_genres(r, s, a))

    check()
