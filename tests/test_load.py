"""Load scenarios: filling, narrowing, upsert, key collisions, foreign keys and all-or-nothing publish.

Rows built here (artists, listeners, playlists) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import load as L
from encore.plans import refresh as R
from encore.sources.store import SummaryStore
from tests import golden

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
T1 = dt.datetime(2026, 5, 1, 12, 0, 0)


def _raw(spark, **overrides):
    t = golden.frames(spark)
    t.update(overrides)
    return R.RawTables(t["songs"], t["artists"], t["user_replays"], t["playlists"])


def _store(spark, seed=None):
    return SummaryStore(spark, tempfile.mkdtemp(prefix="store-"), seed=seed)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple(str(x) for x in r))


def test_first_load_creates_five_tables(spark):
    store = _store(spark)
    report = {r.table_name: (r.batch_rows, r.total_rows) for r in R.refresh(spark, _raw(spark), store, T1).collect()}
    assert report == {
        "artist_summary": (6, 6), "user_listening_summary": (4, 4), "playlist_summary": (3, 3),
        "genre_popularity_summary": (3, 3), "user_favorite_genres_summary": (4, 4),
    }
    snap = store.snapshot()
    artists = {r.artist_name: r for r in snap["artist_summary"].collect()}
    assert artists["0"].popularity_score == 10.0 and artists["0"].total_albums == 0
    assert artists["Cy"].popularity_score == 0.0
    assert {r.last_updated for r in snap["artist_summary"].collect()} == {T1}
    playlists = {r.user_email: r.total_duration for r in snap["playlist_summary"].collect()}
    assert playlists == {"u1@example.com": 1031, "u2@example.com": 0, "u4@example.com": 3}
    genres = {r.genre for r in snap["genre_popularity_summary"].collect()}
    assert genres == {"rock", "pop, rock", "0"}
    assert dict(snap["artist_summary"].dtypes)["popularity_score"] == "float"


def test_upsert_replaces_matches_and_keeps_others(spark, tmp_path):
    prior = spark.createDataFrame(
        [("Ada", 1.0, 9, 9, T0), ("Bo", 20.0, 1, 1, T0), ("Old", 5.0, 1, 1, T0)], schemas.ARTIST_SUMMARY.schema)
    prior.write.parquet(str(tmp_path / "artist_summary.parquet"))
    store = _store(spark, seed=str(tmp_path))
    R.refresh(spark, _raw(spark), store, T1)
    rows = {r.artist_name: r for r in store.read("artist_summary").collect()}
    assert len(rows) == 7
    assert (rows["Ada"].popularity_score, rows["Ada"].total_songs, rows["Ada"].last_updated) == (80.0, 2, T1)
    assert (rows["Bo"].popularity_score, rows["Bo"].total_songs, rows["Bo"].last_updated) == (20.0, 1, T1)
    assert (rows["Old"].popularity_score, rows["Old"].last_updated) == (5.0, T0)


def test_rerun_differs_only_in_timestamp(spark):
    store = _store(spark)
    R.refresh(spark, _raw(spark), store, T0)
    first = {n: _rows(df.drop("last_updated"), *[c for c in df.columns if c != "last_updated"])
             for n, df in store.snapshot().items()}
    R.refresh(spark, _raw(spark), store, T1)
    snap = store.snapshot()
    second = {n: _rows(df.drop("last_updated"), *[c for c in df.columns if c != "last_updated"])
              for n, df in snap.items()}
    assert first == second
    assert {r.last_updated for r in snap["user_listening_summary"].collect()} == {T1}
    assert len(store.committed_runs()) == 2


def test_key_collision_later_row_wins(spark):
    t = golden.frames(spark)
    extra = spark.createDataFrame([("X", "0", "X1", "99")], schemas.SONGS)
    songs = t["songs"].unionByName(extra)
    collisions = L.key_collisions(R.summaries_of(_raw(spark, songs=songs))["artist_summary"], schemas.ARTIST_SUMMARY)
    assert [tuple(r) for r in collisions.collect()] == [("0", 2)]
    store = _store(spark)
    R.refresh(spark, _raw(spark, songs=songs), store, T1)
    zero = [r for r in store.read("artist_summary").collect() if r.artist_name == "0"]
    assert len(zero) == 1 and zero[0].popularity_score == 10.0


def test_orphan_keys_reported(spark):
    raw = _raw(spark)
    batches = R.batches_of(raw)
    batches["genre_popularity_summary"] = batches["genre_popularity_summary"].where(F.col("genre") != "rock")
    empty = {t.name: spark.createDataFrame([], t.schema) for t in schemas.TARGETS}
    found = R.problems(batches, empty).where(F.col("problem").startswith("orphan")).collect()
    assert sorted((r.key_value, r.key_value2, r.problem) for r in found) == [
        ("0", "rock", "orphan:genre"), ("u1@example.com", "rock", "orphan:genre")]
    old_parent = dict(empty)
    old_parent["genre_popularity_summary"] = spark.createDataFrame(
        [("rock", 1, 1, 1.0, 1.0, T0)], schemas.GENRE_POPULARITY_SUMMARY.schema)
    assert R.problems(batches, old_parent).count() == 0


def test_rejected_run_changes_nothing(spark):
    store = _store(spark)
    R.refresh(spark, _raw(spark), store, T0)
    before = store.current_run()
    long_name = "x" * 256
    songs = golden.frames(spark)["songs"].unionByName(
        spark.createDataFrame([("T", long_name, "A", "1")], schemas.SONGS))
    with pytest.raises(R.LoadRejected, match="too_long"):
        R.refresh(spark, _raw(spark, songs=songs), store, T1)
    assert store.current_run() == before
    assert {r.last_updated for r in store.read("artist_summary").collect()} == {T0}


def test_overflowing_sum_is_rejected(spark):
    playlists = spark.createDataFrame([("u9@example.com", "Big", "1", "3000000000", None)], schemas.PLAYLISTS)
    store = _store(spark)
    with pytest.raises(R.LoadRejected, match="int_range:total_duration"):
        R.refresh(spark, _raw(spark, playlists=playlists), store, T1)
    assert store.current_run() is None


def test_empty_input_keeps_existing_rows(spark):
    store = _store(spark)
    R.refresh(spark, _raw(spark), store, T0)
    empty = {n: spark.createDataFrame([], s) for n, s in
             [("songs", schemas.SONGS), ("artists", schemas.ARTISTS),
              ("user_replays", schemas.USER_REPLAYS), ("playlists", schemas.PLAYLISTS)]}
    report = R.refresh(spark, _raw(spark, **empty), store, T1).collect()
    assert all(r.batch_rows == 0 for r in report)
    for df in store.snapshot().values():
        assert {r.last_updated for r in df.collect()} == {T0}


def test_stopped_run_is_invisible(spark):
    store = _store(spark)
    R.refresh(spark, _raw(spark), store, T0, stop_after="batches")
    assert store.current_run() is None
    assert store.read("artist_summary").count() == 0
    R.refresh(spark, _raw(spark), store, T1)
    assert store.read("artist_summary").count() == 6


def test_conform_violation_reasons(spark):
    spec = schemas.PLAYLIST_SUMMARY
    batch = spark.createDataFrame(
        [("a" * 256, 1, 1.0, 1.0), ("ok", 3_000_000_000, 1e39, 2147483647.4), ("ok2", 1, float("inf"), 2147483647.5)],
        "user_email string, total_playlists bigint, avg_songs_per_playlist double, total_duration double")
    got = sorted(tuple(r) for r in L.conform_violations(batch, spec).collect())
    assert got == [
        ("a" * 256, None, "user_email", "too_long"),
        ("ok", None, "avg_songs_per_playlist", "float_range"),
        ("ok", None, "total_playlists", "int_range"),
        ("ok2", None, "avg_songs_per_playlist", "float_range"),
        ("ok2", None, "total_duration", "int_range"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", [t.name for t in schemas.TARGETS])
def test_load_matches_sql_statement(spark, sf001, table, folder):
    import os

    from encore.plans.load_sql import load_table_sql
    from tests.oracle import assert_same_rows, duckdb_views, rows_of_duckdb, rows_of_spark
    root = os.path.join(os.path.dirname(sf001), folder)
    got = getattr(R, f"load_{table}")(spark, root, run_ts=T1)
    expected = rows_of_duckdb(duckdb_views(root), load_table_sql(table, T1.strftime("%Y-%m-%d %H:%M:%S")))
    assert_same_rows(rows_of_spark(got), expected)


def test_extra_missing_tokens_are_opt_in(spark):
    spec = schemas.USER_LISTENING_SUMMARY
    summary = spark.createDataFrame(
        [("NA", 1, 1, 1.0), (None, 2, 2, 2.0), ("a@x", 3, 3, None)],
        "user_email string, total_plays bigint, unique_songs bigint, avg_duration double")
    plain = {r.user_email: r.total_plays for r in L.prepare_batch(summary, spec).collect()}
    assert plain == {"NA": 1, "0": 2, "a@x": 3}
    tokens = {r.user_email: (r.total_plays, r.avg_duration) for r in L.prepare_batch(summary, spec, ("NA",)).collect()}
    # 'NA' sorts after null, so in load order it is the later row and wins the collision.
    assert tokens == {"0": (1, 1.0), "a@x": (3, 0.0)}


def test_stopped_after_tables_then_resumed(spark):
    store = _store(spark)
    R.refresh(spark, _raw(spark), store, T0)
    R.refresh(spark, _raw(spark), store, T1, stop_after="tables")
    assert len(store.uncommitted_runs()) == 1
    assert {r.last_updated for r in store.read("artist_summary").collect()} == {T0}
    R.refresh(spark, _raw(spark), store, T1)
    assert {r.last_updated for r in store.read("artist_summary").collect()} == {T1}


def test_resume_job_matches_single_run(spark, sf001):
    resumed = sorted(tuple(r) for r in R.resume_refresh_after_stop(spark, sf001, run_ts=T1).collect())
    single = sorted(tuple(r) for r in R.refresh_summaries(spark, sf001, run_ts=T1).collect())
    assert resumed == single


def test_incremental_listener_refresh(spark, sf001):
    from encore.plans import load_checks
    from encore.sources.catalog import read_table
    early = dt.datetime(2000, 1, 1)
    full = sorted(map(tuple, R.load_user_listening_summary(spark, sf001, run_ts=T1).collect()), key=repr)
    inc = sorted(map(tuple, load_checks.incremental_user_listening(spark, sf001, since_ts=early, run_ts=T1).collect()),
                 key=repr)
    assert inc == full
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="store-"), seed=sf001)
    replays = read_table(spark, sf001, "user_replays")
    first = load_checks.refresh_user_listening(spark, replays, store, run_ts=T0)
    assert {r.last_updated for r in first.collect()} >= {T0}
    cutoff = store.state()[load_checks.CUTOFF_STATE]
    again = load_checks.refresh_user_listening(spark, replays, store, run_ts=T1)
    assert store.state()[load_checks.CUTOFF_STATE] == cutoff
    assert T1 not in {r.last_updated for r in again.collect()}


def test_runs_accumulate_in_a_persistent_store(spark, sf001):
    store_root = tempfile.mkdtemp(prefix="store-")
    first = {r.table_name: r.total_rows for r in R.refresh_summaries(spark, sf001, T0, store_root=store_root).collect()}
    second = {r.table_name: r.total_rows for r in R.refresh_summaries(spark, sf001, T1, store_root=store_root).collect()}
    assert first == second
    store = SummaryStore(spark, store_root, seed=sf001)
    assert len(store.committed_runs()) == 2
    stamps = {r.last_updated for r in store.read("genre_popularity_summary").collect()}
    assert T1 in stamps and T0 not in stamps


def test_loading_staged_csv_equals_direct_refresh(spark, sf001):
    from encore.plans import staging
    stage_root = tempfile.mkdtemp(prefix="stage-")
    staging.stage_summaries_csv(spark, sf001, stage_root=stage_root).collect()
    staged_store, direct_store = _store(spark, seed=sf001), _store(spark, seed=sf001)
    from_csv = sorted(tuple(r) for r in R.load_staged_summaries(spark, stage_root, staged_store, T1).collect())
    direct = sorted(tuple(r) for r in R.refresh(spark, R.RawTables.read(spark, sf001), direct_store, T1).collect())
    assert from_csv == direct
    for t in schemas.TARGETS:
        cols = t.schema.names
        assert _rows(staged_store.read(t.name), *cols) == _rows(direct_store.read(t.name), *cols)


def test_an_empty_marker_publishes_nothing(spark, sf001):
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="store-"), seed=sf001)
    R.refresh(spark, R.RawTables.read(spark, sf001), store, T0)
    before, newest = store.manifest(), store.new_run_id()
    os.makedirs(store.run_path(newest))
    open(f"{store.run_path(newest)}/_COMMITTED", "w").close()  # made up: a writer that died while marking
    assert store.manifest() == before and store.read("artist_summary").count() > 0


def test_cutoff_is_the_same_instant_in_any_zone(spark):
    from encore.plans import load_checks
    from pyspark.sql import functions as F
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = (spark.range(2).select(F.format_string("u%d@x", "id").alias("user_email"), F.lit("Home").alias("song_title"),
                                  F.lit("1").alias("replay_duration"), F.timestamp_seconds(F.lit(10**9)).alias("played_at"),
                                  F.timestamp_seconds(F.lit(10**9) + 300 * F.col("id")).alias("ingested_at")))
    load_checks.refresh_user_listening(spark, rows.where("user_email = 'u0@x'"), store, run_ts=T0)
    before, zone = os.environ.get("TZ"), "Asia/Tokyo"
    try:
        os.environ["TZ"] = zone
        time.tzset()
        after = load_checks.refresh_user_listening(spark, rows, store, run_ts=T0)
        assert {r.user_email for r in after.collect()} == {"u0@x", "u1@x"}
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
