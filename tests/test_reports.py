"""Charts, label statements and title clean-up on small made-up tables."""

from __future__ import annotations

import datetime as dt

from encore.operators import reports as ops
from encore.plans.reports import resolve_replay_titles

REPLAYS = "user_email string, song_title string, replay_duration string, played_at timestamp, ingested_at timestamp"


def played(title, day, email="a@example.org", times=1):
    at = dt.datetime(2024, 1, day, 12)
    return [(email, title, str(i), at, at) for i in range(times)]


def test_chart_follows_a_title_through_gaps(spark):
    rows = (played("A", 1, times=3) + played("B", 2, times=2) + played("C", 3)  # week of 1 January
            + played("B", 8, times=2) + played("C", 9)                           # A is missing
            + played("A", 15) + played("B", 16) + played(None, 16, times=9))
    chart = ops.weekly_song_chart(spark.createDataFrame(rows, REPLAYS), k=2).collect()
    got = sorted((r.week_start.day, r.position, r.song_title, r.previous_position, r.peak_position, r.weeks_on_chart) for r in chart)
    assert got == [(1, 1, "A", None, 1, 1), (1, 2, "B", None, 2, 1), (8, 1, "B", 2, 1, 2), (8, 2, "C", None, 2, 1),
                   (15, 1, "A", None, 1, 2), (15, 2, "B", 1, 1, 3)]


def test_each_play_gives_one_credit(spark):
    rows = played("A", 1, times=3) + played("A", 1) + played("B", 2, times=2) + [(None, None, None, None, None)] * 2
    songs = spark.createDataFrame([("A", "x", "p"), ("A", "y", "p"), ("A", "x", "p"), ("B", None, "p")],
                                  "song_title string, album_name string, artist_name string")
    albums = spark.createDataFrame([("x", "p", "L1"), ("y", "p", "L2"), ("y", "p", "L2"), (None, "p", "L3")],
                                   "album_name string, artist_name string, label string")
    got = {(r.month and r.month.month, r.label): (r.plays, r.credits, r.share)
           for r in ops.label_play_statement(spark.createDataFrame(rows, REPLAYS), songs, albums).collect()}
    assert got == {(1, "L1"): (3, 1.5, 0.3), (1, "L2"): (3, 1.5, 0.3), (1, None): (2, 2.0, 0.4), (None, None): (1, 1.0, 1.0)}


def test_resolved_replays_need_no_second_run(spark, tmp_path):
    replays = [t for title in (" café ", "CAFÉ", "Café", "other", None, "x") for t in played(title, 1, times=2)]
    source, again = str(tmp_path / "source"), str(tmp_path / "again")
    spark.createDataFrame(replays, REPLAYS).write.parquet(f"{source}/user_replays.parquet")
    songs = spark.createDataFrame([("Café",), ("Café",), ("CAFÉ",), ("X",), ("X ",), (None,)], "song_title string")
    for root in (source, again):
        songs.write.parquet(f"{root}/songs.parquet")
    first = {r.song_title: r.catalogue_title for r in resolve_replay_titles(spark, source, f"{again}/user_replays.parquet").collect()}
    assert first == {" café ": "Café", "CAFÉ": "Café", "Café": "Café", "other": None, "x": "X"}
    assert spark.read.parquet(f"{again}/user_replays.parquet").count() == len(replays)
    second = resolve_replay_titles(spark, again, str(tmp_path / "third")).collect()
    assert {(r.song_title, r.catalogue_title, r.plays) for r in second} == {("Café", "Café", 6), ("other", None, 2), ("X", "X", 2)}
