"""Looking after the summary store: history, returning to earlier runs, removing runs, and erasing listeners.

The listeners and their addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from encore.plans import privacy, runs
from encore.plans import refresh as R
from encore.schemas import ALL_TABLES, TARGETS
from encore.sources.store import SummaryStore, UnknownRun
from encore.sources.workspace import fresh_dir

T1, T2 = dt.datetime(2026, 5, 1, 12), dt.datetime(2026, 6, 1, 12)


@pytest.fixture
def store(spark, odd):
    return SummaryStore(spark, fresh_dir(spark, "runs-test"), seed=odd)


def contents(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def load(store, run_ts):
    return {r["table_name"]: (r["batch_rows"], r["total_rows"]) for r in R.refresh(store.spark, R.RawTables.of(store), store, run_ts).collect()}


def test_history_and_return_to_earlier_runs(store):
    prior = contents(store.snapshot())
    first = load(store, T1)
    after_first = contents(store.snapshot())
    load(store, T2)
    history = runs.history_of(store).collect()
    assert [(r["run_number"], r["run_ts"]) for r in history] == [(0, None)] * 5 + [(1, T1)] * 5 + [(2, T2)] * 5
    assert len({r["run_id"] for r in history}) == 3
    assert {r["table_name"]: (r["batch_rows"], r["total_rows"]) for r in history[5:10]} == first
    assert {r["table_name"]: r["total_rows"] for r in history[:5]} == {name: len(rows) for name, rows in prior.items()}

    changed = {r["table_name"]: r for r in runs.roll_back(store).collect()}
    assert contents(store.snapshot()) == after_first
    for name, (written, total) in first.items():  # the second load wrote the same keys as the first
        assert tuple(changed[name])[1:] == (0, written, total - written)

    back = {r["table_name"]: r for r in runs.roll_back(store, "prior").collect()}
    assert contents(store.snapshot()) == prior
    for spec in TARGETS:
        row, (written, total) = back[spec.name], first[spec.name]
        assert row["removed_rows"] == total - len(prior[spec.name])
        assert row["restored_rows"] == written - row["removed_rows"]
        assert row["restored_rows"] + row["untouched_rows"] == len(prior[spec.name])
    assert runs.history_of(store).collect() == history
    assert load(store, T1) == first and contents(store.snapshot()) == after_first
    assert [run.number for run in store.runs()] == [0, 1, 2, 3]


def test_unknown_run_and_failed_load_change_nothing(spark, store):
    load(store, T1)
    before, history = store.current_run(), runs.history_of(store).collect()
    for run_id in ("no-such-run", ""):
        with pytest.raises(UnknownRun):
            runs.roll_back(store, run_id)
    raw = R.RawTables.of(store)
    raw.songs = spark.createDataFrame([("t", "x" * 300, "a", "5")], raw.songs.schema)
    with pytest.raises(R.LoadRejected):
        R.refresh(spark, raw, store, T2)
    assert store.current_run() == before and runs.history_of(store).collect() == history


def test_removed_runs_free_their_storage(store):
    for run_ts in (T1, T2, T1):
        load(store, run_ts)
    R.refresh(store.spark, R.RawTables.of(store), store, T2, stop_after="batches")  # a load that was cut short
    first, second, third = [run.run_id for run in store.runs()][1:]
    runs.roll_back(store, first)
    shown = contents(store.snapshot())
    rows = {(r["run_number"], r["table_name"]): r["kept"] for r in runs.expire_runs(store, keep=1).collect()}
    assert {n for (n, _), kept in rows.items() if kept} == {1, 3} and len(rows) == 20
    assert contents(store.snapshot()) == shown
    assert [run.number for run in store.runs()] == [1, 3]
    left = {run: sorted(f for f in os.listdir(store.run_path(run).removeprefix("file:")) if "." not in f and f != "_COMMITTED")
            for run in (first, second, third)}
    assert left == {first: sorted(t.name for t in TARGETS), second: [], third: left[first]}
    assert store.unread_folders() == []
    with pytest.raises(UnknownRun):
        runs.roll_back(store, second)
    assert all(r["kept"] for r in runs.expire_runs(store, keep=1).collect())


def test_erased_listeners_leave_every_run(spark, store):
    load(store, T1)
    wanted = store.read("users").where("user_email is not null").first()["user_email"]
    before = {name: store.read(name).collect() for name in privacy.LISTENER_TABLES}

    def is_theirs(row):
        return (row["user_email"] or "").strip().lower() == wanted.strip().lower()

    exported = privacy.stored_about(store, [f" {wanted.upper()} ", "", None]).collect()
    assert len(exported) == sum(is_theirs(r) for rows in before.values() for r in rows) > 0
    for row in exported:
        own = [f.name for f in ALL_TABLES[row["table_name"]].fields]
        assert tuple(row[c] for c in own) in {tuple(r) for r in before[row["table_name"]]}
        assert all(row[c] is None for c in row.asDict() if c not in (*own, "email", "table_name"))

    report = {r["table_name"]: tuple(r)[1:] for r in privacy.erase_from(store, [wanted]).collect()}
    for name, rows in before.items():
        kept = [r for r in rows if not is_theirs(r)]
        assert report[name] == (len(rows), len(rows) - len(kept), len(kept))
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, kept))
    assert privacy.stored_about(store, [wanted]).count() == 0
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(store.runs_dir)
    paths = [r["path"] for r in files.select("path").collect()]
    for path in paths:
        table = spark.read.parquet(path)
        if "user_email" in table.columns:
            assert table.where(F.lower(F.trim("user_email")) == wanted.strip().lower()).count() == 0
    assert all(r["rows_erased"] == 0 for r in privacy.erase_from(store, [wanted]).collect())
    load(store, T2)
    runs.roll_back(store, "prior")
    assert privacy.stored_about(store, [wanted]).count() == 0


def test_erasure_that_fails_changes_nothing(store, monkeypatch):
    before = contents({n: store.read(n) for n in privacy.LISTENER_TABLES})
    monkeypatch.setattr(store, "read_place", lambda place: store.read("no such table") if "users" in place else store.read(place.split("/")[1]))
    with pytest.raises(KeyError):
        privacy.erase_from(store)
    assert store.current_run() is None
    assert contents({n: store.read(n) for n in privacy.LISTENER_TABLES}) == before


def test_default_listener_and_separate_export_folders(spark, odd, tmp_path):
    plays = {}
    for r in SummaryStore(spark, str(tmp_path), seed=odd).read("user_replays").collect():
        email = (r["user_email"] or "").strip().lower()
        plays[email] = plays.get(email, 0) + 1
    most = min((-n, email) for email, n in plays.items() if email)[1]
    rows = privacy.export_listener_data(spark, odd, export_root=str(tmp_path / "out")).collect()
    assert {r["email"] for r in rows} == {most} and len(rows) > plays[most]
    both = privacy.export_listener_data(spark, odd, [most, *[e for e in plays if e and e != most][:1]], export_root=str(tmp_path / "two"))
    folder = next((tmp_path / "two").iterdir())
    assert len([d for d in folder.iterdir() if d.name.startswith("listener=")]) == both.select("email").distinct().count() == 2
