"""Looking after a summary store: its history, returning to an earlier run, and removing old runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import TARGETS
from encore.sources.store import Run, SummaryStore, open_store

log = logging.getLogger("encore")


def _rows(store: SummaryStore, run: Run) -> dict[str, tuple[int | None, int]]:
    """Batch rows (null if not from a full load) and total rows of each table of ``run``."""
    missing = [t.name for t in TARGETS if t.name not in run.report]
    tables = store.snapshot(run.run_id) if missing else {}
    return {t.name: tuple(run.report.get(t.name) or (None, tables[t.name].count())) for t in TARGETS}


def history_of(store: SummaryStore) -> DataFrame:
    """One row per readable run and target table, in publishing order; the tables before the first run are run 0."""
    rows = [(run.number, run.run_id, run.run_ts, name, *counts) for run in store.runs() for name, counts in _rows(store, run).items()]
    return store.spark.createDataFrame(rows, "run_number long, run_id string, run_ts timestamp, table_name string, "
                                             "batch_rows long, total_rows long")


def _changes(newer: DataFrame, restored: DataFrame, keys: tuple[str, ...]) -> tuple[int, int, int]:
    """Keys only in ``newer``, keys of ``restored`` whose row differs in ``newer`` or is missing there, and equal rows."""
    def row(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*(c for c in df.columns if c not in keys)).alias(name))

    both = row(newer, "_new").join(row(restored, "_old"), list(keys), "full")
    same = F.col("_new").eqNullSafe(F.col("_old"))
    gone = F.col("_old").isNull()
    counts = both.agg(F.count(F.when(gone, 1)), F.count(F.when(~gone & ~same, 1)), F.count(F.when(~gone & same, 1))).first()
    return tuple(counts)


def roll_back(store: SummaryStore, run_id: str | None = None) -> DataFrame:
    """Return the five tables to run ``run_id`` (default: the last but one, if there are two), all at once.

    Readers then find them as that run left them, timestamps included, and the next load builds on them.
    Returns, per table, the keys that are gone again, those that have their earlier row back, and those
    that did not differ.  An unknown or removed run raises ``UnknownRun`` and changes nothing.
    """
    if run_id is None:
        run_id = store.runs()[-2:][0].run_id
    newer, restored = store.snapshot(), store.snapshot(run_id)
    rows = [(t.name, *_changes(newer[t.name], restored[t.name], t.keys)) for t in TARGETS]
    store.restore(run_id)
    log.info("returned to run %s: %s", run_id, rows)
    return store.spark.createDataFrame(rows, "table_name string, removed_rows long, restored_rows long, untouched_rows long")


def expire_runs(store: SummaryStore, keep: int = 2) -> DataFrame:
    """Remove all runs but the newest ``keep`` and the one that readers see.

    Returns the runs that were there, with the rows of each table and whether they are kept.  Storage made by
    other processes is left for its owner to delete; it is logged and listed by ``store.unread_folders()``.
    """
    runs = [(run, _rows(store, run)) for run in store.runs()]
    ended = {run.run_id for run in store.expire(keep)}
    left = store.unread_folders()
    if left:
        log.warning("no run reads these folders any more, they can be deleted: %s", left)
    rows = [(run.number, name, total, run.run_id not in ended) for run, counts in runs for name, (_, total) in counts.items()]
    return store.spark.createDataFrame(rows, "run_number long, table_name string, total_rows long, kept boolean")


def summary_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The published runs of the summary store at ``store_root``, with their timestamps and rows per table."""
    return history_of(open_store(spark, root, store_root))


def undo_last_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Return the summary store at ``store_root`` to the run before the newest."""
    return roll_back(open_store(spark, root, store_root))


def remove_old_runs(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Keep the two newest runs of the summary store at ``store_root`` and what readers see; remove the others."""
    return expire_runs(open_store(spark, root, store_root))
