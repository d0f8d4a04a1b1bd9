"""A folder of versioned summary runs, published all at once.

Parquet has no transactions across tables, so every run writes the tables it changes into its
own new folder ``<root>/runs/<run_id>/`` and becomes visible only when its commit marker is
written last, complete or not at all.  The marker is a manifest naming, for each of the five tables, the run folder
that holds its current version (unchanged tables point at an earlier run), plus any state the
job wants remembered, such as an incremental cutoff.  Readers resolve the newest committed
manifest once and read all five tables through it, so they see either the old five tables or
the new five, never a mix.  A run that stops midway leaves a folder without a marker, which
readers ignore.  One writer at a time is assumed.

Before the first committed run, tables come from an optional seed folder holding
``<name>.parquet`` files, or are empty with their declared schema.  These prior tables count as run 0
and stay readable.  Besides loads, a marker can publish three other changes, each as one step:
a return to the tables of an earlier run, the end of old runs, and tables that were written anew
because rows had to go from them.  The last is a map from old to new table folders that every later
marker carries on, so it holds for all runs at once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import ALL_TABLES, TARGETS, TARGETS_BY_NAME
from encore.sources.catalog import table_path
from encore.sources.workspace import fresh_dir, list_dirs, path_exists, read_text, remove_own_dir, write_text

COMMIT_MARKER = "_COMMITTED"
#: Run id of the tables that were there before the first run.
PRIOR = "prior"
#: Run folders made by this process, the only ones it may delete.
_MADE: set[str] = set()


class UnknownRun(ValueError):
    """The store has no such run, or no longer."""


@dataclass(frozen=True)
class Run:
    """One published load: its number in publishing order, id, timestamp and rows (batch, total) per table."""

    number: int
    run_id: str
    run_ts: dt.datetime | None
    report: dict[str, list[int]]


class SummaryStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    @property
    def runs_dir(self) -> str:
        return f"{self.root}/runs"

    def run_path(self, run_id: str) -> str:
        return f"{self.runs_dir}/{run_id}"

    def _marker(self, run_id: str) -> dict | None:
        """The run's manifest, or None while its marker is missing, empty or unreadable."""
        text = read_text(self.spark, f"{self.run_path(run_id)}/{COMMIT_MARKER}")
        try:
            manifest = json.loads(text or "")
        except ValueError:
            return None
        return manifest if isinstance(manifest, dict) and "tables" in manifest else None

    def committed_runs(self) -> list[str]:
        """Ids of everything published, oldest first."""
        return [r for r in list_dirs(self.spark, self.runs_dir) if self._marker(r) is not None]

    def uncommitted_runs(self) -> list[str]:
        """Run folders without a commit marker: runs in progress, stopped or rejected."""
        committed = set(self.committed_runs())
        return [r for r in list_dirs(self.spark, self.runs_dir) if r not in committed]

    def current_run(self) -> str | None:
        """The newest committed marker, which says what readers see."""
        return next((r for r in reversed(list_dirs(self.spark, self.runs_dir)) if self._marker(r) is not None), None)

    def manifest(self, run_id: str | None = None) -> dict:
        """The commit manifest of ``run_id`` (default: the newest committed run); empty before any."""
        run_id = run_id or self.current_run()
        return (self._marker(run_id) if run_id else None) or {"tables": {}, "state": {}}

    def new_run_id(self) -> str:
        """A run id that sorts after every earlier run started by this writer."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        run_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
        _MADE.add(self.run_path(run_id))
        return run_id

    def _folder(self, place: str, newest: dict) -> str | None:
        """Where the table at ``place`` ('run id/table name') lies now; None if there is no such table."""
        moved = newest.get("moved", {}).get(place)
        if moved is not None:
            return f"{self.runs_dir}/{moved}"
        holder, _, name = place.partition("/")
        if holder != PRIOR:
            return f"{self.run_path(holder)}/{name}"
        source = (newest.get("prior") if name in TARGETS_BY_NAME else None) or self.seed
        path = table_path(source, name) if source else None
        return path if path and path_exists(self.spark, path) else None

    def _read(self, manifest: dict, name: str, newest: dict | None = None) -> DataFrame:
        place = f"{manifest.get('tables', {}).get(name, PRIOR)}/{name}"
        folder = self._folder(place, manifest if newest is None else newest)
        schema = ALL_TABLES[name]
        return self.spark.createDataFrame([], schema) if folder is None else self.spark.read.schema(schema).parquet(folder)

    def snapshot(self, run_id: str | None = None) -> dict[str, DataFrame]:
        """All five tables as readers see them, or as run ``run_id`` left them, keyed by table name."""
        newest = self.manifest()
        manifest = newest if run_id is None else self._listed_manifest(run_id, newest)
        return {t.name: self._read(manifest, t.name, newest) for t in TARGETS}

    def read(self, name: str) -> DataFrame:
        """The current version of a summary table, or of a raw table of the source folder."""
        return self._read(self.manifest(), name)

    def state(self) -> dict:
        """State remembered by the newest committed run."""
        return self.manifest().get("state", {})

    def _publish(self, run_id: str, kind: str, previous: dict, run_ts: dt.datetime | None = None, **changes) -> None:
        """Write the marker of ``run_id``: everything that ``previous`` says, with ``changes``."""
        carried = {key: previous.get(key, empty) for key, empty in (
            ("tables", {}), ("state", {}), ("moved", {}), ("ended", []), ("prior", self.seed), ("shown", PRIOR))}
        manifest = {**carried, "run_ts": run_ts.isoformat() if run_ts else None, "kind": kind, "report": {}, **changes}
        write_text(self.spark, f"{self.run_path(run_id)}/{COMMIT_MARKER}", json.dumps(manifest))

    def commit(self, run_id: str, written: list[str], run_ts: dt.datetime, report: dict | None = None,
               state: dict | None = None) -> None:
        """Publish run ``run_id``: tables in ``written`` now live in it, the rest stay where they were."""
        previous = self.manifest()
        self._publish(run_id, "load", previous, run_ts, report=report or {}, shown=run_id,
                      tables={**previous.get("tables", {}), **{name: run_id for name in written}},
                      state={**previous.get("state", {}), **(state or {})}, number=max(run.number for run in self.runs()) + 1)

    def runs(self) -> list[Run]:
        """Every load that can still be read, oldest first, starting with the prior tables as run 0."""
        markers = [(run_id, self._marker(run_id)) for run_id in self.committed_runs()]
        ended = set(markers[-1][1].get("ended", [])) if markers else set()
        loads = [(run_id, m) for run_id, m in markers if m.get("kind", "load") == "load"]
        found = [Run(0, PRIOR, None, {})]
        found += [Run(m.get("number", i), run_id, dt.datetime.fromisoformat(m["run_ts"]), m.get("report", {}))
                  for i, (run_id, m) in enumerate(loads, 1)]
        return [run for run in found if run.run_id not in ended]

    def _listed_manifest(self, run_id: str, newest: dict) -> dict:
        marker = {"tables": {}, "state": {}} if run_id == PRIOR else self._marker(run_id)
        if marker is None or marker.get("kind", "load") != "load" or run_id in newest.get("ended", []):
            raise UnknownRun(f"no published run {run_id!r} in {self.root}")
        return marker

    def restore(self, run_id: str) -> None:
        """Show readers the five tables of an earlier run again, all at once; later loads build on them."""
        newest = self.manifest()
        target = self._listed_manifest(run_id, newest)
        self._publish(self.new_run_id(), "restore", newest, tables=target["tables"], state=target["state"], shown=run_id)

    def expire(self, keep: int) -> list[Run]:
        """End all runs but the newest ``keep`` and the one readers see; return the ended ones.

        They can't be read from the moment the marker is written.  Folders that no run reads any more
        are then deleted if this process made them; ``unread_folders`` names the others.
        """
        if keep < 1:
            raise ValueError("at least one run has to stay")
        newest, runs = self.manifest(), self.runs()
        old = [run for run in runs[:max(len(runs) - keep, 0)] if run.run_id != newest.get("shown", PRIOR)]
        if old:
            self._publish(self.new_run_id(), "expire", newest, ended=newest.get("ended", []) + [run.run_id for run in old])
        self.remove_unread()
        return old

    def places(self, names: list[str]) -> set[str]:
        """Where the tables ``names`` of all readable runs and of the current state lie, as 'run id/table name'."""
        newest = self.manifest()
        manifests = [newest, *(self._listed_manifest(run.run_id, newest) for run in self.runs())]
        return {f"{m.get('tables', {}).get(name, PRIOR)}/{name}" for m in manifests for name in names}

    def replace(self, run_id: str, moved: dict[str, str]) -> None:
        """Read the tables at some places from new folders of run ``run_id`` from now on, in every run that holds them."""
        newest = self.manifest()
        self._publish(run_id, "replace", newest, moved={**newest.get("moved", {}), **moved})
        self.remove_unread()

    def read_place(self, place: str) -> DataFrame:
        holder, _, name = place.partition("/")
        return self._read({"tables": {name: holder}}, name, self.manifest())

    def unread_folders(self) -> list[str]:
        """Table folders in the store that no readable run uses: ended or replaced ones, staged batches, failed runs."""
        newest = self.manifest()
        used = {self._folder(place, newest) for place in self.places(list(ALL_TABLES))}
        found = []
        for run_id in list_dirs(self.spark, self.runs_dir):
            folders = [f"{self.run_path(run_id)}/{name}" for name in list_dirs(self.spark, self.run_path(run_id))]
            found += [folder for folder in folders if folder not in used]
        return found

    def remove_unread(self) -> None:
        """Delete the unread folders that this process made."""
        for folder in self.unread_folders():
            if folder.rpartition("/")[0] in _MADE:
                remove_own_dir(self.spark, folder)


def ensure_table(store: SummaryStore, name: str) -> DataFrame:
    """The current contents of target ``name``: its published version, its seed, or an empty table
    with the declared schema.  An existing table is never altered."""
    return store.read(name)


def open_store(spark: SparkSession, root: str, store_root: str | None = None) -> SummaryStore:
    """The summary store at ``store_root``, or a new one under the shared working folder.

    Before its first published run a store starts from the summary tables found in ``root``.
    """
    return SummaryStore(spark, store_root or fresh_dir(spark, "summaries"), seed=root)
