"""The full refresh: compute the five summaries, then load all five keyed tables at once.

Order of work for one run, all under a new run folder of the summary store:
  1. compute each summary from the raw tables, fill and dedupe its keys, and write the batch;
  2. check every batch (key length, int and float ranges) and the child's foreign keys
     against the parents as they will stand after this run; any problem rejects the run;
  3. narrow, stamp with the single run timestamp and merge each batch into its prior table,
     writing the merged tables;
  4. write the commit marker, which publishes all five tables together.
Nothing is visible to readers before step 4, so a rejected or interrupted run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import load as L
from encore.operators import summaries as Q
from encore.plans.load_sql import REFRESH_SUMMARIES_SQL
from encore.schemas import SUMMARY_SCHEMAS, TARGETS, TARGETS_BY_NAME, TableSpec
from encore.sources.catalog import read_table
from encore.sources.stage import read_current_stage
from encore.sources.store import SummaryStore, open_store
from encore.sources.workspace import fresh_dir, remove_own_dir

log = logging.getLogger("encore")

__all__ = [
    "REFRESH_SUMMARIES_SQL", "LoadRejected", "RawTables", "batches_of", "load_artist_summary", "load_summaries",
    "load_genre_popularity_summary", "load_playlist_summary", "load_staged_summaries", "load_user_favorite_genres_summary",
    "load_user_listening_summary", "problems", "refresh", "refresh_summaries", "resume_refresh_after_stop",
    "summaries_of",
]

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
])


class LoadRejected(RuntimeError):
    """The run's batches fail a key or range check; nothing was published."""


@dataclass
class RawTables:
    songs: DataFrame
    artists: DataFrame
    user_replays: DataFrame
    playlists: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> RawTables:
        return cls(*(read_table(spark, root, n) for n in ("songs", "artists", "user_replays", "playlists")))

    @classmethod
    def of(cls, store: SummaryStore) -> RawTables:
        """The raw tables that loads into ``store`` start from: its source folder's, without erased listeners."""
        return cls(*(store.read(n) for n in ("songs", "artists", "user_replays", "playlists")))


def summaries_of(raw: RawTables, listener_titles: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five summaries keyed by target table name.

    With ``listener_titles`` (per-(listener, title) replay totals), both listener summaries are
    computed from it instead of from the raw replays.
    """
    if listener_titles is None:
        listening = Q.user_listening_patterns(raw.user_replays)
        favorites = Q.user_favorite_genres(raw.user_replays, raw.songs, raw.artists)
    else:
        listening = Q.user_listening_from_totals(listener_titles)
        favorites = Q.user_favorite_genres_from_totals(listener_titles, raw.songs, raw.artists)
    return {
        "artist_summary": Q.artist_popularity(raw.songs),
        "user_listening_summary": listening,
        "playlist_summary": Q.playlist_analytics(raw.playlists),
        "genre_popularity_summary": Q.genre_popularity(raw.artists, raw.songs),
        "user_favorite_genres_summary": favorites,
    }


def batches_of(raw: RawTables, listener_titles: DataFrame | None = None) -> dict[str, DataFrame]:
    """Filled, deduplicated batches (wide types) keyed by target table name."""
    return {name: L.prepare_batch(df, TARGETS_BY_NAME[name])
            for name, df in summaries_of(raw, listener_titles).items()}


def parent_keys(spec: TableSpec, batches: dict[str, DataFrame], prior: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each foreign key of ``spec``: the parent's keys after this run (prior keys plus batch keys)."""
    out = {}
    for col, parent in spec.parents:
        out[col] = batches[parent].select(col).unionByName(prior[parent].select(col))
    return out


def problems(batches: dict[str, DataFrame], prior: dict[str, DataFrame]) -> DataFrame:
    """Every reason the run must be rejected, as (table_name, key_value, key_value2, problem) rows."""
    parts = []
    for spec in TARGETS:
        v = L.conform_violations(batches[spec.name], spec)
        parts.append(v.select(F.lit(spec.name).alias("table_name"), "key_value", "key_value2",
                              F.concat_ws(":", "reason", "column_name").alias("problem")))
        if spec.parents:
            orphans = L.foreign_key_orphans(batches[spec.name], parent_keys(spec, batches, prior))
            k1, k2 = spec.keys[0], (spec.keys[1] if len(spec.keys) > 1 else None)
            parts.append(orphans.select(F.lit(spec.name).alias("table_name"), F.col(k1).alias("key_value"),
                                        (F.col(k2) if k2 else F.lit(None).cast("string")).alias("key_value2"),
                                        F.concat(F.lit("orphan:"), F.array_join("_missing", "+")).alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_counted(df: DataFrame, path: str, label: str) -> int:
    """Write ``df`` as Parquet into a new folder and return its rows, counted during the write."""
    obs = Observation(label)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def _write_all(jobs: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Run independent writes as concurrent Spark jobs so small tables share the cluster."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {n: pool.submit(_write_counted, df, path, n) for n, (df, path) in jobs.items()}
        return {n: f.result() for n, f in futures.items()}


def default_run_ts() -> dt.datetime:
    """The run timestamp when none is given: now, as a time-zone-aware UTC instant."""
    return dt.datetime.now(dt.timezone.utc)


def load_summaries(spark: SparkSession, batches: dict[str, DataFrame], store: SummaryStore,
                   run_ts: dt.datetime | None = None, stop_after: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Check and publish filled batches (keyed by target name) into all five tables at once.

    Batches are written into a new run folder and read back, so the checks and the merge see
    the same rows; any check failure removes that folder and raises ``LoadRejected``.
    ``stop_after`` ('batches' or 'tables') ends the run after staging and checking the batches,
    or after also writing the merged tables, without publishing: the run folder stays
    uncommitted and readers ignore it.  Returns rows written and rows held per table.
    """
    run_ts = run_ts or default_run_ts()
    prior = store.snapshot()
    run_id = run_id or store.new_run_id()
    run_dir = store.run_path(run_id)
    try:
        return _stage_check_publish(spark, batches, store, prior, run_id, run_ts, stop_after)
    except BaseException:
        if run_id not in store.committed_runs():
            remove_own_dir(spark, run_dir)
        raise


def _stage_check_publish(spark: SparkSession, batches: dict[str, DataFrame], store: SummaryStore,
                         prior: dict[str, DataFrame], run_id: str, run_ts: dt.datetime,
                         stop_after: str | None) -> DataFrame:
    run_dir = store.run_path(run_id)
    batch_paths = {name: f"{run_dir}/_batches/{name}" for name in batches}
    batch_rows = _write_all({name: (b, batch_paths[name]) for name, b in batches.items()})
    for name, rows in batch_rows.items():
        log.info("%s batch: %d rows", name, rows)
    staged = {name: spark.read.schema(batches[name].schema).parquet(path) for name, path in batch_paths.items()}
    found_df = problems(staged, prior)
    if found_df.count() > 0:
        found = found_df.limit(20).collect()
        detail = "; ".join(f"{r.table_name}({r.key_value!r}, {r.key_value2!r}): {r.problem}" for r in found)
        raise LoadRejected(f"run rejected, nothing published: {detail}")
    if stop_after == "batches":
        return spark.createDataFrame([], REPORT_SCHEMA)
    merged = {}
    for spec in TARGETS:
        batch = L.stamp(L.conform(staged[spec.name], spec), run_ts)
        merged[spec.name] = (L.upsert(prior[spec.name], batch, spec.keys), f"{run_dir}/{spec.name}")
    total_rows = _write_all(merged)
    if stop_after == "tables":
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = {n: [batch_rows[n], total_rows[n]] for n in total_rows}
    store.commit(run_id, list(total_rows), run_ts, report=report)
    log.info("published run %s: %s", run_id, report)
    return spark.createDataFrame([(n, batch_rows[n], total_rows[n]) for n in total_rows], REPORT_SCHEMA)


def load_staged_summaries(spark: SparkSession, stage_root: str, store: SummaryStore,
                          run_ts: dt.datetime | None = None, na_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Load the five summaries from their current staged CSV files under ``stage_root``.

    This decouples computing from loading: the summary jobs (or ``stage_summaries_csv``) stage
    each summary as ``<stage_root>/<summary name>``, and this job reads them back with their
    declared schemas (keys stay text), fills and checks them, and publishes them together.
    ``na_tokens`` lists extra key texts to treat as missing.
    """
    batches = {}
    for spec in TARGETS:
        staged = read_current_stage(spark, f"{stage_root}/{spec.summary}", SUMMARY_SCHEMAS[spec.summary])
        batches[spec.name] = L.prepare_batch(staged, spec, na_tokens)
    return load_summaries(spark, batches, store, run_ts)


def refresh(spark: SparkSession, raw: RawTables, store: SummaryStore,
            run_ts: dt.datetime | None = None, stop_after: str | None = None, run_id: str | None = None) -> DataFrame:
    """Compute the five summaries from ``raw`` and publish them with ``load_summaries``.

    The replays are scanned and shuffled once: their per-(listener, title) totals are written to
    a folder of this run and both listener summaries are computed from it; the folder is removed
    once the load has staged its batches.
    """
    shared = fresh_dir(spark, "listener_titles")
    try:
        totals = Q.listener_title_totals(raw.user_replays)
        totals.write.mode("errorifexists").parquet(shared)
        listener_titles = spark.read.schema(totals.schema).parquet(shared)
        return load_summaries(spark, batches_of(raw, listener_titles), store, run_ts, stop_after, run_id)
    finally:
        remove_own_dir(spark, shared)


def refresh_summaries(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                      store_root: str | None = None) -> DataFrame:
    """The whole run over a source folder: rows written and rows held per target table.

    Publishes into the summary store at ``store_root`` (runs accumulate there: each merges into
    the tables the previous one published), or into a new store when none is given.
    """
    store = open_store(spark, root, store_root)
    return refresh(spark, RawTables.of(store), store, run_ts)


def _load_and_read(spark: SparkSession, root: str, name: str, run_ts: dt.datetime | None,
                   store_root: str | None) -> DataFrame:
    store = open_store(spark, root, store_root)
    refresh(spark, RawTables.of(store), store, run_ts)
    return store.read(name)


def load_artist_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                        store_root: str | None = None) -> DataFrame:
    """artist_summary after a full refresh: this run's artist ranking merged by artist name."""
    return _load_and_read(spark, root, "artist_summary", run_ts, store_root)


def load_user_listening_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                                store_root: str | None = None) -> DataFrame:
    """user_listening_summary after a full refresh: per-listener replay totals merged by email."""
    return _load_and_read(spark, root, "user_listening_summary", run_ts, store_root)


def load_playlist_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                          store_root: str | None = None) -> DataFrame:
    """playlist_summary after a full refresh: per-listener playlist totals merged by email."""
    return _load_and_read(spark, root, "playlist_summary", run_ts, store_root)


def load_genre_popularity_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                                  store_root: str | None = None) -> DataFrame:
    """genre_popularity_summary after a full refresh: per-genre-string popularity merged by genre."""
    return _load_and_read(spark, root, "genre_popularity_summary", run_ts, store_root)


def load_user_favorite_genres_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                                      store_root: str | None = None) -> DataFrame:
    """user_favorite_genres_summary after a full refresh, its parent keys checked first."""
    return _load_and_read(spark, root, "user_favorite_genres_summary", run_ts, store_root)


def resume_refresh_after_stop(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                              stop_after: str = "tables", store_root: str | None = None) -> DataFrame:
    """Run the refresh again after an attempt that stopped before publishing.

    The first attempt stops after ``stop_after`` ('batches' or 'tables') without a commit
    marker, so nothing of it is visible.  The second attempt starts a new run folder and
    publishes; the abandoned folder, made by this job, is then removed.  Returns the rows per
    table of the published run, which equal those of a single uninterrupted run.
    """
    store = open_store(spark, root, store_root)
    raw = RawTables.of(store)
    abandoned = store.new_run_id()
    refresh(spark, raw, store, run_ts, stop_after=stop_after, run_id=abandoned)
    report = refresh(spark, raw, store, run_ts)
    remove_own_dir(spark, store.run_path(abandoned))
    return report
