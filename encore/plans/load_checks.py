"""Jobs that preview what a load would do: collisions, violations, orphans, changes, stale rows.

They build the same filled batches as the refresh, from the raw tables of a source folder, and
compare them with the summary tables found in that folder as the targets' prior contents.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import load as L
from encore.operators import summaries as Q
from encore.plans.load_sql import (
    CONFORM_VIOLATIONS_SQL,
    FOREIGN_KEY_ORPHANS_SQL,
    KEY_COLLISIONS_SQL,
    STALE_SUMMARY_KEYS_SQL,
    SUMMARY_CHANGE_LOG_SQL,
    SUMMARY_VALUE_DRIFT_SQL,
)
from encore.plans.refresh import LoadRejected, RawTables, batches_of, default_run_ts, parent_keys, summaries_of
from encore.schemas import TARGETS, USER_LISTENING_SUMMARY, TableSpec
from encore.sources.catalog import read_table
from encore.sources.store import SummaryStore
from encore.sources.workspace import fresh_dir, remove_own_dir

log = logging.getLogger("encore")

__all__ = [
    "CONFORM_VIOLATIONS_SQL", "FOREIGN_KEY_ORPHANS_SQL", "KEY_COLLISIONS_SQL", "STALE_SUMMARY_KEYS_SQL",
    "SUMMARY_CHANGE_LOG_SQL", "SUMMARY_VALUE_DRIFT_SQL", "conform_violations", "foreign_key_orphans", "incremental_user_listening",
    "key_collisions", "refresh_user_listening", "stale_summary_keys", "summary_change_log", "summary_value_drift",
]


def _key_columns(spec: TableSpec) -> list[Column]:
    k2 = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
    return [F.col(spec.keys[0]).alias("key_value"), k2.alias("key_value2")]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _prior(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t.name: read_table(spark, root, t.name) for t in TARGETS}


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Filled target keys that more than one summary row maps to, per summary."""
    summaries = summaries_of(RawTables.read(spark, root))
    parts = []
    for spec in TARGETS:
        c = L.key_collisions(summaries[spec.name], spec)
        parts.append(c.select(F.lit(spec.summary).alias("summary_name"), *_key_columns(spec), "source_rows"))
    return _union(parts)


def conform_violations(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows and columns that cannot be narrowed into their target table."""
    batches = batches_of(RawTables.read(spark, root))
    parts = [L.conform_violations(batches[spec.name], spec)
             .select(F.lit(spec.summary).alias("summary_name"), "key_value", "key_value2", "column_name", "reason")
             for spec in TARGETS]
    return _union(parts)


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Listener-genre batch keys whose listener or genre has no parent row after this run."""
    batches = batches_of(RawTables.read(spark, root))
    child = TARGETS[-1]
    orphans = L.foreign_key_orphans(batches[child.name], parent_keys(child, batches, _prior(spark, root)))
    missing = (F.when(F.size("_missing") == 2, F.lit("both"))
               .when(F.array_contains("_missing", "user_email"), F.lit("user"))
               .otherwise(F.lit("genre")))
    return orphans.select("user_email", "genre", missing.alias("missing"))


def summary_change_log(spark: SparkSession, root: str) -> DataFrame:
    """For each target key: inserted, updated, restamped or kept by this run."""
    batches = batches_of(RawTables.read(spark, root))
    prior = _prior(spark, root)
    parts = []
    for spec in TARGETS:
        keys = list(spec.keys)
        new = L.conform(batches[spec.name], spec).select(
            *keys, *[F.col(m).alias(f"_new_{m}") for m in spec.measures], F.lit(True).alias("_in_batch"))
        old = prior[spec.name].select(
            *keys, *[F.col(m).alias(f"_old_{m}") for m in spec.measures], F.lit(True).alias("_in_prior"))
        same = reduce(lambda a, b: a & b, [F.col(f"_new_{m}").eqNullSafe(F.col(f"_old_{m}")) for m in spec.measures])
        change = (F.when(F.col("_in_prior").isNull(), F.lit("inserted"))
                  .when(F.col("_in_batch").isNull(), F.lit("kept"))
                  .when(same, F.lit("restamped"))
                  .otherwise(F.lit("updated")))
        parts.append(new.join(old, keys, "full_outer")
                     .select(F.lit(spec.name).alias("table_name"), *_key_columns(spec), change.alias("change")))
    return _union(parts)


def summary_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """For keys both stored and in this run's batch: every measure whose stored value would change.

    Values are compared as stored (after narrowing) and reported as doubles, old and new.
    """
    batches = batches_of(RawTables.read(spark, root))
    prior = _prior(spark, root)
    parts = []
    for spec in TARGETS:
        keys = list(spec.keys)
        new = L.conform(batches[spec.name], spec).select(*keys, *[F.col(m).alias(f"_new_{m}") for m in spec.measures])
        old = prior[spec.name].select(*keys, *[F.col(m).alias(f"_old_{m}") for m in spec.measures])
        changes = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(f"_old_{m}").cast("double").alias("old_value"),
                                     F.col(f"_new_{m}").cast("double").alias("new_value"))
                            for m in spec.measures])
        drift = (new.join(old, keys, "inner")
                 .select(*_key_columns(spec), F.explode(changes).alias("c"))
                 .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))))
        parts.append(drift.select(F.lit(spec.name).alias("table_name"), "key_value", "key_value2",
                                  "c.column_name", "c.old_value", "c.new_value"))
    return _union(parts)


def stale_summary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Prior target rows that this run does not touch, with their unchanged timestamp."""
    batches = batches_of(RawTables.read(spark, root))
    prior = _prior(spark, root)
    parts = []
    for spec in TARGETS:
        keys = list(spec.keys)
        stale = prior[spec.name].join(batches[spec.name].select(*keys), keys, "left_anti")
        parts.append(stale.select(F.lit(spec.name).alias("table_name"), *_key_columns(spec), "last_updated"))
    return _union(parts)


# The state key under which the incremental refresh remembers its cutoff, in microseconds since the epoch.
CUTOFF_STATE = "user_listening_summary.ingested_after"


def refresh_user_listening(spark: SparkSession, replays: DataFrame, store: SummaryStore,
                           since_ts: dt.datetime | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Recompute listener totals only for listeners with replays landed after the cutoff.

    The cutoff is ``since_ts``, else the one remembered by the last incremental run, else the
    beginning.  Touched listeners (null included) are recomputed over their whole history,
    merged into the listener table and published atomically; the newest landing time seen
    becomes the next run's cutoff.
    """
    run_ts = run_ts or default_run_ts()
    remembered = store.state().get(CUTOFF_STATE)
    landed = F.unix_micros("ingested_at")
    cutoff = remembered
    if since_ts is not None:
        cutoff = spark.range(1).select(F.unix_micros(F.lit(since_ts))).first()[0]
    latest = replays.agg(F.max(landed)).first()[0]
    if latest is not None:
        # Bound the run by the newest landing time read now, so rows landing meanwhile wait for the next run.
        replays = replays.where(F.col("ingested_at").isNull() | (landed <= F.lit(latest)))
    fresh = replays if cutoff is None else replays.where(landed > F.lit(cutoff))
    touched = fresh.select(F.col("user_email").alias("_touched")).distinct()
    history = replays.join(touched, replays["user_email"].eqNullSafe(touched["_touched"]), "left_semi")
    spec = USER_LISTENING_SUMMARY
    batch = L.prepare_batch(Q.user_listening_patterns(history), spec)
    run_id = store.new_run_id()
    run_dir = store.run_path(run_id)
    try:
        batch.write.mode("errorifexists").parquet(f"{run_dir}/_batches/{spec.name}")
        staged = spark.read.schema(batch.schema).parquet(f"{run_dir}/_batches/{spec.name}")
        violations = L.conform_violations(staged, spec)
        if violations.count() > 0:
            bad = violations.limit(5).collect()
            raise LoadRejected(f"run rejected, nothing published: {[tuple(r) for r in bad]}")
        merged = L.upsert(store.snapshot()[spec.name], L.stamp(L.conform(staged, spec), run_ts), spec.keys)
        merged.write.mode("errorifexists").parquet(f"{run_dir}/{spec.name}")
        state = {CUTOFF_STATE: latest if latest is not None else cutoff}
        store.commit(run_id, [spec.name], run_ts, state=state)
    except BaseException:
        if run_id not in store.committed_runs():
            remove_own_dir(spark, run_dir)
        raise
    log.info("incremental listener refresh published %s, next cutoff %s", run_id, state[CUTOFF_STATE])
    return store.read(spec.name)


def incremental_user_listening(spark: SparkSession, root: str, since_ts: dt.datetime | None = None,
                               run_ts: dt.datetime | None = None, store_root: str | None = None) -> DataFrame:
    """The listener summary after refreshing only listeners with replays landed after ``since_ts``.

    With a persistent ``store_root`` the cutoff is remembered there between runs.
    """
    store = SummaryStore(spark, store_root or fresh_dir(spark, "summaries"), seed=root)
    return refresh_user_listening(spark, store.read("user_replays"), store, since_ts, run_ts)
