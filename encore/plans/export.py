"""Exporting the five summaries to a relational database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from encore.operators import load as L
from encore.plans.refresh import LoadRejected, RawTables, batches_of, default_run_ts
from encore.schemas import TARGETS
from encore.sources.jdbc import export_summaries
from encore.sources.workspace import stored


def export_summaries_jdbc(spark: SparkSession, root: str, url: str, properties: dict[str, str],
                          run_ts: dt.datetime | None = None, dialect: str = "mysql") -> DataFrame:
    """Compute, fill, check and narrow the five batches, then upsert them over JDBC in one transaction.

    Range and key-length checks run in Spark before anything is written; foreign keys are
    enforced by the database, whose violation rolls the transaction back.
    """
    run_ts = run_ts or default_run_ts()
    batches = {name: stored(b, "export") for name, b in batches_of(RawTables.read(spark, root)).items()}  # checked and written alike
    found = None
    for spec in TARGETS:
        v = L.conform_violations(batches[spec.name], spec)
        found = v if found is None else found.unionByName(v)
    if found.count() > 0:
        raise LoadRejected(f"run rejected, nothing exported: {[tuple(r) for r in found.limit(20).collect()]}")
    ready = {spec.name: L.stamp(L.conform(batches[spec.name], spec), run_ts) for spec in TARGETS}
    return export_summaries(spark, ready, url, properties, dialect)
