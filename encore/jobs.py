"""Every runnable job by name, each a function of (spark, source_root) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.plans import (
    activity,
    approx,
    graphs,
    ingest,
    listening,
    load_checks,
    models,
    privacy,
    quality,
    refresh,
    reports,
    runs,
    staging,
    summaries,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (summaries, refresh, runs, privacy, load_checks, staging, ingest, quality, activity, listening, reports, approx, graphs, models)


def _public_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            code = getattr(fn, "__code__", None)
            if (code is not None and not name.startswith("_") and fn.__module__ == mod.__name__
                    and code.co_varnames[:2] == ("spark", "root")):
                jobs[name] = fn
    return jobs


JOBS: dict[str, Job] = _public_jobs()
