"""Landing raw entity files as raw tables, values unchanged.

Each entity's landing files are read with its declared schema (columns outside it are ignored)
and written as a new version of the raw table, which replaces the previous landing for readers
once it is complete; earlier versions are kept, never deleted.  Nothing is trimmed,
case-folded, filled, deduplicated or re-typed: text such as '007', 'NA' or '40%' stays text and
empty strings stay distinct from null.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.schemas import RAW_TABLES
from encore.sources.stage import READ_OPTIONS
from encore.sources.versions import latest_version, new_version_path, publish_version

log = logging.getLogger("encore")

# Formats the landing job reads, with the reader options each needs to keep values unchanged.
LANDING_FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "csv": READ_OPTIONS,
    "json": {"multiLine": "false", "mode": "FAILFAST"},
}


def read_landing(spark: SparkSession, entity: str, src: str, fmt: str = "parquet") -> DataFrame:
    """Read an entity's landing files with its declared schema."""
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"unsupported landing format {fmt!r}; use one of {sorted(LANDING_FORMATS)}")
    return spark.read.schema(RAW_TABLES[entity]).options(**LANDING_FORMATS[fmt]).format(fmt).load(src)


def ingest_raw(spark: SparkSession, entity: str, src: str, dest: str, fmt: str = "parquet") -> DataFrame:
    """Land ``entity`` files from ``src`` as a new version of the raw table at ``dest``; return it."""
    version = new_version_path(dest)
    obs = Observation(f"landed_{entity}")
    read_landing(spark, entity, src, fmt).observe(obs, F.count(F.lit(1)).alias("rows")) \
        .write.mode("errorifexists").parquet(version)
    publish_version(spark, version)
    log.info("landed %s: %d rows at %s", entity, int(obs.get["rows"]), version)
    return spark.read.schema(RAW_TABLES[entity]).parquet(version)


def read_landed(spark: SparkSession, entity: str, dest: str) -> DataFrame:
    """The current raw table at ``dest``: its newest complete landing."""
    version = latest_version(spark, dest)
    if version is None:
        return spark.createDataFrame([], RAW_TABLES[entity])
    return spark.read.schema(RAW_TABLES[entity]).parquet(version)
