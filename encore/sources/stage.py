"""CSV staging files that read back exactly as written.

Spark's CSV defaults lose data: white space is trimmed on write, empty strings read back as
null and embedded line breaks split rows.  These options keep every value: null is written as
``\\N``, the empty string as ``""``, quotes are doubled, and multi-line records are parsed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.versions import latest_version, new_version_path, publish_version

log = logging.getLogger("encore")

# Marker written for a null value; the empty string stays a quoted empty field.
NULL_TOKEN = "\\N"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS: dict[str, str] = {**CSV_OPTIONS, "emptyValue": '""', "quoteAll": "false"}

READ_OPTIONS: dict[str, str] = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def _marked(field: T.StructField) -> Column:
    """Text that starts with a backslash gets one more, so that no value looks like the null marker."""
    c = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, T.StringType):
        return c
    return F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(c).alias(field.name)


def _unmarked(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, T.StringType):
        return c
    return F.when(F.startswith(c, F.lit("\\")), F.substr(c, F.lit(2))).otherwise(c).alias(field.name)


def write_stage(df: DataFrame, path: str, name: str | None = None) -> int:
    """Write ``df`` as CSV with a header into the new folder ``path``; return its rows.

    The row count is observed during the write itself, so no second pass over the data runs.
    """
    obs = Observation(f"stage_{name or 'rows'}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed = observed.select(*[_marked(f) for f in df.schema.fields])
    observed.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    rows = int(obs.get["rows"])
    log.info("staged %s: %d rows at %s", name or path, rows, path)
    return rows


def stage(df: DataFrame, root: str, name: str | None = None) -> tuple[int, str]:
    """Stage ``df`` as the new current CSV file of staging folder ``root``; return (rows, version path).

    The new version replaces the earlier staged file for readers; the earlier one is kept.
    """
    version = new_version_path(root)
    rows = write_stage(df, version, name)
    publish_version(df.sparkSession, version)
    return rows, version


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged CSV folder with its declared schema."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return rows.select(*[_unmarked(f) for f in schema.fields])


def read_current_stage(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the current staged file of staging folder ``root``."""
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_stage(spark, version, schema)
