from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from encore.sources.stage import read_stage, stage
from encore.sources.workspace import fresh_dir

log = logging.getLogger("encore")


def stage_and_reload(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType,
                     order: list[Column] | None = None, stage_root: str | None = None) -> DataFrame:
    """Stage ``df`` as CSV under a fresh folder, log its row count, and return the staged rows.

    The returned DataFrame reads the staged file, so callers get exactly what was staged and
    the summary is not computed a second time.
    """
    root = stage_root or fresh_dir(spark, "stage")
    rows, path = stage(df, f"{root}/{name}", name)
    log.info("%s: %d rows", name, rows)
    staged = read_stage(spark, path, schema)
    return staged.orderBy(*order) if order else staged
