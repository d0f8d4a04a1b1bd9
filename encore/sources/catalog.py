"""Reading the raw and summary tables of a source folder.

A source folder holds one Parquet table per entity, ``<root>/<name>.parquet``.  Tables are
read with their declared schema: no inference, extra columns ignored, missing columns null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import ALL_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from source folder ``root`` with its declared schema."""
    reader = spark.read
    schema = ALL_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table by name from a catalog (``source='catalog'``) or from a folder of files."""
    if source == "catalog":
        return spark.table(name)
    if fmt == "parquet":
        return read_table(spark, source, name)
    schema = ALL_TABLES.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{source.rstrip('/')}/{name}")
