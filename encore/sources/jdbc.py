"""Upserting the five summary tables into a relational database in one transaction.

Spark's JDBC writer has no upsert mode and commits each partition on its own, so each batch is
first written in parallel into a staging table of its own; then one connection creates any
missing target tables (with primary and foreign keys), merges every staging table into its
target with one set-based statement, parents before the child, and commits once.  Any error,
including a foreign-key violation raised by the database, rolls the whole merge back.  Staging
tables are dropped afterwards.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.schemas import MAX_KEY_LENGTH, TARGETS, TARGETS_BY_NAME, TableSpec

log = logging.getLogger("encore")

# Database column types of the target tables.
SQL_TYPES = {
    T.StringType(): f"VARCHAR({MAX_KEY_LENGTH})",
    T.IntegerType(): "INT",
    T.FloatType(): "FLOAT",
    T.TimestampType(): "TIMESTAMP",
}


def create_table_sql(spec: TableSpec, dialect: str = "mysql") -> str:
    """CREATE TABLE IF NOT EXISTS for a target, with its primary key and foreign keys.

    On MySQL keys compare exactly (binary collation) and stamps keep microseconds.
    """
    cols = []
    for f in spec.schema.fields:
        typ = SQL_TYPES[f.dataType]
        exact = dialect == "mysql"
        if exact and f.name in spec.keys:
            typ += " CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"
        if f.name == "last_updated":
            typ += "(6) DEFAULT CURRENT_TIMESTAMP(6)" if exact else " DEFAULT CURRENT_TIMESTAMP"
        elif f.name in spec.keys:
            typ += " NOT NULL"
        cols.append(f"{f.name} {typ}")
    cols.append(f"PRIMARY KEY ({', '.join(spec.keys)})")
    for col, parent in spec.parents:
        parent_key = TARGETS_BY_NAME[parent].keys[0]
        cols.append(f"FOREIGN KEY ({col}) REFERENCES {parent}({parent_key})")
    return f"CREATE TABLE IF NOT EXISTS {spec.name} (\n  " + ",\n  ".join(cols) + "\n)"


def upsert_sql(spec: TableSpec, staging: str, dialect: str = "mysql") -> str:
    """One set-based statement merging ``staging`` into the target: insert new keys, replace the rest."""
    cols = spec.schema.names
    updated = [c for c in cols if c not in spec.keys]
    if dialect == "mysql":
        sets = ", ".join(f"{c} = VALUES({c})" for c in updated)
        return (f"INSERT INTO {spec.name} ({', '.join(cols)})\nSELECT {', '.join(cols)} FROM {staging}\n"
                f"ON DUPLICATE KEY UPDATE {sets}")
    if dialect == "merge":
        on = " AND ".join(f"t.{k} = s.{k}" for k in spec.keys)
        sets = ", ".join(f"{c} = s.{c}" for c in updated)
        return (f"MERGE INTO {spec.name} t USING {staging} s ON ({on})\n"
                f"WHEN MATCHED THEN UPDATE SET {sets}\n"
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    raise ValueError(f"unknown dialect {dialect!r}; use 'mysql' or 'merge'")


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    """A JDBC connection on the Spark driver, through the driver class named in ``properties``."""
    jvm = spark.sparkContext._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    driver = loader.loadClass(properties["driver"]).getDeclaredConstructor().newInstance()
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return driver.connect(url, props)


def export_summaries(spark: SparkSession, batches: dict[str, DataFrame], url: str, properties: dict[str, str],
                     dialect: str = "mysql") -> DataFrame:
    """Upsert filled, narrowed, stamped batches (keyed by target name) into the database.

    Returns one row per table: batch keys written and rows in the table after the merge.
    """
    tag = uuid.uuid4().hex[:8]
    staging = {name: f"{name}_stage_{tag}" for name in batches}

    def stage(name: str) -> None:
        batches[name].write.mode("errorifexists").jdbc(url, staging[name], properties=properties)

    with ThreadPoolExecutor(max_workers=len(batches)) as pool:
        list(pool.map(stage, batches))
    conn = _connect(spark, url, properties)
    report = []
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for spec in TARGETS:
                stmt.execute(create_table_sql(spec, dialect))
            upserted = {}
            for spec in TARGETS:
                if spec.name in batches:
                    stmt.executeUpdate(upsert_sql(spec, staging[spec.name], dialect))
                    rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {staging[spec.name]}")
                    rs.next()
                    upserted[spec.name] = rs.getLong(1)
            for name in batches:
                rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {name}")
                rs.next()
                report.append((name, upserted[name], rs.getLong(1)))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            for name in batches:
                try:
                    stmt.execute(f"DROP TABLE {staging[name]}")
                except Exception as exc:
                    log.warning("could not drop staging table %s: %s", staging[name], exc)
            stmt.close()
    finally:
        conn.close()
    schema = "table_name string, upserted_rows bigint, table_rows bigint"
    return spark.createDataFrame(report, schema)
