"""CSV staging round trips and raw landing keep every value unchanged."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from encore import schemas
from encore.plans import ingest, staging
from encore.sources.ingest import ingest_raw, read_landed
from encore.sources.stage import read_current_stage, read_stage, stage, write_stage
from tests.oracle import assert_same_rows, duckdb_views, rows_of_duckdb, rows_of_spark

# Awkward keys made up for the test: null, empty, look-alikes of null and numbers, spaces,
# and text holding a comma, a quote and a line break.
AWKWARD = [None, "", "NA", "N/A", "null", "007", " x ", 'a,"b"\nc', "tab\there", "ünï ©", "\\N", "\\\\N", "\\", "\\x"]


def test_csv_round_trip_keeps_awkward_values(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    rows = [(k, float(i) / 3 if i % 2 else None) for i, k in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="stage-") + "/t"
    assert write_stage(df, path, "t") == len(rows)
    back = read_stage(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_restaging_replaces_the_current_file_without_deleting(spark):
    schema = T.StructType([T.StructField("k", T.StringType())])
    root = tempfile.mkdtemp(prefix="stage-") + "/t"
    first_rows, first = stage(spark.createDataFrame([(k,) for k in AWKWARD], schema), root, "t")
    second_rows, second = stage(spark.createDataFrame([("a",), ("b",)], schema), root, "t")
    assert (first_rows, second_rows) == (len(AWKWARD), 2)
    assert read_current_stage(spark, root, schema).count() == 2
    assert read_stage(spark, first, schema).count() == len(AWKWARD)


def test_stage_summaries_report(spark, sf001):
    report = {r.summary_name: (r.rows_written, r.rows_read, r.rows_equal)
              for r in staging.stage_summaries_csv(spark, sf001).collect()}
    assert set(report) == set(schemas.SUMMARY_SCHEMAS)
    assert all(w == r == e and w > 0 for w, r, e in report.values())


def test_ingest_keeps_values_and_ignores_extra_columns(spark):
    src = tempfile.mkdtemp(prefix="landing-") + "/songs"
    rows = [(k, "A", "", "85%", "extra") for k in AWKWARD]
    spark.createDataFrame(rows, "song_title string, artist_name string, album_name string, popularity string, x string") \
        .write.json(src)
    dest = tempfile.mkdtemp(prefix="raw-") + "/songs"
    landed = ingest_raw(spark, "songs", src, dest, fmt="json")
    assert landed.columns == schemas.SONGS.names
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted([r[:4] for r in rows], key=repr)
    ingest_raw(spark, "songs", src, dest, fmt="json")
    assert read_landed(spark, "songs", dest).count() == len(rows)


def test_ingest_jobs_match_source_tables(spark, sf001):
    con = duckdb_views(sf001)
    for name in ("users", "artists", "songs", "playlists", "albums"):
        job = getattr(ingest, f"ingest_{name}")
        sql = getattr(ingest, f"INGEST_{name.upper()}_SQL")
        assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duckdb(con, sql))
