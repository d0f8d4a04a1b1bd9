"""Each job with a DuckDB SQL statement of its result gives the same rows as DuckDB over the same tables.

A job ``name`` in a plans module is paired with that module's ``NAME_SQL`` constant.
"""

from __future__ import annotations

import pytest

from encore.plans import activity, graphs, ingest, listening, load_checks, quality, refresh, reports, summaries
from tests.oracle import assert_same_rows, duckdb_views, rows_of_duckdb, rows_of_spark

MODULES = [summaries, quality, activity, listening, ingest, graphs, load_checks, refresh, reports]
ORDERED = {"top_artists"}


def _cases():
    out = []
    for mod in MODULES:
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr in getattr(mod, "__all__", [attr]):
                name = attr[: -len("_SQL")].lower()
                out.append(pytest.param(name, getattr(mod, name), getattr(mod, attr), id=name))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_views(odd)


@pytest.mark.parametrize("name,job,sql", CASES)
def test_matches_duckdb(spark, sf001, duck, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duckdb(duck, sql), ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql", CASES)
def test_matches_duckdb_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duckdb(duck_odd, sql), ordered=name in ORDERED)
