"""Every job runs on a source folder whose tables exist but hold no rows."""

from __future__ import annotations

import pytest

from encore.jobs import JOBS
from encore.schemas import ALL_TABLES


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_root, name):
    rows = JOBS[name](spark, empty_root).collect()
    if name in ("refresh_summaries", "resume_refresh_after_stop", "stage_summaries_csv", "column_profile", "summary_history",
                "undo_last_refresh", "remove_old_runs", "erase_listeners"):
        assert rows
    else:
        assert rows == []
