"""The job registry and command-line runner."""

from __future__ import annotations

from encore.__main__ import main
from encore.jobs import JOBS


def test_registry_holds_the_summaries_and_the_load():
    for name in ("top_artists", "user_listening_patterns", "playlist_analytics", "genre_popularity",
                 "user_favorite_genres", "refresh_summaries", "load_artist_summary", "measure_parse_failures"):
        assert name in JOBS


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_runs_a_job_into_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_plays", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 28


def test_passes_the_store_root_to_load_jobs(spark, sf0001, tmp_path):
    from encore.sources.store import SummaryStore
    store_root = str(tmp_path / "store")
    assert main(["refresh_summaries", sf0001, "--store-root", store_root, "--show", "5"]) == 0
    assert len(SummaryStore(spark, store_root).committed_runs()) == 1


def test_passes_the_stage_root_to_staged_summaries(spark, sf0001, tmp_path):
    from encore import schemas
    from encore.sources.stage import read_current_stage
    stage_root = str(tmp_path / "stage")
    assert main(["playlist_analytics", sf0001, "--stage-root", stage_root, "--show", "3"]) == 0
    staged = read_current_stage(spark, f"{stage_root}/playlist_analytics", schemas.PLAYLIST_ANALYTICS)
    assert staged.count() > 0
