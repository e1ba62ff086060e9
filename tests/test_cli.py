"""The command line runs a job by name and stores its result."""

from __future__ import annotations

from adpulse import cli


def test_every_job_is_listed():
    names = cli.jobs()
    assert len(names) >= 70 and "qa_variation" in names and "daily_facts_latest" in names
    assert all(callable(f) for f in names.values())


def test_runs_a_job_to_a_folder(spark, sf0001, scratch):
    cli.main(["daily_kpis", sf0001, "--output", f"{scratch}/out", "--master", "local[2]"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
