"""Streaming and incremental jobs: equal to the batch result, across restarts and batches."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.sources.tables import read_table
from adpulse.streaming import facts as sf
from adpulse.streaming import upsert as up
from adpulse.streaming.tables import state_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (sf.streaming_daily_totals, sf.STREAMING_DAILY_TOTALS_SQL),
    (sf.streaming_feed_freshness, sf.STREAMING_FEED_FRESHNESS_SQL),
    (up.daily_facts_latest, up.DAILY_FACTS_LATEST_SQL),
], ids=["daily_totals", "feed_freshness", "latest"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_batch_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def _split_by_load(spark, root, folder, parts=4):
    """Write the fact table as several files, one per range of load times, in load order."""
    facts = read_table(spark, root, "campaign_daily")
    ranked = facts.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return facts, paths


def test_stream_restart_neither_loses_nor_doubles(spark, sf0001, scratch):
    facts, parts = _split_by_load(spark, sf0001, f"{scratch}/parts")
    incoming = f"{scratch}/incoming"
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    # First run sees the first two loads only, then stops.
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(incoming)
    sf.run_daily_totals(spark, incoming, table, ckpt, max_files_per_trigger=1)
    # The rest arrives; the restarted query resumes from its checkpoint.
    for p in parts[2:]:
        spark.read.parquet(p).write.mode("append").parquet(incoming)
    got = {(r.report_date, r.source): r for r in
           sf.run_daily_totals(spark, incoming, table, ckpt, max_files_per_trigger=1).collect()}
    want = {(r.report_date, r.source): r for r in sf.daily_totals(facts).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.rows, g.impressions, g.clicks, g.last_loaded_at) == (w.rows, w.impressions, w.clicks, w.last_loaded_at)
        # Spend is summed in another order across micro-batches: equal up to rounding.
        assert (g.net_spend is None) == (w.net_spend is None)
        assert g.net_spend is None or math.isclose(g.net_spend, w.net_spend, rel_tol=1e-9, abs_tol=1e-9)


def test_upsert_batches_order_and_crash(spark, sf0001, scratch, monkeypatch):
    facts = read_table(spark, sf0001, "campaign_daily")
    want = up.latest_versions(facts)
    # Several explicit batches in reverse load order give the same table.
    halves = facts.randomSplit([0.5, 0.5], seed=3)
    t1 = f"{scratch}/t1"
    for part in reversed(halves):
        up.upsert_latest(spark, part, t1, incremental=False)
    got = up.read_target(spark, t1).select(*facts.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Incremental runs over a growing folder read only new files, also those whose rows were loaded earlier;
    # a run stopped before its commit is repeated without loss or duplication.
    cut = facts.agg(F.expr("percentile_approx(loaded_at, 0.5)")).collect()[0][0]
    source, t2 = f"{scratch}/source", f"{scratch}/t2"
    late = F.col("loaded_at") <= F.lit(cut)
    facts.filter(~late).write.parquet(source)
    up.upsert_latest(spark, spark.read.parquet(source), t2)
    before = up.read_target(spark, t2).count()
    facts.filter(late).write.mode("append").parquet(source)
    real_write = up.write_text

    def failing(*args, **kwargs):
        raise RuntimeError("stopped before commit")
    monkeypatch.setattr(up, "write_text", failing)
    with pytest.raises(RuntimeError):
        up.upsert_latest(spark, spark.read.parquet(source), t2)
    monkeypatch.setattr(up, "write_text", real_write)
    assert up.read_target(spark, t2).count() == before
    rec = up.upsert_latest(spark, spark.read.parquet(source), t2)
    assert rec["rows_read"] == facts.filter(late).count()
    again = up.upsert_latest(spark, spark.read.parquet(source), t2)
    assert again["seq"] == rec["seq"]
    got2 = up.read_target(spark, t2).select(*facts.columns)
    assert got2.exceptAll(want).count() == 0 and want.exceptAll(got2).count() == 0


def test_jobs_with_stored_state_run_twice(spark, sf0001):
    """A second run finds the first one's state and returns the same rows."""
    for job in (up.daily_facts_latest, sf.streaming_daily_totals, sf.streaming_feed_freshness):
        first, second = job(spark, sf0001), job(spark, sf0001)
        assert first.count() > 0 and first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_changed_files_are_read_again(spark, sf0001, scratch):
    """After the table is rewritten, also with fewer rows, the kept results describe the new one; new files are added to them."""
    facts = read_table(spark, sf0001, "campaign_daily")
    path = f"{scratch}/campaign_daily.parquet"
    few = facts.orderBy("loaded_at", *facts.columns).limit(300)
    jobs = ((up.daily_facts_latest, up.latest_versions, up.COLUMNS), (sf.streaming_daily_totals, sf.daily_totals, ["report_date", "source", "rows"]))
    for rows in (facts, few, facts):
        rows.coalesce(2).write.mode("overwrite").parquet(path)
        for job, batch, columns in jobs:
            got, want = job(spark, scratch).select(columns), batch(rows).select(columns)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    folders = [state_dir(spark, f"{scratch}/kept", path)]
    few.write.mode("append").parquet(path)
    folders.append(state_dir(spark, f"{scratch}/kept", path))
    few.write.mode("overwrite").parquet(path)
    folders.append(state_dir(spark, f"{scratch}/kept", path))
    assert folders[0] == folders[1] != folders[2]


def test_older_row_changes_nothing(spark, scratch):
    schema = "report_date date, source string, country string, channel string, platform string, " \
             "campaign_name string, placement_name string, audience string, objective string, " \
             "net_spend double, clicks long, impressions long, loaded_at timestamp_ntz"
    d = dt.date(2024, 1, 1)
    new = [(d, "s", None, "c", "p", "x", None, None, None, float("nan"), 1, 1, dt.datetime(2024, 1, 3)),
           (d, "s", None, "c", "p", "x", None, None, None, 5.0, 1, 1, dt.datetime(2024, 1, 3))]
    old = [(d, "s", None, "c", "p", "x", None, None, None, 99.0, 9, 9, dt.datetime(2024, 1, 2))]
    t = f"{scratch}/t"
    up.upsert_latest(spark, spark.createDataFrame(new, schema), t, incremental=False)
    up.upsert_latest(spark, spark.createDataFrame(old, schema), t, incremental=False)
    rows = up.read_target(spark, t).collect()
    assert len(rows) == 1 and rows[0].net_spend == 5.0
