"""Daily-fact reports against independently written SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.operators.ranking import number_rows, top_k_per_group
from adpulse.operators.stats import correlation_matrix, describe_numeric
from adpulse.operators.timeseries import assign_buckets, resolve_date_range, split_date_range, zscore
from adpulse.plans import facts
from tests.oracle import assert_same_rows

EXACT = [
    (facts.funnel_checks, facts.FUNNEL_CHECKS_SQL),
    (facts.date_buckets, facts.DATE_BUCKETS_SQL),
    (facts.net_negative_rows, facts.NET_NEGATIVE_ROWS_SQL),
    (facts.daily_kpis, facts.DAILY_KPIS_SQL),
    (facts.top_campaigns_by_spend, facts.TOP_CAMPAIGNS_BY_SPEND_SQL),
    (facts.campaign_weekly_kpis, facts.CAMPAIGN_WEEKLY_KPIS_SQL),
    (facts.campaign_flight_slices, facts.CAMPAIGN_FLIGHT_SLICES_SQL),
    (facts.report_windows, facts.REPORT_WINDOWS_SQL),
    (facts.platform_value_counts, facts.PLATFORM_VALUE_COUNTS_SQL),
    (facts.measure_summary, facts.MEASURE_SUMMARY_SQL),
    (facts.measure_correlations, facts.MEASURE_CORRELATIONS_SQL),
    (facts.repeated_fact_rows, facts.REPEATED_FACT_ROWS_SQL),
]


@pytest.mark.parametrize("job, sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_approx_placement_counts_within_5_percent(spark, sf001):
    got = {(r.country, r.channel): r.placements
           for r in facts.approx_placement_counts(spark, sf001).collect()}
    df = spark.read.parquet(f"{sf001}/campaign_daily.parquet")
    exact = {(r.country, r.channel): r.n for r in
             df.filter("country is not null and placement_name is not null")
             .groupBy("country", "channel").agg(F.countDistinct("placement_name").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_cpm_quantiles_rank_error(spark, sf001):
    df = spark.read.parquet(f"{sf001}/campaign_daily.parquet")
    rows = (df.filter("impressions > 0 and net_spend is not null and not isnan(net_spend) "
                      "and abs(net_spend) != double('inf')")
            .select("channel", (F.col("net_spend") * 1000.0 / F.col("impressions")).alias("cpm")))
    values: dict[str, list[float]] = {}
    for r in rows.collect():
        values.setdefault(r.channel, []).append(r.cpm)
    for r in facts.approx_cpm_quantiles(spark, sf001).collect():
        vals = sorted(values[r.channel])
        n = len(vals)
        assert r.rows == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = describe_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r.p25, r.p50, r.p75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_number_rows_splits_a_hot_group(spark):
    # One group holds most rows; numbering must still be a gapless 1..n per group.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(8)
    out = number_rows(df, ["g"], [F.col("v").desc()])
    got = {(r.g, r.v): r.row_number for r in out.collect()}
    assert got == {(g, v): {"hot": 3000, "cold": 7, None: 3}[g] - v for g, v in rows}
    assert number_rows(df.limit(0), ["g"], ["v"]).count() == 0


def test_top_k_is_exact(spark):
    rows = [("a", f"c{i:03d}", float(i % 17)) for i in range(500)] + [("b", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, name string, s double")
    out = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("name").asc()], 3)
    got = sorted((r.g, r["rank"], r.name) for r in out.collect())
    brute = sorted(rows[:-1], key=lambda r: (-r[2], r[1]))[:3]
    assert got == [("a", i + 1, brute[i][1]) for i in range(3)] + [("b", 1, "x")]


def test_correlation_constant_and_sparse(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, None)],
                               "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.correlation for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "a")] is None
    assert got[("a", "c")] is None and len(got) == 9


def test_zscore_threshold_needs_eleven_points(spark):
    ten = spark.createDataFrame([("s", 10.0)] * 10 + [("s", 100.0)], "k string, value double")
    r = zscore(ten, ["k"]).filter("value = 100").collect()[0]
    assert math.isclose(r.z_score, 3.0151, abs_tol=1e-4) and r.outlier
    nine = spark.createDataFrame([("s", 10.0)] * 9 + [("s", 100.0)], "k string, value double")
    r = zscore(nine, ["k"]).filter("value = 100").collect()[0]
    assert math.isclose(r.z_score, 2.8460, abs_tol=1e-4) and not r.outlier
    one = spark.createDataFrame([("s", 5.0), ("t", 1.0), ("t", 1.0)], "k string, value double")
    assert all(r.z_score is None and not r.outlier for r in zscore(one, ["k"]).collect())


def test_buckets_drop_partial_oldest(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(30)]
    out = assign_buckets(spark.createDataFrame(days, "d date"), "d", 7)
    starts = sorted({r.bucket_start for r in out.collect()})
    assert starts == [dt.date(2024, 1, 3), dt.date(2024, 1, 10), dt.date(2024, 1, 17), dt.date(2024, 1, 24)]
    short = spark.createDataFrame(days[:3], "d date")
    assert {(r.bucket_start, r.bucket_end) for r in assign_buckets(short, "d", 7).collect()} == {
        (dt.date(2023, 12, 28), dt.date(2024, 1, 3))}


def test_date_ranges_complete_and_tile(spark):
    df = spark.createDataFrame([(None, None), (dt.date(2024, 1, 1), None), (None, dt.date(2024, 1, 30))],
                               "s date, e date")
    out = resolve_date_range(df, "s", "e", as_of=dt.date(2024, 1, 31)).collect()
    assert all(r.days_between == 29 for r in out)
    assert (out[0].s, out[0].e) == (dt.date(2024, 1, 1), dt.date(2024, 1, 30))
    fl = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 16))], "s date, e date")
    for reverse in (False, True):
        sl = split_date_range(fl, "s", "e", 7, reverse=reverse).collect()
        covered = sorted(d for r in sl for d in range(r.slice_start.toordinal(), r.slice_end.toordinal() + 1))
        assert covered == list(range(dt.date(2024, 1, 1).toordinal(), dt.date(2024, 1, 16).toordinal() + 1))
        assert sum(r.days for r in sl) == 16


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300))
def test_quantile_paths_agree_with_interpolation(spark, values):
    from adpulse.operators.stats import _quantiles_by_rank, exact_quantiles
    df = spark.createDataFrame([("c", float(v)) for v in values], "column_name string, value double")
    xs = sorted(float(v) for v in values)

    def interp(p):
        pos = 1 + p * (len(xs) - 1)
        lo = int(math.floor(pos))
        frac = pos - lo
        return xs[lo - 1] + (frac * (xs[lo] - xs[lo - 1]) if frac > 0 else 0.0)

    probs = (0.1, 0.25, 0.5, 0.9)
    got = exact_quantiles(df, probs, accuracy=20).collect()[0]
    by_rank = {r.p: r._q for r in _quantiles_by_rank(df, probs, "column_name", "value").collect()}
    for i, p in enumerate(probs):
        assert math.isclose(got[f"q{i}"], interp(p), abs_tol=1e-9)
        assert math.isclose(by_rank[p], interp(p), abs_tol=1e-9)
