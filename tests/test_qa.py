"""Campaign QA jobs against independently written SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.plans import qa
from adpulse.spec import CAMPAIGN_AS_OF, CAMPAIGN_QA
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (qa.qa_daily_base, qa.QA_DAILY_BASE_SQL),
    (qa.qa_freshness, qa.QA_FRESHNESS_SQL),
    (qa.qa_level_rollups, qa.QA_LEVEL_ROLLUPS_SQL),
    (qa.qa_invalid_buckets, qa.QA_INVALID_BUCKETS_SQL),
    (qa.qa_variation, qa.QA_VARIATION_SQL),
    (qa.qa_outliers, qa.QA_OUTLIERS_SQL),
    (qa.qa_dimension_profile, qa.QA_DIMENSION_PROFILE_SQL),
    (qa.qa_period_change, qa.QA_PERIOD_CHANGE_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_qa_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_last_week_end():
    assert qa.last_week_end(dt.date(2024, 4, 1), "Sat") == dt.date(2024, 3, 30)
    assert qa.last_week_end(dt.date(2024, 3, 30), "Sat") == dt.date(2024, 3, 23)
    assert qa.last_week_end(dt.date(2024, 3, 31), "Sat") == dt.date(2024, 3, 30)


def test_freshness_labels(spark):
    rows = spark.createDataFrame(
        [("a", dt.date(2024, 1, 30)), ("b", dt.date(2024, 1, 28)), ("c", dt.date(2024, 1, 24))],
        "source string, report_date date")
    out = {r.source: r for r in qa.freshness(rows, CAMPAIGN_QA, dt.date(2024, 1, 31)).collect()}
    assert out["a"].vs_last_week_end == "updated"
    assert out["b"].vs_last_week_end == "updated to last Sat"
    assert out["c"].vs_last_week_end == "* missing 3 days"
    assert [out[k].vs_max_date for k in "abc"] == ["updated", "* missing 2 days", "* missing 6 days"]


def test_report_writes_every_table(spark, sf0001, scratch):
    facts = spark.read.parquet(f"{sf0001}/campaign_daily.parquet")
    paths = qa.run_qa_report(spark, facts, CAMPAIGN_QA, CAMPAIGN_AS_OF, scratch,
                             run_ts=dt.datetime(2024, 4, 1, 6, 0))
    assert set(paths) >= {"freshness", "variation", "outliers", "invalid_rows", "dimension_profile",
                          "daily_base"}
    assert all("qa_report_20240401_060000" in p for k, p in paths.items() if k != "daily_base")
    var = spark.read.parquet(paths["variation"])
    assert var.filter(F.col("outlier")).count() == spark.read.parquet(paths["outliers"]).count()


def test_unbound_roles_disable_kpis_and_rules(spark):
    from adpulse.spec import FactSpec, MeasureRoles, QaSpec
    from adpulse.functions.metrics import kpi_columns, funnel_breaks
    roles = MeasureRoles(spend="cost", impressions="imps", clicks="clicks", conversions="conv")
    assert list(kpi_columns(roles)) == ["ctr", "cvr", "cpm", "cpc", "cpa"]
    assert [n for n, _ in funnel_breaks(roles)] == ["CLICKS>IMPRESSIONS", "CONVERSIONS>CLICKS"]
    facts = FactSpec("day", ("market",), ("cost", "imps", "clicks", "conv"), roles)
    spec = QaSpec(facts=facts, levels={"market": ("market",)}, intervals=(1,))
    rows = [(dt.date(2024, 3, d), "m", float(d), 100, 10 if d != 5 else 200, 1) for d in range(1, 15)]
    df = spark.createDataFrame(rows, "day date, market string, cost double, imps long, clicks long, conv long")
    buckets = qa.bucket_sums(qa.level_daily(df, spec), spec)
    invalid = qa.invalid_buckets(buckets, spec, dt.date(2024, 3, 15)).collect()
    assert [(r.day, r.broken_rules) for r in invalid] == [(dt.date(2024, 3, 5), "CLICKS>IMPRESSIONS")]
    metrics = {r.metric for r in qa.variation(buckets, spec, dt.date(2024, 3, 15)).select("metric").distinct().collect()}
    assert metrics == {"cost", "imps", "clicks", "conv", "ctr", "cvr", "cpm", "cpc", "cpa"}


def test_buckets_partition_valid_invalid_and_negative(spark, sf001):
    from adpulse.sources.tables import read_table
    rows = qa.windowed_facts(read_table(spark, sf001, "campaign_daily"), CAMPAIGN_QA, CAMPAIGN_AS_OF)
    b = qa.bucket_sums(qa.level_daily(rows, CAMPAIGN_QA), CAMPAIGN_QA).cache()
    total = b.count()
    negative = b.filter("_total < 0").count()
    broken = b.filter("_total >= 0 and broken_rules != ''").count()
    valid = b.filter("_total >= 0 and broken_rules = ''").count()
    assert negative + broken + valid == total and valid > 0
    b.unpersist()


def test_spec_from_config_matches_built_in(spark, sf0001):
    import json
    from adpulse.sources.tables import read_table
    from adpulse.spec import QaSpec
    conf = json.loads(json.dumps({
        "facts": {
            "date": "report_date",
            "dimensions": ["source", "country", "channel", "platform", "campaign_name", "placement_name",
                           "audience", "objective"],
            "measures": {"net_spend": "double", "impressions": "long", "clicks": "long", "conversions": "long",
                         "revenue": "double", "video_views": "long", "video_starts": "long", "video_25": "long",
                         "video_50": "long", "video_75": "long", "video_100": "long", "gross_spend": "double",
                         "engagements": "long"},
            "roles": {"spend": "net_spend", "impressions": "impressions", "clicks": "clicks",
                      "conversions": "conversions", "revenue": "revenue", "video_views": "video_views",
                      "video_starts": "video_starts", "video_25": "video_25", "video_50": "video_50",
                      "video_75": "video_75", "video_100": "video_100"}},
        "levels": {"channel": ["country", "channel"], "platform": ["country", "channel", "platform"],
                   "campaign": ["country", "channel", "platform", "campaign_name"]},
        "intervals": [1, 7]}))
    spec = QaSpec.from_dict(conf)
    assert spec == CAMPAIGN_QA
    facts = read_table(spark, sf0001, "campaign_daily")
    a = qa.variation(qa.bucket_sums(qa.level_daily(qa.windowed_facts(facts, spec, CAMPAIGN_AS_OF), spec), spec),
                     spec, CAMPAIGN_AS_OF)
    assert a.count() == qa.qa_variation(spark, sf0001).count()
