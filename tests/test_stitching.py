"""Feed stitching jobs against independently written SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.functions.dates import week_label
from adpulse.functions.text import after_first, before_first, slugify, title_case
from adpulse.operators.lookup import load_rule_book
from adpulse.plans import stitching as st
from tests.oracle import assert_same_rows

EXACT = [
    (st.clean_ad_performance, st.CLEAN_AD_PERFORMANCE_SQL),
    (st.clean_web_sessions, st.CLEAN_WEB_SESSIONS_SQL),
    (st.country_code_audit, st.COUNTRY_CODE_AUDIT_SQL),
    (st.campaign_stitch, st.CAMPAIGN_STITCH_SQL),
    (st.stitch_source_summary, st.STITCH_SOURCE_SUMMARY_SQL),
    (st.market_week_performance, st.MARKET_WEEK_PERFORMANCE_SQL),
    (st.creative_attributes, st.CREATIVE_ATTRIBUTES_SQL),
    (st.ad_name_tags, st.AD_NAME_TAGS_SQL),
    (st.audience_tags, st.AUDIENCE_TAGS_SQL),
    (st.week_labels, st.WEEK_LABELS_SQL),
    (st.phase_labels, st.PHASE_LABELS_SQL),
    (st.region_groups, st.REGION_GROUPS_SQL),
    (st.feed_snapshot, st.FEED_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job, sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stitching_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_all_three_source_labels(spark, sf001):
    labels = {r.source for r in st.stitch_source_summary(spark, sf001).select("source").collect()}
    assert labels == {"Combined", "GA Only", "Performance Only"}


def test_text_rules(spark):
    df = spark.createDataFrame([("eye_wear x-y 2a", "carouselad_female_v_15_9x16", "ab_cd_ef"),
                                (None, "plain", "nosep")], "p string, n string, k string")
    r = df.select(title_case("p").alias("t"), before_first("k", "_").alias("b"),
                  after_first("k", "_").alias("a"), slugify(F.lit("Édition №7")).alias("s")).collect()
    assert (r[0].t, r[0].b, r[0].a, r[0].s) == ("Eye_Wear X-Y 2A", "ab", "cd_ef", "_dition_7")
    assert (r[1].t, r[1].b, r[1].a) == (None, "nosep", "")
    attrs = df.select(*[c.alias(k) for k, c in st.creative_columns(F.col("n")).items()]).collect()[0]
    assert tuple(attrs) == ("carouselad", "Static", "Female", "Vertical", "15", "9x16")


def test_dictionary_order_beats_text_order(spark):
    rules = spark.createDataFrame([("type", 1, "optical", "Optical"), ("type", 2, "sun", "Sunglasses")],
                                  "rule_set string, priority int, match_text string, label string")
    book = load_rule_book(rules)
    from adpulse.functions.text import first_contained
    out = spark.createDataFrame([("sun_optical",), ("nothing",)], "n string").select(
        first_contained(F.col("n"), book.ordered("type"), "").alias("t")).collect()
    assert [r.t for r in out] == ["Optical", ""]


def test_week_label_forms(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    r = df.select(week_label("d").alias("a"), week_label("d", iso_year=True).alias("b")).collect()[0]
    assert (r.a, r.b) == ("2023/KW52", "2022/KW52")


def test_many_to_many_fan_out(spark):
    rules = spark.createDataFrame([("region", 1, "DE", "DE")], "rule_set string, priority int, match_text string, label string")
    book = load_rule_book(rules)
    keys = "report_date date, platform string, market string, ad_name string, target_group_new string"
    ad = spark.createDataFrame([(dt.date(2024, 1, 1), "YT", "DE", "x", "a", 1.0),
                                (dt.date(2024, 1, 1), "YT", "DE", "x", "a", 2.0)], keys + ", budget double")
    web = spark.createDataFrame([(dt.date(2024, 1, 1), "YT", "DE", "x", "a", 7)], keys + ", sessions long")
    for c in st.CLEAN_AD_COLUMNS:
        if c not in ad.columns:
            ad = ad.withColumn(c, F.lit(None).cast("string"))
    for c in ["keyword", "ad_content", *st.WEB_MEASURES]:
        if c not in web.columns:
            web = web.withColumn(c, F.lit(None).cast("string"))
    out = st.stitch(ad, web, book).collect()
    assert sorted((r.source, r.budget, r.sessions) for r in out) == [("Combined", 1.0, 7), ("Combined", 2.0, 7)]
