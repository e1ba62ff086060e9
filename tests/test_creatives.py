"""Keyword search in large lists, range joins, and the reports built on them. All texts are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.text import first_contained
from adpulse.operators.keywords import keyword_hits, longest_keyword, tag_by_keywords
from adpulse.operators.ranges import match_ranges
from adpulse.plans import creatives, pacing, stitching
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("shortest", [0, 1, 3])
def test_keywords_give_the_same_labels_as_trying_each(spark, shortest):
    rng = random.Random(shortest)
    word = lambda low, high: "".join(rng.choice("abé_") for _ in range(rng.randint(low, high)))
    rules = [(i, word(max(1, shortest), 7), None if i % 9 == 0 else f"label {i}") for i in range(200)] + [(300, "", "rest")] * (shortest == 0)
    texts = spark.createDataFrame([(word(0, 12), "x") for _ in range(300)] + [(None, "x"), ("", "x"), ("ab" * 4000, "x")], "text string, keyword string")
    table = spark.createDataFrame(rules, "priority int, match_text string, label string")
    found = tag_by_keywords(texts, "text", table, "tag").withColumn("plain", first_contained("text", [r[1:] for r in rules], ""))
    assert found.count() == texts.count() and found.where("not tag <=> plain").isEmpty()
    pairs = {(r.text, r.keyword) for r in texts.select("text").distinct().join(
        keyword_hits(texts, table.select(F.col("match_text").alias("keyword"))), F.md5("text") == F.col("text_key")).select("text", "keyword").collect()}
    assert pairs == {(t.text, r[1]) for t in texts.collect() for r in rules if t.text and r[1] and r[1] in t.text}


def test_long_rule_lists_tag_the_feed_alike(spark, sf0001, monkeypatch):
    short = stitching.clean_ad_performance(spark, sf0001).collect()
    monkeypatch.setattr("adpulse.operators.keywords.MAX_BRANCHES", 0)
    assert sorted(map(str, stitching.clean_ad_performance(spark, sf0001).collect())) == sorted(map(str, short))


def test_no_keywords(spark):
    texts = spark.createDataFrame([("a",), (None,)], "text string")
    none = spark.createDataFrame([(None,), ("",)], "keyword string")
    assert [r.found for r in longest_keyword(texts, "text", none, "found").collect()] == [None, None]


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_range_join_finds_every_pair_once(spark, width):
    rng, day = random.Random(width), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    points = [(rng.choice("ab"), day(rng.randrange(40)), i) for i in range(80)] + [(None, day(1), 98), ("a", None, 99)]
    ranges = [(rng.choice("abc"), day(s := rng.randrange(-9, 50)), day(s + rng.randrange(-2, 20)), i) for i in range(60)]
    ranges += [("a", day(3), dt.date(9999, 12, 31), 60), (None, day(0), day(9), 61), ("a", None, day(9), 62)]
    found = match_ranges(spark.createDataFrame(points, "k string, at date, p int"), spark.createDataFrame(ranges, "k string, s date, e date, r int"),
                         ["k"], "at", "s", "e", width).select("p", "r").collect()
    assert sorted(map(tuple, found)) == sorted((p, r) for k, at, p in points for q, s, e, r in ranges if k and k == q and at and s and s <= at <= e)


@pytest.mark.parametrize("job, sql", [(creatives.keyword_ads, creatives.KEYWORD_ADS_SQL), (pacing.campaign_pacing, pacing.CAMPAIGN_PACING_SQL)],
                         ids=["keyword_ads", "campaign_pacing"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), sql, folder)


def test_each_feed_counts_once(spark, sf001):
    """Every measure adds up to its total over its own cleaned feed, and every attribute to the same totals."""
    ads, web = stitching.clean_ad_performance(spark, sf001), stitching.clean_web_sessions(spark, sf001)
    back = creatives.creative_return(spark, sf001)
    cards = creatives.creative_scorecard(spark, sf001)
    total = lambda df, c: df.agg(F.sum(c)).first()[0]
    for rows, measures in ((ads, creatives.AD_SUMS), (web, creatives.WEB_SUMS)):
        for measure in measures:
            assert total(back, measure) == pytest.approx(total(rows, measure))
    assert back.select(creatives.RETURN_KEYS).distinct().count() == back.count()
    per = cards.groupBy("attribute").agg(F.sum("budget").alias("b")).collect()
    assert len(per) == 8 and all(r.b == pytest.approx(total(ads, "budget")) for r in per)
