"""Small reshaping operators and the generic HTML element extractor."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from adpulse.functions.dates import parse_two_digit_year
from adpulse.functions.text import normalize_text
from adpulse.operators.html import html_elements
from adpulse.operators.reshape import clean_missing, derive_funnel, expand_weeks, preview, project


def test_project_and_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, float("inf"), None)], "id long, x double, s string")
    out = project(clean_missing(df, fill=0.0), keep=["x", "id"], rename={"x": "value"}, constants={"k": 1})
    assert out.columns == ["value", "id", "k"]
    assert [r.value for r in out.collect()] == [0.0, 0.0]
    assert [r.x for r in clean_missing(df).collect()] == [None, None]


def test_preview_and_weeks(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v long")
    assert [r.v for r in preview(df, [F.col("v").desc()], 3).collect()] == [9, 8, 7]
    weeks = expand_weeks(df.limit(1), dt.date(2023, 1, 1), 3).collect()
    assert [(r.week, r.week_start) for r in weeks] == [(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 8)),
                                                       (3, dt.date(2023, 1, 15))]


def test_funnel(spark):
    df = spark.createDataFrame([(100.0, 2.0, 1.0, 2.0, 0.5, 1.6)],
                               "spend double, cpc double, ctr_pct double, engagement_pct double, vcr double, roas double")
    r = derive_funnel(df, conversion_rate=0.02).collect()[0]
    assert (r.clicks, r.impressions, r.engagements, r.revenue) == (50.0, 5000.0, 1.0, 160.0)
    assert math.isclose(r.conversions, 1.0) and r.completed_views == 2500.0


def test_text_and_dates(spark):
    df = spark.createDataFrame([("brand_name__", "1/2/99"), ("x", "1/2/23")], "s string, d string")
    rows = df.select(normalize_text("s", ("strip_trailing_underscore", "title")).alias("t"),
                     parse_two_digit_year("d").alias("d")).collect()
    assert [r.t for r in rows] == ["Brand_Name", "X"]
    assert [r.d for r in rows] == [dt.date(1999, 2, 1), dt.date(2023, 2, 1)]


def test_html_elements(spark):
    page = ("<ul><LI class=a data-x='1'>one<li class=b>two</ul><li class=a>three"
            "<script>'<li class=a>no</li>'</script>")
    df = spark.createDataFrame([(7, page)], "page_id long, html string")
    rows = html_elements(df, "li", {"class": "a"}).collect()
    # An unclosed item stays open until its list closes, so it holds the next item's text.
    assert [(r.position, r.text) for r in rows] == [(1, "onetwo"), (2, "three")]
    assert rows[0].attributes == {"class": "a", "data-x": "1"}
    assert html_elements(df, "li", {"data-x": True}).count() == 1


def test_net_negative_split_and_tags(spark):
    from adpulse.functions.text import tag_keywords
    from adpulse.operators.aggregate import drop_net_negative
    df = spark.createDataFrame([(1, -5.0, 2), (2, 1.0, None), (3, None, None)], "id long, a double, b long")
    assert sorted(r.id for r in drop_net_negative(df, ["a", "b"]).collect()) == [2, 3]
    t = spark.createDataFrame([("SUN_Optical",)], "n string").select(
        tag_keywords("n", [("optical", "Optical"), ("sun", "Sunglasses")]).alias("t")).collect()[0].t
    assert t == "Optical"


def test_per_distinct_value_keeps_rows_and_nulls(spark):
    from adpulse.functions.text import title_case
    from adpulse.operators.lookup import per_distinct_value
    df = spark.createDataFrame([(1, "eye_wear"), (2, "eye_wear"), (3, None), (4, "x-y 2a")], "id long, p string")
    out = {r.id: r.t for r in per_distinct_value(df, "p", title_case, "t").collect()}
    assert out == {1: "Eye_Wear", 2: "Eye_Wear", 3: None, 4: "X-Y 2A"}
