"""Large configurations, tied values and cycles give right results; jobs without another test are compared with SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.functions.text import first_contained
from adpulse.operators.html import html_records
from adpulse.operators.lookup import load_rule_book
from adpulse.operators.stats import exact_quantiles
from adpulse.plans import cross_channel, planning, qa
from adpulse.plans.pages import OFFER, OFFER_FIELDS


def test_a_select_can_name_any_table_and_be_previewed(spark, sf0001):
    assert cross_channel.selected_rows(spark, sf0001, "plan_inputs").count() > 0
    join = "SELECT n_name, r_name FROM Nation JOIN region ON n_regionkey = r_regionkey"
    assert cross_channel.selected_rows(spark, sf0001, join).count() == 25
    assert cross_channel.selected_rows(spark, sf0001, join, first=3).count() == 3


def test_only_queries_are_accepted(spark, sf0001):
    for text in ("DROP TABLE plan_inputs", "WITH a AS (SELECT 1) INSERT INTO b SELECT * FROM a"):
        with pytest.raises(Exception):
            cross_channel.selected_rows(spark, sf0001, text)


def test_weekly_scores_over_thirteen_weeks(spark, sf0001):
    rows = qa.qa_weekly_long_window(spark, sf0001)
    assert rows.select("bucket_start").distinct().count() == 13
    assert rows.filter("interval_days <> 7 or (outlier and abs(z_score) <= 3)").count() == 0


def test_quantiles_of_a_column_that_is_half_zeros(spark):
    values = spark.range(200_001).select(F.lit("c").alias("column_name"),
                                         F.greatest(F.lit(0), F.col("id") - 100_000).cast("double").alias("value"))
    row = exact_quantiles(values, (0.25, 0.5, 0.75)).first()
    assert (row.q0, row.q1, row.q2) == (0.0, 0.0, 50_000.0)


def test_ten_thousand_rules(spark):
    rules = spark.range(10_000).select(F.lit("model").alias("rule_set"), F.col("id").cast("int").alias("priority"),
                                       F.format_string("<%d>", "id").alias("match_text"), F.format_string("m%d", "id").alias("label"))
    book = load_rule_book(rules)
    names = spark.createDataFrame([("a <9999> <7>",), ("<9999>",), ("none",)], "name string")
    found = names.select(first_contained(F.col("name"), book.ordered("model"), "")).collect()
    assert [r[0] for r in found] == ["m7", "m9999", ""]


def test_plan_of_two_hundred_thousand_products(spark):
    one = spark.createDataFrame([(d, "x", 1.0) for d in ("country", "channel", "category", "market")],
                                "dimension string, member string, weight double")
    products = spark.range(200_000).select(F.lit("product").alias("dimension"), F.col("id").cast("string").alias("member"),
                                           F.lit(1.0).alias("weight"))
    inputs = one.union(products).withColumns({c: F.lit(None).cast("double") for c in ("mix", *planning.RATE_COLUMNS)})
    grid = planning.dimension_grid(inputs)
    assert grid.select("_product.member").distinct().count() == grid.count() == 200_000


def test_records_by_container_and_fields(spark):
    # Made-up pages with nested, unclosed and empty cards.
    page = ("<div class='big card'><h3>no</h3><h3 class=title> A &amp; B </h3><a>x</a><a href=u>y</a><img alt=''>"
            "<div class=card><span class='price'>1<script>2</script></span></div></div><div class=Card></div>")
    rows = html_records(spark.createDataFrame([(1, page), (2, None)], "page_id long, html string"), OFFER, OFFER_FIELDS)
    assert [tuple(r) for r in rows.orderBy("record_index").collect()] == [
        (1, 1, "A & B", "1", "u", ""), (1, 2, None, "1", None, None)]
