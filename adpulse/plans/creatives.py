"""What single ads and their attributes brought in, over the ad feed and the web analytics feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.keywords import longest_keyword
from adpulse.operators.timeseries import week_start
from adpulse.plans.stitching import clean_ad_performance, clean_web_sessions
from adpulse.sources.tables import read_table

ATTRIBUTES = ["ad_format_new", "static_video", "gender_new", "ad_orientation", "ad_duration", "ad_dimension", "model", "type"]
RETURN_KEYS = ["week_start", "market", "platform", "ad_name"]
AD_SUMS = ["impressions", "clicks", "budget"]
WEB_SUMS = ["sessions", "new_customers", "add_to_cart", "turnover_gross"]


def keyword_ads(spark: SparkSession, root: str) -> DataFrame:
    """The ad that each web keyword names, wherever the name stands in it, and the keyword's sessions.

    All ads ever run are candidates; the longest name wins. Repeated rows of the web feed count once.
    """
    web = read_table(spark, root, "web_sessions").where("keyword is not null").distinct()
    keywords = web.groupBy("keyword").agg(F.sum(F.coalesce("sessions", F.lit(0))).alias("sessions")).withColumn("lowered", F.lower("keyword"))
    names = read_table(spark, root, "ad_performance").select(F.lower("ad_name").alias("keyword"))
    return longest_keyword(keywords, "lowered", names, "ad_name").select("keyword", "ad_name", "sessions")


def creative_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Ads, delivery, budget and return per value of each decoded creative attribute."""
    ads = clean_ad_performance(spark, root)
    sums = ["impressions", "clicks", "order_count", "budget", "revenue"]
    # One row per ad and combination of attributes is left before the rows are repeated per attribute.
    ads = ads.groupBy("ad_name", *ATTRIBUTES).agg(*(F.sum(c).alias(c) for c in sums))
    pairs = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES)))
    rows = ads.select(pairs.alias("of"), "ad_name", *sums).select("of.*", "ad_name", *sums)
    cards = rows.groupBy("attribute", "value", "ad_name").agg(*(F.sum(c).alias(c) for c in sums)).groupBy("attribute", "value").agg(
        F.count("ad_name").alias("ads"), *(F.sum(c).alias(c) for c in sums))
    return cards.withColumns({"ctr": F.try_divide("clicks", "impressions"), "cpm": F.try_divide(1000 * F.col("budget"), F.col("impressions")),
                              "roas": F.try_divide("revenue", "budget")})


def creative_return(spark: SparkSession, root: str) -> DataFrame:
    """What each ad brought in on the website for its budget, per week.

    Both feeds are summed to the week and ad before they meet, so no measure is repeated.
    """
    def weekly(rows: DataFrame, sums: list[str]) -> DataFrame:
        return rows.groupBy(week_start("report_date").alias("week_start"), "market", "platform", F.lower("ad_name").alias("ad_name")).agg(
            *(F.sum(c).alias(c) for c in sums))

    ads, web = weekly(clean_ad_performance(spark, root), AD_SUMS).alias("a"), weekly(clean_web_sessions(spark, root), WEB_SUMS).alias("w")
    same = reduce(lambda x, y: x & y, (F.equal_null(f"a.{k}", f"w.{k}") for k in RETURN_KEYS))
    both = ads.join(web, same, "full").select(*(F.coalesce(f"a.{k}", f"w.{k}").alias(k) for k in RETURN_KEYS), *AD_SUMS, *WEB_SUMS)
    return both.withColumns({"cost_per_session": F.try_divide("budget", "sessions"), "return_on_budget": F.try_divide("turnover_gross", "budget")})


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

KEYWORD_ADS_SQL = """
WITH k AS (
  SELECT keyword, coalesce(sum(sessions), 0)::BIGINT AS sessions
  FROM (SELECT DISTINCT * FROM web_sessions WHERE keyword IS NOT NULL) GROUP BY keyword),
n AS (SELECT DISTINCT lower(ad_name) AS ad_name FROM ad_performance WHERE ad_name <> '')
SELECT keyword, (SELECT n.ad_name FROM n WHERE contains(lower(k.keyword), n.ad_name)
                 ORDER BY length(n.ad_name) DESC, n.ad_name LIMIT 1) AS ad_name, sessions
FROM k
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = ("keyword_ads", "creative_scorecard", "creative_return")
