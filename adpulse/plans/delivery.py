"""What campaigns really delivered, from the latest version of every daily fact.

Feeds reload days and correct them, so each report here counts a fact once, as
its latest load has it: how complete a day's spend is after so many days,
whether the warehouse agrees with the platforms' own exports, and which weights
and rates the next media plan can start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite, finite_or_zero, ratio
from adpulse.plans.cross_channel import conform_platform_a, conform_platform_b, union_sources
from adpulse.sources.tables import read_table
from adpulse.streaming.upsert import DAILY_FACTS_LATEST_SQL, NATURAL_KEY, PRIORITY, latest_versions

PLAN_RATES = ["mix", "cpc", "ctr_pct", "engagement_pct", "vcr"]


def country_code(country: str) -> Column:
    """The country without outer spaces and in upper case."""
    return F.upper(F.trim(country))


def completeness(facts: DataFrame) -> DataFrame:
    """Per feed and load lag in days: the spend known by then, beside the final one."""
    lag_days = F.datediff(F.to_date("loaded_at"), "report_date").alias("lag_days")
    # Of one fact's versions those with a greater lag are later, so each replaces the one before it.
    versions = latest_versions(facts.select(*NATURAL_KEY, lag_days, "loaded_at", "net_spend"), [*NATURAL_KEY, "lag_days"], ["loaded_at", "net_spend"])
    history = Window.partitionBy(*NATURAL_KEY).orderBy("lag_days")
    spend = finite_or_zero("net_spend")
    changes = versions.select("source", "lag_days", spend.alias("spend"), F.lag(spend, 1, 0.0).over(history).alias("replaced"),
                              F.lead("lag_days").over(history).isNull().alias("is_final"))
    steps = changes.groupBy("source", "lag_days").agg(F.sum(F.col("spend") - F.col("replaced")).alias("change"),
                                                      F.sum(F.when(F.col("is_final"), F.col("spend")).otherwise(0.0)).alias("final"))
    feed = Window.partitionBy("source")
    known = F.sum("change").over(feed.orderBy("lag_days"))
    totals = steps.select("source", "lag_days", F.sum("final").over(feed).alias("final_spend"), known.alias("known"),
                          (F.col("lag_days") == F.max("lag_days").over(feed)).alias("is_last"))
    return totals.select("source", "lag_days", F.when(F.col("is_last"), F.col("final_spend")).otherwise(F.col("known")).alias("known_spend"),
                         "final_spend").withColumn("known_share", F.try_divide("known_spend", "final_spend"))


def reconcile(facts: DataFrame, exports: DataFrame) -> DataFrame:
    """Impressions and clicks per day, country and platform as the warehouse and the exports have them, and their gaps.

    A side without any row there has null, and so have the gaps then.
    """
    sides = {"warehouse": latest_versions(facts.select(*NATURAL_KEY, *PRIORITY)), "export": exports}
    measures = ["impressions", "clicks"]
    # Appended and summed once, so no join has to match null countries.
    rows = union_sources([side.select("report_date", country_code("country").alias("country"), "platform", *[
        (F.coalesce(m, F.lit(0)) if name == own else F.lit(None)).cast("long").alias(f"{own}_{m}") for m in measures for own in sides])
        for name, side in sides.items()])
    summed = rows.groupBy("report_date", "country", "platform").agg(*[F.sum(f"{own}_{m}").alias(f"{own}_{m}") for m in measures for own in sides])
    return summed.select("report_date", "country", "platform", *[column for m in measures for column in (
        F.col(f"warehouse_{m}"), F.col(f"export_{m}"), (F.col(f"warehouse_{m}") - F.col(f"export_{m}")).alias(f"{m}_gap"))])


def measured_plan_inputs(facts: DataFrame) -> DataFrame:
    """Each country's and channel's share of spend, and the channels' rates, in the form of the plan's inputs."""
    measures = ["net_spend", "clicks", "impressions", "engagements", "video_100"]
    cells = latest_versions(facts).groupBy(country_code("country").alias("country"), "channel").agg(
        F.sum(finite("net_spend")).alias("net_spend"), *[F.sum(m).alias(m) for m in measures[1:]])
    member = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in ("country", "channel")]))
    sums = cells.select(member.alias("of"), *measures).select("of.*", *measures).where(F.col("member").isNotNull()).groupBy(
        "dimension", "member").agg(*[F.sum(m).alias(m) for m in measures])
    weight = F.try_divide("net_spend", F.sum("net_spend").over(Window.partitionBy("dimension")))
    rates = [F.col("weight"), ratio("net_spend", "clicks"), ratio("clicks", "impressions", 100.0), ratio("engagements", "clicks", 100.0),
             ratio("video_100", "impressions")]
    return sums.withColumn("weight", weight).select("dimension", "member", "weight", *[
        F.when(F.col("dimension") == "channel", rate).alias(name) for name, rate in zip(PLAN_RATES, rates, strict=True)])


def spend_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How much of each feed's final spend is known so many days after the day itself."""
    return completeness(read_table(spark, root, "campaign_daily"))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where the warehouse facts and the two platforms' exports disagree, and by how much."""
    return reconcile(read_table(spark, root, "campaign_daily"), union_sources([conform_platform_a(spark, root), conform_platform_b(spark, root)]))


def plan_inputs_from_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Country weights and channel rates for the next media plan, from what campaigns delivered."""
    return measured_plan_inputs(read_table(spark, root, "campaign_daily"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

SPEND_COMPLETENESS_SQL = """
WITH f AS (SELECT *, CAST(CAST(loaded_at AS DATE) - report_date AS INTEGER) AS lag_days,
             CASE WHEN isfinite(net_spend) THEN net_spend ELSE 0 END AS spend,
             CASE WHEN isnan(net_spend) THEN NULL ELSE net_spend END AS order_spend FROM campaign_daily),
lags AS (SELECT DISTINCT source, lag_days FROM f),
known AS (
  SELECT l.source, l.lag_days AS known_by, f.spend FROM lags l JOIN f ON f.source = l.source AND f.lag_days <= l.lag_days
  QUALIFY row_number() OVER (
    PARTITION BY l.source, l.lag_days, report_date, country, channel, platform, campaign_name, placement_name, audience, objective
    ORDER BY loaded_at DESC, order_spend DESC NULLS LAST) = 1),
s AS (SELECT source, known_by AS lag_days, sum(spend) AS known_spend FROM known GROUP BY ALL)
SELECT source, lag_days, known_spend, last_value(known_spend) OVER w AS final_spend,
  known_spend / nullif(last_value(known_spend) OVER w, 0) AS known_share
FROM s WINDOW w AS (PARTITION BY source ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH latest AS ({DAILY_FACTS_LATEST_SQL}),
w AS (SELECT report_date, upper(trim(country)) AS country, platform, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks FROM latest GROUP BY ALL),
x AS (
  SELECT report_date, upper(trim(country)) AS country, platform, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks
  FROM (SELECT start_date AS report_date, country, channel_name AS platform, impressions, clicks FROM platform_a_stats
        UNION ALL
        SELECT date_start, country, channel_name, impressions, inline_link_clicks FROM platform_b_stats) GROUP BY ALL)
SELECT coalesce(w.report_date, x.report_date) AS report_date, coalesce(w.country, x.country) AS country,
  coalesce(w.platform, x.platform) AS platform, w.impressions AS warehouse_impressions, x.impressions AS export_impressions,
  w.impressions - x.impressions AS impressions_gap, w.clicks AS warehouse_clicks, x.clicks AS export_clicks, w.clicks - x.clicks AS clicks_gap
FROM w FULL JOIN x ON w.report_date IS NOT DISTINCT FROM x.report_date AND w.country IS NOT DISTINCT FROM x.country
  AND w.platform IS NOT DISTINCT FROM x.platform
"""

PLAN_INPUTS_FROM_ACTUALS_SQL = f"""
WITH latest AS ({DAILY_FACTS_LATEST_SQL}),
m AS (SELECT 'country' AS dimension, upper(trim(country)) AS member, * FROM latest
      UNION ALL SELECT 'channel', channel, * FROM latest),
s AS (SELECT dimension, member, sum(net_spend) FILTER (isfinite(net_spend)) AS spend, sum(clicks) AS clicks,
        sum(impressions) AS impressions, sum(engagements) AS engagements, sum(video_100) AS completed
      FROM m WHERE member IS NOT NULL GROUP BY ALL),
r AS (SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY dimension), 0) AS weight, dimension = 'channel' AS rated FROM s)
SELECT dimension, member, weight, CASE WHEN rated THEN weight END AS mix, CASE WHEN rated THEN spend / nullif(clicks, 0) END AS cpc,
  CASE WHEN rated THEN 100.0 * clicks / nullif(impressions, 0) END AS ctr_pct,
  CASE WHEN rated THEN 100.0 * engagements / nullif(clicks, 0) END AS engagement_pct,
  CASE WHEN rated THEN completed / nullif(impressions, 0) END AS vcr
FROM r
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "spend_completeness",
    "delivery_reconciliation",
    "plan_inputs_from_actuals",
)
