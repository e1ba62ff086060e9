"""Reports over the whole daily fact table: KPIs, rankings, profiles, checks.

Each job reads ``campaign_daily`` with its explicit schema; Catalyst prunes
the scan to the columns a job touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import iso_week_label
from adpulse.functions.metrics import broken_rules, kpi_columns
from adpulse.functions.numeric import finite, sum_all
from adpulse.operators.aggregate import repeated_rows, sum_measures, value_counts
from adpulse.operators.ranking import top_k_per_group
from adpulse.operators.stats import correlation_matrix, describe_numeric
from adpulse.operators.timeseries import (assign_buckets, date_window, resolve_date_range,
                                          split_date_range, week_start)
from adpulse.sources.tables import read_table
from adpulse.spec import CAMPAIGN_AS_OF, CAMPAIGN_FACTS, CAMPAIGN_MEASURES, CAMPAIGN_QA, MeasureRoles


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_daily")


def _qa_window(df: DataFrame) -> DataFrame:
    return date_window(df, "report_date", days=CAMPAIGN_QA.window_days, as_of=CAMPAIGN_AS_OF)


def funnel_violations(df: DataFrame, roles: MeasureRoles, keep: list[str]) -> DataFrame:
    """Raw rows breaking at least one funnel rule, with the broken rule names."""
    return (df.withColumn("broken_rules", broken_rules(roles))
            .filter(F.col("broken_rules") != "")
            .select(*keep, "broken_rules"))


def funnel_checks(spark: SparkSession, root: str) -> DataFrame:
    """Raw fact rows whose funnel counts are impossible, with the broken rules named."""
    keep = ["report_date", "source", "campaign_name", "placement_name", "impressions", "clicks",
            "conversions", "video_starts", "video_25", "video_50", "video_75", "video_100",
            "loaded_at"]
    return funnel_violations(_facts(spark, root), CAMPAIGN_FACTS.roles, keep)


def date_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The QA window's distinct dates in 7-day buckets counted back from the latest date."""
    dates = _qa_window(_facts(spark, root)).select("report_date").distinct()
    return assign_buckets(dates, "report_date", 7).select(
        "report_date", "bucket_index", "bucket_start", "bucket_end")


def net_negative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily base groups whose measures add up below zero (left out of the variation check)."""
    f = CAMPAIGN_FACTS
    base = sum_measures(_qa_window(_facts(spark, root)), [f.date_col, *f.dimensions],
                        list(f.measures), null_as_zero=True)
    return (base.withColumn("measure_total", sum_all(f.measures))
            .filter(F.col("measure_total") < 0)
            .select(f.date_col, *f.dimensions, "net_spend", "impressions", "clicks", "measure_total"))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Media KPIs per day and feed from the day's sums."""
    measures = ["net_spend", "impressions", "clicks", "conversions", "revenue", "video_views"]
    sums = sum_measures(_facts(spark, root), ["report_date", "source"], measures)
    return sums.withColumns(kpi_columns(CAMPAIGN_FACTS.roles))


def top_campaigns_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k campaigns with the highest net spend per country (ties by name)."""
    spend = (_facts(spark, root).filter(F.col("country").isNotNull())
             .groupBy("country", "campaign_name")
             .agg(F.coalesce(F.sum(finite("net_spend")), F.lit(0.0)).alias("spend")))
    top = top_k_per_group(spend, ["country"],
                          [F.col("spend").desc(), F.col("campaign_name").asc_nulls_first()], k)
    return top.select("country", F.col("rank").cast("int").alias("rank"), "campaign_name", "spend")


def campaign_weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Weekly delivery and cost KPIs per campaign, labelled by ISO week."""
    df = _facts(spark, root).withColumn("week_start", week_start("report_date"))
    sums = sum_measures(df, ["campaign_name", "week_start"],
                        ["net_spend", "impressions", "clicks", "video_views"])
    roles = CAMPAIGN_FACTS.roles
    return (sums.withColumn("week_label", iso_week_label("week_start"))
            .withColumns(kpi_columns(roles, ["ctr", "cpm", "cpc", "cpv"]))
            .select("campaign_name", "week_start", "week_label", "net_spend", "impressions",
                    "clicks", "video_views", "ctr", "cpm", "cpc", "cpv"))


def campaign_flight_slices(spark: SparkSession, root: str, interval: int = 7) -> DataFrame:
    """Each campaign's flight cut into consecutive slices, the last clipped to the flight end."""
    flights = (_facts(spark, root).groupBy("campaign_name")
               .agg(F.min("report_date").alias("_start"), F.max("report_date").alias("_end")))
    return (split_date_range(flights, "_start", "_end", interval)
            .select("campaign_name", F.col("slice_index").cast("int").alias("slice_index"),
                    "slice_start", "slice_end", "days"))


def report_windows(spark: SparkSession, root: str, period: int = 30, exclude: int = 1,
                   as_of: dt.date = CAMPAIGN_AS_OF) -> DataFrame:
    """Complete each feed's reporting window (known end = its latest day) plus a default window."""
    known = (_facts(spark, root).filter(F.col("source").isNotNull()).groupBy("source")
             .agg(F.max("report_date").alias("end_date"))
             .select("source", F.lit(None).cast("date").alias("start_date"), "end_date"))
    # The default window: neither bound known, completed from as_of.
    default = spark.createDataFrame([(None, None, None)],
                                    "source string, start_date date, end_date date")
    ranges = known.unionByName(default)
    return resolve_date_range(ranges, "start_date", "end_date", period=period, exclude=exclude,
                              as_of=as_of).select("source", "start_date", "end_date", "days_between")


def platform_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per platform, most frequent first."""
    counts = value_counts(_facts(spark, root), "platform")
    return counts.orderBy(F.col("rows").desc(), F.col("platform").asc())


def measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every measure column."""
    return describe_numeric(_facts(spark, root), list(CAMPAIGN_MEASURES))


def measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of measure columns, to two decimals."""
    return correlation_matrix(_facts(spark, root), list(CAMPAIGN_MEASURES))


def approx_placement_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct placements per country and channel."""
    df = _facts(spark, root).filter(F.col("country").isNotNull() & F.col("placement_name").isNotNull())
    return (df.groupBy("country", "channel")
            .agg(F.approx_count_distinct("placement_name", rsd).cast("double").alias("placements")))


def approx_cpm_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row-level CPM per channel."""
    df = _facts(spark, root)
    rows = (df.filter((F.col("impressions") > 0) & finite("net_spend").isNotNull())
            .withColumn("cpm", F.col("net_spend") * 1000.0 / F.col("impressions")))
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("cpm", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("channel", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def repeated_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored more than once (reloads), with their number of copies."""
    reps = repeated_rows(_facts(spark, root))
    return reps.select("report_date", "source", "campaign_name", "placement_name", "net_spend",
                       "loaded_at", "copies")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# --------------------------------------------------------------------------

def _nz(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


FUNNEL_CHECKS_SQL = """
SELECT * FROM (
  SELECT report_date, source, campaign_name, placement_name, impressions, clicks, conversions,
    video_starts, video_25, video_50, video_75, video_100, loaded_at,
    concat_ws(';',
      CASE WHEN clicks > impressions THEN 'CLICKS>IMPRESSIONS' END,
      CASE WHEN conversions > clicks THEN 'CONVERSIONS>CLICKS' END,
      CASE WHEN video_starts < video_25 OR video_25 < video_50 OR video_50 < video_75
                OR video_75 < video_100 THEN 'VIDEO NOT IN ORDER' END) AS broken_rules
  FROM campaign_daily)
WHERE broken_rules <> ''
"""

DATE_BUCKETS_SQL = """
WITH d AS (SELECT DISTINCT report_date FROM campaign_daily
           WHERE report_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'),
b AS (SELECT max(report_date) AS hi, min(report_date) AS lo FROM d),
k AS (SELECT report_date, hi, lo, CAST(floor((hi - report_date) / 7) AS INTEGER) AS bucket_index FROM d, b)
SELECT report_date, bucket_index, hi - (bucket_index * 7 + 6) AS bucket_start,
       hi - bucket_index * 7 AS bucket_end
FROM k WHERE bucket_index = 0 OR (bucket_index + 1) * 7 <= (hi - lo) + 1
"""

_ALL13 = ["net_spend", "impressions", "clicks", "conversions", "revenue", "video_views",
          "video_starts", "video_25", "video_50", "video_75", "video_100", "gross_spend",
          "engagements"]

NET_NEGATIVE_ROWS_SQL = f"""
WITH g AS (
  SELECT report_date, source, country, channel, platform, campaign_name, placement_name, audience,
    objective,
    {", ".join(f"sum(coalesce({_nz(m) if m in ('net_spend', 'revenue', 'gross_spend') else m}, 0)) AS {m}" for m in _ALL13)}
  FROM campaign_daily WHERE report_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'
  GROUP BY ALL)
SELECT report_date, source, country, channel, platform, campaign_name, placement_name, audience,
  objective, net_spend, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
  ({" + ".join(f"{m}::DOUBLE" for m in _ALL13)}) AS measure_total
FROM g WHERE ({" + ".join(f"{m}::DOUBLE" for m in _ALL13)}) < 0
"""

DAILY_KPIS_SQL = f"""
WITH s AS (
  SELECT report_date, source, sum({_nz('net_spend')}) AS net_spend,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(conversions)::BIGINT AS conversions, sum({_nz('revenue')}) AS revenue,
    sum(video_views)::BIGINT AS video_views
  FROM campaign_daily GROUP BY report_date, source)
SELECT *,
  CASE WHEN impressions = 0 THEN NULL ELSE clicks::DOUBLE / impressions END AS ctr,
  CASE WHEN clicks = 0 THEN NULL ELSE conversions::DOUBLE / clicks END AS cvr,
  CASE WHEN impressions = 0 THEN NULL ELSE 1000 * net_spend / impressions END AS cpm,
  CASE WHEN clicks = 0 THEN NULL ELSE net_spend / clicks END AS cpc,
  CASE WHEN conversions = 0 THEN NULL ELSE net_spend / conversions END AS cpa,
  CASE WHEN video_views = 0 THEN NULL ELSE net_spend / video_views END AS cpv,
  CASE WHEN net_spend = 0 THEN NULL ELSE revenue / net_spend END AS roas,
  CASE WHEN conversions = 0 THEN NULL ELSE revenue / conversions END AS aov
FROM s
"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
WITH s AS (
  SELECT country, campaign_name, coalesce(sum({_nz('net_spend')}), 0.0) AS spend
  FROM campaign_daily WHERE country IS NOT NULL GROUP BY country, campaign_name),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY spend DESC, campaign_name ASC NULLS FIRST) AS rn FROM s)
SELECT country, CAST(rn AS INTEGER) AS rank, campaign_name, spend FROM r WHERE rn <= 10
"""

CAMPAIGN_WEEKLY_KPIS_SQL = f"""
WITH s AS (
  SELECT campaign_name, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
    sum({_nz('net_spend')}) AS net_spend, sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks, sum(video_views)::BIGINT AS video_views
  FROM campaign_daily GROUP BY 1, 2)
SELECT campaign_name, week_start,
  CAST(isoyear(week_start) AS VARCHAR) || '/KW' || CAST(week(week_start) AS VARCHAR) AS week_label,
  net_spend, impressions, clicks, video_views,
  CASE WHEN impressions = 0 THEN NULL ELSE clicks::DOUBLE / impressions END AS ctr,
  CASE WHEN impressions = 0 THEN NULL ELSE 1000 * net_spend / impressions END AS cpm,
  CASE WHEN clicks = 0 THEN NULL ELSE net_spend / clicks END AS cpc,
  CASE WHEN video_views = 0 THEN NULL ELSE net_spend / video_views END AS cpv
FROM s
"""

CAMPAIGN_FLIGHT_SLICES_SQL = """
WITH f AS (SELECT campaign_name, min(report_date) AS s, max(report_date) AS e
           FROM campaign_daily GROUP BY campaign_name),
x AS (SELECT campaign_name, s, e, unnest(range(1, CAST(floor((e - s) / 7) AS BIGINT) + 2)) AS k FROM f)
SELECT campaign_name, CAST(k AS INTEGER) AS slice_index, s + CAST(7 * (k - 1) AS INTEGER) AS slice_start,
  least(s + CAST(7 * k - 1 AS INTEGER), e) AS slice_end,
  CAST(least(s + CAST(7 * k - 1 AS INTEGER), e) - (s + CAST(7 * (k - 1) AS INTEGER)) + 1 AS INTEGER) AS days
FROM x
"""

REPORT_WINDOWS_SQL = """
SELECT source, max(report_date) - 29 AS start_date, max(report_date) AS end_date, 29 AS days_between
FROM campaign_daily WHERE source IS NOT NULL GROUP BY source
UNION ALL
SELECT NULL, DATE '2024-03-02', DATE '2024-03-31', 29
"""

PLATFORM_VALUE_COUNTS_SQL = """
SELECT platform, count(*)::BIGINT AS rows FROM campaign_daily WHERE platform IS NOT NULL
GROUP BY platform
"""

MEASURE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std,
      min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
      quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT CASE WHEN isfinite({m}::DOUBLE) THEN {m}::DOUBLE END AS v FROM campaign_daily)"""
    for m in _ALL13)

MEASURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
      round_even(CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2
                       OR stddev_samp(x) FILTER (WHERE y IS NOT NULL) = 0
                       OR stddev_samp(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
                  ELSE covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE y IS NOT NULL)
                                           * stddev_samp(y) FILTER (WHERE x IS NOT NULL)) END, 2) AS correlation
    FROM (SELECT CASE WHEN isfinite({a}::DOUBLE) THEN {a}::DOUBLE END AS x,
                 CASE WHEN isfinite({b}::DOUBLE) THEN {b}::DOUBLE END AS y FROM campaign_daily)"""
    for a in _ALL13 for b in _ALL13)

REPEATED_FACT_ROWS_SQL = """
SELECT report_date, source, campaign_name, placement_name, net_spend, loaded_at, copies FROM (
  SELECT *, count(*)::BIGINT AS copies FROM campaign_daily GROUP BY ALL HAVING count(*) > 1)
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "funnel_checks",
    "date_buckets",
    "net_negative_rows",
    "daily_kpis",
    "top_campaigns_by_spend",
    "campaign_weekly_kpis",
    "campaign_flight_slices",
    "report_windows",
    "platform_value_counts",
    "measure_summary",
    "measure_correlations",
    "approx_placement_counts",
    "approx_cpm_quantiles",
    "repeated_fact_rows",
)
