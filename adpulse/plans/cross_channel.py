"""Cross-channel reporting: conform two ad platforms' exports to one schema,
sum them to a twelve-key grain, append them and report spend and CTR.

The whole chain is one Catalyst plan. The line-of-business and country filter
tests grouping keys only, so Catalyst pushes it through the union and both
aggregates into the two Parquet scans.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.metrics import ctr_percent
from adpulse.functions.numeric import ratio
from adpulse.operators.reshape import preview
from adpulse.operators.timeseries import week_start
from adpulse.session import new_run_dir
from adpulse.sources.tables import SCHEMAS, read_table, register_view, scan, table_path
from adpulse.streaming.tables import list_names

GRAIN = ["report_date", "country", "campaign_name", "campaign_id", "placement_name", "placement_id",
         "ad_id", "ad_name", "currency", "channel", "platform", "line_of_business"]
MEASURES = ["impressions", "clicks", "net_spend", "video_views", "video_starts", "video_25",
            "video_50", "video_75", "video_100", "engagements"]
SHARED_TYPES = {
    "report_date": "date", "country": "string", "campaign_name": "string", "campaign_id": "bigint",
    "placement_name": "string", "placement_id": "bigint", "ad_id": "string", "ad_name": "string",
    "currency": "string", "channel": "string", "platform": "string", "line_of_business": "string",
    "impressions": "bigint", "clicks": "bigint", "net_spend": "double", "video_views": "bigint",
    "video_starts": "bigint", "video_25": "bigint", "video_50": "bigint", "video_75": "bigint",
    "video_100": "bigint", "engagements": "bigint",
}

# Shared column <- the first platform's column.
PLATFORM_A_MAPPING = {
    "report_date": "start_date", "country": "country", "campaign_name": "campaign_group_name",
    "campaign_id": "campaign_group_id", "placement_name": "campaign_name",
    "placement_id": "campaign_id", "ad_id": "creative_id", "ad_name": "creative_name",
    "currency": "account_currency", "channel": "channel", "platform": "channel_name",
    "line_of_business": "line_of_business", "impressions": "impressions", "clicks": "clicks",
    "net_spend": "cost_in_local_currency", "video_views": "video_views",
    "video_starts": "video_starts", "video_25": "video_first_quartile",
    "video_50": "video_midpoint", "video_75": "video_third_quartile",
    "video_100": "video_completions", "engagements": "total_engagements",
}

# Shared column <- the second platform's column; one source column may feed two targets.
PLATFORM_B_MAPPING = {
    "report_date": "date_start", "country": "country", "campaign_name": "campaign_name",
    "campaign_id": "campaign_id", "placement_name": "adset_name", "placement_id": "adset_id",
    "ad_id": "ad_id", "ad_name": "ad_name", "currency": "account_currency", "channel": "channel",
    "platform": "channel_name", "line_of_business": "line_of_business",
    "impressions": "impressions", "clicks": "inline_link_clicks", "net_spend": "spend",
    "video_views": "video_play_actions", "video_starts": "video_play_actions",
    "video_25": "video_p25_watched", "video_50": "video_p50_watched",
    "video_75": "video_p75_watched", "video_100": "video_p100_watched",
    "engagements": "post_engagement",
}


def _convert(src: Column, src_type: str, dst_type: str) -> Column:
    if src_type == dst_type:
        return src
    if src_type == "string" and dst_type == "double":
        # Decimal text; '' and 'N/A' (anything not a number) become null.
        return src.try_cast("decimal(38,10)").cast("double")
    if src_type == "string":
        return src.try_cast(dst_type)
    return src.cast(dst_type)


def conform(df: DataFrame, mapping: dict[str, str], types: dict[str, str] = SHARED_TYPES) -> DataFrame:
    """Rename and cast a platform's columns to the shared schema, in shared column order."""
    src_types = dict(df.dtypes)
    missing = sorted({s for s in mapping.values() if s not in src_types})
    if missing:
        raise ValueError(f"platform table lacks columns {missing}")
    return df.select(*[_convert(F.col(mapping[c]), src_types[mapping[c]], types[c]).alias(c)
                       for c in types])


def sum_to_grain(df: DataFrame) -> DataFrame:
    """One row per distinct twelve-key value (null is a value), measures summed."""
    return df.groupBy(*GRAIN).agg(*[F.sum(m).alias(m) for m in MEASURES])


def union_sources(dfs: list[DataFrame]) -> DataFrame:
    """Append conformed tables, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_aligned(dfs: list[DataFrame]) -> DataFrame:
    """Append by column name, filling absent columns with null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def filter_rows(df: DataFrame, equals: dict | None = None, not_equals: dict | None = None) -> DataFrame:
    """Conjunction of equality and inequality tests; a null fails both.

    Plain comparisons (null is not true in a filter) so the predicate can be
    pushed through unions and aggregates into the scans.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (not_equals or {}).items():
        cond = cond & (F.col(c) != F.lit(v))
    return df.filter(cond)


def unified(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both platforms conformed, summed to the twelve-key grain and appended."""
    return union_sources([sum_to_grain(conform(a, PLATFORM_A_MAPPING)),
                          sum_to_grain(conform(b, PLATFORM_B_MAPPING))])


def report(a: DataFrame, b: DataFrame, line_of_business: str = "CORE",
           excluded_country: str = "US") -> DataFrame:
    """The unified table for one line of business outside one country, with CTR as a percentage."""
    rows = filter_rows(unified(a, b), {"line_of_business": line_of_business},
                       {"country": excluded_country})
    return rows.withColumn("ctr_pct", ctr_percent("clicks", "impressions"))


def spend_by_campaign(report_rows: DataFrame) -> DataFrame:
    """Spend per day, country and campaign of report rows (summed across currencies)."""
    return (report_rows.groupBy("report_date", "country", "campaign_name")
            .agg(F.sum("net_spend").alias("spend")))


CORE_OUTSIDE_US = "SELECT * FROM platform_a_stats WHERE line_of_business = 'CORE' AND country <> 'US'"


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _platforms(spark: SparkSession, root: str):
    return read_table(spark, root, "platform_a_stats"), read_table(spark, root, "platform_b_stats")


def conform_platform_a(spark: SparkSession, root: str) -> DataFrame:
    """The first platform's export in the shared schema, summed to the twelve-key grain."""
    return sum_to_grain(conform(read_table(spark, root, "platform_a_stats"), PLATFORM_A_MAPPING))


def conform_platform_b(spark: SparkSession, root: str) -> DataFrame:
    """The second platform's export in the shared schema (text ids and spend cast), summed to the grain."""
    return sum_to_grain(conform(read_table(spark, root, "platform_b_stats"), PLATFORM_B_MAPPING))


def cross_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """The unified table, written once and read back (the stored copy feeds later reports)."""
    path = f"{new_run_dir(spark, 'cross_channel_report')}/unified"
    report(*_platforms(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def cross_channel_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per day, country and campaign for the CORE line of business outside the US."""
    return spend_by_campaign(report(*_platforms(spark, root)))


def cross_channel_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly impressions, clicks, spend, CTR and CPM per country, platform and currency."""
    rows = unified(*_platforms(spark, root)).withColumn("week_start", week_start("report_date"))
    sums = (rows.groupBy("week_start", "country", "platform", "currency")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("net_spend").alias("net_spend")))
    return sums.withColumns({"ctr_pct": ctr_percent("clicks", "impressions"),
                             "cpm": ratio("net_spend", "impressions", 1000.0)})


def selected_rows(spark: SparkSession, root: str, name_or_sql: str = CORE_OUTSIDE_US, first: int | None = None) -> DataFrame:
    """A table of the folder by name, or the result of one SELECT over its tables.

    Every table that the text names is published as a view of its name. ``first``
    limits the result to a preview of so many rows.
    """
    words = {word.lower() for word in re.findall(r"\w+", name_or_sql)}
    for file in list_names(spark, root):
        name = file.removesuffix(".parquet")
        if name != file and name.lower() in words:
            known = name in SCHEMAS
            register_view(read_table(spark, root, name) if known else spark.read.parquet(table_path(root, name)), name)
    rows = scan(spark, name_or_sql)
    return rows if first is None else preview(rows, n=first)


def delivery_feeds_appended(spark: SparkSession, root: str) -> DataFrame:
    """Daily facts and the ad-platform export in one table, aligned by column name; ``feed`` names the origin."""
    feeds = [read_table(spark, root, name).select(F.lit(name).alias("feed"), "*")
             for name in ("campaign_daily", "ad_performance")]
    return union_aligned(feeds)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_SUMS = ", ".join(f"sum({m}){'' if m == 'net_spend' else '::BIGINT'} AS {m}" for m in MEASURES)
_KEYS = ", ".join(GRAIN)

CONFORM_PLATFORM_A_SQL = f"""
SELECT {_KEYS}, {_SUMS} FROM (
  SELECT start_date AS report_date, country, campaign_group_name AS campaign_name,
    campaign_group_id AS campaign_id, campaign_name AS placement_name, campaign_id AS placement_id,
    CAST(creative_id AS VARCHAR) AS ad_id, creative_name AS ad_name, account_currency AS currency,
    channel, channel_name AS platform, line_of_business, impressions, clicks,
    cost_in_local_currency AS net_spend, video_views, video_starts, video_first_quartile AS video_25,
    video_midpoint AS video_50, video_third_quartile AS video_75, video_completions AS video_100,
    total_engagements AS engagements
  FROM platform_a_stats)
GROUP BY {_KEYS}
"""

CONFORM_PLATFORM_B_SQL = f"""
SELECT {_KEYS}, {_SUMS} FROM (
  SELECT date_start AS report_date, country, campaign_name, TRY_CAST(campaign_id AS BIGINT) AS campaign_id,
    adset_name AS placement_name, TRY_CAST(adset_id AS BIGINT) AS placement_id, ad_id, ad_name,
    account_currency AS currency, channel, channel_name AS platform, line_of_business, impressions,
    inline_link_clicks AS clicks, CAST(TRY_CAST(spend AS DECIMAL(38, 10)) AS DOUBLE) AS net_spend,
    video_play_actions AS video_views, video_play_actions AS video_starts,
    video_p25_watched AS video_25, video_p50_watched AS video_50, video_p75_watched AS video_75,
    video_p100_watched AS video_100, post_engagement AS engagements
  FROM platform_b_stats)
GROUP BY {_KEYS}
"""

CROSS_CHANNEL_REPORT_SQL = f"""
SELECT *, CASE WHEN impressions = 0 THEN NULL ELSE 100.0 * clicks / impressions END AS ctr_pct
FROM ({CONFORM_PLATFORM_A_SQL} UNION ALL {CONFORM_PLATFORM_B_SQL})
WHERE line_of_business = 'CORE' AND country <> 'US'
"""

CROSS_CHANNEL_SPEND_SQL = f"""
SELECT report_date, country, campaign_name, sum(net_spend) AS spend
FROM ({CROSS_CHANNEL_REPORT_SQL}) GROUP BY report_date, country, campaign_name
"""

CROSS_CHANNEL_WEEKLY_SQL = f"""
SELECT *, CASE WHEN impressions = 0 THEN NULL ELSE 100.0 * clicks / impressions END AS ctr_pct,
  CASE WHEN impressions = 0 THEN NULL ELSE 1000.0 * net_spend / impressions END AS cpm
FROM (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, country, platform, currency,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(net_spend) AS net_spend
  FROM ({CONFORM_PLATFORM_A_SQL} UNION ALL {CONFORM_PLATFORM_B_SQL})
  GROUP BY 1, 2, 3, 4)
"""

DELIVERY_FEEDS_APPENDED_SQL = """
SELECT 'campaign_daily' AS feed, * FROM campaign_daily
UNION ALL BY NAME SELECT 'ad_performance' AS feed, * FROM ad_performance
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "selected_rows",
    "delivery_feeds_appended",
    "conform_platform_a",
    "conform_platform_b",
    "cross_channel_report",
    "cross_channel_spend",
    "cross_channel_weekly",
)
