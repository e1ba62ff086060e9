"""Feed-quality reports over the daily fact table: restatements and load lag.

A feed restates a row when it reloads the same day and dimensions with other
measures; the QA base then counts only what the latest load says. These
reports show how much of that happens per feed and day, and how late feeds
deliver, before the QA window is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite
from adpulse.operators.stats import exact_quantiles
from adpulse.sources.tables import read_table
from adpulse.spec import CAMPAIGN_FACTS

NATURAL_KEY = [CAMPAIGN_FACTS.date_col, *CAMPAIGN_FACTS.dimensions]
LATE_DAYS = 7


def restatements(facts: DataFrame) -> DataFrame:
    """Per day and feed: keys loaded in more than one version, and the spend change they made.

    Exact repeats are one version. For a restated key the change is the net
    spend of its latest load minus that of its first load (NaN, infinite and
    null spend count as 0; ties in load time are broken by the larger spend).
    """
    versions = facts.distinct()
    spend = F.coalesce(finite("net_spend"), F.lit(0.0))
    ordering = F.struct(F.col("loaded_at"), spend)
    per_key = (versions.groupBy(*NATURAL_KEY)
               .agg(F.count(F.lit(1)).alias("_versions"),
                    F.max_by(spend, ordering).alias("_last"),
                    F.min_by(spend, F.struct(F.col("loaded_at"), -spend)).alias("_first"))
               .filter(F.col("_versions") > 1))
    return (per_key.groupBy("report_date", "source")
            .agg(F.count(F.lit(1)).alias("restated_keys"),
                 F.sum("_versions").alias("versions"),
                 F.sum(F.col("_last") - F.col("_first")).alias("spend_change")))


def load_lag(facts: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per feed: rows, median and 90th percentile (interpolated) and largest load lag in days, late rows."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("report_date"))
    rows = facts.filter(F.col("source").isNotNull()).select("source", lag.cast("double").alias("value"))
    rows = rows.filter(F.col("value").isNotNull())
    basic = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.max("value").cast("int").alias("max_lag_days"),
        F.sum(F.when(F.col("value") > late_days, 1).otherwise(0)).cast("long").alias("late_rows"))
    quant = exact_quantiles(rows, (0.5, 0.9), group="source")
    return (basic.join(quant, on="source")
            .select("source", "rows", F.col("q0").alias("median_lag_days"),
                    F.col("q1").alias("p90_lag_days"), "max_lag_days", "late_rows"))


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without any fact row between two delivery days of a feed's campaign."""
    days = (read_table(spark, root, "campaign_daily").select("source", "campaign_name", "report_date")
            .filter(F.col("report_date").isNotNull()).distinct())
    following = F.lead("report_date").over(Window.partitionBy("source", "campaign_name").orderBy("report_date"))
    return (days.withColumn("_next", following).withColumn("gap_days", F.datediff("_next", "report_date") - 1)
            .filter(F.col("gap_days") > 0)
            .select("source", "campaign_name", F.date_add("report_date", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"), "gap_days"))


def restated_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Restated keys per day and feed of the fact table, with the spend change they made."""
    return restatements(read_table(spark, root, "campaign_daily"))


def feed_load_lag(spark: SparkSession, root: str) -> DataFrame:
    """Load lag per feed of the fact table: median, 90th percentile, largest and late rows."""
    return load_lag(read_table(spark, root, "campaign_daily"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

DELIVERY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source, campaign_name, report_date FROM campaign_daily WHERE report_date IS NOT NULL),
n AS (SELECT *, lead(report_date) OVER (PARTITION BY source, campaign_name ORDER BY report_date) AS following FROM d)
SELECT source, campaign_name, report_date + 1 AS gap_start, following - 1 AS gap_end,
  CAST(following - report_date - 1 AS INTEGER) AS gap_days
FROM n WHERE following - report_date > 1
"""

RESTATED_FACT_ROWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM campaign_daily),
s AS (SELECT *, coalesce(CASE WHEN isfinite(net_spend) THEN net_spend END, 0.0) AS sp FROM v),
k AS (
  SELECT report_date, source, country, channel, platform, campaign_name, placement_name, audience, objective,
    count(*) AS n,
    arg_max(sp, (loaded_at, sp)) AS last_sp,
    arg_min(sp, (loaded_at, -sp)) AS first_sp
  FROM s GROUP BY ALL HAVING count(*) > 1)
SELECT report_date, source, count(*)::BIGINT AS restated_keys, sum(n)::BIGINT AS versions,
  sum(last_sp - first_sp) AS spend_change
FROM k GROUP BY report_date, source
"""

FEED_LOAD_LAG_SQL = """
WITH r AS (SELECT source, CAST(CAST(loaded_at AS DATE) - report_date AS DOUBLE) AS lag
           FROM campaign_daily WHERE source IS NOT NULL AND loaded_at IS NOT NULL AND report_date IS NOT NULL)
SELECT source, count(*)::BIGINT AS rows, quantile_cont(lag, 0.5) AS median_lag_days,
  quantile_cont(lag, 0.9) AS p90_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
  sum(CASE WHEN lag > 7 THEN 1 ELSE 0 END)::BIGINT AS late_rows
FROM r GROUP BY source
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "delivery_gaps",
    "restated_fact_rows",
    "feed_load_lag",
)
