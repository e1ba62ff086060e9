"""Campaign QA: freshness, level rollups, variation z-scores, outliers, funnel
violations, dimension profiles and period-over-period change.

The plan is: typed scan pruned to the date window, one shuffle to the daily
base, then lazy branches for each result. The report job writes the base once
and runs every branch from the stored copy, so no branch recomputes the scan
and an executor lost late in the run only costs its own branch.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.metrics import broken_rules, kpi_columns
from adpulse.functions.numeric import sum_all
from adpulse.operators.aggregate import (dimension_profile, freshness_bounds, level_rollups,
                                         sum_measures)
from adpulse.operators.timeseries import bucket_expressions, date_window, melt_metrics, zscore
from adpulse.session import new_run_dir
from adpulse.sources.report import report_index, write_report
from adpulse.sources.tables import read_table
from adpulse.spec import CAMPAIGN_AS_OF, CAMPAIGN_QA, KPI_DEFINITIONS, QaSpec

_WEEKDAYS = {"Mon": 0, "Tue": 1, "Wed": 2, "Thu": 3, "Fri": 4, "Sat": 5, "Sun": 6}


def windowed_facts(facts: DataFrame, spec: QaSpec, as_of: dt.date) -> DataFrame:
    """Fact rows of the ``window_days`` days before ``as_of`` (pushed to the scan)."""
    spec.facts.validate(facts.schema)
    return date_window(facts, spec.facts.date_col, days=spec.window_days, as_of=as_of)


def daily_base(facts: DataFrame, spec: QaSpec, as_of: dt.date) -> DataFrame:
    """Measure sums per date and every dimension over the QA window.

    Nulls are group values of their own; NaN and infinities count as null and
    a group with no non-null input sums to null.
    """
    f = spec.facts
    rows = windowed_facts(facts, spec, as_of)
    return sum_measures(rows, [f.date_col, *f.dimensions], list(f.measures))


def level_daily(rows: DataFrame, spec: QaSpec) -> DataFrame:
    """Daily sums per level (nulls as 0), one grouping-sets aggregation for all levels."""
    f = spec.facts
    return level_rollups(rows, f.date_col, spec.levels, list(f.measures))


def kpi_names(spec: QaSpec) -> list[str]:
    """Names of the KPIs whose roles the spec binds."""
    return list(kpi_columns(spec.facts.roles))


def level_rollups_with_kpis(rows: DataFrame, spec: QaSpec) -> DataFrame:
    """Daily level sums with KPIs computed from the sums."""
    return level_daily(rows, spec).withColumns(kpi_columns(spec.facts.roles))


def _level_bounds(ld: DataFrame, date_col: str) -> DataFrame:
    # One row per level: its size is fixed by the spec, so broadcasting is safe.
    return F.broadcast(ld.groupBy("level").agg(F.max(date_col).alias("_hi"),
                                               F.min(date_col).alias("_lo")))


def bucket_sums(ld: DataFrame, spec: QaSpec) -> DataFrame:
    """Level sums per N-day bucket for every interval, counted back from each level's latest date."""
    f = spec.facts
    dims = spec.all_level_dims()
    tagged = (ld.join(_level_bounds(ld, f.date_col), on="level")
              .withColumn("interval_days",
                          F.explode(F.array(*[F.lit(n) for n in spec.intervals]))))
    exprs = bucket_expressions(f.date_col, F.col("_hi"), F.col("_lo"), F.col("interval_days"))
    tagged = tagged.withColumns(exprs).filter("_keep")
    sums = (tagged.groupBy("level", "interval_days", "bucket_start", "bucket_end", *dims)
            .agg(*[F.sum(m).alias(m) for m in f.measures]))
    return (sums.withColumn("_total", sum_all(f.measures))
            .withColumn("broken_rules", broken_rules(f.roles)))


def variation(buckets: DataFrame, spec: QaSpec, as_of: dt.date) -> DataFrame:
    """Z-score of every measure and KPI per level, interval, series and bucket.

    Net-negative buckets and funnel-rule breakers leave before any statistic
    is taken; KPIs come from the bucket sums. A point is part of its own
    baseline, so ``|z| <= (n - 1) / sqrt(n)``: a threshold of 3 needs at
    least 11 buckets in the series.
    """
    f = spec.facts
    dims = spec.all_level_dims()
    valid = (buckets.filter((F.col("_total") >= 0) & (F.col("broken_rules") == ""))
             .withColumns(kpi_columns(f.roles)))
    ids = ["level", "interval_days", "bucket_start", "bucket_end", *dims]
    long = melt_metrics(valid, ids, [*f.measures, *kpi_names(spec)])
    scored = zscore(long, ["level", "interval_days", *dims, "metric"], threshold=spec.threshold)
    recent = F.col("bucket_end") >= F.lit(as_of - dt.timedelta(days=spec.recent_days))
    return scored.select("level", "interval_days", recent.alias("recent"), "bucket_start",
                         "bucket_end", *dims, "metric", "mean", "deviation", "value", "z_score",
                         "outlier")


def outliers(var: DataFrame) -> DataFrame:
    """The outlier points of all levels and intervals, tagged with their level."""
    return var.filter("outlier").drop("outlier")


def invalid_buckets(buckets: DataFrame, spec: QaSpec, as_of: dt.date) -> DataFrame:
    """Buckets at the smallest interval and finest level that break a funnel rule."""
    f = spec.facts
    finest = spec.finest_level()
    dims = list(spec.levels[finest])
    recent = F.col("bucket_end") >= F.lit(as_of - dt.timedelta(days=spec.recent_days))
    return (buckets.filter((F.col("level") == finest)
                           & (F.col("interval_days") == min(spec.intervals))
                           & (F.col("_total") >= 0) & (F.col("broken_rules") != ""))
            .select(recent.alias("recent"), F.col("bucket_start").alias(f.date_col), *dims,
                    *f.measures, "broken_rules"))


def period_change(ld: DataFrame, spec: QaSpec) -> DataFrame:
    """Latest N days against the N days before, per level, series and metric.

    Both periods are summed in one conditional aggregation; KPIs are computed
    per period from its sums. A missing side or null KPI counts as 0, rows 0
    on both sides are dropped, and change is null when the prior value is 0.
    """
    f = spec.facts
    d = f.date_col
    dims = spec.all_level_dims()
    t = F.col("_hi")
    n = F.col("days")
    rows = (ld.join(_level_bounds(ld, d), on="level")
            .withColumn("days", F.explode(F.array(*[F.lit(x) for x in spec.period_days]))))
    in_cur = F.col(d) > F.date_sub(t, n)
    in_prior = (F.col(d) <= F.date_sub(t, n)) & (F.col(d) > F.date_sub(t, n * 2))
    rows = rows.filter(in_cur | in_prior).withColumn("_cur", in_cur)
    aggs = [F.max("_hi").alias("_hi")]
    for m in f.measures:
        aggs.append(F.coalesce(F.sum(F.when(F.col("_cur"), F.col(m))), F.lit(0)).alias(f"c__{m}"))
        aggs.append(F.coalesce(F.sum(F.when(~F.col("_cur"), F.col(m))), F.lit(0)).alias(f"p__{m}"))
    sums = rows.groupBy("level", "days", *dims).agg(*aggs)
    metrics = []
    for m in f.measures:
        metrics.append((m, F.col(f"c__{m}").cast("double"), F.col(f"p__{m}").cast("double")))
    roles = f.roles
    for name, (num, den, scale) in KPI_DEFINITIONS.items():
        num_c, den_c = getattr(roles, num), getattr(roles, den)
        if not (num_c and den_c):
            continue
        cur = F.try_divide(F.col(f"c__{num_c}").cast("double") * scale, F.col(f"c__{den_c}").cast("double"))
        pri = F.try_divide(F.col(f"p__{num_c}").cast("double") * scale, F.col(f"p__{den_c}").cast("double"))
        metrics.append((name, F.coalesce(cur, F.lit(0.0)), F.coalesce(pri, F.lit(0.0))))
    exploded = sums.select(
        "level", "days", "_hi", *dims,
        F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), c.alias("current_value"),
                                     p.alias("prior_value")) for name, c, p in metrics])).alias("_m"),
    ).select("level", "days", "_hi", *dims, "_m.*")
    cur, pri = F.col("current_value"), F.col("prior_value")
    change = (F.when(cur == pri, F.lit(0.0)).when(pri == 0, F.lit(None).cast("double"))
              .otherwise(cur / pri - 1))
    date_range = F.when(F.col("days") == 1, F.date_format("_hi", "yyyy-MM-dd")).otherwise(
        F.concat(F.date_format(F.date_sub("_hi", F.col("days") - 1), "yyyy-MM-dd"), F.lit(" to "),
                 F.date_format("_hi", "yyyy-MM-dd")))
    return (exploded.filter(~((cur == 0) & (pri == 0)))
            .select("level", F.col("days").cast("int").alias("days"), date_range.alias("date_range"),
                    *dims, "metric", "current_value", "prior_value", change.alias("change")))


def last_week_end(as_of: dt.date, week_end: str) -> dt.date:
    """The latest ``week_end`` weekday strictly before ``as_of``."""
    back = (as_of.weekday() - _WEEKDAYS[week_end] - 1) % 7 + 1
    return as_of - dt.timedelta(days=back)


def freshness(rows: DataFrame, spec: QaSpec, as_of: dt.date) -> DataFrame:
    """First and last date per feed, labelled against ``as_of`` and the freshest feed."""
    f = spec.facts
    dims = list(spec.freshness_dims)
    bounds = freshness_bounds(rows, dims, f.date_col)
    w = last_week_end(as_of, spec.week_end)
    last = F.col("last_date")
    vs_week = (F.when(last >= F.lit(as_of - dt.timedelta(days=1)), F.lit("updated"))
               .when(last >= F.lit(w), F.lit(f"updated to last {spec.week_end}"))
               .otherwise(F.concat(F.lit("* missing "), F.datediff(F.lit(w), last).cast("string"),
                                   F.lit(" days"))))
    # One row holding the freshest date; joined on a constant key, its size is fixed.
    newest = F.broadcast(bounds.agg(F.max("last_date").alias("_max")).withColumn("_k", F.lit(0)))
    vs_max = F.when(last == F.col("_max"), F.lit("updated")).otherwise(
        F.concat(F.lit("* missing "), F.datediff(F.col("_max"), last).cast("string"), F.lit(" days")))
    return (bounds.withColumn("_k", F.lit(0)).join(newest, on="_k")
            .select(*dims, "first_date", "last_date", vs_week.alias("vs_last_week_end"),
                    vs_max.alias("vs_max_date")))


def profile(base: DataFrame, spec: QaSpec) -> DataFrame:
    """Rows, first and last date and day span per profiled dimension value of the base."""
    return dimension_profile(base, list(spec.profile_dims), spec.facts.date_col)


def metric_order(spec: QaSpec) -> list:
    """Report order: metrics in declared order, then newest bucket first."""
    names = [*spec.facts.measures, *kpi_names(spec)]
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("metric"))
    return [F.col("level"), F.col("interval_days"), pos, F.col("bucket_end").desc()]


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables (example configuration of the campaign feed)
# --------------------------------------------------------------------------

def _facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_daily")


def qa_daily_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily base of the QA window, written once for reuse and read back."""
    base = daily_base(_facts(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF)
    path = f"{new_run_dir(spark, 'qa_daily_base')}/base"
    base.write.parquet(path)
    return spark.read.parquet(path)


def qa_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Feeds of the QA window labelled against as-of and against the freshest feed."""
    rows = windowed_facts(_facts(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF)
    return freshness(rows, CAMPAIGN_QA, CAMPAIGN_AS_OF)


def qa_level_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Daily sums and KPIs per QA level over the window."""
    rows = windowed_facts(_facts(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF)
    return level_rollups_with_kpis(rows, CAMPAIGN_QA)


def _levels(spark: SparkSession, root: str, spec: QaSpec = CAMPAIGN_QA) -> DataFrame:
    """Daily level sums, stored because the level's date range and the sums both come from them."""
    path = f"{new_run_dir(spark, 'qa_levels')}/levels"
    level_daily(windowed_facts(_facts(spark, root), spec, CAMPAIGN_AS_OF), spec).write.parquet(path)
    return spark.read.parquet(path)


def _buckets(spark: SparkSession, root: str) -> DataFrame:
    return bucket_sums(_levels(spark, root), CAMPAIGN_QA)


def qa_variation(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of every measure and KPI per level, interval, series and bucket."""
    return variation(_buckets(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF)


def qa_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The variation points beyond the threshold."""
    return outliers(qa_variation(spark, root))


def qa_invalid_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Campaign days of the window that break a funnel rule."""
    return invalid_buckets(_buckets(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF)


def qa_dimension_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each audience and objective value occurs in the daily base, and when."""
    return profile(daily_base(_facts(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF), CAMPAIGN_QA)


def qa_period_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest 1, 7 and 30 days against the days before, per level, series and metric."""
    return period_change(_levels(spark, root), CAMPAIGN_QA)


def qa_weekly_long_window(spark: SparkSession, root: str) -> DataFrame:
    """Weekly z-scores over 13 weeks, enough buckets for a score above 3."""
    spec = dataclasses.replace(CAMPAIGN_QA, intervals=(7,), window_days=91)
    return variation(bucket_sums(_levels(spark, root, spec), spec), spec, CAMPAIGN_AS_OF)


def run_qa_report(spark: SparkSession, facts: DataFrame, spec: QaSpec, as_of: dt.date,
                  out_root: str, run_ts: dt.datetime | None = None,
                  with_period_change: bool = True) -> dict[str, str]:
    """Run the whole QA report and write it as one timestamped run under ``out_root``.

    The daily base, the level rollup and the bucket sums are written once;
    every result is computed from those stored tables, never from the raw scan again, and the
    outliers are read from the written variation table.
    """
    root = out_root.rstrip("/")
    steps = f"{root}/_steps/{uuid.uuid4().hex}"
    base_path, levels_path, buckets_path = f"{steps}/base", f"{steps}/levels", f"{steps}/buckets"
    daily_base(facts, spec, as_of).write.parquet(base_path)
    base = spark.read.parquet(base_path)
    level_daily(base, spec).write.parquet(levels_path)
    ld = spark.read.parquet(levels_path)
    bucket_sums(ld, spec).write.parquet(buckets_path)
    buckets = spark.read.parquet(buckets_path)
    first = {"variation": variation(buckets, spec, as_of)}
    paths = write_report(first, root, prefix="qa_report", run_ts=run_ts)
    var = spark.read.parquet(paths["variation"])
    tables = {
        "freshness": freshness(base, spec, as_of),
        "outliers": outliers(var),
        "invalid_rows": invalid_buckets(buckets, spec, as_of),
        "dimension_profile": profile(base, spec),
    }
    if with_period_change:
        tables["period_change"] = period_change(ld, spec)
    order = {"outliers": metric_order(spec),
             "dimension_profile": [F.col("row_count").asc(), F.col("dimension"), F.col("value")],
             "freshness": [F.col("last_date").asc(), *spec.freshness_dims]}
    paths.update(write_report(tables, root, prefix="qa_report", run_ts=run_ts, order=order,
                              stamp=paths["variation"].rsplit("/", 2)[-2]))
    paths["daily_base"] = base_path
    return paths


def qa_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the full QA report and list the written tables with their row counts."""
    out = new_run_dir(spark, "qa_report")
    paths = run_qa_report(spark, _facts(spark, root), CAMPAIGN_QA, CAMPAIGN_AS_OF, out)
    return report_index(spark, paths)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the campaign QA jobs return,
# written independently of the DataFrame plans above and used by the tests.
# --------------------------------------------------------------------------

_M = ["net_spend", "impressions", "clicks", "conversions", "revenue", "video_views",
      "video_starts", "video_25", "video_50", "video_75", "video_100", "gross_spend", "engagements"]
_DBL = {"net_spend", "revenue", "gross_spend"}
_WINDOW = "report_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'"


def _zero(m: str) -> str:
    if m in _DBL:
        return f"coalesce(CASE WHEN isfinite({m}) THEN {m} END, 0.0) AS {m}"
    return f"coalesce({m}, 0) AS {m}"


def _sums(cast: bool = True) -> str:
    return ", ".join(f"sum({m})" + ("" if m in _DBL or not cast else "::BIGINT") + f" AS {m}" for m in _M)


def _kpis(p: str = "") -> str:
    def d(n, den, s=""):
        return f"CASE WHEN {p}{den} = 0 THEN NULL ELSE {s}{p}{n}::DOUBLE / {p}{den} END"
    return ", ".join([
        f"{d('clicks', 'impressions')} AS ctr", f"{d('conversions', 'clicks')} AS cvr",
        f"{d('net_spend', 'impressions', '1000 * ')} AS cpm", f"{d('net_spend', 'clicks')} AS cpc",
        f"{d('net_spend', 'conversions')} AS cpa", f"{d('net_spend', 'video_views')} AS cpv",
        f"{d('revenue', 'net_spend')} AS roas", f"{d('revenue', 'conversions')} AS aov"])


QA_DAILY_BASE_SQL = f"""
SELECT report_date, source, country, channel, platform, campaign_name, placement_name, audience, objective,
  sum(CASE WHEN isfinite(net_spend) THEN net_spend END) AS net_spend,
  sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
  sum(conversions)::BIGINT AS conversions,
  sum(CASE WHEN isfinite(revenue) THEN revenue END) AS revenue,
  sum(video_views)::BIGINT AS video_views, sum(video_starts)::BIGINT AS video_starts,
  sum(video_25)::BIGINT AS video_25, sum(video_50)::BIGINT AS video_50,
  sum(video_75)::BIGINT AS video_75, sum(video_100)::BIGINT AS video_100,
  sum(CASE WHEN isfinite(gross_spend) THEN gross_spend END) AS gross_spend,
  sum(engagements)::BIGINT AS engagements
FROM campaign_daily
WHERE {_WINDOW}
GROUP BY report_date, source, country, channel, platform, campaign_name, placement_name, audience, objective
"""

QA_FRESHNESS_SQL = f"""
WITH b AS (
  SELECT source, min(report_date) AS first_date, max(report_date) AS last_date
  FROM campaign_daily WHERE {_WINDOW} AND source IS NOT NULL GROUP BY source),
m AS (SELECT max(last_date) AS mx FROM b)
SELECT source, first_date, last_date,
  CASE WHEN last_date >= DATE '2024-03-31' THEN 'updated'
       WHEN last_date >= DATE '2024-03-30' THEN 'updated to last Sat'
       ELSE '* missing ' || CAST(DATE '2024-03-30' - last_date AS VARCHAR) || ' days' END AS vs_last_week_end,
  CASE WHEN last_date = mx THEN 'updated'
       ELSE '* missing ' || CAST(mx - last_date AS VARCHAR) || ' days' END AS vs_max_date
FROM b, m
"""

_LEVEL_ROWS = f"""
r AS (SELECT report_date, country, channel, platform, campaign_name, {", ".join(_zero(m) for m in _M)}
      FROM campaign_daily WHERE {_WINDOW}),
lv AS (
  SELECT 'channel' AS level, report_date, country, channel, NULL::VARCHAR AS platform,
         NULL::VARCHAR AS campaign_name, {_sums()}
  FROM r WHERE country IS NOT NULL AND channel IS NOT NULL GROUP BY report_date, country, channel
  UNION ALL
  SELECT 'platform', report_date, country, channel, platform, NULL::VARCHAR, {_sums()}
  FROM r WHERE country IS NOT NULL AND channel IS NOT NULL AND platform IS NOT NULL
  GROUP BY report_date, country, channel, platform
  UNION ALL
  SELECT 'campaign', report_date, country, channel, platform, campaign_name, {_sums()}
  FROM r WHERE country IS NOT NULL AND channel IS NOT NULL AND platform IS NOT NULL
    AND campaign_name IS NOT NULL
  GROUP BY report_date, country, channel, platform, campaign_name)
"""

QA_LEVEL_ROLLUPS_SQL = f"""
WITH {_LEVEL_ROWS}
SELECT level, report_date, country, channel, platform, campaign_name, {", ".join(_M)}, {_kpis()}
FROM lv
"""

_BUCKETS = f"""
WITH {_LEVEL_ROWS},
bounds AS (SELECT level, max(report_date) AS hi, min(report_date) AS lo FROM lv GROUP BY level),
iv AS (SELECT unnest([1, 7]) AS n),
tagged AS (
  SELECT lv.*, iv.n AS interval_days, bounds.hi, bounds.lo,
         CAST(floor((bounds.hi - lv.report_date) / iv.n) AS INTEGER) AS k
  FROM lv JOIN bounds USING (level) CROSS JOIN iv),
kept AS (
  SELECT *, hi - CAST((k + 1) * interval_days - 1 AS INTEGER) AS bucket_start,
         hi - CAST(k * interval_days AS INTEGER) AS bucket_end
  FROM tagged WHERE k = 0 OR (k + 1) * interval_days <= (hi - lo) + 1),
bs AS (
  SELECT level, interval_days, bucket_start, bucket_end, country, channel, platform, campaign_name,
         {_sums()}
  FROM kept GROUP BY level, interval_days, bucket_start, bucket_end, country, channel, platform,
           campaign_name),
flagged AS (
  SELECT *, ({" + ".join(f"{m}::DOUBLE" for m in _M)}) AS total,
    concat_ws(';',
      CASE WHEN clicks > impressions THEN 'CLICKS>IMPRESSIONS' END,
      CASE WHEN conversions > clicks THEN 'CONVERSIONS>CLICKS' END,
      CASE WHEN video_starts < video_25 OR video_25 < video_50 OR video_50 < video_75
                OR video_75 < video_100 THEN 'VIDEO NOT IN ORDER' END) AS broken_rules
  FROM bs)
"""

QA_INVALID_BUCKETS_SQL = f"""
{_BUCKETS}
SELECT bucket_end >= DATE '2024-03-25' AS recent, bucket_start AS report_date, country, channel,
       platform, campaign_name, {", ".join(_M)}, broken_rules
FROM flagged
WHERE level = 'campaign' AND interval_days = 1 AND total >= 0 AND broken_rules <> ''
"""

QA_VARIATION_SQL = f"""
{_BUCKETS},
valid AS (SELECT *, {_kpis()} FROM flagged WHERE total >= 0 AND broken_rules = ''),
long AS (
  SELECT * FROM (
    UNPIVOT (SELECT level, interval_days, bucket_start, bucket_end, country, channel, platform,
                    campaign_name, {", ".join(f"{c}::DOUBLE AS {c}" for c in [*_M, "ctr", "cvr", "cpm", "cpc", "cpa", "cpv", "roas", "aov"])}
             FROM valid)
    ON {", ".join([*_M, "ctr", "cvr", "cpm", "cpc", "cpa", "cpv", "roas", "aov"])}
    INTO NAME metric VALUE value)
  WHERE value IS NOT NULL),
scored AS (
  SELECT *, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS deviation
  FROM long
  WINDOW w AS (PARTITION BY level, interval_days, country, channel, platform, campaign_name, metric))
SELECT level, interval_days, bucket_end >= DATE '2024-03-25' AS recent, bucket_start, bucket_end,
       country, channel, platform, campaign_name, metric, mean, deviation, value,
       CASE WHEN deviation IS NULL OR deviation = 0 THEN NULL ELSE (value - mean) / deviation END AS z_score,
       coalesce(abs(CASE WHEN deviation IS NULL OR deviation = 0 THEN NULL
                         ELSE (value - mean) / deviation END) > 3, false) AS outlier
FROM scored
"""

QA_OUTLIERS_SQL = f"""
SELECT * EXCLUDE (outlier) FROM ({QA_VARIATION_SQL}) WHERE outlier
"""

QA_DIMENSION_PROFILE_SQL = f"""
WITH base AS ({QA_DAILY_BASE_SQL}),
long AS (
  SELECT 'audience' AS dimension, coalesce(audience, '* NULL *') AS value, report_date FROM base
  UNION ALL
  SELECT 'objective', coalesce(objective, '* NULL *'), report_date FROM base)
SELECT dimension, value, count(*)::BIGINT AS row_count, min(report_date) AS first_date,
       max(report_date) AS last_date, CAST(max(report_date) - min(report_date) + 1 AS INTEGER) AS day_span
FROM long GROUP BY dimension, value
"""

QA_PERIOD_CHANGE_SQL = f"""
WITH {_LEVEL_ROWS},
bounds AS (SELECT level, max(report_date) AS t FROM lv GROUP BY level),
ns AS (SELECT unnest([1, 7, 30]) AS days),
p AS (
  SELECT lv.*, ns.days, bounds.t,
    CASE WHEN report_date > t - ns.days THEN 'c'
         WHEN report_date > t - 2 * ns.days THEN 'p' END AS period
  FROM lv JOIN bounds USING (level) CROSS JOIN ns),
s AS (
  SELECT level, days, max(t) AS t, country, channel, platform, campaign_name,
    {", ".join(f"coalesce(sum(CASE WHEN period = 'c' THEN {m} END), 0)::DOUBLE AS c_{m}, coalesce(sum(CASE WHEN period = 'p' THEN {m} END), 0)::DOUBLE AS p_{m}" for m in _M)}
  FROM p WHERE period IS NOT NULL
  GROUP BY level, days, country, channel, platform, campaign_name),
k AS (
  SELECT *, {", ".join(f"coalesce(CASE WHEN {pp}_{den} = 0 THEN NULL ELSE {sc}{pp}_{num} / {pp}_{den} END, 0) AS {pp}_{name}" for pp in ("c", "p") for name, num, den, sc in [("ctr", "clicks", "impressions", ""), ("cvr", "conversions", "clicks", ""), ("cpm", "net_spend", "impressions", "1000 * "), ("cpc", "net_spend", "clicks", ""), ("cpa", "net_spend", "conversions", ""), ("cpv", "net_spend", "video_views", ""), ("roas", "revenue", "net_spend", ""), ("aov", "revenue", "conversions", "")])}
  FROM s),
long AS (
  {" UNION ALL ".join(f"SELECT level, days, t, country, channel, platform, campaign_name, '{m}' AS metric, c_{m} AS current_value, p_{m} AS prior_value FROM k" for m in [*_M, "ctr", "cvr", "cpm", "cpc", "cpa", "cpv", "roas", "aov"])})
SELECT level, CAST(days AS INTEGER) AS days,
  CASE WHEN days = 1 THEN strftime(t, '%Y-%m-%d')
       ELSE strftime(t - CAST(days - 1 AS INTEGER), '%Y-%m-%d') || ' to ' || strftime(t, '%Y-%m-%d') END AS date_range,
  country, channel, platform, campaign_name, metric, current_value, prior_value,
  CASE WHEN current_value = prior_value THEN 0.0 WHEN prior_value = 0 THEN NULL
       ELSE current_value / prior_value - 1 END AS change
FROM long WHERE NOT (current_value = 0 AND prior_value = 0)
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "qa_daily_base",
    "qa_freshness",
    "qa_level_rollups",
    "qa_variation",
    "qa_weekly_long_window",
    "qa_outliers",
    "qa_invalid_buckets",
    "qa_dimension_profile",
    "qa_period_change",
    "qa_report",
)
