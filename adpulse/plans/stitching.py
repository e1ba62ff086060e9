"""Feed stitching: clean the ad-platform export and the web-analytics export,
derive creative, audience and product attributes, and full-outer-join them by
day, platform, market, ad name and audience.

Cleaning is narrow per-row work compiled from the rule book; the shuffles are
the dedups, the ad feed's grouped sum and the outer join. The join is
many-to-many on purpose (the ad feed has a finer grain), so web measures
repeat across matching ad rows.
"""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import parse_compact_date, week_label
from adpulse.functions.numeric import finite
from adpulse.functions.text import (after_first, before_first, first_contained, lookup_exact,
                                    recode, strip_trailing, title_case)
from adpulse.operators.aggregate import drop_incomplete
from adpulse.operators.keywords import tag_by_rules
from adpulse.operators.lookup import (RuleBook, load_rule_book, lookup_codes, rules_table)
from adpulse.operators.timeseries import week_start
from adpulse.session import new_run_dir, source_dir
from adpulse.sources.report import materialize, write_report
from adpulse.sources.tables import read_table

# Creative-name decoding: case-sensitive substring tests on the stored name,
# the first listed test wins (values as the ad feed's naming convention uses them).
STATIC_FORMAT_MARKER = "carouselad"
GENDER_TESTS = [("_female", "Female"), ("_male", "Male")]
GENDER_DEFAULT = "Unisex"
ORIENTATION_TESTS = [("_h", "Horizontal"), ("_v", "Vertical")]
DURATION_TESTS = [("15", "15"), ("30", "30"), ("60", "60")]
ASPECT_TESTS = [("16x9", "16x9"), ("9x16", "9x16")]

# Audience given to every web row: the web export carries no audience, and the
# campaigns it tracks target this one.
WEB_AUDIENCE = "engager+lal"
REGION_OTHER = "Others"

AD_KEYS = ["report_date", "market", "platform", "theme", "phase", "campaign_name", "target_group",
           "gender", "ad_name", "ad_format", "static_video"]
AD_MEASURES = ["impressions_video", "impressions", "budget_video", "budget", "clicks",
               "video_views_all", "watched_50", "watched_100", "page_likes", "post_likes",
               "post_comments", "post_shares", "post_saves", "link_clicks", "page_view", "atc",
               "order_count", "revenue", "engagement", "post_reactions"]
WEB_MEASURES = ["sessions", "session_quality", "new_customers", "bounces", "add_to_cart",
                "sales_gross", "turnover_gross"]

CLEAN_AD_COLUMNS = [
    "report_date", "final_week", "market", "final_country", "platform", "theme", "phase",
    "campaign_name", "ad_name", "ad_format", "ad_format_new", "target_group", "target_group_new",
    "model", "type", "static_video", "ad_orientation", "ad_duration", "ad_dimension", "gender",
    "gender_new", *[m for m in AD_MEASURES if m != "post_saves"]]
CLEAN_WEB_COLUMNS = ["report_date", "market", "final_country", "platform", "ad_content", "keyword",
                     "ad_name", "target_group_new", *WEB_MEASURES]
STITCH_COLUMNS = ["source", *CLEAN_AD_COLUMNS, "keyword", "ad_content", *WEB_MEASURES]
STITCH_KEYS = ["report_date", "platform", "market", "ad_name", "target_group_new"]

RULE_SETS = ["market_recode", "phase_recode", "platform", "web_platform", "model",
             "type", "audience", "region"]


def creative_columns(name: Column) -> dict[str, Column]:
    """Format, static or video, gender, orientation, duration and aspect of a creative name."""
    fmt = before_first(name, "_")
    return {
        "ad_format_new": fmt,
        "static_video": F.when(fmt.contains(STATIC_FORMAT_MARKER), F.lit("Static")).otherwise(F.lit("Video")),
        "gender_new": first_contained(name, GENDER_TESTS, GENDER_DEFAULT),
        "ad_orientation": first_contained(name, ORIENTATION_TESTS, ""),
        "ad_duration": first_contained(name, DURATION_TESTS, ""),
        "ad_dimension": first_contained(name, ASPECT_TESTS, ""),
    }


def region_of(market: Column, book: RuleBook) -> Column:
    """Region group of a market code; unknown codes and null give ``Others``."""
    return lookup_exact(market, book.mapping("region"), REGION_OTHER)


def phase_clean(phase: Column, book: RuleBook) -> Column:
    """A phase recoded through the rule book, then title-cased."""
    return title_case(recode(phase, book.mapping("phase_recode")))


def prepare_ad(ad: DataFrame, book: RuleBook) -> DataFrame:
    """The ad feed cleaned, summed to its 11-key grain and decoded (before region and final dedup)."""
    doubles = {m for m, t in ad.dtypes if t == "double"}
    rows = ad.select(
        *[c for c in ad.columns
          if c not in {"campaign_name", "market", "phase", "platform", *doubles}],
        strip_trailing("campaign_name", "_").alias("campaign_name"),
        recode(F.col("market"), book.mapping("market_recode")).alias("market"),
        phase_clean(F.col("phase"), book).alias("phase"),
        first_contained(F.col("platform"), book.ordered("platform"), "").alias("platform"),
        *[finite(d).alias(d) for d in doubles],
    )
    # Both the dedup and the sum combine rows before their shuffle, so a large grain never meets in one task.
    rows = drop_incomplete(rows, AD_KEYS).distinct()
    summed = rows.groupBy(*AD_KEYS).agg(
        *[F.coalesce(F.sum(m), F.lit(0).cast(dict(ad.dtypes)[m])).alias(m) for m in AD_MEASURES])
    decoded = (summed.withColumn("final_week", week_label("report_date"))
               .withColumns(creative_columns(F.col("ad_name")))
               .withColumns({"ad_name": F.lower("ad_name"), "target_group": F.lower("target_group")}))
    for column, rule_set, label in (("ad_name", "model", "model"), ("ad_name", "type", "type"),
                                    ("target_group", "audience", "target_group_new")):
        decoded = tag_by_rules(decoded, column, book.ordered(rule_set), label)
    return decoded


def finish_ad(prepared: DataFrame, book: RuleBook) -> DataFrame:
    """The prepared ad feed with its region group, in output order and deduplicated."""
    return (prepared.withColumn("final_country", region_of(F.col("market"), book))
            .select(*CLEAN_AD_COLUMNS).distinct())


def complete_web_rows(web: DataFrame) -> DataFrame:
    """Web rows without nulls, exact repeats removed."""
    return drop_incomplete(web).distinct()


def prepare_web(web: DataFrame, rules: DataFrame, book: RuleBook) -> DataFrame:
    """The web feed cleaned with its join keys (before region and final dedup)."""
    rows = lookup_codes(complete_web_rows(web), "country", rules_table(rules, "country"), "market")
    return rows.select(
        parse_compact_date("date_key").alias("report_date"), "market",
        first_contained(F.col("source_medium"), book.ordered("web_platform"), "").alias("platform"),
        "ad_content", "keyword", after_first(F.col("keyword"), "_").alias("ad_name"),
        F.lit(WEB_AUDIENCE).alias("target_group_new"), *WEB_MEASURES)


def finish_web(prepared: DataFrame, book: RuleBook) -> DataFrame:
    """The prepared web feed with its region group, in output order and deduplicated."""
    return (prepared.withColumn("final_country", region_of(F.col("market"), book))
            .select(*CLEAN_WEB_COLUMNS).distinct())


def country_audit(web: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (name, supplied code, resolved code) where the supplied code matches neither."""
    rows = lookup_codes(complete_web_rows(web), "country", rules_table(rules, "country"), "resolved_code")
    return (rows.filter(~F.col("country_short").eqNullSafe(F.col("resolved_code"))
                        & (F.col("country_short") != F.col("country")))
            .select("country", F.col("country_short").alias("supplied_code"), "resolved_code")
            .distinct())


def stitch(ad_prepared: DataFrame, web_prepared: DataFrame, book: RuleBook) -> DataFrame:
    """Full outer join of both feeds on the five keys, nulls matching nulls.

    Matched rows are ``Combined``, ad rows without a web match ``Performance
    Only`` and web rows without an ad match ``GA Only``. The outer join is
    written as an inner join and one anti join per feed: adaptive execution can
    split a hot key on both sides of an inner join, but on neither side of a full
    outer one. The anti joins look up distinct keys only.
    """
    web = web_prepared.select(*[F.col(c).alias(f"_w_{c}") for c in web_prepared.columns])
    web_cols = ["keyword", "ad_content", *WEB_MEASURES]
    types = dict(ad_prepared.dtypes) | dict(web_prepared.dtypes)

    def equal(other: str) -> Column:
        return reduce(lambda a, b: a & b, [F.equal_null(k, f"{other}{k}") for k in STITCH_KEYS])

    def without(rows: DataFrame, others: DataFrame) -> DataFrame:
        keys = others.select(*[F.col(k).alias(f"_k_{k}") for k in STITCH_KEYS]).distinct()
        return rows.join(keys, equal("_k_"), "left_anti")

    def filled(rows: DataFrame, columns: list[str], source: str) -> DataFrame:
        return rows.withColumns({c: F.lit(None).cast(types[c]) for c in columns} | {"source": F.lit(source)})

    both = ad_prepared.join(web, equal("_w_")).withColumns({c: F.col(f"_w_{c}") for c in web_cols} | {"source": F.lit("Combined")})
    ad_only = filled(without(ad_prepared, web_prepared), web_cols, "Performance Only")
    web_only = filled(without(web_prepared, ad_prepared), [c for c in ad_prepared.columns if c not in STITCH_KEYS], "GA Only")
    parts = [d.withColumn("final_country", region_of(F.col("market"), book)).select(*STITCH_COLUMNS)
             for d in (both, ad_only, web_only)]
    return reduce(DataFrame.unionByName, parts).distinct()


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    rules = read_table(spark, root, "mapping_rules")
    return rules, load_rule_book(rules, RULE_SETS)


def clean_ad_performance(spark: SparkSession, root: str) -> DataFrame:
    """The ad feed cleaned, summed to its grain and decoded."""
    _, book = _inputs(spark, root)
    return finish_ad(prepare_ad(read_table(spark, root, "ad_performance"), book), book)


def clean_web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The web feed cleaned, with its join keys."""
    rules, book = _inputs(spark, root)
    return finish_web(prepare_web(read_table(spark, root, "web_sessions"), rules, book), book)


def country_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Country names whose supplied code disagrees with the looked-up code."""
    return country_audit(read_table(spark, root, "web_sessions"), read_table(spark, root, "mapping_rules"))


def _stored(spark: SparkSession, ad: DataFrame, web: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both prepared feeds written below ``folder`` and read back, so later branches don't clean them again."""
    ad.write.parquet(f"{folder}/_ad")
    web.write.parquet(f"{folder}/_web")
    return spark.read.parquet(f"{folder}/_ad"), spark.read.parquet(f"{folder}/_web")


def _stitched(spark: SparkSession, root: str) -> DataFrame:
    rules, book = _inputs(spark, root)
    ad = prepare_ad(read_table(spark, root, "ad_performance"), book)
    web = prepare_web(read_table(spark, root, "web_sessions"), rules, book)
    return stitch(*_stored(spark, ad, web, new_run_dir(spark, "prepared_feeds")), book)


def run_campaign_stitch(spark: SparkSession, ad: DataFrame, web: DataFrame, rules: DataFrame,
                        out_root: str) -> dict[str, str]:
    """Write the merged table and both cleaned feeds as one timestamped run.

    Both prepared feeds are staged once in the run folder, so the three
    outputs do not clean and sum the raw feeds three times.
    """
    book = load_rule_book(rules, RULE_SETS)
    root = f"{out_root.rstrip('/')}/_feeds/{uuid.uuid4().hex}"
    ad_p, web_p = _stored(spark, prepare_ad(ad, book), prepare_web(web, rules, book), root)
    tables = {"merged": stitch(ad_p, web_p, book), "performance": finish_ad(ad_p, book),
              "web_analytics": finish_web(web_p, book)}
    return write_report(tables, out_root, prefix="campaign_stitch")


def campaign_stitch(spark: SparkSession, root: str) -> DataFrame:
    """Stitch both feeds, write the three tables as one run and return the merged table."""
    paths = run_campaign_stitch(spark, read_table(spark, root, "ad_performance"),
                                read_table(spark, root, "web_sessions"),
                                read_table(spark, root, "mapping_rules"),
                                new_run_dir(spark, "campaign_stitch"))
    return spark.read.parquet(paths["merged"])


def stitch_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, ad budget and web sessions of the stitched table per source label and region."""
    return (_stitched(spark, root).groupBy("source", "final_country")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("budget").alias("budget"),
                 F.sum("sessions").alias("sessions")))


def market_week_performance(spark: SparkSession, root: str) -> DataFrame:
    """Weekly budget, revenue, sessions, turnover and ROAS per region group."""
    sums = (_stitched(spark, root).withColumn("week_start", week_start("report_date"))
            .groupBy("final_country", "week_start")
            .agg(F.sum("budget").alias("budget"), F.sum("revenue").alias("revenue"),
                 F.sum("sessions").alias("sessions"), F.sum("turnover_gross").alias("turnover_gross")))
    return sums.withColumn("roas", F.try_divide(F.col("revenue"), F.col("budget")))


def _ad_names(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "ad_performance").select("ad_name")
            .filter(F.col("ad_name").isNotNull()).distinct())


def creative_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Format and creative attributes decoded from every distinct ad name."""
    names = _ad_names(spark, root)
    return names.withColumns(creative_columns(F.col("ad_name"))).select(
        "ad_name", "ad_format_new", "static_video", "gender_new", "ad_orientation", "ad_duration",
        "ad_dimension")


def ad_name_tags(spark: SparkSession, root: str) -> DataFrame:
    """Model and product type of every distinct ad name."""
    _, book = _inputs(spark, root)
    names = _ad_names(spark, root).withColumn("name_lower", F.lower("ad_name"))
    names = tag_by_rules(names, "name_lower", book.ordered("model"), "model")
    return tag_by_rules(names, "name_lower", book.ordered("type"), "product_type")


def audience_tags(spark: SparkSession, root: str) -> DataFrame:
    """Audience label of every distinct target group."""
    _, book = _inputs(spark, root)
    groups = (read_table(spark, root, "ad_performance").select("target_group")
              .filter(F.col("target_group").isNotNull()).distinct())
    groups = groups.withColumn("target_group_lower", F.lower("target_group"))
    return tag_by_rules(groups, "target_group_lower", book.ordered("audience"), "audience")


def week_labels(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year and ISO-year week labels of every reporting date."""
    dates = read_table(spark, root, "ad_performance").select("report_date").distinct()
    return dates.select("report_date", week_label("report_date").alias("final_week"),
                        week_label("report_date", iso_year=True).alias("iso_week_label"))


def phase_labels(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned label of every raw phase value."""
    _, book = _inputs(spark, root)
    phases = (read_table(spark, root, "ad_performance").select("phase")
              .filter(F.col("phase").isNotNull()).distinct())
    return phases.select("phase", phase_clean(F.col("phase"), book).alias("phase_clean"))


def region_groups(spark: SparkSession, root: str) -> DataFrame:
    """Region group of every (recoded) market code."""
    _, book = _inputs(spark, root)
    markets = (read_table(spark, root, "ad_performance")
               .select(recode(F.col("market"), book.mapping("market_recode")).alias("market")).distinct())
    return markets.select("market", region_of(F.col("market"), book).alias("final_country"))


def snapshot_feed(spark: SparkSession, root: str, store: str, refresh: bool = False) -> DataFrame:
    """The raw ad feed from a stored copy at ``store``, built on first use or on refresh."""
    return materialize(spark, lambda: read_table(spark, root, "ad_performance"), store, refresh)


def feed_snapshot(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The raw ad feed from a stored copy, built on first use or on refresh and reused by later runs."""
    store = f"{source_dir(spark, 'feed_snapshot', root)}/ad_performance"
    return snapshot_feed(spark, root, store, refresh)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the stitching jobs.
# --------------------------------------------------------------------------

def _rule(rule_set: str, test: str) -> str:
    return (f"(SELECT m.label FROM mapping_rules m WHERE m.rule_set = '{rule_set}' AND {test} "
            f"ORDER BY m.priority LIMIT 1)")


def _title_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)', 1), lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') "
            f"THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END")


def _creative_sql(n: str) -> str:
    fmt = f"CASE WHEN strpos({n}, '_') > 0 THEN substr({n}, 1, strpos({n}, '_') - 1) ELSE {n} END"
    return f"""{fmt} AS ad_format_new,
    CASE WHEN contains({fmt}, 'carouselad') THEN 'Static' ELSE 'Video' END AS static_video,
    CASE WHEN contains({n}, '_female') THEN 'Female' WHEN contains({n}, '_male') THEN 'Male' ELSE 'Unisex' END AS gender_new,
    CASE WHEN contains({n}, '_h') THEN 'Horizontal' WHEN contains({n}, '_v') THEN 'Vertical' ELSE '' END AS ad_orientation,
    CASE WHEN contains({n}, '15') THEN '15' WHEN contains({n}, '30') THEN '30' WHEN contains({n}, '60') THEN '60' ELSE '' END AS ad_duration,
    CASE WHEN contains({n}, '16x9') THEN '16x9' WHEN contains({n}, '9x16') THEN '9x16' ELSE '' END AS ad_dimension"""


def _region_sql(x: str) -> str:
    return f"coalesce({_rule('region', f'm.match_text = {x}')}, 'Others')"


_AD_DBL = {"budget_video", "budget", "revenue"}
_AD_M = ", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" if m in _AD_DBL else m for m in AD_MEASURES)
_AD_SUM = ", ".join(f"coalesce(sum({m}), 0)" + ("" if m in _AD_DBL else "::BIGINT") + f" AS {m}" for m in AD_MEASURES)

_PREP_AD_SQL = f"""
ad_rows AS (
  SELECT DISTINCT report_date,
    coalesce({_rule('market_recode', 'm.match_text = a.market')}, a.market) AS market,
    coalesce({_rule('platform', 'contains(a.platform, m.match_text)')}, '') AS platform,
    theme,
    {_title_sql(f"coalesce({_rule('phase_recode', 'm.match_text = a.phase')}, a.phase)")} AS phase,
    regexp_replace(campaign_name, '_+$', '') AS campaign_name,
    gender, target_group, ad_name, ad_format, static_video, {_AD_M}
  FROM ad_performance a),
ad_sum AS (
  SELECT {", ".join(AD_KEYS)}, {_AD_SUM}
  FROM ad_rows WHERE {" AND ".join(f"{k} IS NOT NULL" for k in AD_KEYS)}
  GROUP BY {", ".join(AD_KEYS)}),
ad_prep AS (
  SELECT report_date, CAST(year(report_date) AS VARCHAR) || '/KW' || CAST(week(report_date) AS VARCHAR) AS final_week,
    market, platform, theme, phase, campaign_name, lower(ad_name) AS ad_name, ad_format,
    {_creative_sql('s.ad_name')},
    lower(target_group) AS target_group,
    coalesce({_rule('audience', 'contains(lower(s.target_group), m.match_text)')}, '') AS target_group_new,
    coalesce({_rule('model', 'contains(lower(s.ad_name), m.match_text)')}, '') AS model,
    coalesce({_rule('type', 'contains(lower(s.ad_name), m.match_text)')}, '') AS type,
    gender, {", ".join(AD_MEASURES)}
  FROM ad_sum s)
"""

_PREP_WEB_SQL = f"""
web_rows AS (
  SELECT DISTINCT * FROM web_sessions
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["date_key", "source_medium", "ad_content", "keyword", "country", "country_short", *WEB_MEASURES])}),
web_prep AS (
  SELECT strptime(date_key, '%Y%m%d')::DATE AS report_date,
    {_rule('country', 'm.match_text = w.country')} AS market,
    coalesce({_rule('web_platform', 'contains(w.source_medium, m.match_text)')}, '') AS platform,
    ad_content, keyword,
    CASE WHEN strpos(keyword, '_') > 0 THEN substr(keyword, strpos(keyword, '_') + 1) ELSE '' END AS ad_name,
    'engager+lal' AS target_group_new, {", ".join(WEB_MEASURES)}
  FROM web_rows w)
"""

CLEAN_AD_PERFORMANCE_SQL = f"""
WITH {_PREP_AD_SQL}
SELECT DISTINCT report_date, final_week, market, {_region_sql('p.market')} AS final_country, platform,
  theme, phase, campaign_name, ad_name, ad_format, ad_format_new, target_group, target_group_new, model,
  type, static_video, ad_orientation, ad_duration, ad_dimension, gender, gender_new,
  {", ".join(m for m in AD_MEASURES if m != "post_saves")}
FROM ad_prep p
"""

CLEAN_WEB_SESSIONS_SQL = f"""
WITH {_PREP_WEB_SQL}
SELECT DISTINCT report_date, market, {_region_sql('p.market')} AS final_country, platform, ad_content,
  keyword, ad_name, target_group_new, {", ".join(WEB_MEASURES)}
FROM web_prep p
"""

COUNTRY_CODE_AUDIT_SQL = f"""
WITH {_PREP_WEB_SQL.split('web_prep AS')[0].rstrip().rstrip(',')}
SELECT DISTINCT country, country_short AS supplied_code,
  {_rule('country', 'm.match_text = w.country')} AS resolved_code
FROM web_rows w
WHERE country_short IS DISTINCT FROM {_rule('country', 'm.match_text = w.country')}
  AND country_short <> country
"""

CAMPAIGN_STITCH_SQL = f"""
WITH {_PREP_AD_SQL}, {_PREP_WEB_SQL},
j AS (
  SELECT CASE WHEN a.report_date IS NOT NULL OR a.ad_format IS NOT NULL OR a.final_week IS NOT NULL THEN 1 END AS in_ad,
         a.*, w.report_date AS w_report_date, w.platform AS w_platform, w.market AS w_market,
         w.ad_name AS w_ad_name, w.target_group_new AS w_tg, w.keyword, w.ad_content,
         {", ".join(f"w.{m}" for m in WEB_MEASURES)}, w.in_web
  FROM ad_prep a
  FULL OUTER JOIN (SELECT *, 1 AS in_web FROM web_prep) w
    ON a.report_date IS NOT DISTINCT FROM w.report_date AND a.platform IS NOT DISTINCT FROM w.platform
   AND a.market IS NOT DISTINCT FROM w.market AND a.ad_name IS NOT DISTINCT FROM w.ad_name
   AND a.target_group_new IS NOT DISTINCT FROM w.target_group_new)
SELECT DISTINCT
  CASE WHEN in_ad IS NOT NULL AND in_web IS NOT NULL THEN 'Combined'
       WHEN in_web IS NOT NULL THEN 'GA Only' ELSE 'Performance Only' END AS source,
  coalesce(report_date, w_report_date) AS report_date, final_week,
  coalesce(market, w_market) AS market, {_region_sql('coalesce(j.market, j.w_market)')} AS final_country,
  coalesce(platform, w_platform) AS platform, theme, phase, campaign_name,
  coalesce(ad_name, w_ad_name) AS ad_name, ad_format, ad_format_new, target_group,
  coalesce(target_group_new, w_tg) AS target_group_new, model, type, static_video, ad_orientation,
  ad_duration, ad_dimension, gender, gender_new,
  {", ".join(m for m in AD_MEASURES if m != "post_saves")}, keyword, ad_content, {", ".join(WEB_MEASURES)}
FROM j
"""

STITCH_SOURCE_SUMMARY_SQL = f"""
SELECT source, final_country, count(*)::BIGINT AS rows, sum(budget) AS budget, sum(sessions)::BIGINT AS sessions
FROM ({CAMPAIGN_STITCH_SQL}) GROUP BY source, final_country
"""

MARKET_WEEK_PERFORMANCE_SQL = f"""
SELECT final_country, week_start, budget, revenue, sessions, turnover_gross,
  CASE WHEN budget = 0 THEN NULL ELSE revenue / budget END AS roas
FROM (
  SELECT final_country, CAST(date_trunc('week', report_date) AS DATE) AS week_start, sum(budget) AS budget,
    sum(revenue) AS revenue, sum(sessions)::BIGINT AS sessions, sum(turnover_gross) AS turnover_gross
  FROM ({CAMPAIGN_STITCH_SQL}) GROUP BY 1, 2)
"""

CREATIVE_ATTRIBUTES_SQL = f"""
SELECT ad_name, {_creative_sql('ad_name')}
FROM (SELECT DISTINCT ad_name FROM ad_performance WHERE ad_name IS NOT NULL)
"""

AD_NAME_TAGS_SQL = f"""
SELECT ad_name, lower(ad_name) AS name_lower,
  coalesce({_rule('model', 'contains(lower(a.ad_name), m.match_text)')}, '') AS model,
  coalesce({_rule('type', 'contains(lower(a.ad_name), m.match_text)')}, '') AS product_type
FROM (SELECT DISTINCT ad_name FROM ad_performance WHERE ad_name IS NOT NULL) a
"""

AUDIENCE_TAGS_SQL = f"""
SELECT target_group, lower(target_group) AS target_group_lower,
  coalesce({_rule('audience', 'contains(lower(a.target_group), m.match_text)')}, '') AS audience
FROM (SELECT DISTINCT target_group FROM ad_performance WHERE target_group IS NOT NULL) a
"""

WEEK_LABELS_SQL = """
SELECT report_date,
  CAST(year(report_date) AS VARCHAR) || '/KW' || CAST(week(report_date) AS VARCHAR) AS final_week,
  CAST(isoyear(report_date) AS VARCHAR) || '/KW' || CAST(week(report_date) AS VARCHAR) AS iso_week_label
FROM (SELECT DISTINCT report_date FROM ad_performance)
"""

PHASE_LABELS_SQL = f"""
SELECT phase, {_title_sql(f"coalesce({_rule('phase_recode', 'm.match_text = a.phase')}, a.phase)")} AS phase_clean
FROM (SELECT DISTINCT phase FROM ad_performance WHERE phase IS NOT NULL) a
"""

REGION_GROUPS_SQL = f"""
SELECT market, {_region_sql('r.market')} AS final_country
FROM (SELECT DISTINCT coalesce({_rule('market_recode', 'm.match_text = a.market')}, a.market) AS market
      FROM ad_performance a) r
"""

FEED_SNAPSHOT_SQL = "SELECT * FROM ad_performance"


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "clean_ad_performance",
    "clean_web_sessions",
    "country_code_audit",
    "campaign_stitch",
    "stitch_source_summary",
    "market_week_performance",
    "creative_attributes",
    "ad_name_tags",
    "audience_tags",
    "week_labels",
    "phase_labels",
    "region_groups",
    "feed_snapshot",
)
