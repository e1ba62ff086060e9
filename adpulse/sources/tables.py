"""Typed scans of the raw campaign tables.

Every table is read with an explicit schema. Before planning, the stored
schema is compared with the expected one so that a missing or retyped column
fails loudly instead of silently turning into nulls. Only the footer metadata
is read for the check; Catalyst then prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I, _B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


CAMPAIGN_DAILY = _fields(
    ("report_date", _DATE), ("source", _S), ("country", _S), ("channel", _S), ("platform", _S),
    ("campaign_name", _S), ("placement_name", _S), ("audience", _S), ("objective", _S),
    ("net_spend", _D), ("gross_spend", _D), ("impressions", _L), ("clicks", _L),
    ("engagements", _L), ("video_views", _L), ("video_starts", _L), ("video_25", _L),
    ("video_50", _L), ("video_75", _L), ("video_100", _L), ("conversions", _L),
    ("revenue", _D), ("loaded_at", _TS),
)

AD_PERFORMANCE = _fields(
    ("report_date", _DATE), ("market", _S), ("platform", _S), ("theme", _S), ("phase", _S),
    ("campaign_name", _S), ("gender", _S), ("target_group", _S), ("ad_name", _S),
    ("ad_format", _S), ("static_video", _S), ("impressions_video", _L), ("impressions", _L),
    ("budget_video", _D), ("budget", _D), ("clicks", _L), ("video_views_all", _L),
    ("watched_50", _L), ("watched_100", _L), ("page_likes", _L), ("post_likes", _L),
    ("post_comments", _L), ("post_shares", _L), ("post_saves", _L), ("link_clicks", _L),
    ("page_view", _L), ("atc", _L), ("order_count", _L), ("revenue", _D), ("engagement", _L),
    ("post_reactions", _L),
)

WEB_SESSIONS = _fields(
    ("date_key", _S), ("source_medium", _S), ("ad_content", _S), ("keyword", _S),
    ("country", _S), ("country_short", _S), ("sessions", _L), ("session_quality", _D),
    ("new_customers", _L), ("bounces", _L), ("add_to_cart", _L), ("sales_gross", _D),
    ("turnover_gross", _D),
)

MAPPING_RULES = _fields(("rule_set", _S), ("priority", _I), ("match_text", _S), ("label", _S))

PLAN_INPUTS = _fields(
    ("dimension", _S), ("member", _S), ("weight", _D), ("mix", _D), ("cpc", _D),
    ("ctr_pct", _D), ("engagement_pct", _D), ("vcr", _D), ("base_score", _D),
)

PLATFORM_A_STATS = _fields(
    ("start_date", _DATE), ("country", _S), ("campaign_group_name", _S), ("campaign_group_id", _L),
    ("campaign_name", _S), ("campaign_id", _L), ("creative_id", _L), ("creative_name", _S),
    ("impressions", _L), ("clicks", _L), ("account_currency", _S), ("cost_in_local_currency", _D),
    ("video_views", _L), ("video_starts", _L), ("video_first_quartile", _L),
    ("video_midpoint", _L), ("video_third_quartile", _L), ("video_completions", _L),
    ("total_engagements", _L), ("channel", _S), ("channel_name", _S), ("line_of_business", _S),
)

PLATFORM_B_STATS = _fields(
    ("date_start", _DATE), ("country", _S), ("campaign_name", _S), ("campaign_id", _S),
    ("adset_name", _S), ("adset_id", _S), ("ad_id", _S), ("ad_name", _S), ("impressions", _L),
    ("inline_link_clicks", _L), ("account_currency", _S), ("spend", _S),
    ("video_play_actions", _L), ("video_p25_watched", _L), ("video_p50_watched", _L),
    ("video_p75_watched", _L), ("video_p100_watched", _L), ("post_engagement", _L),
    ("channel", _S), ("channel_name", _S), ("line_of_business", _S),
)

CAMPAIGN_PLAN = _fields(
    ("plan_line_id", _L), ("campaign_name", _S), ("flight_start", _DATE), ("flight_end", _DATE),
    ("planned_budget", _D),
)

MAIL_FOLDERS = _fields(
    ("folder_id", _L), ("parent_id", _L), ("display_name", _S), ("total_item_count", _L),
    ("child_folder_count", _L),
)

_ADDRESS = _fields(("name", _S), ("address", _S))
MAIL_MESSAGES = _fields(
    ("message_id", _L), ("folder_id", _L), ("subject", _S), ("received_at", _S),
    ("has_attachments", _B), ("is_read", _B),
    ("sender", _fields(("email_address", _ADDRESS))),
    ("body", _fields(("content_type", _S), ("content", _S))),
)

MAIL_ATTACHMENTS = _fields(
    ("attachment_id", _L), ("message_id", _L), ("name", _S), ("content_type", _S),
    ("size", _L), ("content_bytes", _S),
)

_USER = _fields(("user", _fields(("display_name", _S), ("email", _S))))
DRIVE_ITEMS = _fields(
    ("item_id", _L), ("parent_id", _L), ("name", _S), ("web_url", _S), ("last_modified", _S),
    ("download_url", _S), ("size", _L),
    ("parent_reference", _fields(("drive_id", _S), ("path", _S))),
    ("folder", _fields(("child_count", _L))),
    ("file", _fields(("mime_type", _S))),
    ("created_by", _USER), ("last_modified_by", _USER),
    ("remote_item", _fields(("id", _L), ("name", _S), ("size", _L), ("web_url", _S),
                            ("download_url", _S), ("last_modified", _S))),
)

SCRAPED_PAGES = _fields(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S))

SHARED_LINKS = _fields(("link_id", _L), ("url", _S), ("shared_by", _S), ("shared_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "campaign_daily": CAMPAIGN_DAILY,
    "ad_performance": AD_PERFORMANCE,
    "web_sessions": WEB_SESSIONS,
    "mapping_rules": MAPPING_RULES,
    "plan_inputs": PLAN_INPUTS,
    "platform_a_stats": PLATFORM_A_STATS,
    "platform_b_stats": PLATFORM_B_STATS,
    "mail_folders": MAIL_FOLDERS,
    "campaign_plan": CAMPAIGN_PLAN,
    "mail_messages": MAIL_MESSAGES,
    "mail_attachments": MAIL_ATTACHMENTS,
    "drive_items": DRIVE_ITEMS,
    "scraped_pages": SCRAPED_PAGES,
    "shared_links": SHARED_LINKS,
}


class SchemaMismatch(ValueError):
    """The stored table lacks an expected column or stores it with another type."""


def _compatible(expected: T.DataType, actual: T.DataType) -> bool:
    if isinstance(expected, T.StructType) and isinstance(actual, T.StructType):
        have = {f.name: f.dataType for f in actual.fields}
        return all(f.name in have and _compatible(f.dataType, have[f.name]) for f in expected.fields)
    if isinstance(expected, T.TimestampNTZType) and isinstance(actual, T.TimestampType):
        return False
    return expected == actual


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, expected: T.StructType, what: str = "table") -> None:
    """Raise :class:`SchemaMismatch` naming every missing or retyped column."""
    have = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in expected.fields if f.name not in have]
    retyped = [f"{f.name}: {have[f.name].simpleString()} (expected {f.dataType.simpleString()})"
               for f in expected.fields if f.name in have and not _compatible(f.dataType, have[f.name])]
    if missing or retyped:
        raise SchemaMismatch(f"{what}: missing {missing}, retyped {retyped}")


def read_parquet_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after validating the stored schema."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known raw tables below ``root`` with its explicit schema."""
    return read_parquet_typed(spark, table_path(root, name), SCHEMAS[name])


def scan(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """Read a catalog table or view by name, or the result of one SELECT; other statements are refused."""
    text = name_or_sql.strip()
    if re.match(r"(select|with)\b", text, re.IGNORECASE):
        return spark.sql(f"SELECT * FROM (\n{text}\n)")  # only a query can stand in brackets
    if not re.fullmatch(r"[\w.`]+", text):
        raise ValueError("expected a table name or one SELECT statement")
    return spark.table(text)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view for later SQL; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df
