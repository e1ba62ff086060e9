"""Keeping the latest loaded version of every daily fact row (an upsert).

The target keeps each date's rows in the version folder of the run that last
touched the date. A run reads only source files that no earlier run has
committed, merges their rows with the stored rows of the same dates, and picks
one winner per natural key with a partial-aggregating ``max_by``. It writes
these dates to a version folder of its own, so stored rows are never overwritten.

A run commits by writing a small record, after the data, of which version holds
each date and which files are in. A run stopped before that leaves the target as
it was; the next one merges the same files again, so nothing is lost or doubled,
also when rows arrive late or out of order.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import source_dir
from adpulse.sources.tables import CAMPAIGN_DAILY, read_table, table_path
from adpulse.spec import CAMPAIGN_FACTS
from adpulse.streaming.tables import list_names, read_text, state_dir, write_text

NATURAL_KEY = [CAMPAIGN_FACTS.date_col, *CAMPAIGN_FACTS.dimensions]
COLUMNS = [*NATURAL_KEY, "net_spend", "impressions", "clicks", "conversions", "revenue", "video_views", "video_starts",
           "video_25", "video_50", "video_75", "video_100", "gross_spend", "engagements", "loaded_at"]
NULL_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value
PRIORITY = ["loaded_at", "net_spend", "clicks", "impressions"]


def _rank_value(df: DataFrame, c: str):
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        kind = F.when(col.isNull(), 0).when(F.isnan(col), 1).otherwise(2)
        return F.struct(kind, F.when(~F.isnan(col), col))
    return col


def latest_versions(rows: DataFrame, key: list[str] = NATURAL_KEY, priority: list[str] = PRIORITY) -> DataFrame:
    """One row per key: the greatest by ``priority``, then by every other column in table order.

    Null ranks lowest and NaN next everywhere, so the winner never depends on the
    order or batching of the input.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    versions never gathers them in one place.
    """
    rest = [c for c in rows.columns if c not in key and c not in priority]
    order = F.struct(*[_rank_value(rows, c).alias(f"_o{i}") for i, c in enumerate(priority)],
                     *[_rank_value(rows, c).alias(f"_r{i}") for i, c in enumerate(rest)])
    payload = F.struct(*[F.col(c) for c in rows.columns if c not in key])
    winners = rows.groupBy(*key).agg(F.max_by(payload, order).alias("_w"))
    return winners.select(*key, "_w.*").select(*rows.columns)


def _commits(target: str) -> str:
    return f"{target.rstrip('/')}/_commits"


def last_commit(spark: SparkSession, target: str) -> dict | None:
    """The newest commit record of an upsert target, or None."""
    names = [n for n in list_names(spark, _commits(target)) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{_commits(target)}/{names[-1]}"))


def _stored(spark: SparkSession, target: str, dates: dict[str, int], date_col: str) -> DataFrame:
    """The rows of the given dates, each from the version that holds it."""
    data = f"{target.rstrip('/')}/data"
    paths = [f"{data}/version={version}/{date_col}={date}" for date, version in dates.items()]
    rows = spark.read.option("basePath", data).parquet(*paths).drop("version")
    return rows.withColumn(date_col, F.col(date_col).cast("date"))


def read_target(spark: SparkSession, target: str, date_col: str = CAMPAIGN_FACTS.date_col) -> DataFrame | None:
    """The kept rows of an upsert target, or None before its first commit."""
    commit = last_commit(spark, target)
    return _stored(spark, target, commit["dates"], date_col) if commit and commit["dates"] else None


def upsert_latest(spark: SparkSession, updates: DataFrame, target: str, incremental: bool = True,
                  date_col: str = CAMPAIGN_FACTS.date_col, rows_per_file: int = 1_000_000,
                  read: Callable[[list[str]], DataFrame] | None = None) -> dict:
    """Merge ``updates`` into the target, keeping the latest version per natural key.

    With ``incremental`` only rows of files that no earlier run committed are
    read, whenever they were loaded; files are taken never to change. ``read`` gives
    the updates of certain files without scanning the others. Otherwise,
    and for rows that come from no file, every given row is merged. Any order and
    any batching gives the same table. Returns the commit record. Each date is
    written by as many tasks as its share of the new rows needs at about
    ``rows_per_file`` rows per file (rows spread by a hash of their key), so one
    busy day does not fall to a single task and small loads do not scatter tiny files.
    """
    commit = last_commit(spark, target) or {"seq": -1, "dates": {}, "files": []}
    files = updates.inputFiles()
    new = updates
    if incremental and files:
        unread = sorted(set(files) - set(commit["files"]))
        if not unread:
            return commit
        if len(unread) < len(files):
            new = read(unread) if read else updates.filter(F.input_file_name().isin(unread))
    dates = {str(r[0]) if r[0] is not None else NULL_DATE: r["n"]
             for r in new.groupBy(date_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    seq = commit["seq"] + 1
    version = f"{target.rstrip('/')}/data/version={seq}"
    if dates:
        held = {d: v for d, v in commit["dates"].items() if d in dates}
        merged = new.unionByName(_stored(spark, target, held, date_col).select(*updates.columns)) if held else new
        files_per_date = max(1, min(10_000, -(-sum(dates.values()) // (len(dates) * rows_per_file))))
        spread = F.pmod(F.xxhash64(*NATURAL_KEY), F.lit(files_per_date))
        # Overwrites only what a run stopped before its commit has left.
        (latest_versions(merged).repartition(date_col, spread).write.mode("overwrite")
         .partitionBy(date_col).parquet(version))
    record = {"seq": seq, "dates": commit["dates"] | dict.fromkeys(dates, seq),
              "files": sorted({*commit["files"], *files}), "rows_read": sum(dates.values())}
    write_text(spark, f"{_commits(target)}/{seq:012d}.json", json.dumps(record))
    return record


def daily_facts_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge what is new in the fact table into its target, which later runs find again, and return the kept rows.

    If a file that is already merged has changed, a new target is built from all files.
    """
    facts = read_table(spark, root, "campaign_daily")
    target = f"{state_dir(spark, source_dir(spark, 'daily_facts_latest', root), table_path(root, 'campaign_daily'))}/target"
    upsert_latest(spark, facts, target, read=lambda files: spark.read.schema(CAMPAIGN_DAILY).parquet(*files))
    out = read_target(spark, target)
    return (spark.createDataFrame([], CAMPAIGN_DAILY) if out is None else out).select(*COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

DAILY_FACTS_LATEST_SQL = """
SELECT report_date, source, country, channel, platform, campaign_name, placement_name, audience, objective,
  net_spend, impressions, clicks, conversions, revenue, video_views, video_starts, video_25, video_50,
  video_75, video_100, gross_spend, engagements, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY report_date, source, country, channel, platform, campaign_name, placement_name, audience, objective
    ORDER BY loaded_at DESC NULLS LAST, CASE WHEN isnan(net_spend) THEN NULL ELSE net_spend END DESC NULLS LAST, net_spend IS NULL,
             clicks DESC NULLS LAST, impressions DESC NULLS LAST,
             CASE WHEN isnan(gross_spend) THEN NULL ELSE gross_spend END DESC NULLS LAST, gross_spend IS NULL,
             engagements DESC NULLS LAST, video_views DESC NULLS LAST, video_starts DESC NULLS LAST,
             video_25 DESC NULLS LAST, video_50 DESC NULLS LAST, video_75 DESC NULLS LAST,
             video_100 DESC NULLS LAST, conversions DESC NULLS LAST,
             CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST, revenue IS NULL) AS rn
  FROM campaign_daily)
WHERE rn = 1
"""
