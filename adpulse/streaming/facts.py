"""Structured Streaming over the daily fact table.

The fact table is read as a file stream (each load appends files; a stream
picks them up in arrival order). Running aggregates live in the streaming
state store under the query's checkpoint, so a restarted query resumes from
its last committed micro-batch without losing or double counting rows.
There is no watermark on purpose: a row loaded weeks late still updates its
own day. The state holds one entry per (day, feed) or per feed, which grows
with the calendar, not with the data.

Each micro-batch emits only the groups it changed (update mode); they are
merged into a kept table (see :mod:`adpulse.streaming.tables`) as a new
version named after the batch id, so a replayed batch rewrites the same
version and the table never double counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.numeric import finite
from adpulse.session import source_dir
from adpulse.sources.tables import CAMPAIGN_DAILY, check_schema, table_path
from adpulse.streaming.tables import finished_versions, is_directory, read_latest, state_dir, version_path


def fact_stream(spark: SparkSession, path: str, schema: T.StructType = CAMPAIGN_DAILY,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The fact table at ``path`` (a folder of files, or one file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def daily_totals(stream: DataFrame) -> DataFrame:
    """Rows, spend, impressions, clicks and latest load time per day and feed."""
    return stream.groupBy("report_date", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(finite("net_spend")).alias("net_spend"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.max("loaded_at").alias("last_loaded_at"))


def feed_freshness(stream: DataFrame) -> DataFrame:
    """Per feed: first and last day, latest load, rows and the largest load lag in days."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("report_date"))
    return stream.groupBy("source").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.max(lag).cast("int").alias("max_lag_days"))


def _merge_into(table: str, keys: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = version_path(table, batch_id)
        done = finished_versions(spark, table)
        previous = [v for v in done if v < batch_id]
        updates = batch.persist()
        if previous:
            old = spark.read.parquet(version_path(table, previous[-1]))
            cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(updates[k]) for k in keys])
            kept = old.join(updates, cond, "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = updates
        merged.write.mode("overwrite").parquet(target)
        updates.unpersist()
    return merge


# State partitions of a new query: the state holds one row per day and feed, so a
# few partitions suffice; the number is fixed in the checkpoint at first start.
STATE_PARTITIONS = 16


def run_to_table(agg: DataFrame, keys: list[str], table: str, checkpoint: str,
                 available_now: bool = True, query_name: str | None = None,
                 state_partitions: int = STATE_PARTITIONS):
    """Start the aggregate as a query that merges each batch's updated groups into ``table``."""
    spark = agg.sparkSession
    writer = (agg.writeStream.outputMode("update").foreachBatch(_merge_into(table, keys))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _run(spark: SparkSession, build, keys: list[str], source: str, table: str, checkpoint: str,
         max_files_per_trigger: int | None) -> DataFrame:
    agg = build(fact_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    run_to_table(agg, keys, table, checkpoint).awaitTermination()
    latest = read_latest(spark, table)
    if latest is None:
        return spark.createDataFrame([], agg.schema)
    return latest


def run_daily_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now available at ``source``, then return the kept table."""
    return _run(spark, daily_totals, ["report_date", "source"], source, table, checkpoint,
                max_files_per_trigger)


def run_feed_freshness(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now available at ``source``, then return the kept table."""
    return _run(spark, feed_freshness, ["source"], source, table, checkpoint, max_files_per_trigger)


def _source_path(spark: SparkSession, root: str) -> str:
    path = table_path(root, "campaign_daily")
    check_schema(spark.read.parquet(path).schema, CAMPAIGN_DAILY, path)
    return path


def streaming_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, spend, impressions and clicks per day and feed, kept current by a stream."""
    source = _source_path(spark, root)
    run = state_dir(spark, source_dir(spark, "streaming_daily_totals", root), source)
    return run_daily_totals(spark, source, f"{run}/table", f"{run}/checkpoint")


def streaming_feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: delivered days, latest load, rows and largest lag, kept current by a stream."""
    source = _source_path(spark, root)
    run = state_dir(spark, source_dir(spark, "streaming_feed_freshness", root), source)
    return run_feed_freshness(spark, source, f"{run}/table", f"{run}/checkpoint")



# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the same aggregates over the table as a batch
# --------------------------------------------------------------------------

STREAMING_DAILY_TOTALS_SQL = """
SELECT report_date, source, count(*)::BIGINT AS rows,
  sum(CASE WHEN isfinite(net_spend) THEN net_spend END) AS net_spend,
  sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, max(loaded_at) AS last_loaded_at
FROM campaign_daily GROUP BY report_date, source
"""

STREAMING_FEED_FRESHNESS_SQL = """
SELECT source, min(report_date) AS first_date, max(report_date) AS last_date,
  max(loaded_at) AS last_loaded_at, count(*)::BIGINT AS rows,
  CAST(max(CAST(loaded_at AS DATE) - report_date) AS INTEGER) AS max_lag_days
FROM campaign_daily GROUP BY source
"""
