"""Spend reports that agencies mail as CSV attachments, loaded into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.codec import decode_base64
from adpulse.functions.dates import parse_utc_timestamp
from adpulse.session import new_run_dir
from adpulse.sources.checked_csv import csv_records, first_problem, typed
from adpulse.sources.report import write_report
from adpulse.sources.tables import read_table

HEADER = ["day", "country", "spend"]
COLUMNS = ["attachment_id", "message_id", "received_at", "line_no", "day", "country", "spend"]


def load_reports(attachments: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of all CSV attachments, and what could not be read.

    The second table has a row per unreadable file (without line number) and per
    bad record, with its attachment, message, fields and reason.
    """
    files = attachments.where(F.lower("name").endswith(".csv")).withColumn("content", decode_base64("content_bytes"))
    undecoded = F.col("content_bytes").isNotNull() & F.col("content").isNull()
    fields = {name: F.get("fields", F.lit(i)) for i, name in enumerate(HEADER)}
    day = F.when(fields["day"].rlike(r"^\d{4}-\d{2}-\d{2}$"), typed(fields["day"], T.DateType()))
    spend = typed(fields["spend"], T.DoubleType())
    infinite = spend.isNull() | F.isnan(spend) | (F.abs(spend) == float("inf"))
    found = csv_records(files.where(~undecoded), "attachment_id", "content", HEADER).withColumns({"day": day, "spend": spend}).withColumn(
        "reason", F.coalesce("reason", first_problem({"day is not a date": F.col("day").isNull(), "spend is not a finite number": infinite})))
    broken = files.where(undecoded).select("attachment_id", F.lit("not base64").alias("reason"))
    found = found.unionByName(broken, allowMissingColumns=True)
    sent = messages.select("message_id", parse_utc_timestamp("received_at").alias("received_at"))
    owner = files.select("attachment_id", "message_id").join(sent, "message_id", "left")
    rows = found.join(owner, "attachment_id").withColumn("country", F.nullif(fields["country"], F.lit("")))
    return (rows.where("reason is null").select(*COLUMNS),
            rows.where("reason is not null").select("attachment_id", "message_id", "received_at", "line_no", "fields", "reason"))


def mailed_spend_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load all mailed spend reports; bad files and records are written to a quarantine table beside the loaded one."""
    loaded, quarantine = load_reports(read_table(spark, root, "mail_attachments"), read_table(spark, root, "mail_messages"))
    paths = write_report({"spend": loaded, "quarantine": quarantine}, new_run_dir(spark, "mailed_spend_reports"))
    return spark.read.schema(loaded.schema).parquet(paths["spend"])


# Jobs of this module that take (spark, folder), for the command line.
JOBS = ("mailed_spend_reports",)
