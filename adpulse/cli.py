"""Run one job from the command line and store or show its result.

    python -m adpulse.cli qa_variation /data/campaign --output /data/out/variation
    spark-submit --py-files adpulse.zip adpulse/cli.py daily_kpis /data/campaign --show 20

The folder holds the raw tables as ``<table>.parquet``. Without ``--output``
the first rows are shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans import creatives, cross_channel, delivery, drive, facts, feeds, mail, pacing, pages, planning, qa, spend_reports, stitching
from adpulse.session import build_session
from adpulse.streaming import facts as stream_facts
from adpulse.streaming import upsert

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job of the library by name."""
    table: dict[str, Job] = {}
    for module in (qa, facts, feeds, stitching, creatives, pacing, cross_channel, delivery, planning, mail, spend_reports, drive, pages):
        for name in getattr(module, "JOBS", ()):
            table[name] = getattr(module, name)
    table.update({
        "dimension_grid": planning.dimension_grid_job,
        "streaming_daily_totals": stream_facts.streaming_daily_totals,
        "streaming_feed_freshness": stream_facts.streaming_feed_freshness,
        "daily_facts_latest": upsert.daily_facts_latest,
    })
    return table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--output", help="store the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", default=None, help="Spark master; the submitting cluster's by default")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    result = jobs()[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


def build_session_from_submit() -> SparkSession:
    """The session ``spark-submit`` configured, with the time zone the jobs assume."""
    spark = SparkSession.builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


if __name__ == "__main__":
    main()
