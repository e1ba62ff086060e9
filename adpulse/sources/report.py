"""Writing named result tables as one timestamped run, and reusing stored copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv", "json")


def write_report(tables: dict[str, DataFrame], root: str, prefix: str = "report",
                 run_ts: dt.datetime | None = None, fmt: str = "parquet",
                 order: dict[str, list] | None = None, stamp: str | None = None) -> dict[str, str]:
    """Write each table as its own dataset below ``root/<prefix>_<run timestamp>/``.

    Returns the path of every written table. ``order`` optionally sorts a
    table before writing (a report is read by people). CSV output has a
    header and quotes text that holds separators, quotes or line breaks.
    ``stamp`` names an existing run folder to add tables to.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt}; use one of {FORMATS}")
    if stamp is None:
        stamp = f"{prefix}_{(run_ts or dt.datetime.now(dt.timezone.utc)).strftime('%Y%m%d_%H%M%S')}"
    run = f"{root.rstrip('/')}/{stamp}"
    paths: dict[str, str] = {}
    for name, df in tables.items():
        if order and name in order:
            df = df.orderBy(*order[name])
        path = f"{run}/{name}"
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).option("quoteAll", False).option("escape", '"').csv(path)
        elif fmt == "json":
            writer.json(path)
        else:
            writer.parquet(path)
        paths[name] = path
    return paths


def report_index(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per written table: its name, path and number of rows, read back from storage."""
    parts = []
    for name, path in paths.items():
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        df = reader.format(fmt).load(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str,
                refresh: bool = False) -> DataFrame:
    """Reuse the stored copy at ``path``, or build and store it first.

    A copy counts as stored only once its commit marker (``_SUCCESS``) exists,
    so a run stopped half-way is rebuilt rather than reused. ``refresh``
    rebuilds into a new generation folder and leaves older copies in place.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(conf)

    def committed_generations() -> list[int]:
        if not fs.exists(base):
            return []
        gens = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("gen=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                gens.append(int(name[4:]))
        return sorted(gens)

    gens = committed_generations()
    if gens and not refresh:
        return spark.read.parquet(f"{path.rstrip('/')}/gen={gens[-1]}")
    nxt = (gens[-1] + 1) if gens else 0
    target = f"{path.rstrip('/')}/gen={nxt}"
    while fs.exists(jvm.org.apache.hadoop.fs.Path(target)):
        nxt += 1
        target = f"{path.rstrip('/')}/gen={nxt}"
    build().write.parquet(target)
    return spark.read.parquet(target)
