"""Typed readers and writers: CSV, JSON records, snapshots and reports."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.records import records_to_table
from adpulse.sources.csv import read_csv_typed
from adpulse.sources.report import materialize, write_report
from adpulse.sources.tables import SchemaMismatch, read_parquet_typed

SCHEMA = T.StructType([T.StructField("d", T.DateType()), T.StructField("name", T.StringType()),
                       T.StructField("x", T.DoubleType()), T.StructField("ts", T.TimestampNTZType())])


def _write(folder: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_csv_day_first_and_odd_values(spark, scratch):
    folder = _write(f"{scratch}/ok", 'd,name,x,ts\n'
                    '1/2/2024,"a, b",NaN,2024-01-02 03:04:05.123456\n'
                    '31/12/2023,"line\nbreak",Infinity,2024-01-02 03:04:05.000001\n'
                    '9/10/2024,,-Infinity,\n'
                    '9/10/2024,"",1.5,2024-01-02 03:04:05.000000\n')
    rows = read_csv_typed(spark, folder, SCHEMA, multiline=True).collect()
    assert [r.d for r in rows] == [dt.date(2024, 2, 1), dt.date(2023, 12, 31), dt.date(2024, 10, 9),
                                   dt.date(2024, 10, 9)]
    assert [r.name for r in rows] == ["a, b", "line\nbreak", None, ""]
    assert math.isnan(rows[0].x) and rows[1].x == float("inf") and rows[2].x == float("-inf")
    assert rows[0].ts == dt.datetime(2024, 1, 2, 3, 4, 5, 123456) and rows[2].ts is None


def test_csv_bad_date_fails(spark, scratch):
    folder = _write(f"{scratch}/bad", "d,name,x,ts\n2024-02-01,a,1.0,\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, folder, SCHEMA, multiline=True).collect()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_with_line_breaks_is_read_by_many_tasks(spark, scratch, end):
    # Texts made up for the test: quotes, separators and line breaks in and around quoted fields, one longer than a split.
    texts = ['"a ""b"",\n\n""c"","', 'plain', '"x\r\n,"', '5" tv', '""', '', '"' + "long\n" * 100 + '"']
    for part in "ab":
        lines = [f"{1 + i % 28}/2/2024,{texts[i * 5 % len(texts)]},{i}.5," for i in range(200)]
        os.makedirs(f"{scratch}/large", exist_ok=True)
        with open(f"{scratch}/large/{part}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(end.join(["d,name,x,ts", *lines]))
    whole = read_csv_typed(spark, f"{scratch}/large", SCHEMA, multiline=True)
    split = read_csv_typed(spark, f"{scratch}/large", SCHEMA, multiline=True, split_bytes=4000)
    assert split.schema == whole.schema and split.count() == 400
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
    rows = split.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.count("*")).first()
    assert rows[0] < 100 and rows[1] > 5


def test_large_csv_with_other_columns_fails(spark, scratch):
    folder = _write(f"{scratch}/other", "d,title,x,ts\n1/2/2024,a,1.0,\n")
    with pytest.raises(ValueError, match="title"):
        read_csv_typed(spark, folder, SCHEMA, multiline=True, split_bytes=10)


def test_typed_scan_rejects_missing_columns(spark, scratch):
    spark.createDataFrame([(1,)], "a long").write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch):
        read_parquet_typed(spark, f"{scratch}/t", T.StructType([T.StructField("a", T.LongType()),
                                                                T.StructField("b", T.StringType())]))


def test_json_records_union_of_keys(spark, scratch):
    # Records made up for the test, each with its own keys.
    _write(f"{scratch}/j", '{"id": 1, "a": "x"}\n{"id": 2, "b": {"c": 3}}\n{"id": 3}\n')
    rows = {r.id: r for r in records_to_table(spark, f"{scratch}/j").collect()}
    assert set(rows[1].asDict()) == {"id", "a", "b"}
    assert rows[2].b.c == 3 and rows[1].b is None and rows[3].a is None


def test_materialize_reuses_and_refreshes(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "v long")

    store = f"{scratch}/snap"
    assert materialize(spark, build, store).collect()[0].v == 1
    assert materialize(spark, build, store).collect()[0].v == 1 and len(calls) == 1
    assert materialize(spark, build, store, refresh=True).collect()[0].v == 2


def test_report_csv_quotes_text(spark, scratch):
    df = spark.createDataFrame([("a,b", 'say "hi"', "x\ny")], "a string, b string, c string")
    paths = write_report({"t": df}, scratch, prefix="r", run_ts=dt.datetime(2024, 1, 1), fmt="csv")
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(paths["t"])
    assert back.collect()[0] == tuple(df.collect()[0])
    assert paths["t"].endswith("r_20240101_000000/t")
