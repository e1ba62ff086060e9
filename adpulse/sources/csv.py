"""Typed CSV scans of delivered daily fact files."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.sources.split_csv import split_records

DAY_FIRST = "d/M/yyyy"
MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Unquoted empty fields come back from the tokenizer as this marker and read as
# null; a quoted empty field stays an empty string.
NULL_MARK = "\u0000"


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, date_format: str = DAY_FIRST,
                   timestamp_format: str = MICROS, multiline: bool = False, split_bytes: int = 128 << 20) -> DataFrame:
    """Header CSV files read with an explicit schema; any unparseable value fails the read.

    Dates are day-first without padding by default (``1/2/2024`` is 1
    February 2024). ``NaN``, ``Infinity`` and ``-Infinity`` read as doubles;
    an empty field is null and a quoted empty field an empty string.
    ``multiline`` allows quoted line breaks. Spark's reader then takes one task for
    each file; if one has more than ``split_bytes``, the files are split into records
    first (see :func:`adpulse.sources.split_csv.split_records`), unless the folder is
    partitioned by column values.
    """
    reader = (spark.read.schema(schema)
              .option("mode", "FAILFAST")
              .option("escape", '"')
              .option("nullValue", NULL_MARK)
              .option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("dateFormat", date_format)
              .option("timestampFormat", timestamp_format)
              .option("timestampNTZFormat", timestamp_format))
    if multiline and _has_large_file(spark, path, split_bytes):
        headers, records = split_records(spark, path, split_bytes)
        if not any("\r" in header for header in headers):  # else lines end in \r alone, which only Spark's reader takes
            for header in headers:
                _check_header(spark, header, schema)
            return reader.csv(records)
    return reader.option("header", True).option("multiLine", multiline).option("enforceSchema", False).csv(path)


def _has_large_file(spark: SparkSession, path: str, size: int) -> bool:
    files = spark.read.format("binaryFile").load(path)  # lists the files; their content is not read
    return files.columns[4:] == [] and not files.where(F.col("length") > size).select("length").isEmpty()


def _check_header(spark: SparkSession, header: str, schema: T.StructType) -> None:
    exact = spark.conf.get("spark.sql.caseSensitive") == "true"
    found, expected = ([n if exact else n.lower() for n in names] for names in (next(csv.reader([header]), []), schema.names))
    if found != expected:
        raise ValueError(f"CSV header {header!r} does not fit the columns {', '.join(schema.names)}")
