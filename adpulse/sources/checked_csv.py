"""Reading CSV deliveries that may hold bad records: what fits is loaded, the rest is set aside with a reason.

:func:`read_csv_checked` reads CSV files from a folder, :func:`csv_records` splits
CSV texts that are stored in a column, such as decoded mail attachments. Both leave
fields as text until :func:`typed` converts them, so that one bad value costs one
record instead of the whole load.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.numeric import col_of
from adpulse.sources.csv import DAY_FIRST, MICROS, NULL_MARK

# Splitting runs on executors; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_NAMED = ("NaN", "Infinity", "-Infinity")
BAD_FIELDS = "wrong number of fields"


def typed(c, data_type: T.DataType, date_format: str = "yyyy-MM-dd", timestamp_format: str = MICROS) -> Column:
    """Text converted to ``data_type``, or null where it does not have the form of one."""
    text = col_of(c)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        return F.try_to_timestamp(text, F.lit(date_format)).cast("date")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.try_to_timestamp(text, F.lit(timestamp_format)).cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(_NUMBER) | text.isin(*_NAMED), text.try_cast(data_type))
    if isinstance(data_type, T.IntegralType):
        return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast(data_type))
    return text.try_cast(data_type)


def first_problem(problems: dict[str, Column]) -> Column:
    """The name of the first condition that holds, else null."""
    return F.coalesce(*(F.when(condition, F.lit(name)) for name, condition in problems.items()))


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, date_format: str = DAY_FIRST,
                     timestamp_format: str = MICROS) -> tuple[DataFrame, DataFrame]:
    """Header CSV files as typed rows, and the records that do not fit ``schema``.

    Values are read as :func:`adpulse.sources.csv.read_csv_typed` reads them. The
    second table has the columns ``file``, ``reason`` and ``record``, the record's
    text. A record is set aside if its number of fields is wrong or a value does
    not convert; the reason names the first such column.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = (spark.read.schema(text.add("_record", "string")).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_record").option("columnPruning", False).option("escape", '"')
           .option("nullValue", NULL_MARK).option("emptyValue", "").option("enforceSchema", True).csv(path))
    values = {f.name: typed(F.col(f"`{f.name}`"), f.dataType, date_format, timestamp_format) for f in schema}
    unfit = {f"{name} is not a {schema[name].dataType.simpleString()}": F.col(f"`{name}`").isNotNull() & value.isNull()
             for name, value in values.items()}
    reason = first_problem({BAD_FIELDS: F.col("_record").isNotNull()} | unfit)
    checked = raw.withColumn("_reason", reason)
    good = checked.where("_reason is null").select(*(value.alias(name) for name, value in values.items()))
    fields = F.struct(*(F.col(f"`{f.name}`") for f in schema))
    bad = checked.where("_reason is not null").select(
        F.col("_metadata.file_path").alias("file"), F.col("_reason").alias("reason"), F.coalesce("_record", F.to_csv(fields)).alias("record"))
    return good, bad


def csv_records(files: DataFrame, key: str, content: str, header: list[str]) -> DataFrame:
    """Records of the CSV texts (bytes) in column ``content``, one row each.

    Returns ``key``, ``line_no`` (from 1 below the header, blank lines not counted),
    ``fields`` and ``reason``. A text that cannot be read as a whole gives one row
    without line number and fields whose reason tells why: no content, not UTF-8 or
    another header. A record with another number of fields than the header has its
    reason and keeps its fields. Quoted fields may hold separators and line breaks.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [key, "line_no", "fields", "reason"]
        types = [pa.int32(), pa.list_(pa.string()), pa.string()]
        for batch in batches:
            for i, data in enumerate(batch.column(1)):
                rows = records(data.as_py(), header)
                while part := [row for _, row in zip(range(50_000), rows)]:  # a large file leaves in several batches
                    owner = pa.concat_arrays([batch.column(0).slice(i, 1)] * len(part))
                    columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([owner, *columns], names=names)

    schema = T.StructType([files.schema[key], T.StructField("line_no", T.IntegerType()),
                           T.StructField("fields", T.ArrayType(T.StringType())), T.StructField("reason", T.StringType())])
    return files.select(key, content).mapInArrow(split, schema)


def records(data: bytes | None, header: list[str]) -> Iterator[tuple[int | None, list[str] | None, str | None]]:
    """Line number, fields and reason of each record in one CSV text."""
    try:
        text = None if data is None else data.decode("utf-8")
    except UnicodeDecodeError:
        yield None, None, "not UTF-8"
        return
    if text is None:
        yield None, None, "no content"
        return
    csv.field_size_limit(sys.maxsize)
    lines = (row for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if row and (len(row) > 1 or row[0].strip()))
    if next(lines, None) != header:
        yield None, None, "another header"
        return
    for number, fields in enumerate(lines, 1):
        yield number, fields, None if len(fields) == len(header) else BAD_FIELDS
