"""Joining dated rows with the date ranges that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / width)


def match_ranges(points: DataFrame, ranges: DataFrame, keys: list[str], at: str, start: str, end: str,
                 width: int = 14) -> DataFrame:
    """Every row of ``points`` with every row of ``ranges`` of equal ``keys`` whose days, both ends included, hold ``at``.

    Time is cut into buckets of ``width`` days. A point lies in one and a range in as
    many as it touches, so both meet by equality and only neighbours are compared;
    ranges may overlap and leave gaps. Columns of both sides must differ but for the
    keys. Null keys and dates match nothing. Ranges are cut to the days that occur in
    ``points`` first, so an open end far in the future costs nothing.
    """
    first, last = points.agg(F.min(at), F.max(at)).first()
    low, high = F.greatest(F.col(start), F.lit(first).cast("date")), F.least(F.col(end), F.lit(last).cast("date"))
    touching = ranges.where((F.col(start) <= F.col(end)) & (low <= high))
    spread = touching.withColumn("_bucket", F.explode(F.sequence(_bucket(low, width), _bucket(high, width))))
    return points.withColumn("_bucket", _bucket(F.col(at), width)).join(spread, [*keys, "_bucket"]).where(
        F.col(at).between(F.col(start), F.col(end))).drop("_bucket")
