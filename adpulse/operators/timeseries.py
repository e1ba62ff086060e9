"""Date buckets, date ranges, unpivoting and z-scores.

Bucketing is arithmetic on day numbers (no range join): a date ``d`` falls in
bucket ``k = floor((hi - d) / N)`` counted back from the latest date ``hi``.
Bounds are tiny aggregates (one row per level) joined back on the level key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def bucket_expressions(date_col: str, hi: Column, lo: Column, interval: Column) -> dict[str, Column]:
    """Bucket index, start, end and whether the bucket is kept.

    Bucket 0 is always kept; an older bucket only when it lies wholly within
    ``lo..hi``.
    """
    back = F.datediff(hi, F.col(date_col))
    k = F.floor(back / interval).cast("int")
    start = F.date_sub(hi, (k + 1) * interval - 1)
    end = F.date_sub(hi, k * interval)
    span = F.datediff(hi, lo) + 1
    keep = (k == 0) | ((k + 1) * interval <= span)
    return {"bucket_index": k, "bucket_start": start, "bucket_end": end, "_keep": keep}


def assign_buckets(df: DataFrame, date_col: str, interval: int,
                   partition_cols: list[str] | None = None) -> DataFrame:
    """Tag each row with its N-day bucket counted back from the latest date.

    Bounds are taken per ``partition_cols`` (the whole table when empty) and
    attached with an equi-join on those columns; rows of dropped buckets leave.
    """
    keys = list(partition_cols or [])
    if keys:
        bounds = df.groupBy(*keys).agg(F.max(date_col).alias("_hi"), F.min(date_col).alias("_lo"))
        tagged = df.join(bounds, on=keys, how="inner")
    else:
        bounds = df.agg(F.max(date_col).alias("_hi"), F.min(date_col).alias("_lo"))
        tagged = df.withColumn("_one", F.lit(1)).join(
            F.broadcast(bounds.withColumn("_one", F.lit(1))), on="_one").drop("_one")
    exprs = bucket_expressions(date_col, F.col("_hi"), F.col("_lo"), F.lit(interval))
    return tagged.withColumns(exprs).filter("_keep").drop("_keep", "_hi", "_lo")


def melt_metrics(df: DataFrame, ids: list[str], metrics: list[str],
                 name: str = "metric", value: str = "value") -> DataFrame:
    """Wide to long ``(metric, value)`` as doubles, dropping null values."""
    casted = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return (casted.unpivot(ids, metrics, name, value)
            .filter(F.col(value).isNotNull()))


def zscore(df: DataFrame, keys: list[str], value: str = "value", threshold: float = 3.0,
           mean: str = "mean", deviation: str = "deviation", z: str = "z_score",
           outlier: str | None = "outlier") -> DataFrame:
    """Mean and sample deviation over each whole series, the current point included.

    The z-score is null when the deviation is null (one point) or 0 (constant
    series); such points are never outliers. Each series is one window
    partition, bounded by its number of buckets.
    """
    w = Window.partitionBy(*keys)
    out = (df.withColumn(mean, F.avg(value).over(w))
           .withColumn(deviation, F.stddev_samp(value).over(w)))
    zexpr = F.when(F.col(deviation).isNull() | (F.col(deviation) == 0), F.lit(None)).otherwise(
        (F.col(value) - F.col(mean)) / F.col(deviation))
    out = out.withColumn(z, zexpr)
    if outlier:
        out = out.withColumn(outlier, F.coalesce(F.abs(F.col(z)) > F.lit(threshold), F.lit(False)))
    return out


def flag_recent(col: str, as_of: dt.date, days: int = 7) -> Column:
    """True when the date is on or after ``as_of - days``."""
    return F.col(col) >= F.lit(as_of - dt.timedelta(days=days))


def date_window(df: DataFrame, col: str, *, days: int = 90, start: dt.date | None = None,
                end: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Keep ``[start, end]`` when both are given, else ``[as_of - days, as_of)``.

    The bounds are typed literals compared with the raw column, so the filter
    reaches the Parquet scan (and partition pruning when the table is
    partitioned by date).
    """
    if start is not None and end is not None:
        return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end)))
    if as_of is None:
        raise ValueError("as_of is required when start and end are not both given")
    return df.filter((F.col(col) >= F.lit(as_of - dt.timedelta(days=days))) & (F.col(col) < F.lit(as_of)))


def resolve_date_range(df: DataFrame, start: str, end: str, *, period: int = 30, exclude: int = 1,
                       as_of: dt.date, out_days: str = "days_between") -> DataFrame:
    """Complete each row's range from whichever bound is known.

    A missing bound lies ``period - 1`` days from the other; with neither, the
    end is ``as_of - exclude`` days. Adds the end minus the start in days.
    """
    default_end = F.lit(as_of - dt.timedelta(days=exclude))
    s, e = F.col(start), F.col(end)
    new_end = F.coalesce(e, F.date_add(s, period - 1), default_end)
    new_start = F.coalesce(s, F.date_sub(new_end, period - 1))
    return (df.withColumn(end, new_end).withColumn(start, new_start)
            .withColumn(out_days, F.datediff(F.col(end), F.col(start)).cast("int")))


def split_date_range(df: DataFrame, start: str, end: str, interval: int, *, reverse: bool = False,
                     index: str = "slice_index", slice_start: str = "slice_start",
                     slice_end: str = "slice_end", days: str = "days") -> DataFrame:
    """One row per consecutive ``interval``-day slice of each row's range.

    Forwards, slice k spans ``start + N(k-1)`` to the earlier of
    ``start + Nk - 1`` and ``end``; backwards the slices are counted from the
    end and the oldest one is clipped. Slices tile the range exactly.
    """
    s, e = F.col(start), F.col(end)
    n_slices = F.floor(F.datediff(e, s) / interval).cast("int") + 1
    exploded = df.withColumn(index, F.explode(F.sequence(F.lit(1), n_slices)))
    k = F.col(index)
    if not reverse:
        lo = F.date_add(s, (k - 1) * interval)
        hi = F.least(F.date_add(s, k * interval - 1), e)
    else:
        hi = F.date_sub(e, (k - 1) * interval)
        lo = F.greatest(F.date_sub(e, k * interval - 1), s)
    return (exploded.withColumn(slice_start, lo).withColumn(slice_end, hi)
            .withColumn(days, (F.datediff(F.col(slice_end), F.col(slice_start)) + 1).cast("int")))


def week_start(col: str) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", F.col(col)).cast("date")
