"""Grouped aggregations over daily fact tables.

All of them are plain ``groupBy``/``groupingSets`` aggregations, so Spark
computes partial sums before the shuffle and only one row per group and task
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite


def _measure_input(df: DataFrame, m: str, nan_as_null: bool, null_as_zero: bool) -> Column:
    c = F.col(m)
    if nan_as_null and dict(df.dtypes).get(m) in ("double", "float"):
        c = finite(c)
    if null_as_zero:
        c = F.coalesce(c, F.lit(0).cast(dict(df.dtypes)[m]))
    return c


def sum_measures(df: DataFrame, keys: list[str], measures: list[str], *,
                 drop_null_keys: bool = False, nan_as_null: bool = True,
                 null_as_zero: bool = False) -> DataFrame:
    """Grouped sums.

    ``drop_null_keys`` drops rows with a null key first (pandas grouping);
    otherwise a null is a group value of its own (SQL grouping).
    ``null_as_zero`` makes an all-null group sum to 0 instead of null.
    """
    if drop_null_keys and keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.filter(cond)
    aggs = [F.sum(_measure_input(df, m, nan_as_null, null_as_zero)).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def level_rollups(df: DataFrame, date_col: str, levels: dict[str, tuple[str, ...]],
                  measures: list[str], level_col: str = "level") -> DataFrame:
    """Daily sums for every named dimension subset in one grouping-sets aggregation.

    Rows with a null in a level's own dimensions do not count towards that
    level; dimensions outside a level are null in its rows. NaN, infinite and
    null measures count as 0, so sums are never null.
    """
    all_dims: list[str] = []
    for dims in levels.values():
        all_dims.extend(d for d in dims if d not in all_dims)
    group_cols = [date_col, *all_dims]
    sets = [[date_col, *dims] for dims in levels.values()]
    zeroed = df.select(date_col, *all_dims,
                       *[_measure_input(df, m, True, True).alias(m) for m in measures])
    agg = (zeroed.groupingSets(sets, *group_cols)
           .agg(F.grouping_id().alias("_gid"), *[F.sum(m).alias(m) for m in measures]))
    level_name = None
    keep = F.lit(False)
    n = len(group_cols)
    for name, dims in levels.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(group_cols) if c not in (date_col, *dims))
        is_level = F.col("_gid") == F.lit(gid)
        level_name = (F.when(is_level, F.lit(name)) if level_name is None
                      else level_name.when(is_level, F.lit(name)))
        present = F.lit(True)
        for d in dims:
            present = present & F.col(d).isNotNull()
        keep = keep | (is_level & present)
    return (agg.filter(keep)
            .select(level_name.alias(level_col), date_col, *all_dims, *measures))


def freshness_bounds(df: DataFrame, dims: list[str], date_col: str) -> DataFrame:
    """First and last date per group of non-null dimensions."""
    cond = F.lit(True)
    for d in dims:
        cond = cond & F.col(d).isNotNull()
    return (df.filter(cond).groupBy(*dims)
            .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")))


def dimension_profile(df: DataFrame, dims: list[str], date_col: str,
                      null_label: str = "* NULL *") -> DataFrame:
    """Per dimension and value: rows, first and last date and the inclusive day span.

    One unpivot and one aggregation cover every profiled dimension.
    """
    long = df.select(
        date_col,
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"),
                     F.coalesce(F.col(d).cast("string"), F.lit(null_label)).alias("value"))
            for d in dims])).alias("_dv"),
    ).select("_dv.dimension", "_dv.value", date_col)
    return (long.groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
            .withColumn("day_span", (F.datediff("last_date", "first_date") + 1).cast("int")))


def value_counts(df: DataFrame, col: str, out: str = "rows") -> DataFrame:
    """Rows per non-null value; order with :func:`order_by_count` when presenting."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def order_by_count(df: DataFrame, col: str, count_col: str = "rows") -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), F.col(col).asc())


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.distinct()


def repeated_rows(df: DataFrame, out: str = "copies") -> DataFrame:
    """Every distinct row occurring at least twice, with its number of copies.

    Grouping treats nulls as equal and, for doubles, NaN as equal to NaN.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))
            .filter(F.col(out) > 1))


def drop_net_negative(df: DataFrame, measures: list[str]) -> DataFrame:
    """Keep rows whose measures add up to 0 or more, counting null as 0."""
    total = F.lit(0.0)
    for m in measures:
        total = total + F.coalesce(F.col(m).cast("double"), F.lit(0.0))
    return df.filter(total >= 0)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with a null in any listed column (all by default) are dropped."""
    return df.dropna(how="any", subset=cols)
