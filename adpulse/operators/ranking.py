"""Ranking within groups without funnelling a hot group through one task.

* :func:`top_k_per_group` is a ranking window with a rank filter. Spark
  plans it with a partial group limit before the shuffle, so every map task
  sends at most ``k`` rows per group: a group holding a third of all rows
  costs no more network than any other.
* :func:`number_rows` gives a 1-based position inside each group. The rows are
  range-partitioned on (group, order), so a hot group spans many partitions;
  each partition numbers its own chunk and adds the count of the group's rows
  in earlier partitions. The range-sorted table is checkpointed to the shared
  checkpoint folder so both passes see the same partitioning, and lineage is
  cut for recovery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import ensure_checkpoint_dir


def _sort_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order is the caller's job)."""
    order = [_sort_col(c) for c in order_cols]
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "row_number") -> DataFrame:
    """1-based row number within each group following ``order_cols``; exact for any group size."""
    order = [_sort_col(c) for c in order_cols]
    ensure_checkpoint_dir(df.sparkSession)
    group_sort = [F.col(c).asc_nulls_first() for c in group_cols]
    frozen = (df.orderBy(*group_sort, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = frozen.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    a, b = frozen.alias("_a"), offsets.alias("_b")
    cond = reduce(lambda x, y: x & y,
                  [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in group_cols],
                  F.col("_a._pid") == F.col("_b._pid"))
    joined = a.join(b, cond).select("_a.*", F.col("_b._off").alias("_off"))
    chunk = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    return (joined.withColumn(out, (F.row_number().over(chunk) + F.col("_off")).cast("long"))
            .drop("_pid", "_off"))
