"""Summary statistics and correlations of numeric columns.

Quantiles are exact by default, found by selection rather than by sorting:

1. one aggregation gives each group's count and approximate quantiles just
   below and above every wanted rank (the sketch's rank error is at most
   ``n / accuracy``);
2. one aggregation counts the rows per distinct value between those bounds,
   and all rows below them as one, so tied values are a single row;
3. running counts over the value-ordered partitions give the ranks, and the
   order statistics around ``1 + p(n - 1)`` are interpolated.

A group's values may span many partitions, so no task holds all of them. If
the bounds ever miss a rank, every distinct value is counted instead.
``exact=False`` returns the sketch's values directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite
from adpulse.operators.lookup import sized_broadcast
from adpulse.session import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)
SUMS = ["n", "x", "y", "xx", "yy", "xy"]  # of a pair of columns, over rows with both values


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    cleaned = df.select(*[finite(F.col(c).cast("double")).alias(c) for c in cols])
    return (cleaned.unpivot([], cols, "column_name", "value")
            .filter(F.col("value").isNotNull()))


def _positions(counts: DataFrame, probs, group: str) -> DataFrame:
    """Ranks (``_r``) to read and their weights (``_w``) per group and probability; ``_n`` is the group's size."""
    picks = []
    for p in probs:
        pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        picks.append(F.struct(F.lit(p).alias("p"), F.floor(pos).alias("_r"), (F.lit(1.0) - frac).alias("_w")))
        picks.append(F.struct(F.lit(p).alias("p"), (F.floor(pos) + 1).alias("_r"), frac.alias("_w")))
    return counts.select(group, F.inline(F.array(*picks))).filter(F.col("_w") > 0)


def _at_ranks(counted: DataFrame, positions: DataFrame, keys: list[str]) -> DataFrame:
    """The values (``_v``) at the wanted ranks, from the number of rows (``_c``) of each distinct value."""
    ordered = (counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id())
               .checkpoint())
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_part", *keys).agg(F.sum("_c").alias("_t"))
               .select("_part", *keys, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before")))
    running = F.sum("_c").over(Window.partitionBy("_part", *keys).orderBy("_v"))
    ranked = ordered.join(offsets, ["_part", *keys]).withColumn("_last", F.col("_before") + running)
    here = (F.col("_r") <= F.col("_last")) & (F.col("_r") > F.col("_last") - F.col("_c"))
    return ranked.join(positions, keys).filter(here)


def _weighted(found: DataFrame, group: str) -> DataFrame:
    return found.groupBy(group, "p").agg(F.sum(F.col("_v") * F.col("_w")).alias("_q"))


def _quantiles_by_rank(long: DataFrame, probs, group: str, value: str) -> DataFrame:
    """Quantiles from the counts of all distinct values."""
    ensure_checkpoint_dir(long.sparkSession)
    counted = long.groupBy(group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counted.groupBy(group).agg(F.sum("_c").alias("_n"))
    return _weighted(_at_ranks(counted, _positions(sizes, probs, group), [group]), group)


def exact_quantiles(long: DataFrame, probs=QUARTILES, group: str = "column_name",
                    value: str = "value", accuracy: int = 10000) -> DataFrame:
    """One row per group with a column ``q<i>`` per probability ``probs[i]`` (linear interpolation).

    Values must not be null.
    """
    ensure_checkpoint_dir(long.sparkSession)
    margin = 3.0 / accuracy
    bounds = [*(max(0.0, p - margin) for p in probs), *(min(1.0, p + margin) for p in probs)]
    sketch = long.groupBy(group).agg(F.count(F.lit(1)).alias("_n"),
                                     F.percentile_approx(value, bounds, accuracy).alias("_b")).checkpoint()
    brackets = sketch.select(group, F.inline(F.array(*[
        F.struct(F.lit(p).alias("p"), F.col("_b")[i].alias("_low"), F.col("_b")[len(probs) + i].alias("_high"))
        for i, p in enumerate(probs)])))
    upto = long.join(sized_broadcast(brackets), on=group).filter(F.col(value) <= F.col("_high"))
    # Rows below the bracket count as one null value, which comes first in the order.
    inside = F.when(F.col(value) >= F.col("_low"), F.col(value))
    counted = upto.groupBy(group, "p", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    positions = _positions(sketch, probs, group)
    found = _at_ranks(counted, positions, [group, "p"]).filter(F.col("_v").isNotNull()).checkpoint()
    complete = found.count() == positions.filter(F.col(group).isNotNull()).count()
    weighted = _weighted(found, group) if complete else _quantiles_by_rank(long, probs, group, value)
    return weighted.groupBy(group).agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("_q"))).alias(f"q{i}")
          for i, p in enumerate(probs)])


def describe_numeric(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column (NaN counts as null)."""
    long = _long_values(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    if exact:
        quart = exact_quantiles(long)
    else:
        quart = long.groupBy("column_name").agg(
            F.percentile_approx("value", list(QUARTILES), 10000).alias("_qs"))
        quart = quart.select("column_name", *[F.col("_qs")[i].alias(f"q{i}")
                                              for i in range(len(QUARTILES))])
    out = basic.join(quart, on="column_name", how="left")
    return out.select("column_name", "count", "mean", "std", "min",
                      F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                      F.col("q2").alias("p75"), "max")


def correlation_matrix(df: DataFrame, cols: list[str], decimals: int = 2) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, long form.

    Each task adds its rows up in matrices of sums, one cell per pair of columns,
    and hands on these alone; the sums of all tasks are added. Null when fewer than
    two rows have both values or either column is constant on them; rounded half to
    even.
    """
    clean = df.select(*[finite(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    # Sums around the mean keep their precision where values are large and close together.
    means = np.array([m or 0.0 for m in clean.agg(*[F.avg(c) for c in clean.columns]).first()])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(means), len(means)))
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            known = (~np.isnan(values)).astype(float)
            values = np.nan_to_num(values)
            sums += [known.T @ known, values.T @ known, (values * values).T @ known, values.T @ values]
        a, b = np.indices(sums[0].shape, dtype=np.int32)
        columns = [a, b, sums[0], sums[1], sums[1].T, sums[2], sums[2].T, sums[3]]
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in columns], names=["a", "b", *SUMS])

    total = clean.mapInArrow(add_up, ", ".join(["a int", "b int", *(f"{c} double" for c in SUMS)])).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in SUMS])

    def spread(of: str) -> Column:
        """Sum of squares around the mean of the pair's rows; 0 where nothing but rounding is left."""
        rest = F.col(of * 2) - F.col(of) * F.col(of) / F.col("n")
        return F.when(rest > 1e-12 * F.col(of * 2), rest).otherwise(0.0)

    both = F.col("xy") - F.col("x") * F.col("y") / F.col("n")
    r = F.when(F.col("n") > 1, F.try_divide(both, F.sqrt(spread("x")) * F.sqrt(spread("y"))))
    names = F.array(*[F.lit(c) for c in cols])
    return total.select(F.get(names, "a").alias("column_a"), F.get(names, "b").alias("column_b"), F.bround(r, decimals).alias("correlation"))
