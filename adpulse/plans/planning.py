"""Media planning: spread a budget over a weighted grid of plan dimensions and
weeks, vary it with repeatable randomness, derive funnel metrics from channel
rates, and build a weekly brand-score panel.

Plan inputs are a small configuration table (dimension, member, weight and
channel rates). Its members are gathered into one array per dimension and the grid is generated by exploding those
arrays, so no join is needed; after the country and week expansions the rows
are hash-partitioned so the wider expansions run in parallel.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite
from adpulse.functions.random import factor
from adpulse.operators.reshape import derive_funnel
from adpulse.session import new_run_dir
from adpulse.sources.report import write_report
from adpulse.sources.tables import read_table

GRID_DIMENSIONS = ("country", "channel", "category", "market", "product")
RATE_COLUMNS = ("cpc", "ctr_pct", "engagement_pct", "vcr")

# Example plan settings used by the registered jobs.
PLAN_BUDGET = 10_000_000.0
PLAN_START = dt.date(2023, 1, 1)
PLAN_WEEKS = 52
PLAN_ROAS = 1.6
PLAN_SEED = 42


def normalize_weights(inputs: DataFrame, keys=("dimension",), weight: str = "weight",
                      out: str = "share") -> DataFrame:
    """Each weight as a share of its group's total of non-null weights; null on a zero total."""
    total = F.sum(weight).over(Window.partitionBy(*keys))
    return inputs.withColumn(out, F.try_divide(F.col(weight), total))


def combinations(members: DataFrame, dims, repeats: int = 1, parallelism: int | None = None) -> DataFrame:
    """Every combination of one row per dimension of ``members`` (dimension, entry), ``repeats`` times.

    The combinations are counted out: a row's number tells which member of each
    dimension it takes, so they are spread over all tasks from the start and members
    are looked up by an ordinary join. Column ``_<dim>`` holds the entry, ``repeat``
    counts from 0.
    """
    spark = members.sparkSession
    place = F.row_number().over(Window.partitionBy("dimension").orderBy("entry")) - 1
    members = members.filter(F.col("dimension").isin(list(dims))).withColumn("_at", place)
    sizes = {r.dimension: r["n"] for r in members.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = spark.range(0, math.prod(sizes.get(d, 0) for d in dims) * repeats, 1, parallelism)
    number = F.col("id")
    places = {}
    for d in dims:
        places[f"_at_{d}"] = (number % F.lit(sizes.get(d, 1))).cast("int")
        number = F.floor(number / F.lit(sizes.get(d, 1)))
    rows = rows.select(number.cast("int").alias("repeat"), *[c.alias(name) for name, c in places.items()])
    for d in dims:
        one = members.filter(F.col("dimension") == d).select(F.col("_at").alias(f"_at_{d}"), F.col("entry").alias(f"_{d}"))
        rows = rows.join(one, f"_at_{d}").drop(f"_at_{d}")
    return rows


def dimension_grid(inputs: DataFrame, dims=GRID_DIMENSIONS, weeks: int | None = None,
                   start: dt.date | None = None, parallelism: int | None = None) -> DataFrame:
    """Every combination of one member per dimension (and week 1..n when ``weeks`` is given).

    Columns ``_<dim>`` hold each member's struct (member, weight, share, rates).
    """
    shares = normalize_weights(inputs.filter(F.col("dimension").isin(list(dims))))
    entry = F.struct("member", "weight", "share", *RATE_COLUMNS, "mix")
    grid = combinations(shares.select("dimension", entry.alias("entry")), dims, weeks or 1, parallelism)
    if weeks is not None:
        grid = grid.withColumn("week", F.col("repeat") + 1)
        grid = grid.withColumn("week_start", F.date_add(F.lit(start), (F.col("week") - 1) * 7))
    return grid.drop("repeat")


def _names(dims=GRID_DIMENSIONS) -> list:
    return [F.col(f"_{d}.member").alias(d) for d in dims]


def perturb(df: DataFrame, cols: list[str], keys: list[Column], low: float, high: float, seed: int,
            suffix: str = "") -> DataFrame:
    """Multiply each value by its own factor in ``[low, high)`` from the seed, keys and column name."""
    return df.withColumns({f"{c}{suffix}": F.col(c) * factor(seed, c, low, high, *keys) for c in cols})


def allocate_budget(grid: DataFrame, budget: float, weeks: int, dims=GRID_DIMENSIONS) -> DataFrame:
    """Budget x country share x 1/weeks x the other dimensions' shares; conserves the total."""
    spend = F.lit(budget) / F.lit(weeks)
    for d in dims:
        spend = spend * F.col(f"_{d}.share")
    return grid.select(*_names(dims), "week", "week_start", spend.alias("spend"))


def media_plan_table(inputs: DataFrame, budget: float, start: dt.date, weeks: int, roas: float,
                     seed: int) -> DataFrame:
    """Weekly plan with seeded variation and funnel metrics derived from the channel rates."""
    dims = GRID_DIMENSIONS
    grid = dimension_grid(inputs, dims, weeks, start)
    country = F.col("_country.member")
    wk_factor = factor(seed, "week_share", 0.8, 1.2, country, F.col("week"))
    keys = [F.col(f"_{d}.member") for d in dims] + [F.col("week")]
    mix = F.col("_channel.mix") * factor(seed, "mix", 0.8, 1.2, *keys)
    plan = grid.withColumn("_mix", mix)
    # Country week shares: a perturbed weight per (country, week), normalised per country.
    weeks_df = (dimension_grid(inputs, ("country",), weeks, start)
                .select(F.col("_country.member").alias("_c"), F.col("week").alias("_w"),
                        wk_factor.alias("_wf")))
    weeks_df = weeks_df.withColumn("_ws", F.col("_wf") / F.sum("_wf").over(Window.partitionBy("_c")))
    plan = plan.join(weeks_df.select("_c", "_w", "_ws"),
                     (country == F.col("_c")) & (F.col("week") == F.col("_w")))
    share_keys = [F.col(f"_{d}.member") for d in dims if d != "channel"] + [F.col("week")]
    chs = F.col("_mix") / F.sum("_mix").over(Window.partitionBy(*share_keys))
    spend = (F.lit(budget) * F.col("_country.share") * F.col("_ws") * chs * F.col("_category.share")
             * F.col("_market.share") * F.col("_product.share"))
    plan = plan.withColumn("spend", spend)
    plan = plan.withColumns({rate: F.col(f"_channel.{rate}") for rate in RATE_COLUMNS} | {"roas": F.lit(roas)})
    plan = perturb(plan, [*RATE_COLUMNS, "roas"], keys, 0.5, 1.5, seed)
    conv_rate = factor(seed, "conversion_rate", 0.01, 0.05)
    plan = derive_funnel(plan, conversion_rate=conv_rate)
    return plan.select(*_names(dims), "week", "week_start", "spend", "clicks", "impressions",
                       "engagements", "conversions", "completed_views", "revenue")


def score_panel_table(inputs: DataFrame, start: dt.date, weeks: int, seed: int,
                      cap_at: float = 1.0, capped_value: float = 0.99) -> DataFrame:
    """Per metric, country and week: base score times a factor in [0.5, 1.5); scores of 1 or more become 0.99."""
    entries = inputs.select("dimension", F.struct("member", "base_score").alias("entry"))
    rows = combinations(entries, ("score_metric", "country"), weeks).select(
        F.col("_score_metric.member").alias("metric"), "_score_metric.base_score", F.col("_country.member").alias("country"),
        (F.col("repeat") + 1).alias("week"))
    raw = F.col("base_score") * factor(seed, "score", 0.5, 1.5, F.col("metric"), F.col("country"), F.col("week"))
    score = F.when(raw >= cap_at, F.lit(capped_value)).otherwise(raw)
    return rows.select("metric", "country", F.col("week").cast("int").alias("week"),
                       F.date_add(F.lit(start), (F.col("week") - 1) * 7).alias("week_start"),
                       score.alias("score"))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_inputs")


def dimension_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of plan members with each member's raw weight."""
    grid = dimension_grid(_inputs(spark, root))
    return grid.select(*_names(), *[F.col(f"_{d}.weight").alias(f"{d}_weight") for d in GRID_DIMENSIONS])


def normalized_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each plan member's weight as a share of its dimension's total."""
    rows = _inputs(spark, root).filter(F.col("dimension") != "score_metric")
    return normalize_weights(rows).select("dimension", "member", "weight", "share")


def plan_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The plan grid once per planning week, with each week's start date."""
    grid = dimension_grid(_inputs(spark, root), weeks=PLAN_WEEKS, start=PLAN_START)
    return grid.select(*_names(), F.col("week").cast("int").alias("week"), "week_start")


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The example budget spread over the weighted grid and equal weeks."""
    grid = dimension_grid(_inputs(spark, root), weeks=PLAN_WEEKS, start=PLAN_START)
    out = allocate_budget(grid, PLAN_BUDGET, PLAN_WEEKS)
    return out.withColumn("week", F.col("week").cast("int"))


def perturbed_weights(spark: SparkSession, root: str, low: float = 0.8, high: float = 1.2,
                      seed: int = PLAN_SEED) -> DataFrame:
    """Each plan weight times its own repeatable factor in [low, high)."""
    rows = _inputs(spark, root).filter(F.col("weight").isNotNull())
    f = factor(seed, "weight", low, high, F.col("dimension"), F.col("member"))
    return rows.select("dimension", "member", "weight", f.alias("factor")).withColumn(
        "perturbed", F.col("weight") * F.col("factor"))


def media_plan(spark: SparkSession, root: str) -> DataFrame:
    """Build the plan and score panel, write them as one dated export and return the plan."""
    inputs = _inputs(spark, root)
    plan = media_plan_table(inputs, PLAN_BUDGET, PLAN_START, PLAN_WEEKS, PLAN_ROAS, PLAN_SEED)
    panel = score_panel_table(inputs, PLAN_START, PLAN_WEEKS, PLAN_SEED)
    plan = plan.withColumn("week", F.col("week").cast("int"))
    paths = write_report({"media_plan": plan, "score_panel": panel}, new_run_dir(spark, "media_plan"),
                         prefix="media_plan")
    return spark.read.parquet(paths["media_plan"])


def channel_mix(facts: DataFrame, inputs: DataFrame) -> DataFrame:
    """Actual spend share per country and channel against the planned channel mix.

    Country codes are conformed (trimmed, upper-case); NaN, infinite and null
    spend are skipped. The planned share is the channel's plan weight over
    all plan channels; a channel the plan lacks has a null planned share.
    """
    country = F.upper(F.trim(F.col("country")))
    actual = (facts.filter(F.col("country").isNotNull())
              .groupBy(country.alias("country"), "channel")
              .agg(F.coalesce(F.sum(finite("net_spend")), F.lit(0.0)).alias("actual_spend")))
    share = F.try_divide(F.col("actual_spend"), F.sum("actual_spend").over(Window.partitionBy("country")))
    planned = normalize_weights(inputs.filter(F.col("dimension") == "channel"))
    planned = planned.select(F.col("member").alias("channel"), F.col("share").alias("planned_share"))
    return (actual.withColumn("actual_share", share).join(planned, on="channel", how="left")
            .select("country", "channel", "actual_spend", "actual_share", "planned_share",
                    (F.col("actual_share") - F.col("planned_share")).alias("share_gap")))


def channel_mix_vs_plan(spark: SparkSession, root: str) -> DataFrame:
    """Actual channel shares per country against the plan's channel mix."""
    return channel_mix(read_table(spark, root, "campaign_daily"), _inputs(spark, root))


def score_panel(spark: SparkSession, root: str) -> DataFrame:
    """The weekly brand-score panel per metric and country for the example plan."""
    return score_panel_table(_inputs(spark, root), PLAN_START, PLAN_WEEKS, PLAN_SEED)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_SHARES = """
s AS (SELECT dimension, member, weight,
             weight / sum(weight) OVER (PARTITION BY dimension) AS share
      FROM plan_inputs WHERE dimension IN ('country', 'channel', 'category', 'market', 'product'))"""

_GRID = """
g AS (SELECT c.member AS country, ch.member AS channel, ca.member AS category, m.member AS market,
             p.member AS product, c.weight AS country_weight, ch.weight AS channel_weight,
             ca.weight AS category_weight, m.weight AS market_weight, p.weight AS product_weight,
             c.share * ch.share * ca.share * m.share * p.share AS cell_share
      FROM s c, s ch, s ca, s m, s p
      WHERE c.dimension = 'country' AND ch.dimension = 'channel' AND ca.dimension = 'category'
        AND m.dimension = 'market' AND p.dimension = 'product')"""

DIMENSION_GRID_SQL = f"""
WITH {_SHARES}, {_GRID}
SELECT country, channel, category, market, product, country_weight, channel_weight, category_weight,
       market_weight, product_weight FROM g
"""

NORMALIZED_WEIGHTS_SQL = """
SELECT dimension, member, weight,
  CASE WHEN sum(weight) OVER (PARTITION BY dimension) = 0 THEN NULL
       ELSE weight / sum(weight) OVER (PARTITION BY dimension) END AS share
FROM plan_inputs WHERE dimension <> 'score_metric'
"""

PLAN_WEEKS_SQL = f"""
WITH {_SHARES}, {_GRID}
SELECT country, channel, category, market, product, CAST(w AS INTEGER) AS week,
       DATE '2023-01-01' + CAST(7 * (w - 1) AS INTEGER) AS week_start
FROM g, range(1, 53) t(w)
"""

BUDGET_ALLOCATION_SQL = f"""
WITH {_SHARES}, {_GRID}
SELECT country, channel, category, market, product, CAST(w AS INTEGER) AS week,
       DATE '2023-01-01' + CAST(7 * (w - 1) AS INTEGER) AS week_start,
       10000000.0 / 52 * cell_share AS spend
FROM g, range(1, 53) t(w)
"""


def _draw_sql(seed: int, tag: str, *keys: str) -> str:
    parts = ", ".join([f"'{seed}'", f"'{tag}'", *[f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys]])
    return f"(CAST(('0x' || substr(md5(concat_ws('|', {parts})), 1, 8)) AS UBIGINT)::DOUBLE / 4294967296.0)"


PERTURBED_WEIGHTS_SQL = f"""
SELECT dimension, member, weight, 0.8 + 0.4 * {_draw_sql(PLAN_SEED, 'weight', 'dimension', 'member')} AS factor,
       weight * (0.8 + 0.4 * {_draw_sql(PLAN_SEED, 'weight', 'dimension', 'member')}) AS perturbed
FROM plan_inputs WHERE weight IS NOT NULL
"""

SCORE_PANEL_SQL = f"""
WITH r AS (
  SELECT m.member AS metric, c.member AS country, CAST(w AS INTEGER) AS week, m.base_score
  FROM plan_inputs m, plan_inputs c, range(1, 53) t(w)
  WHERE m.dimension = 'score_metric' AND c.dimension = 'country')
SELECT metric, country, week, DATE '2023-01-01' + 7 * (week - 1) AS week_start,
  CASE WHEN base_score * (0.5 + {_draw_sql(PLAN_SEED, 'score', 'metric', 'country', 'week')}) >= 1 THEN 0.99
       ELSE base_score * (0.5 + {_draw_sql(PLAN_SEED, 'score', 'metric', 'country', 'week')}) END AS score
FROM r
"""

CHANNEL_MIX_VS_PLAN_SQL = """
WITH a AS (
  SELECT upper(trim(country)) AS country, channel,
    coalesce(sum(CASE WHEN isfinite(net_spend) THEN net_spend END), 0.0) AS actual_spend
  FROM campaign_daily WHERE country IS NOT NULL GROUP BY 1, 2),
p AS (SELECT member AS channel, weight / sum(weight) OVER () AS planned_share
      FROM plan_inputs WHERE dimension = 'channel')
SELECT a.country, a.channel, actual_spend,
  CASE WHEN sum(actual_spend) OVER (PARTITION BY a.country) = 0 THEN NULL
       ELSE actual_spend / sum(actual_spend) OVER (PARTITION BY a.country) END AS actual_share,
  planned_share,
  CASE WHEN sum(actual_spend) OVER (PARTITION BY a.country) = 0 THEN NULL
       ELSE actual_spend / sum(actual_spend) OVER (PARTITION BY a.country) END - planned_share AS share_gap
FROM a LEFT JOIN p USING (channel)
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = (
    "normalized_weights",
    "plan_weeks",
    "budget_allocation",
    "perturbed_weights",
    "media_plan",
    "score_panel",
    "channel_mix_vs_plan",
)
