"""Media planning jobs: SQL where the result is exact, properties where it is seeded."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.plans import planning as pl
from adpulse.sources.tables import read_table
from tests.oracle import assert_same_rows

EXACT = [
    (pl.dimension_grid_job, pl.DIMENSION_GRID_SQL),
    (pl.normalized_weights, pl.NORMALIZED_WEIGHTS_SQL),
    (pl.plan_weeks, pl.PLAN_WEEKS_SQL),
    (pl.budget_allocation, pl.BUDGET_ALLOCATION_SQL),
    (pl.perturbed_weights, pl.PERTURBED_WEIGHTS_SQL),
    (pl.score_panel, pl.SCORE_PANEL_SQL),
]


@pytest.mark.parametrize("job, sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_planning_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_media_plan_conserves_budget_and_repeats(spark, sf001):
    inputs = read_table(spark, sf001, "plan_inputs")
    plan = pl.media_plan_table(inputs, 1e7, pl.PLAN_START, 52, 1.6, seed=7)
    total = plan.agg(F.sum("spend")).collect()[0][0]
    assert math.isclose(total, 1e7, rel_tol=1e-9)
    shares = {r.member: r.share for r in pl.normalize_weights(inputs.filter("dimension = 'country'")).collect()}
    for r in plan.groupBy("country").agg(F.sum("spend").alias("s")).collect():
        assert math.isclose(r.s, 1e7 * shares[r.country], rel_tol=1e-9)
    again = pl.media_plan_table(inputs.repartition(5), 1e7, pl.PLAN_START, 52, 1.6, seed=7)
    cols = ["country", "channel", "category", "market", "product", "week"]
    a = {tuple(r[:6]): r.revenue for r in plan.select(*cols, "revenue").collect()}
    b = {tuple(r[:6]): r.revenue for r in again.select(*cols, "revenue").collect()}
    # Window sums may add in another order under other partitioning: equal up to rounding.
    assert a.keys() == b.keys() and plan.count() == 49140
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)
    other = pl.media_plan_table(inputs, 1e7, pl.PLAN_START, 52, 1.6, seed=8)
    assert {tuple(r[:6]): r.revenue for r in other.select(*cols, "revenue").collect()} != a


def test_score_cap(spark):
    inputs = spark.createDataFrame(
        [("score_metric", "m", 0.995), ("score_metric", "big", 5.0), ("country", "DE", None)],
        "dimension string, member string, base_score double").withColumn("weight", F.lit(1.0))
    rows = pl.score_panel_table(inputs, pl.PLAN_START, 3, seed=1).collect()
    assert all(r.score == 0.99 for r in rows if r.metric == "big")
    assert all(r.score < 1 for r in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=0.01, max_value=100), min_size=1, max_size=6))
def test_shares_add_to_one(spark, weights):
    df = spark.createDataFrame([("d", f"m{i}", w) for i, w in enumerate(weights)],
                               "dimension string, member string, weight double")
    total = pl.normalize_weights(df).agg(F.sum("share")).collect()[0][0]
    assert math.isclose(total, 1.0, rel_tol=1e-9)
