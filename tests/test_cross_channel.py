"""Cross-channel jobs against independently written SQL, plus plan checks."""

from __future__ import annotations

import pytest

from adpulse.plans import cross_channel as cc
from adpulse.sources.tables import read_table
from tests.oracle import assert_same_rows

EXACT = [
    (cc.conform_platform_a, cc.CONFORM_PLATFORM_A_SQL),
    (cc.conform_platform_b, cc.CONFORM_PLATFORM_B_SQL),
    (cc.cross_channel_report, cc.CROSS_CHANNEL_REPORT_SQL),
    (cc.cross_channel_spend, cc.CROSS_CHANNEL_SPEND_SQL),
    (cc.cross_channel_weekly, cc.CROSS_CHANNEL_WEEKLY_SQL),
]


@pytest.mark.parametrize("job, sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cross_channel_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_filter_reaches_both_scans(spark, sf001):
    a, b = read_table(spark, sf001, "platform_a_stats"), read_table(spark, sf001, "platform_b_stats")
    plan = cc.report(a, b)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(line_of_business), IsNotNull(country), "
                      "EqualTo(line_of_business,CORE)") == 2


def test_long_ids_survive(spark, sf001):
    out = cc.conform_platform_b(spark, sf001)
    assert dict(out.dtypes)["campaign_id"] == "bigint"
    assert out.filter("campaign_id > 2147483647").count() > 0
