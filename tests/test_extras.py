"""Feed restatements, load lag and channel mix against independently written SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from adpulse.plans import feeds, planning
from tests.oracle import assert_same_rows

EXACT = [
    (feeds.restated_fact_rows, feeds.RESTATED_FACT_ROWS_SQL),
    (feeds.feed_load_lag, feeds.FEED_LOAD_LAG_SQL),
    (planning.channel_mix_vs_plan, planning.CHANNEL_MIX_VS_PLAN_SQL),
]


@pytest.mark.parametrize("job, sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extras_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_restatement_change(spark):
    schema = ("report_date date, source string, country string, channel string, platform string, "
              "campaign_name string, placement_name string, audience string, objective string, "
              "net_spend double, loaded_at timestamp_ntz")
    d = dt.date(2024, 1, 1)
    key = (d, "s", None, "c", "p", "x", "pl", None, None)
    rows = [(*key, 10.0, dt.datetime(2024, 1, 2)), (*key, 10.0, dt.datetime(2024, 1, 2)),
            (*key, 4.0, dt.datetime(2024, 1, 5)), (*key[:5], "y", *key[6:], 1.0, dt.datetime(2024, 1, 2))]
    out = feeds.restatements(spark.createDataFrame(rows, schema)).collect()
    assert [(r.restated_keys, r.versions, r.spend_change) for r in out] == [(1, 2, -6.0)]
