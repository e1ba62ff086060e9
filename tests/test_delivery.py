"""Reports over the latest version of each daily fact, and the file store's download list."""

import datetime as dt

import pytest

from adpulse.plans import delivery


def facts(spark, rows):
    """Facts of one feed from (placement, day, loaded after days, spend); all other dimensions are equal."""
    day = dt.date(2024, 1, 1)
    text = ", ".join(f"{c} string" for c in delivery.NATURAL_KEY if c != "report_date")
    return spark.createDataFrame(
        [(day, *["x" if c != "placement_name" else p for c in delivery.NATURAL_KEY if c != "report_date"],
          dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=lag), spend) for p, lag, spend in rows],
        f"report_date date, {text}, loaded_at timestamp_ntz, net_spend double")


def test_restated_spend_counts_as_known_by_then(spark):
    rows = [("a", 0, 10.0), ("a", 0, 10.0), ("a", 2, 4.0), ("b", 1, 6.0), ("b", 3, float("nan")), ("c", -1, 0.1)]
    found = {r.lag_days: (round(r.known_spend, 9), round(r.final_spend, 9)) for r in delivery.completeness(facts(spark, rows)).collect()}
    assert found == {-1: (0.1, 4.1), 0: (10.1, 4.1), 1: (16.1, 4.1), 2: (10.1, 4.1), 3: (4.1, 4.1)}


def test_spend_that_was_taken_back_has_no_share(spark):
    found = delivery.completeness(facts(spark, [("a", 0, 0.1), ("b", 0, 0.2), ("c", 0, 0.3), *[(p, 1, 0.0) for p in "abc"]])).collect()
    assert {(r.lag_days, r.final_spend, r.known_share) for r in found} == {(0, 0.0, None), (1, 0.0, None)}
