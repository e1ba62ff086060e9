"""Spend of running campaigns against their booked flights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite
from adpulse.operators.ranges import match_ranges
from adpulse.sources.tables import read_table

AS_OF = dt.date(2024, 4, 1)
PLAN = ["plan_line_id", "campaign_name", "flight_start", "flight_end", "planned_budget"]
FIGURES = ["spend_to_date", "expected_to_date", "pace"]


def pace_flights(facts: DataFrame, plan: DataFrame, as_of: dt.date) -> DataFrame:
    """Spend to date of each flight beside what an even spread of its budget expects, and the spend of days without a flight.

    A day in two flights counts in both. Campaigns that spent outside all of their
    flights have one more row, with null in the plan's other columns.
    """
    # One row per campaign and day is left to meet the flights, however many rows a campaign has.
    days = facts.where(F.col("report_date") < F.lit(as_of)).groupBy("campaign_name", F.col("report_date").alias("day")).agg(
        F.sum(F.coalesce(finite("net_spend"), F.lit(0.0))).alias("spend"))
    flown = match_ranges(days, plan.select("plan_line_id", "campaign_name", "flight_start", "flight_end"),
                         ["campaign_name"], "day", "flight_start", "flight_end")
    spent = flown.groupBy("plan_line_id").agg(F.sum("spend").alias("spent"))
    length = F.datediff("flight_end", "flight_start") + 1
    gone = F.greatest(F.lit(0), F.least(length, F.datediff(F.lit(as_of), "flight_start")))
    expected = F.when(length > 0, finite("planned_budget") * gone / length)
    flights = plan.select(*PLAN).join(spent, "plan_line_id", "left").withColumns({
        "spend_to_date": F.coalesce("spent", F.lit(0.0)), "expected_to_date": expected})
    flights = flights.withColumn("pace", F.try_divide("spend_to_date", "expected_to_date"))
    unplanned = days.join(flown.select("campaign_name", "day").distinct(), ["campaign_name", "day"], "left_anti").groupBy(
        "campaign_name").agg(F.sum("spend").alias("spend_to_date"))
    return flights.select(*PLAN, *FIGURES).unionByName(unplanned, allowMissingColumns=True)


def campaign_pacing(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How far each booked flight has spent its budget, and spend that no flight covers."""
    return pace_flights(read_table(spark, root, "campaign_daily"), read_table(spark, root, "campaign_plan"), as_of)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

CAMPAIGN_PACING_SQL = """
WITH f AS (
  SELECT campaign_name, report_date, CASE WHEN isfinite(net_spend) THEN net_spend ELSE 0 END AS spend
  FROM campaign_daily WHERE report_date < DATE '2024-04-01'),
p AS (
  SELECT *, coalesce((SELECT sum(f.spend) FROM f WHERE f.campaign_name = c.campaign_name
                      AND f.report_date BETWEEN c.flight_start AND c.flight_end), 0) AS spend_to_date,
    CASE WHEN flight_end >= flight_start AND isfinite(planned_budget) THEN
      planned_budget * greatest(0, least(flight_end + 1, DATE '2024-04-01') - flight_start) / (flight_end - flight_start + 1)
    END AS expected_to_date
  FROM campaign_plan c)
SELECT plan_line_id, campaign_name, flight_start, flight_end, planned_budget, spend_to_date, expected_to_date,
  spend_to_date / nullif(expected_to_date, 0) AS pace
FROM p
UNION ALL
SELECT NULL, campaign_name, NULL, NULL, NULL, sum(spend), NULL, NULL FROM f
WHERE NOT EXISTS (SELECT 1 FROM campaign_plan c WHERE c.campaign_name = f.campaign_name
                  AND f.report_date BETWEEN c.flight_start AND c.flight_end)
GROUP BY campaign_name
"""


# Jobs of this module that take (spark, folder), for the command line.
JOBS = ("campaign_pacing",)
