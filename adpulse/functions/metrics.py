"""Media KPIs and funnel-rule checks as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numeric import ratio
from adpulse.spec import KPI_DEFINITIONS, MeasureRoles

FUNNEL_RULES = ("CLICKS>IMPRESSIONS", "CONVERSIONS>CLICKS", "VIDEO NOT IN ORDER")


def kpi_columns(roles: MeasureRoles, only: list[str] | None = None) -> dict[str, Column]:
    """KPI expressions whose two roles are bound, in definition order."""
    out: dict[str, Column] = {}
    for name, (num, den, scale) in KPI_DEFINITIONS.items():
        if only is not None and name not in only:
            continue
        num_col, den_col = getattr(roles, num), getattr(roles, den)
        if num_col and den_col:
            out[name] = ratio(num_col, den_col, scale)
    return out


def add_kpis(df: DataFrame, roles: MeasureRoles, only: list[str] | None = None) -> DataFrame:
    """Append CTR, CVR, CPM, CPC, CPA, CPV, ROAS and AOV, each only if its roles are bound."""
    return df.withColumns(kpi_columns(roles, only))


def ctr_percent(clicks="clicks", impressions="impressions") -> Column:
    """Click-through rate as a percentage; null on a zero or null side."""
    return ratio(clicks, impressions, 100.0)


def funnel_breaks(roles: MeasureRoles) -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs for the rules whose roles are bound.

    A comparison with a null side does not break a rule.
    """
    rules: list[tuple[str, Column]] = []
    if roles.clicks and roles.impressions:
        rules.append((FUNNEL_RULES[0], F.col(roles.clicks) > F.col(roles.impressions)))
    if roles.conversions and roles.clicks:
        rules.append((FUNNEL_RULES[1], F.col(roles.conversions) > F.col(roles.clicks)))
    chain = roles.video_chain()
    if chain:
        rises = [F.col(a) < F.col(b) for a, b in zip(chain, chain[1:])]
        broken = F.coalesce(rises[0], F.lit(False))
        for r in rises[1:]:
            broken = broken | F.coalesce(r, F.lit(False))
        rules.append((FUNNEL_RULES[2], broken))
    return [(name, F.coalesce(test, F.lit(False))) for name, test in rules]


def broken_rules(roles: MeasureRoles) -> Column:
    """Names of the broken funnel rules joined by ';', or '' when none is broken."""
    parts = [F.when(test, F.lit(name)) for name, test in funnel_breaks(roles)]
    if not parts:
        return F.lit("")
    return F.concat_ws(";", *parts)


def validate_funnel(df: DataFrame, roles: MeasureRoles, out: str = "broken_rules") -> DataFrame:
    return df.withColumn(out, broken_rules(roles))
