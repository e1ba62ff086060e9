"""Column-level reshaping: projection, missing values, previews, week expansion and funnels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numeric import finite, ratio


def project(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
            constants: dict | None = None, drop: list[str] | None = None) -> DataFrame:
    """Select (and order) columns, drop some, rename some and add constant columns."""
    out = df.select(*[F.col(f"`{c}`") for c in keep]) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out


def clean_missing(df: DataFrame, cols: list[str] | None = None, fill=None) -> DataFrame:
    """NaN and infinities become null in the double columns listed (all by default); optionally fill nulls."""
    names = cols or [c for c, t in df.dtypes if t in ("double", "float")]
    types = dict(df.dtypes)
    out = df.withColumns({c: finite(c) for c in names if types[c] in ("double", "float")})
    if fill is not None:
        out = out.fillna(fill, subset=names)
    return out


def preview(df: DataFrame, order: list | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n), or any ``n`` without one."""
    return (df.orderBy(*order) if order else df).limit(n)


def expand_weeks(df: DataFrame, start: dt.date, weeks: int, week: str = "week",
                 week_start: str = "week_start") -> DataFrame:
    """Each row once per week 1..n, dated ``start + 7 * (week - 1)``."""
    out = df.withColumn(week, F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return out.withColumn(week_start, F.date_add(F.lit(start), (F.col(week) - 1) * 7))


def derive_funnel(df: DataFrame, spend: str = "spend", cpc: str = "cpc", ctr_pct: str = "ctr_pct",
                  engagement_pct: str = "engagement_pct", vcr: str = "vcr", roas: str = "roas",
                  conversion_rate=0.03) -> DataFrame:
    """Funnel metrics from spend and rates.

    clicks = spend / CPC; impressions = clicks / (CTR% / 100);
    engagements = clicks * engagement% / 100; conversions = clicks * rate;
    completed views = impressions * VCR; revenue = spend * ROAS.
    """
    rate = conversion_rate if hasattr(conversion_rate, "alias") else F.lit(conversion_rate)
    out = df.withColumn("clicks", ratio(spend, cpc))
    out = out.withColumn("impressions", F.try_divide(F.col("clicks"), F.col(ctr_pct) / 100.0))
    return out.withColumns({
        "engagements": F.col("clicks") * F.col(engagement_pct) / 100.0,
        "conversions": F.col("clicks") * rate,
        "completed_views": F.col("impressions") * F.col(vcr),
        "revenue": F.col(spend) * F.col(roas),
    })
