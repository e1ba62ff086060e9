"""Configuration of the daily fact model: measure roles, QA levels and windows.

A daily fact table has one date column, a list of dimensions and additive
measures. Measures play *roles* (spend, impressions, clicks, ...). A role left
unbound disables the KPIs and funnel rules that need it, while the plan is
being built, so no row is read for them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class MeasureRoles:
    spend: str | None = None
    impressions: str | None = None
    clicks: str | None = None
    conversions: str | None = None
    revenue: str | None = None
    video_views: str | None = None
    video_starts: str | None = None
    video_25: str | None = None
    video_50: str | None = None
    video_75: str | None = None
    video_100: str | None = None

    def video_chain(self) -> list[str] | None:
        chain = [self.video_starts, self.video_25, self.video_50, self.video_75, self.video_100]
        return chain if all(chain) else None


# KPI name -> (numerator role, denominator role, scale). Each is computed only
# when both roles are bound.
KPI_DEFINITIONS: dict[str, tuple[str, str, float]] = {
    "ctr": ("clicks", "impressions", 1.0),
    "cvr": ("conversions", "clicks", 1.0),
    "cpm": ("spend", "impressions", 1000.0),
    "cpc": ("spend", "clicks", 1.0),
    "cpa": ("spend", "conversions", 1.0),
    "cpv": ("spend", "video_views", 1.0),
    "roas": ("revenue", "spend", 1.0),
    "aov": ("revenue", "conversions", 1.0),
}


@dataclass(frozen=True)
class FactSpec:
    """Names the date column, dimensions and measures of a daily fact table."""

    date_col: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    roles: MeasureRoles
    integer_measures: tuple[str, ...] = ()

    def measure_type(self, name: str) -> T.DataType:
        return T.LongType() if name in self.integer_measures else T.DoubleType()

    @classmethod
    def from_dict(cls, conf: dict) -> "FactSpec":
        """Build from plain configuration: ``date``, ``dimensions``, ``measures``
        (name -> ``"long"`` or ``"double"``) and ``roles`` (role -> measure)."""
        measures = conf["measures"]
        return cls(date_col=conf["date"], dimensions=tuple(conf["dimensions"]), measures=tuple(measures),
                   roles=MeasureRoles(**conf.get("roles", {})),
                   integer_measures=tuple(m for m, t in measures.items() if t in ("long", "bigint", "int")))

    def validate(self, schema: T.StructType) -> None:
        names = set(schema.fieldNames())
        wanted = [self.date_col, *self.dimensions, *self.measures]
        missing = [c for c in wanted if c not in names]
        if missing:
            raise ValueError(f"fact spec names columns the table lacks: {missing}")
        for role, column in vars(self.roles).items():
            if column is not None and column not in self.measures:
                raise ValueError(f"role {role} is bound to {column}, which is not a measure")


@dataclass(frozen=True)
class QaSpec:
    """One campaign QA run: levels, intervals, thresholds and windows."""

    facts: FactSpec
    levels: dict[str, tuple[str, ...]]
    intervals: tuple[int, ...] = (1, 7)
    threshold: float = 3.0
    recent_days: int = 7
    window_days: int = 60
    week_end: str = "Sat"
    freshness_dims: tuple[str, ...] = ("source",)
    profile_dims: tuple[str, ...] = ("audience", "objective")
    period_days: tuple[int, ...] = (1, 7, 30)

    @classmethod
    def from_dict(cls, conf: dict) -> "QaSpec":
        """Build from plain configuration: ``facts`` (see :meth:`FactSpec.from_dict`),
        ``levels`` (name -> dimensions) and any of the tuning fields."""
        extra = {k: (tuple(v) if isinstance(v, list) else v) for k, v in conf.items()
                 if k not in ("facts", "levels")}
        return cls(facts=FactSpec.from_dict(conf["facts"]),
                   levels={k: tuple(v) for k, v in conf["levels"].items()}, **extra)

    def all_level_dims(self) -> list[str]:
        """Union of the level dimensions, in first-seen order."""
        seen: list[str] = []
        for dims in self.levels.values():
            for d in dims:
                if d not in seen:
                    seen.append(d)
        return seen

    def finest_level(self) -> str:
        """The level with most dimensions; the last one on a tie."""
        best = None
        for name, dims in self.levels.items():
            if best is None or len(dims) >= len(self.levels[best]):
                best = name
        return best


CAMPAIGN_MEASURES = (
    "net_spend", "impressions", "clicks", "conversions", "revenue", "video_views",
    "video_starts", "video_25", "video_50", "video_75", "video_100", "gross_spend", "engagements",
)

CAMPAIGN_FACTS = FactSpec(
    date_col="report_date",
    dimensions=("source", "country", "channel", "platform", "campaign_name", "placement_name",
                "audience", "objective"),
    measures=CAMPAIGN_MEASURES,
    roles=MeasureRoles(
        spend="net_spend", impressions="impressions", clicks="clicks", conversions="conversions",
        revenue="revenue", video_views="video_views", video_starts="video_starts",
        video_25="video_25", video_50="video_50", video_75="video_75", video_100="video_100",
    ),
    integer_measures=("impressions", "clicks", "conversions", "video_views", "video_starts",
                      "video_25", "video_50", "video_75", "video_100", "engagements"),
)

CAMPAIGN_QA = QaSpec(
    facts=CAMPAIGN_FACTS,
    levels={
        "channel": ("country", "channel"),
        "platform": ("country", "channel", "platform"),
        "campaign": ("country", "channel", "platform", "campaign_name"),
    },
)

# The as-of date of the shipped example run over the campaign tables.
CAMPAIGN_AS_OF = dt.date(2024, 4, 1)
