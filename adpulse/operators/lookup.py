"""Rule books and lookups.

Cleaning rules (recodes, substring labels, code lookups) are small caller
configuration kept in a rules table ``(rule_set, priority, match_text,
label)``. :func:`load_rule_book` reads the wanted sets once and compiles each
into native expressions, so rows are labelled with no join at all.

For a lookup that may be large, :func:`lookup_codes` joins instead and leaves
the choice of join to the planner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class RuleBook:
    sets: dict[str, list[tuple[int, str, str]]]

    def ordered(self, rule_set: str) -> list[tuple[str, str]]:
        """``(match_text, label)`` in priority order."""
        return [(m, lab) for _, m, lab in sorted(self.sets.get(rule_set, []), key=lambda r: (r[0], r[1]))]

    def mapping(self, rule_set: str) -> dict[str, str]:
        """Exact-match mapping; for a repeated match text the first by priority wins."""
        out: dict[str, str] = {}
        for m, lab in self.ordered(rule_set):
            out.setdefault(m, lab)
        return out


def load_rule_book(rules: DataFrame, rule_sets: list[str] | None = None) -> RuleBook:
    """Read the rule sets (all by default) into a :class:`RuleBook`."""
    df = rules.select("rule_set", "priority", "match_text", "label").filter(
        F.col("rule_set").isNotNull() & F.col("match_text").isNotNull())
    if rule_sets is not None:
        df = df.filter(F.col("rule_set").isin(rule_sets))
    sets: dict[str, list[tuple[int, str, str]]] = {}
    for r in df.collect():
        sets.setdefault(r.rule_set, []).append((r.priority if r.priority is not None else 1 << 30,
                                                r.match_text, r.label))
    return RuleBook(sets)


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` for a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_codes(df: DataFrame, col: str, lookup: DataFrame, out: str, key: str = "match_text",
                 value: str = "label") -> DataFrame:
    """Exact, case-sensitive ``col`` -> code lookup as a left join; no match gives null.

    Repeated keys in the lookup keep one value, so the join never multiplies rows.
    """
    lk = (lookup.filter(F.col(key).isNotNull())
          .groupBy(F.col(key).alias("_lk_key")).agg(F.min(value).alias(out)))
    return df.join(lk, F.col(col) == F.col("_lk_key"), "left").drop("_lk_key")


def rules_table(rules: DataFrame, rule_set: str) -> DataFrame:
    return rules.filter(F.col("rule_set") == rule_set).select("match_text", "label", "priority")


def per_distinct_value(df: DataFrame, col: str, fn, out: str) -> DataFrame:
    """Add ``out = fn(col)``, evaluating ``fn`` once per distinct value of ``col``.

    For a costly expression over a low-cardinality column: the distinct values
    are computed with a partial aggregation, mapped, and attached back with a
    null-safe join.
    """
    values = df.select(F.col(col).alias("_pdv_key")).distinct()
    mapping = values.select("_pdv_key", fn(F.col("_pdv_key")).alias("_pdv_value"))
    joined = df.join(mapping, F.col(col).eqNullSafe(F.col("_pdv_key")), "left")
    return joined.withColumn(out, F.col("_pdv_value")).drop("_pdv_key", "_pdv_value")
