"""Text expressions: title case, trimming, splitting, slugs and ordered substring rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numeric import col_of

# More branches than this are too much for generated code; longer rule lists are searched as arrays.
MAX_BRANCHES = 500


def title_case(c) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the other letters.

    ``'eye_wear x-y 2a'`` becomes ``'Eye_Wear X-Y 2A'``. The text is split into
    letter and non-letter runs, each letter run is capitalised, and the runs
    are joined again, all as native expressions.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cap = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))))
        .otherwise(r))
    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(F.array_join(cap, ""))


def strip_trailing(c, chars: str = "_") -> Column:
    """Remove every trailing occurrence of the given characters."""
    return F.regexp_replace(col_of(c), f"[{re.escape(chars)}]+$", "")


def before_first(c, sep: str) -> Column:
    """Text before the first separator, all of it when there is none."""
    return F.substring_index(col_of(c), sep, 1)


def after_first(c, sep: str) -> Column:
    """Text after the first separator, ``''`` when there is none."""
    s = col_of(c)
    pos = F.instr(s, sep)
    return F.when(pos > 0, F.substr(s, pos + F.lit(len(sep)))).otherwise(F.lit(""))


def slugify(c, max_len: int = 100) -> Column:
    """Every run of characters other than ASCII letters and digits becomes one ``_``; then truncated."""
    return F.substring(F.regexp_replace(col_of(c), "[^A-Za-z0-9]+", "_"), 1, max_len)


def first_contained(c, rules: list[tuple[str, str]], default: str | None = "") -> Column:
    """Label of the first rule whose text occurs in the value (case-sensitive), else ``default``.

    ``rules`` are ``(match_text, label)`` pairs in priority order; the earliest
    entry wins, whatever its position in the text.
    """
    s = col_of(c)
    if len(rules) > MAX_BRANCHES:
        texts, labels = (F.array(*map(F.lit, column)) for column in zip(*rules, strict=True))
        hits = F.filter(labels, lambda _, i: s.contains(F.get(texts, i)))
        return F.when(F.size(hits) > 0, F.get(hits, F.lit(0))).otherwise(F.lit(default))
    out = None
    for match, label in rules:
        test = s.contains(match)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def recode(c, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values (and nulls) stay."""
    s = col_of(c)
    if not mapping:
        return s
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*items), s), s)


def lookup_exact(c, mapping: dict[str, str], default: str | None = None) -> Column:
    """The mapped value of an exact, case-sensitive match, else ``default``."""
    s = col_of(c)
    if not mapping:
        return F.lit(default)
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    found = F.try_element_at(F.create_map(*items), s)
    return found if default is None else F.coalesce(found, F.lit(default))


def normalize_text(c, steps: tuple[str, ...] = ("strip_trailing_underscore",)) -> Column:
    """Apply cleaning steps in order: ``strip_trailing_underscore``, ``title`` and ``lower``."""
    out = col_of(c)
    for step in steps:
        if step == "strip_trailing_underscore":
            out = strip_trailing(out, "_")
        elif step == "title":
            out = title_case(out)
        elif step == "lower":
            out = F.lower(out)
        else:
            raise ValueError(f"unknown text step {step}")
    return out


def tag_keywords(c, rules: list[tuple[str, str]], default: str = "") -> Column:
    """Label of the earliest dictionary entry found in the lower-cased text, else ``default``.

    Dictionary order wins over position in the text.
    """
    return first_contained(F.lower(col_of(c)), rules, default)
