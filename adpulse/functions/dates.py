"""Date parsing and labelling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numeric import col_of


def week_label(c, iso_year: bool = False) -> Column:
    """``<year>/KW<ISO week>``, unpadded.

    With ``iso_year=False`` the year is the calendar year of the date (so
    2023-01-01 reads ``2023/KW52``); with ``iso_year=True`` it is the ISO
    week-numbering year (``2022/KW52``).
    """
    d = col_of(c)
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    return F.concat(year.cast("string"), F.lit("/KW"), F.weekofyear(d).cast("string"))


def iso_week_label(c) -> Column:
    return week_label(c, iso_year=True)


def parse_compact_date(c) -> Column:
    """``yyyyMMdd`` text to a date; malformed text raises under ANSI mode."""
    return F.to_date(col_of(c), "yyyyMMdd")


def parse_day_first(c, sep: str = "/") -> Column:
    """Day-first text such as ``1/2/2024`` (1 February) to a date; bad text raises."""
    return F.to_date(col_of(c), f"d{sep}M{sep}yyyy")


_ISO_UTC = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$"


def parse_utc_timestamp(c) -> Column:
    """ISO 8601 text with a ``Z`` suffix (``2024-01-03T18:22:27Z``) to a timestamp without zone.

    The wall-clock text is cast straight to ``timestamp_ntz``, so the session
    time zone (and its daylight-saving gaps) never shifts it. Text that does
    not parse gives null.
    """
    s = col_of(c)
    text = F.concat(F.regexp_extract(s, _ISO_UTC, 1), F.lit(" "), F.regexp_extract(s, _ISO_UTC, 2))
    return F.when(s.rlike(_ISO_UTC), text.try_cast("timestamp_ntz"))


def format_ntz(c, fraction_digits: int = 6) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a timestamp without zone, independent of the session zone."""
    s = col_of(c).cast("string")
    frac = F.coalesce(F.regexp_extract(s, r"\.(\d+)$", 1), F.lit(""))
    return F.when(s.isNull(), F.lit(None)).otherwise(
        F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(frac, fraction_digits, "0")))


def format_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    return F.date_format(col_of(c), fmt)


def parse_two_digit_year(c, fmt: str = "d/M/yy") -> Column:
    """Day-first dates with two-digit years; 69 to 99 mean 1969 to 1999, 00 to 68 mean 2000 to 2068."""
    d = F.to_date(col_of(c), fmt)
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)
