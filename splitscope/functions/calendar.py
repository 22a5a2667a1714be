"""Calendar expressions used to bucket cohort visits by day and week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visit_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def sunday_week_number(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday and 1 January in week 1.

    Values run from 1 to 54.  This is not ISO ``weekofyear``: 2024-01-07 (a
    Sunday) is week 2 here and ISO week 1.  ``dayofweek`` numbers Sunday as 1.
    """
    d = F.col(d) if isinstance(d, str) else d
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - F.lit(2)) / F.lit(7)) + F.lit(1)).cast("int")


def week_start_sunday(d: Column | str) -> Column:
    """The Sunday on or before a date; unlike the week number it keeps years apart."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def weekday_sunday_first(d: Column | str) -> Column:
    """Weekday numbered 1 (Sunday) to 7 (Saturday)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(d)
