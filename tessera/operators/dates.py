"""Dates held as text: parsing, ages and anniversaries in calendar windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with '-' separators, four-digit year, one- or two-digit month and day
YMD_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"

DEFAULT_AS_OF = "2026-12-25"


def parse_ymd(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; anything else, impossible dates included, is null."""
    core = F.regexp_extract(text, YMD_PATTERN, 1)
    return F.when(core != "", F.try_to_date(core, "yyyy-M-d"))


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text, or a date column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def age_by_year(birth: Column, as_of) -> Column:
    """Calendar year of ``as_of`` minus the birth year."""
    return (F.year(as_date(as_of)) - F.year(birth)).cast("int")


def exact_age(birth: Column, as_of) -> Column:
    """Completed years on ``as_of``: a 29 February birthday turns over on 1 March."""
    a = as_date(as_of)
    before = (F.month(a) < F.month(birth)) | (
        (F.month(a) == F.month(birth)) & (F.dayofmonth(a) < F.dayofmonth(birth))
    )
    return (F.year(a) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def calendar_window(as_of, which: str) -> tuple[Column, Column]:
    """First and last day of a calendar window around ``as_of``.

    ``which`` is ``this_week`` or ``next_week`` (Monday to Sunday),
    ``this_month`` or ``next_month``.
    """
    a = as_date(as_of)
    if which == "this_week":
        start = F.trunc(a, "week")
        return start, F.date_add(start, 6)
    if which == "next_week":
        start = F.date_add(F.trunc(a, "week"), 7)
        return start, F.date_add(start, 6)
    if which == "this_month":
        start = F.trunc(a, "month")
        return start, F.last_day(start)
    if which == "next_month":
        start = F.add_months(F.trunc(a, "month"), 1)
        return start, F.last_day(start)
    raise ValueError(f"unknown window {which!r}")


def anniversary(birth: Column, year: Column) -> Column:
    """The birthday in ``year``; 29 February falls on 28 February in other years."""
    return F.add_months(birth, (year - F.year(birth)) * 12)


def anniversary_in(birth: Column, start: Column, end: Column) -> Column:
    """Whether an anniversary of ``birth`` lies in [start, end], both inclusive.

    A window spans at most two calendar years, so the years of its two ends
    are the only candidates.
    """
    hits = [anniversary(birth, F.year(d)) for d in (start, end)]
    return F.coalesce(
        (hits[0].between(start, end)) | (hits[1].between(start, end)), F.lit(False)
    )


__all__ = [
    "YMD_PATTERN",
    "DEFAULT_AS_OF",
    "parse_ymd",
    "as_date",
    "age_by_year",
    "exact_age",
    "calendar_window",
    "anniversary",
    "anniversary_in",
]
