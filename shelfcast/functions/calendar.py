"""Planning-calendar expressions: Monday-starting weeks and their parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """The Monday on or before a date or timestamp, as a date."""
    return F.trunc(F.to_date(ts), "week")


def add_weeks(week: Column, n) -> Column:
    """``week`` shifted by ``n`` whole weeks (``n`` may be a column)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.date_add(week, n_col * 7)


def weeks_between(start: Column, end: Column) -> Column:
    """Whole weeks from ``start`` to ``end`` (both Mondays)."""
    return F.floor(F.datediff(end, start) / 7).cast("int")


def calendar_parts(week: Column) -> dict[str, Column]:
    """ISO week number, and calendar month and year of the Monday."""
    return {
        "week_num": F.weekofyear(week).cast("int"),
        "month": F.month(week).cast("int"),
        "year": F.year(week).cast("int"),
    }


def iso_date_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")
