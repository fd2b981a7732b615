"""Daily competition and recurring promotion features derived from store attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storecast.functions.dates import DAYS_PER_YEAR, iso_year, week_start

MONTH_ABBREVIATIONS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Competitor opening dates have only month granularity, so assume mid-month.
COMPETITOR_OPENING_DAY = 15


def month_bitmask(months_col: str) -> Column:
    """Convert a column of comma-separated month names to a bitmask, with bit 1 for January.

    An entry matches if it starts with a month abbreviation (case-insensitive); other entries are ignored.
    """
    bit_exprs = (
        rf"if({months_col} rlike r'(?i)(?:\A|,)\s*{name}', {1 << month}, 0)"
        for month, name in enumerate(MONTH_ABBREVIATIONS, start=1)
    )
    return F.expr(" + ".join(bit_exprs))


def has_month(bitmask: Column, month: Column) -> Column:
    """Check whether ``month`` is set in a bitmask from ``month_bitmask``."""
    return F.getbit(bitmask, month) == 1


def year_week_key(year: Column, week: Column) -> Column:
    """Combine an ISO year and week into a chronologically sortable key, such as 202540."""
    return year * 100 + week


def recurring_promo_flag(day: Column, month_mask: Column, first_week: Column) -> Column:
    """Return 1 if the date's week contains the 1st of a promotion month and is not before ``first_week``, else 0.

    A week contains the 1st of a month if and only if its Sunday falls in that month's first seven days, so no join
    with a calendar table is needed.
    """
    sunday = F.date_add(week_start(day), 6)
    is_active = (
        (F.dayofmonth(sunday) <= 7)
        & has_month(month_mask, F.month(sunday))
        & (year_week_key(iso_year(day), F.weekofyear(day)) >= first_week)
    )
    return F.when(is_active, 1).otherwise(0)


def competitor_open_date(year: Column, month: Column) -> Column:
    """Return the nearest competitor's assumed opening date, or null if unknown."""
    return F.make_date(year, month, F.lit(COMPETITOR_OPENING_DAY))


def years_since(start: Column, day: Column) -> Column:
    """Return the years elapsed from ``start`` to ``day``, or 0 if ``start`` is later or null."""
    return F.greatest(F.datediff(day, start) / DAYS_PER_YEAR, F.lit(0.0))
