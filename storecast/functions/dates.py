"""Calendar features, cyclical encodings and Easter date calculation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from storecast.functions.sql_text import to_sql_literals

DAYS_PER_YEAR = 365.25
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_SECONDS_PER_DAY = 86_400


def iso_year(day: Column) -> Column:
    """Return the date's ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def weekday_name(day_of_week: Column) -> Column:
    """Return the abbreviated English weekday name, where Monday is 0."""
    return F.expr(f"array({to_sql_literals(WEEKDAY_NAMES)})")[day_of_week]


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def calendar_fields(day: Column) -> dict[str, Column]:
    """Return calendar features for a date. ``week_of_year`` is the ISO week, while ``year`` is the calendar year."""
    return {
        "day_of_week": F.weekday(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
        "day_of_month": F.dayofmonth(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "week_of_year": F.weekofyear(day),
        "day_of_year": F.dayofyear(day),
        "year": F.year(day),
    }


def cyclical_fields(day: Column) -> dict[str, Column]:
    """Encode weekday, day of year and month as sine/cosine pairs so that each cycle wraps around smoothly."""
    cycles = {
        "dow": (F.weekday(day), 7),
        "doy": (F.dayofyear(day), DAYS_PER_YEAR),
        "month": (F.month(day), 12),
    }
    fields = {}
    for name, (position, period) in cycles.items():
        angle = position * (2 * math.pi / period)
        fields[f"sin_{name}"] = F.sin(angle)
        fields[f"cos_{name}"] = F.cos(angle)
    return fields


def easter_sunday(year_col: str) -> Column:
    """Compute Gregorian Easter Sunday for ``year_col`` using Lichtenberg's (1997) form of Gauss's algorithm."""
    century = f"({year_col} div 100)"
    metonic_year = f"({year_col} % 19)"
    moon_offset = f"(19 * {metonic_year} + 15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25) % 30"
    days_to_full_moon = (
        f"{moon_offset} - ({moon_offset} + {metonic_year} div 11) div 29"
    )
    return F.expr(
        f"next_day(date_add(make_date({year_col}, 3, 21), int({days_to_full_moon})), 'Sun')"
    )
