"""Calendars of public holidays and each store's recurring promotion weeks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.functions import stores as store_rules
from storecast.functions.cells import FIRST_YEAR, LAST_YEAR, NO_HOLIDAY
from storecast.functions.dates import easter_sunday, iso_year
from storecast.operators.features import compute_static_store_features
from storecast.operators.series import series_keys

# Germany's nationwide holidays: fixed ones keyed by (month, day), movable ones by day offset from Easter Sunday.
FIXED_HOLIDAYS = {
    (1, 1): ("a", "New Year"),
    (5, 1): ("a", "Labour Day"),
    (10, 3): ("a", "German Unity Day"),
    (12, 25): ("c", "Christmas Day"),
    (12, 26): ("c", "Second Christmas Day"),
}
EASTER_HOLIDAYS = {
    -2: "Good Friday",
    1: "Easter Monday",
    39: "Ascension Day",
    50: "Whit Monday",
}
EASTER_CODE = "b"

# Extend calendars past the data to cover a one-year forecast horizon plus an ISO week that spans New Year.
YEARS_AHEAD = 2


def build_holiday_calendar(years: DataFrame) -> DataFrame:
    """Return the holidays for each ``year``. A fixed holiday takes precedence over a movable one on the same date."""

    def to_struct_array(entries: Iterable[tuple[str, str, str]]) -> Column:
        fields = (
            f"'holiday_date', {day}, 'code', '{code}', 'holiday_name', '{name}'"
            for day, code, name in entries
        )
        return F.array(*(F.expr(f"named_struct({holiday})") for holiday in fields))

    fixed = to_struct_array(
        (f"make_date(year, {month}, {day})", *labels)
        for (month, day), labels in FIXED_HOLIDAYS.items()
    )
    movable = to_struct_array(
        (f"date_add(easter, {days})", EASTER_CODE, name)
        for days, name in EASTER_HOLIDAYS.items()
    )
    non_overlapping = F.filter(
        movable,
        lambda day: ~F.array_contains("fixed.holiday_date", day["holiday_date"]),
    )
    base_dates = years.select(
        easter_sunday("year").alias("easter"), fixed.alias("fixed")
    )
    return base_dates.select(F.inline(F.concat("fixed", non_overlapping)))


def get_calendar_years(df: DataFrame) -> DataFrame:
    """Return one row per ``year`` spanned by the data and its forecast horizon, or no rows for empty input."""
    first_year = F.year(F.min("sale_date"))
    last_year = F.year(F.max("sale_date")) + YEARS_AHEAD
    return df.agg(F.sequence(first_year, last_year).alias("years")).select(
        F.explode("years").alias("year")
    )


def with_calendar_code(df: DataFrame) -> DataFrame:
    """Add each date's code from the holiday calendar as ``calendar_code``.

    The calendar covers all supported years plus a century. That is about 6,000 rows regardless of the input,
    so it is safe to broadcast, and it avoids scanning the data for its year range.
    """
    years = df.sparkSession.range(FIRST_YEAR, LAST_YEAR + 101, numPartitions=1)
    codes = build_holiday_calendar(
        years.select(F.col("id").cast("int").alias("year"))
    ).select(
        F.col("holiday_date").alias("sale_date"), F.col("code").alias("calendar_code")
    )
    return df.join(F.broadcast(codes), "sale_date", "left").fillna(
        {"calendar_code": NO_HOLIDAY}
    )


def build_recurring_promo_weeks(stores: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return each enrolled store's ISO promotion weeks, up to ``YEARS_AHEAD`` past the last year in ``sales_df``.

    The promotion runs in the week containing the first day of each listed month, starting from the enrolment week.
    """
    keys = series_keys(stores)
    last_year = sales_df.agg(F.year(F.max("sale_date")) + YEARS_AHEAD).scalar()
    first_year = F.floor(F.col("promo2_first_week") / 100).cast("int")
    months = F.filter(
        F.lit(list(range(1, 13))),
        lambda month: store_rules.has_month(F.col("promo2_month_bits"), month),
    )
    first_of_month = F.make_date("year", "month", F.lit(1))
    return (
        compute_static_store_features(stores)
        .withColumn("last_year", last_year)
        .withColumn(
            "year",
            F.explode(
                F.when(
                    first_year <= F.col("last_year"),
                    F.sequence(first_year, "last_year"),
                )
            ),
        )
        .withColumn("month", F.explode(months))
        .withColumns(
            {
                "iso_year": iso_year(first_of_month),
                "iso_week": F.weekofyear(first_of_month),
            }
        )
        .filter(
            store_rules.year_week_key(F.col("iso_year"), F.col("iso_week"))
            >= F.col("promo2_first_week")
        )
        .select(*keys, "iso_year", "iso_week")
    )
