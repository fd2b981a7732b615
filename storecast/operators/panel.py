"""Build the daily panel: one row per series and date with no gaps, so that row offsets equal day offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, Settings
from storecast.functions.cells import NO_HOLIDAY
from storecast.functions.measures import to_log
from storecast.functions.sql_text import columns_by_name
from storecast.operators.cleaning import NUMERIC_FACT_SOURCES, STORE_ATTRIBUTES
from storecast.operators.series import series_keys, window_clauses
from storecast.runtime import estimate_task_count

# Days without a report are treated as closed.
CLOSED_DAY_DEFAULTS = {
    **dict.fromkeys(NUMERIC_FACT_SOURCES, 0),
    "state_holiday": NO_HOLIDAY,
}

# Columns that identify the source report; null on gap-filled rows.
PROVENANCE_COLUMNS = ("report_id", "received_at", "line_no")

CHART_DAYS = 120


def forward_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the series."""
    ordered_clause, _ = window_clauses(df)
    return df.withColumns(
        columns_by_name(
            **{
                name: f"last(`{name}`) ignore nulls {ordered_clause}"
                for name in columns
            }
        )
    )


def fill_missing_days(reports: DataFrame) -> DataFrame:
    """Insert a closed-day row for every missing date between a series' first and last date.

    Also adds ``is_gap``, a 0-based ``day_index`` and the series length ``n_days``. Each report is exploded to fill
    the gap after it, which avoids a calendar join and preserves the partitioning by series for downstream steps.
    """
    ordered_clause, unbounded_clause = window_clauses(reports)
    first_date = f"first(sale_date) {unbounded_clause}"
    last_date = f"last(sale_date) {unbounded_clause}"
    window_columns = columns_by_name(
        _gap_length=f"coalesce(datediff(lead(sale_date) {ordered_clause}, sale_date) - 1, 0)",
        day_index=f"datediff(sale_date, {first_date})",
        n_days=f"datediff({last_date}, {first_date}) + 1",
    )
    fill_values = {
        name: repr(value) for name, value in CLOSED_DAY_DEFAULTS.items()
    } | dict.fromkeys(PROVENANCE_COLUMNS, "null")
    daily_columns = columns_by_name(
        sale_date="date_add(sale_date, _offset)",
        day_index="day_index + _offset",
        is_gap="_offset > 0",
        **{
            name: f"if(_offset > 0, {fill_values[name]}, {name})"
            for name in reports.columns
            if name in fill_values
        },
    )
    exploded = reports.withColumns(window_columns).selectExpr(
        "*", "explode(sequence(0, _gap_length)) as _offset"
    )
    return exploded.withColumns(daily_columns).drop("_gap_length", "_offset")


def with_log_target(df: DataFrame) -> DataFrame:
    """Add ``log_sales``, the target for all models, and ``iso_weekday`` (Monday = 1)."""
    return df.withColumns(
        {"iso_weekday": F.expr("weekday(sale_date) + 1"), "log_sales": to_log("sales")}
    )


def build_daily_panel(reports: DataFrame) -> DataFrame:
    """Build the daily panel from cleaned reports, forward-filling free-text columns such as the note."""
    text_columns = [
        name
        for name, dtype in reports.dtypes
        if dtype == "string" and name not in CLOSED_DAY_DEFAULTS
    ]
    if n_partitions := estimate_task_count(reports):
        reports = reports.repartition(n_partitions, *series_keys(reports))
    return with_log_target(fill_missing_days(forward_fill(reports, text_columns)))


def days_back() -> Column:
    """Return the number of days between a panel row and the last date of its series."""
    return F.expr("n_days - 1 - day_index")


def select_recent_history(panel: DataFrame, n_days: int = CHART_DAYS) -> DataFrame:
    """Return the last ``n_days`` rows of each series, adding ``days_back`` (0 for the latest date)."""
    return panel.withColumn("days_back", days_back()).filter(
        F.col("days_back") < n_days
    )


def join_metadata(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Join store attributes to the panel. Series without metadata are dropped."""
    keys = series_keys(panel)
    return panel.join(stores.select(*keys, *STORE_ATTRIBUTES), keys)


def find_series_without_metadata(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the series keys present in ``df`` but missing from ``stores``."""
    keys = series_keys(df)
    return (
        df.select(*keys)
        .distinct()
        .join(stores.select(*keys).distinct(), keys, "left_anti")
    )


def get_date_ranges(df: DataFrame) -> DataFrame:
    """Return each series' ``first_date`` and ``last_date``."""
    return df.groupBy(*series_keys(df)).agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")
    )


def assess_store_readiness(
    df: DataFrame, stores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the length and modelling readiness status of every series in either input.

    Only the date range is used, so ``df`` may contain valid reports that have not been deduplicated by date.
    """
    keys = series_keys(df)
    known_stores = stores.select(*keys).distinct().withColumn("is_listed", F.lit(True))
    n_days = F.coalesce(F.datediff("last_date", "first_date") + 1, F.lit(0)).cast(
        "bigint"
    )
    status = (
        F.when(n_days == 0, "no_reports")
        .when(F.col("is_listed").isNull(), "no_metadata")
        .when(n_days < settings.required_days, "too_short")
        .otherwise("ready")
    )
    return (
        get_date_ranges(df)
        .join(known_stores, keys, "full")
        .select(*keys, n_days.alias("n_days"), status.alias("status"))
    )
