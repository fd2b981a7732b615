"""Feature engineering: features known in advance and features derived from sales history.

All windows are partitioned by series and ordered by date, so the pipeline reuses the panel's partitioning with
one sort and no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, DAYS_PER_WEEK, Settings
from storecast.functions import stores as store_rules
from storecast.functions.cells import HOLIDAY_CODES, NO_HOLIDAY
from storecast.functions.dates import calendar_fields, cyclical_fields
from storecast.operators.series import series_window, series_keys

CALENDAR_FEATURES = (
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "quarter",
    "week_of_year",
    "day_of_year",
)
CYCLICAL_FEATURES = (
    "sin_dow",
    "cos_dow",
    "sin_doy",
    "cos_doy",
    "sin_month",
    "cos_month",
)
HOLIDAY_FEATURES = (
    "holiday_binary",
    "holiday_a",
    "holiday_b",
    "holiday_c",
    "school_holiday",
)
STORE_FEATURES = ("promo2", "log_competition_distance", "competition_open_years")

# All features whose values are known in advance.
KNOWN_FEATURES = (
    *CALENDAR_FEATURES,
    *CYCLICAL_FEATURES,
    *HOLIDAY_FEATURES,
    "promo",
    *STORE_FEATURES,
)


def lag_feature_names(lags: Sequence[int] = DEFAULTS.lags) -> list[str]:
    """Return the column names added by ``with_lags``."""
    return [f"log_sales_lag_{lag}" for lag in lags]


def rolling_feature_names(
    window_sizes: Sequence[int] = DEFAULTS.rolling_widths,
    statistics: Sequence[str] = ("mean", "std"),
) -> list[str]:
    """Return the column names added by both rolling operators: means first, then standard deviations."""
    return [
        f"log_sales_roll_{statistic}_{size}"
        for statistic in statistics
        for size in window_sizes
    ]


def history_feature_names(settings: Settings = DEFAULTS) -> list[str]:
    """Return the names of the features derived from past sales."""
    return [
        *lag_feature_names(settings.lags),
        *rolling_feature_names(settings.rolling_widths),
    ]


def tree_feature_names(settings: Settings = DEFAULTS) -> list[str]:
    """Return the tree model's feature names in input order."""
    return [*KNOWN_FEATURES, *history_feature_names(settings)]


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar fields and their cyclical encodings."""
    sale_date = F.col("sale_date")
    return df.withColumns({**calendar_fields(sale_date), **cyclical_fields(sale_date)})


def with_holiday_flags(df: DataFrame) -> DataFrame:
    """One-hot encode ``state_holiday`` by holiday type and add a flag for any holiday."""
    code = F.col("state_holiday")
    type_flags = {
        f"holiday_{holiday_type}": (code == holiday_type).cast("int")
        for holiday_type in HOLIDAY_CODES
    }
    return df.withColumns(
        {"holiday_binary": (code != NO_HOLIDAY).cast("int"), **type_flags}
    )


def compute_static_store_features(stores: DataFrame) -> DataFrame:
    """Precompute the per-store values needed for daily features from the cleaned store attributes."""
    promo2_start_week = store_rules.year_week_key(
        F.col("promo2_since_year"), F.col("promo2_since_week")
    )
    open_date = store_rules.competitor_open_date(
        F.col("competition_since_year"), F.col("competition_since_month")
    )
    return stores.select(
        *series_keys(stores),
        "store_type",
        "assortment",
        F.log1p(F.coalesce("competition_distance", F.lit(0.0))).alias(
            "log_competition_distance"
        ),
        open_date.alias("competitor_opening"),
        F.when(F.col("promo2_enrolled") == 1, promo2_start_week).alias(
            "promo2_first_week"
        ),
        store_rules.month_bitmask("promo2_months").alias("promo2_month_bits"),
    )


def with_store_features(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store attributes, competition features and ``promo2``. Series without metadata are dropped."""
    sale_date = F.col("sale_date")
    daily_features = {
        "promo2": store_rules.recurring_promo_flag(
            sale_date, F.col("promo2_month_bits"), F.col("promo2_first_week")
        ),
        "competition_open_years": store_rules.years_since(
            F.col("competitor_opening"), sale_date
        ),
    }
    joined = df.join(compute_static_store_features(stores), series_keys(df))
    return joined.withColumns(daily_features).drop(
        "competitor_opening", "promo2_first_week", "promo2_month_bits"
    )


def with_known_features(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add all ``KNOWN_FEATURES``. Used for both historical and future dates."""
    return with_holiday_flags(with_calendar_features(with_store_features(df, stores)))


def with_lags(panel: DataFrame, lags: Sequence[int] = DEFAULTS.lags) -> DataFrame:
    """Add lagged log sales for each lag in days; null where the lag precedes the start of the series."""
    window = series_window(panel)
    lag_columns = [F.lag("log_sales", lag).over(window) for lag in lags]
    return panel.withColumns(
        dict(zip(lag_feature_names(lags), lag_columns, strict=True))
    )


def with_trailing_statistics(
    panel: DataFrame, window_sizes: Sequence[int] = DEFAULTS.rolling_widths
) -> DataFrame:
    """Add the rolling mean and population stddev of log sales over preceding days, allowing partial windows."""
    windows = [series_window(panel).rowsBetween(-size, -1) for size in window_sizes]
    rolling_columns = [
        statistic("log_sales").over(window)
        for statistic in (F.avg, F.stddev_pop)
        for window in windows
    ]
    return panel.withColumns(
        dict(zip(rolling_feature_names(window_sizes), rolling_columns, strict=True))
    )


def rolling_statistic(
    panel: DataFrame, statistic: Callable[[str], Column], column: str, window_size: int
) -> Column:
    """Return a statistic over the ``window_size`` days ending at the current row; null for partial windows."""
    window = series_window(panel).rowsBetween(1 - window_size, 0)
    return F.when(F.col("day_index") >= window_size - 1, statistic(column).over(window))


def with_inclusive_statistics(
    panel: DataFrame, window_sizes: Sequence[int] = DEFAULTS.rolling_widths
) -> DataFrame:
    """Add the rolling mean and sample stddev of log sales, including the current day.

    For diagnostics only: these columns leak the target and must not be used as model features.
    """
    rolling_columns = [
        rolling_statistic(panel, statistic, "log_sales", size)
        for statistic in (F.avg, F.stddev_samp)
        for size in window_sizes
    ]
    return panel.withColumns(
        dict(zip(rolling_feature_names(window_sizes), rolling_columns, strict=True))
    )


def with_history_features(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add all features in ``history_feature_names``. They use only earlier sales, avoiding target leakage."""
    return with_trailing_statistics(
        with_lags(panel, settings.lags), settings.rolling_widths
    )


def with_differences(panel: DataFrame) -> DataFrame:
    """Add the first difference of log sales and its weekly seasonal difference. Drops each series' first day."""
    window = series_window(panel)
    lag_1, lag_7, lag_8 = (
        F.lag("log_sales", lag).over(window)
        for lag in (1, DAYS_PER_WEEK, DAYS_PER_WEEK + 1)
    )
    first_diff = F.col("log_sales") - lag_1
    differenced = panel.withColumns(
        {"diff_1": first_diff, "diff_1_7": first_diff - (lag_7 - lag_8)}
    )
    return differenced.filter(F.col("day_index") > 0)


def build_features(
    panel: DataFrame, stores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all features for series with metadata. Window functions run first, while rows are still narrow."""
    return with_known_features(with_history_features(panel, settings), stores)
