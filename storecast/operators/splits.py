"""Chronological splits per series. The panel already has day indices, so no split needs a window or a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, Settings
from storecast.functions.sql_text import columns_by_name
from storecast.operators.features import (
    history_feature_names,
    with_history_features,
    with_known_features,
)
from storecast.operators.series import series_keys


def _split_index_sql(length: str, ratio: float) -> str:
    return f"int(floor({length} * double({ratio})))"


def with_split(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``split_idx`` (the number of training days), ``is_train`` and ``stage``.

    The stages are 'fit', 'validation' and 'test'; the first two make up the training set.
    """
    n_train = _split_index_sql("n_days", settings.split_ratio)
    n_fit = _split_index_sql(n_train, 1 - settings.validation_share)
    stage = f"case when day_index < {n_fit} then 'fit' when day_index < {n_train} then 'validation' else 'test' end"
    return panel.withColumns(
        columns_by_name(
            split_idx=n_train, is_train=f"day_index < {n_train}", stage=stage
        )
    )


def with_ready_flag(
    panel: DataFrame, stores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``is_ready``: whether the row's series has metadata and enough history to be modelled."""
    keys = series_keys(panel)
    # Avoid a semi join: Spark would push it down to the raw reports, where a single store can skew a partition.
    joined = panel.join(stores.selectExpr(*keys, "true as is_ready"), keys, "left")
    return joined.withColumn(
        "is_ready",
        F.expr(f"is_ready is not null and n_days >= {settings.required_days}"),
    )


def select_ready_days(
    panel: DataFrame, stores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the panel to series that can be modelled and add the split columns."""
    return with_split(
        with_ready_flag(panel, stores, settings).filter("is_ready").drop("is_ready"),
        settings,
    )


def training_matrix(
    split_panel: DataFrame, stores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add all tree model features to the split panel and drop the warm-up days, whose lags are incomplete."""
    features_df = with_history_features(split_panel, settings).filter(
        F.col("day_index") >= settings.warm_up
    )
    return with_known_features(features_df, stores)


def mask_holdout(
    df: DataFrame, settings: Settings = DEFAULTS, condition: Column | None = None
) -> DataFrame:
    """Null out sales and all sales-derived features on test days to prevent target leakage."""
    is_masked = (
        ~F.col("is_train") if condition is None else ~F.col("is_train") & condition
    )
    leaky_columns = {
        "sales",
        "customers",
        "log_sales",
        *history_feature_names(settings),
    }
    return df.withColumns(
        {
            name: F.when(~is_masked, F.col(name))
            for name in df.columns
            if name in leaky_columns
        }
    )


def fold_bounds(
    fold: int | Column, settings: Settings = DEFAULTS
) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) ``day_index`` of a fold's validation period.

    The periods have equal length and the last ends with the training set. Each fold trains on all earlier training rows.
    """
    n_folds = settings.trees.folds
    fold_size = F.floor((F.col("split_idx") - settings.warm_up) / (n_folds + 1)).cast(
        "int"
    )
    start = F.col("split_idx") - (n_folds - fold) * fold_size
    return start, start + fold_size


def build_expanding_folds(
    date_ranges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cross-validation fold sizes and dates for each series from ``get_date_ranges`` with enough history."""
    n_days = "(datediff(last_date, first_date) + 1)"
    folds = date_ranges.filter(f"{n_days} >= {settings.required_days}").selectExpr(
        "*",
        f"{_split_index_sql(n_days, settings.split_ratio)} as split_idx",
        f"explode(sequence(0, {settings.trees.folds - 1})) as fold",
    )
    start, end = fold_bounds(F.col("fold"), settings)
    return folds.select(
        *series_keys(date_ranges),
        "fold",
        (start - settings.warm_up).cast("bigint").alias("n_train"),
        (end - start).cast("bigint").alias("n_validation"),
        F.date_add("first_date", settings.warm_up).alias("train_start"),
        F.date_add("first_date", start - 1).alias("train_end"),
        F.date_add("first_date", start).alias("validation_start"),
        F.date_add("first_date", end - 1).alias("validation_end"),
    )
