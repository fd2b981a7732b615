"""Queries for calendars, model features, data splits and future-date features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, SCENARIOS
from storecast.functions.sql_text import aliased_columns
from storecast.operators import calendars, features, future, splits
from storecast.operators.features import (
    CALENDAR_FEATURES,
    CYCLICAL_FEATURES,
    HOLIDAY_FEATURES,
    KNOWN_FEATURES,
    STORE_FEATURES,
)
from storecast.operators.forecasts import SCENARIO_DAYS
from storecast.operators.panel import get_date_ranges
from storecast.operators.windows import SCALED_CHANNELS, unpack_windows
from storecast.plans import preparation, updating
from storecast.queries.chain import RetailChain
from storecast.sources.workspace import Workspace

_STORE_DAY_KEYS = ("store_id", "sale_date")
_CALENDAR_COLUMNS = (*CALENDAR_FEATURES, "year", *CYCLICAL_FEATURES)
_STORE_COLUMNS = ("store_type", "assortment", *STORE_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features and their cyclical encodings for each store-day."""
    return features.with_calendar_features(RetailChain(spark, data_dir).panel()).select(
        *_STORE_DAY_KEYS, *_CALENDAR_COLUMNS
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported state and school holiday flags for each store-day."""
    return features.with_holiday_flags(RetailChain(spark, data_dir).panel()).select(
        *_STORE_DAY_KEYS, *HOLIDAY_FEATURES
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public holidays for every year covered by the data and its forecasts."""
    return calendars.build_holiday_calendar(
        calendars.get_calendar_years(RetailChain(spark, data_dir).dated_rows())
    )


def recurring_promo_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weeks in which each enrolled store's recurring promotion is active."""
    chain = RetailChain(spark, data_dir)
    return calendars.build_recurring_promo_weeks(chain.stores(), chain.dated_rows())


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store attributes, competition features and the recurring promotion flag for each store-day."""
    chain = RetailChain(spark, data_dir)
    return features.with_store_features(chain.panel(), chain.stores()).select(
        *_STORE_DAY_KEYS, *_STORE_COLUMNS
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log sales and their 1-, 2-, 7-, 14- and 30-day lags for each store-day."""
    return features.with_lags(RetailChain(spark, data_dir).panel()).select(
        *_STORE_DAY_KEYS, "log_sales", *features.lag_feature_names()
    )


def rolling_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7- and 30-day rolling mean and standard deviation of log sales, including the current day."""
    return features.with_inclusive_statistics(
        RetailChain(spark, data_dir).panel()
    ).select(*_STORE_DAY_KEYS, *features.rolling_feature_names())


def rolling_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7- and 30-day rolling mean and standard deviation of log sales, excluding the current day."""
    return features.with_trailing_statistics(
        RetailChain(spark, data_dir).panel()
    ).select(*_STORE_DAY_KEYS, *features.rolling_feature_names())


def differenced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-differenced log sales, with and without additional weekly seasonal differencing."""
    return features.with_differences(RetailChain(spark, data_dir).panel()).select(
        *_STORE_DAY_KEYS, "diff_1", "diff_1_7"
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table for all stores with metadata and read it back."""
    chain = RetailChain(spark, data_dir)
    workspace = Workspace.scratch(spark, "features")
    features_df = preparation.save_features(
        chain.read("store_days"), chain.read("store_meta"), workspace
    )
    feature_columns = (
        *_CALENDAR_COLUMNS,
        *HOLIDAY_FEATURES,
        *_STORE_COLUMNS,
        *features.history_feature_names(),
    )
    return features_df.select(
        *_STORE_DAY_KEYS, "sales", "log_sales", "promo", *feature_columns
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved feature table after refreshing it with the next extract."""
    chain = RetailChain(spark, data_dir)
    workspace = Workspace.scratch(spark, "refresh")
    preparation.save_features(
        chain.read("store_days"), chain.read("store_meta"), workspace
    )
    refreshed_df = updating.refresh_features(
        chain.read("store_day_updates"), chain.read("store_meta"), workspace
    )
    return refreshed_df.select(
        *_STORE_DAY_KEYS,
        "log_sales",
        "promo",
        "promo2",
        *features.history_feature_names(),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store's days chronologically into fit, validation and test sets."""
    split_df = splits.with_split(RetailChain(spark, data_dir).panel())
    return split_df.select(
        *_STORE_DAY_KEYS, "day_index", "split_idx", "is_train", "stage"
    )


def _build_chain_training_matrix(chain: RetailChain) -> DataFrame:
    stores_df = chain.stores()
    return splits.training_matrix(
        splits.select_ready_days(chain.panel(), stores_df), stores_df
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree model's 31 features, target and train/test flag for training-ready stores."""
    return _build_chain_training_matrix(RetailChain(spark, data_dir)).select(
        *_STORE_DAY_KEYS, "is_train", "log_sales", *features.tree_feature_names()
    )


def masked_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix's sales columns with test days masked to prevent leakage to external forecasters."""
    masked_df = splits.mask_holdout(
        _build_chain_training_matrix(RetailChain(spark, data_dir))
    )
    return masked_df.select(
        *_STORE_DAY_KEYS,
        "is_train",
        "promo",
        "log_sales",
        *features.history_feature_names(),
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four expanding-window cross-validation folds over each training-ready store's training rows."""
    chain = RetailChain(spark, data_dir)
    return splits.build_expanding_folds(
        get_date_ranges(chain.dated_rows()).join(
            chain.stores().select("store_id"), "store_id"
        )
    )


def standardized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence model's 13 channels, standardized per store using saved training-set statistics."""
    chain = RetailChain(spark, data_dir)
    stores_df = chain.stores()
    days_df = splits.select_ready_days(chain.panel(), stores_df)
    scaled_df = preparation.scale_inputs(
        days_df, stores_df, Workspace.scratch(spark, "scalers")
    )
    return scaled_df.select(
        *_STORE_DAY_KEYS, *SCALED_CHANNELS, "target_mean", "target_scale"
    )


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved 30-day window as its last row and a sum weighted by 1-based row index * channel index."""
    chain = RetailChain(spark, data_dir)
    stores_df = chain.stores()
    days_df = splits.select_ready_days(chain.panel(), stores_df)
    windows_df = preparation.export_windows(
        days_df, stores_df, Workspace.scratch(spark, "windows"), packed=True
    )

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = unpack_windows(batch["window"])
        n_windows, n_rows, n_channels = windows.shape
        weights = np.outer(np.arange(1.0, n_rows + 1), np.arange(1, n_channels + 1))
        last_row = pa.ListArray.from_arrays(
            np.arange(n_windows + 1) * n_channels, windows[:, -1:].ravel()
        )
        summary_batch = batch.drop_columns("window").append_column("last_row", last_row)
        return summary_batch.append_column(
            "weighted_sum", pa.array(np.einsum("wrc,rc->w", windows, weights))
        )

    summary_columns = aliased_columns(
        last_row="cast(null as array<double>)", weighted_sum="double(null)"
    )
    return windows_df.mapInArrow(
        lambda batches: map(summarize_batch, batches),
        windows_df.drop("window").select("*", *summary_columns).schema,
    )


def promo_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's promotion flags for the next 30 days under the three scenarios."""
    origins_df = future.get_forecast_origins(
        RetailChain(spark, data_dir).panel(), observed=["promo"]
    )
    scenario_days_df = future.expand_scenario_days(
        future.build_forecast_specs(origins_df, SCENARIO_DAYS, SCENARIOS)
    )
    return scenario_days_df.select(
        "store_id",
        "scenario",
        "step",
        F.col("sale_date").alias("forecast_date"),
        "promo",
    )


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features known in advance for each store's next 180 days."""
    chain = RetailChain(spark, data_dir)
    specs_df = future.build_forecast_specs(
        future.get_forecast_origins(chain.panel()), max(DEFAULTS.horizons)
    )
    future_df = future.future_frame(specs_df, chain.stores())
    return future_df.select(
        "store_id", "step", "forecast_date", "is_open", "state_holiday", *KNOWN_FEATURES
    )
