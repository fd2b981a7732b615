"""Per-series sequence models that predict a day's scaled log sales from a window of scaled daily features.

Spark scales the data, distributes the series across tasks and stores the weights. Each day is sent to its task once
and the overlapping windows are built there as array views, so windows are never shuffled or stored.
"""

from __future__ import annotations

from typing import Any, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.config import Settings
from storecast.functions.arrays import collect_ordered_list
from storecast.functions.sql_text import aliased_columns
from storecast.models import recurrent, ridge
from storecast.models.family import History
from storecast.models.rollout import Predictor, AutoregressiveFamily, roll_forward
from storecast.operators.features import with_known_features
from storecast.operators.series import series_keys
from storecast.operators.windows import (
    CHANNELS,
    KNOWN_CHANNELS,
    fit_scalers,
    standardize,
    build_window_rows,
)
from storecast.runtime import cached, materialize

_MODEL_BACKENDS = {"ridge": ridge, "recurrent": recurrent}


def _pack_series(scaled_df: DataFrame, lookback: int) -> DataFrame:
    """Pack each series' daily window rows and targets into one flat array, and count the windows in each stage."""
    is_fit, is_validation = (
        f"day_index >= {lookback} and stage = '{stage}'"
        for stage in ("fit", "validation")
    )
    stats = aliased_columns(
        n_fit=f"count_if({is_fit})",
        n_validation=f"count_if({is_validation})",
        zero_mse=f"avg(target * target) filter (where {is_validation})",
    )
    flat_days = F.flatten(
        collect_ordered_list(F.concat("row", F.array("target")), "day_index")
    )
    return (
        build_window_rows(scaled_df)
        .groupBy(*series_keys(scaled_df))
        .agg(*stats, flat_days.alias("days"))
    )


def _fit_model_column(settings: Settings) -> Column:
    """Build a column that fits a packed series into a struct of ``weights``, ``validation_mse`` and backend details."""
    backend = _MODEL_BACKENDS[settings.sequence_form]
    lookback = settings.lookback
    n_channels = len(CHANNELS)
    fit = backend.fit

    def fit_series(flat_days: np.ndarray, n_fit: int) -> dict[str, Any]:
        daily_rows = flat_days.reshape(-1, n_channels + 1)
        windows = sliding_window_view(
            np.ascontiguousarray(daily_rows[:, :-1]), (lookback, n_channels)
        )[:, 0]
        return fit(windows, daily_rows[lookback - 1 :, -1], n_fit, settings)

    @F.pandas_udf(f"weights array<double>, validation_mse double, {backend.DETAILS}")
    def fit_batch(days: pd.Series, n_fit: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(fit_series, days, n_fit)))

    return fit_batch("days", "n_fit")


def _to_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class SequenceModels(AutoregressiveFamily):
    """One model per series, using the configured backend. Each row holds the model's scaler, channels and lookback."""

    name = "sequence"
    known_inputs = KNOWN_CHANNELS

    @classmethod
    def fit(cls, history: History) -> Self:
        settings = history.settings
        train_df = with_known_features(history.days.where("is_train"), history.stores)
        with cached(fit_scalers(train_df)) as scalers:
            fitted_df = (
                _pack_series(standardize(train_df, scalers), settings.lookback)
                .withColumn("model", _fit_model_column(settings))
                .select("*", "model.*", F.lit(settings.lookback).alias("lookback"))
                .drop("days", "model")
                .join(scalers, history.keys)
            )
            return cls(materialize(fitted_df, cls.name), settings)

    @property
    def lead_in(self) -> int:
        return self.settings.lookback

    def roll(self, runs: DataFrame) -> DataFrame:
        settings, keys = self.settings, series_keys(runs)
        predict_scaled = _MODEL_BACKENDS[settings.sequence_form].predict
        param_cols = ("weights", "means", "deviations")

        def make_predictor(batch: pa.RecordBatch) -> Predictor:
            weights, means, stds = (_to_matrix(batch[name]) for name in param_cols)

            def predict(
                run_idx: np.ndarray, sales: np.ndarray, known_features: np.ndarray
            ) -> np.ndarray:
                windows = (
                    np.dstack([known_features, sales]) - means[run_idx, None]
                ) / stds[run_idx, None]
                return (
                    predict_scaled(weights[run_idx], windows, settings)
                    * stds[run_idx, -1]
                    + means[run_idx, -1]
                )

            return predict

        runs = runs.join(self.table.select(*keys, *param_cols), keys)
        return roll_forward(runs, len(KNOWN_CHANNELS), self.lead_in, make_predictor)

    def with_scaled_predictions(self, predictions: DataFrame) -> DataFrame:
        """Add ``pred_scaled``, which is ``pred_log`` standardized with the model's target scaler."""
        keys = series_keys(predictions)
        scalers = self.table.select(
            *keys,
            *aliased_columns(
                mean="element_at(means, -1)", scale="element_at(deviations, -1)"
            ),
        )
        scaled_cols = aliased_columns(pred_scaled="(pred_log - mean) / scale")
        return predictions.join(scalers, keys).select(
            *predictions.columns, *scaled_cols
        )
