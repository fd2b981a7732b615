"""Autoregressive rollout: predict one day at a time, feeding predictions back wherever sales are unknown.

A window function cannot read its own output, and a Spark job per day would be far too slow. Instead, each *run* (a
series under one mode or scenario) is packed into one row, and each step is vectorized over an Arrow batch of runs.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import ClassVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storecast.config import DEFAULTS, MODES, Settings
from storecast.functions.arrays import double_array, collect_ordered_list
from storecast.models.family import History, ModelFamily
from storecast.operators.features import history_feature_names, with_known_features
from storecast.operators.future import build_future_days
from storecast.operators.series import series_keys
from storecast.operators.splits import mask_holdout

# Predicts one day for a subset of the runs in a batch. Takes their batch indices, the preceding log sales
# (run, day) and a window of known features ending on the predicted day (run, day, feature).
Predictor = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _pack_days(
    df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    sales_cols: Sequence[str],
) -> DataFrame:
    day_struct = F.struct(
        *sales_cols,
        F.array(*(F.col(c).cast("double") for c in feature_cols)).alias("known"),
    )
    runs = df.groupBy(*keys).agg(
        F.max(F.when(F.col("step") == 0, F.col("sale_date"))).alias("last_date"),
        collect_ordered_list(day_struct, "step").alias("days"),
    )
    return runs.select(
        *keys,
        "last_date",
        *(f"days.{c}" for c in sales_cols),
        F.flatten("days.known").alias("known"),
    )


def pack_runs(
    daily_df: DataFrame, variant_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Pack days into one row per series and ``variant_col``, with ``log_sales`` and flattened ``known`` features."""
    return _pack_days(
        daily_df, [*series_keys(daily_df), variant_col], feature_cols, ["log_sales"]
    )


def holdout_runs(
    history: History, lead_in: int, feature_cols: Sequence[str]
) -> DataFrame:
    """Pack the test days and ``lead_in`` preceding days into one run per ``mode``. Recursive runs mask test sales.

    The modes differ only in their sales, so the features are computed and packed once for both.
    """
    step = F.col("day_index") - F.col("split_idx") + 1
    daily_df = history.days.filter(step > -lead_in).withColumns(
        {"step": step, "observed": F.col("log_sales")}
    )
    daily_df = with_known_features(mask_holdout(daily_df), history.stores)
    return (
        _pack_days(daily_df, history.keys, feature_cols, ["log_sales", "observed"])
        .withColumn("mode", F.explode(F.lit(list(MODES))))
        .withColumn("log_sales", F.expr("if(mode = 'recursive', log_sales, observed)"))
        .drop("observed")
    )


def path_schema(runs: DataFrame) -> StructType:
    """Return the forecast path schema: the columns that identify a run, followed by ``pred_logs``."""
    id_cols = [
        name
        for name in runs.columns
        if name in (*series_keys(runs), "mode", "scenario", "last_date")
    ]
    return runs.select(*id_cols, double_array().alias("pred_logs")).schema


def rollout_batch(
    batch: pa.RecordBatch,
    schema: StructType,
    predict: Predictor,
    n_inputs: int,
    lead_in: int,
    known_days: int,
) -> pa.RecordBatch:
    """Roll out a batch of packed runs into forecast paths that match their ``path_schema``.

    Each prediction receives ``lead_in`` days of sales, but known features for only the last ``known_days`` days.
    """
    sales = batch["log_sales"].flatten().to_numpy(zero_copy_only=False, writable=True)
    known_features = (
        batch["known"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_inputs)
    )
    lengths = batch["log_sales"].value_lengths().to_numpy()
    start_idx = np.cumsum(lengths) - lengths + lead_in
    horizons = lengths - lead_in
    offsets = np.concatenate([[0], np.cumsum(horizons)])
    paths = np.empty(offsets[-1])
    for step in range(horizons.max(initial=0)):
        run_idx = np.flatnonzero(horizons > step)
        day_idx = start_idx[run_idx] + step
        feature_windows = sliding_window_view(known_features, (known_days, n_inputs))[
            day_idx + 1 - known_days, 0
        ]
        predictions = predict(
            run_idx,
            sliding_window_view(sales, lead_in)[day_idx - lead_in],
            feature_windows,
        )
        paths[offsets[run_idx] + step] = predictions
        sales[day_idx] = np.where(np.isnan(sales[day_idx]), predictions, sales[day_idx])
    pred_logs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), paths)
    return batch.select(schema.names[:-1]).append_column("pred_logs", pred_logs)


def roll_forward(
    runs: DataFrame,
    n_inputs: int,
    lead_in: int,
    make_predictor: Callable[[pa.RecordBatch], Predictor],
) -> DataFrame:
    """Roll out packed runs into paths. ``make_predictor`` may read model parameters from extra batch columns."""
    schema = path_schema(runs)

    def rollout_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rollout_batch(
                batch,
                schema,
                make_predictor(batch),
                n_inputs,
                lead_in,
                known_days=lead_in,
            )

    return runs.mapInArrow(rollout_partition, schema)


def history_values(sales: np.ndarray, settings: Settings) -> np.ndarray:
    """Compute the ``history_feature_names`` columns for the day after the given log sales (run, day)."""
    windows = [sales[:, -width:] for width in settings.rolling_widths]
    lagged = [sales[:, -lag] for lag in settings.lags]
    return np.column_stack(
        [*lagged, *(w.mean(axis=1) for w in windows), *(w.std(axis=1) for w in windows)]
    )


def rollout_linear_model(
    requests: DataFrame, weights: Mapping[str, float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast with a fixed-weight linear model over ``promo`` and any of the lag and rolling features."""
    feature_names = ["promo", *history_feature_names(settings)]
    if unknown := sorted(set(weights) - set(feature_names)):
        raise ValueError(f"Unknown inputs {unknown}; choose from {feature_names}")
    weight_vector = np.array([weights.get(name, 0.0) for name in feature_names])

    def predict(
        run_idx: np.ndarray, sales: np.ndarray, known_features: np.ndarray
    ) -> np.ndarray:
        return (
            np.column_stack([known_features[:, -1], history_values(sales, settings)])
            @ weight_vector
        )

    daily_df = build_future_days(
        requests.filter(F.size("recent") >= settings.warm_up), settings.warm_up
    )
    return roll_forward(
        pack_runs(daily_df, "scenario", ["promo"]),
        1,
        settings.warm_up,
        lambda batch: predict,
    )


class AutoregressiveFamily(ModelFamily):
    """A model family that predicts one day at a time. Backtests and forecasts share the same rollout logic."""

    known_inputs: ClassVar[Sequence[str]]

    @property
    @abstractmethod
    def lead_in(self) -> int:
        """The length of the lookback window, in days."""

    @abstractmethod
    def roll(self, runs: DataFrame) -> DataFrame:
        """Return forecast paths for runs packed with the family's ``known_inputs``."""

    def backtest(self, history: History) -> DataFrame:
        return self.roll(holdout_runs(history, self.lead_in, self.known_inputs))

    def paths(self, requests: DataFrame, stores: DataFrame) -> DataFrame:
        daily_df = with_known_features(
            build_future_days(requests, self.lead_in), stores
        )
        return self.roll(pack_runs(daily_df, "scenario", self.known_inputs))
