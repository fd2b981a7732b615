"""A weekly seasonal ARIMA model for each series, on log sales differenced at lags 1 and 7.

A fitted model is a table row: the weights of its recursion, the values that it has seen and its last errors. Only
the fit runs in Python. Taking in new or corrected days and forecasting are array expressions on that row.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.config import MODES, DAYS_PER_WEEK
from storecast.functions.arrays import (
    dot,
    double_array,
    linear_recursion,
    collect_ordered_list,
    running_sum,
)
from storecast.models.arma import ArmaFit, best_armas
from storecast.models.family import History, ModelFamily
from storecast.operators.features import with_differences
from storecast.operators.panel import days_back
from storecast.operators.series import series_window, series_keys
from storecast.runtime import materialize

ORDERS = ("ar_order", "ma_order", "seasonal_ar_order", "seasonal_ma_order")

# The polynomial (1 - B)(1 - B^7) in the lag operator B.
DIFFERENCING = (1, -1, 0, 0, 0, 0, 0, -1, 1)

_ARRAY_COLUMNS = (
    "coefficients",
    "value_weights",
    "error_weights",
    "seen_values",
    "recent_errors",
)
_MODEL_SCHEMA = ", ".join(
    [
        "n_obs bigint, base_mse double, sigma2 double",
        *(f"{name} int" for name in ORDERS),
        *(f"{name} array<double>" for name in _ARRAY_COLUMNS),
    ]
)


def _model_row(
    log_sales: np.ndarray, differenced: np.ndarray, fit: ArmaFit
) -> dict[str, Any]:
    ar, ma = fit.polynomials()
    value_weights = -np.convolve(ar, DIFFERENCING)[1:]
    return {
        "n_obs": len(differenced),
        "base_mse": float(differenced @ differenced) / len(differenced),
        "sigma2": fit.variance,
        **dict(zip(ORDERS, fit.orders, strict=True)),
        "coefficients": fit.coefficients,
        "value_weights": value_weights,
        "error_weights": ma[1:],
        "seen_values": log_sales[::-1],
        "recent_errors": fit.errors[::-1][: len(ma) - 1],
    }


def _fit_batch(series: pd.Series) -> pd.DataFrame:
    differenced = [
        changes[DAYS_PER_WEEK:] - changes[:-DAYS_PER_WEEK]
        for changes in map(np.diff, series)
    ]
    return pd.DataFrame(
        list(map(_model_row, series, differenced, best_armas(differenced)))
    )


def _with_forecast_paths(models: DataFrame) -> DataFrame:
    """Add each model's mean forecast and standard errors for its ``horizon``."""
    values = F.col("value_weights")
    errors = F.col("error_weights")
    horizon = F.col("horizon")

    def then_zeros(shocks: Column) -> Column:
        return F.slice(
            F.concat(shocks, F.array_repeat(F.lit(0.0), horizon)), 1, horizon
        )

    echoes = F.transform(
        errors,
        lambda _, lead: dot(
            F.slice(errors, lead + 1, F.size(errors)), F.col("recent_errors")
        ),
    )
    at_rest = F.array_repeat(F.lit(0.0), F.size(values))
    impulse_response = linear_recursion(
        values, at_rest, then_zeros(F.concat(double_array(1), errors))
    )
    variance_growth = running_sum(
        F.transform(impulse_response, lambda weight: weight * weight)
    )
    return models.withColumns(
        {
            "pred_logs": linear_recursion(
                values, F.slice("seen_values", 1, F.size(values)), then_zeros(echoes)
            ),
            "standard_errors": F.transform(
                variance_growth, lambda growth: F.sqrt(F.col("sigma2") * growth)
            ),
        }
    )


def _update_residuals(new: Column, values: Column, earlier_errors: Column) -> Column:
    """A model's last errors once it has seen the ``new`` values, oldest first, with which ``values`` begin."""
    weights = F.col("value_weights")
    # Day i of the new ones is preceded by the values from position size(new) - i + 1.
    surprises = F.transform(
        new,
        lambda value, i: value
        - dot(weights, F.slice(values, F.size(new) - i + 1, F.size(weights))),
    )
    feedback = F.transform("error_weights", lambda weight: -weight)
    errors = F.concat(
        F.reverse(linear_recursion(feedback, earlier_errors, surprises)), earlier_errors
    )
    return F.slice(errors, 1, F.size("error_weights"))


def _forecast_paths(models: DataFrame, *labels: str | Column) -> DataFrame:
    return _with_forecast_paths(models).select(
        *series_keys(models), "last_date", "pred_logs", "standard_errors", *labels
    )


class SarimaModels(ModelFamily):
    """One model per series. It uses no inputs but past sales, so all scenarios get the same forecast."""

    name = "sarima"

    @classmethod
    def fit(cls, history: History) -> Self:
        fitted = (
            history.days.where("is_train")
            .groupBy(*history.keys)
            .agg(
                F.max("sale_date").alias("train_end"),
                collect_ordered_list("log_sales", "sale_date").alias("log_sales"),
            )
            .withColumn("fit", F.pandas_udf(_fit_batch, _MODEL_SCHEMA)("log_sales"))
            .select(
                *history.keys,
                "train_end",
                F.col("train_end").alias("last_date"),
                "fit.*",
            )
        )
        return cls(materialize(fitted, cls.name), history.settings)

    def advance(self, days: DataFrame) -> Self:
        """The same models after taking in the ``log_sales`` of all days past their ``last_date``.

        Coefficients stay as they are. Missing days count as closed, and days that a model has seen are ignored, so
        taking in the same days again changes nothing.
        """
        keys = series_keys(self.table)
        arrivals = (
            days.select(*keys, "sale_date", "log_sales")
            .join(self.table.select(*keys, "last_date"), keys)
            .where(F.col("sale_date") > F.col("last_date"))
            .withColumn(
                "previous",
                F.coalesce(F.lag("sale_date").over(series_window(days)), "last_date"),
            )
            .withColumn(
                "closed",
                F.array_repeat(F.lit(0.0), F.datediff("sale_date", "previous") - 1),
            )
            .groupBy(*keys)
            .agg(
                F.flatten(
                    collect_ordered_list(
                        F.array_append("closed", F.col("log_sales")), "sale_date"
                    )
                ).alias("new")
            )
        )
        new = F.col("new")
        advanced = (
            self.table.join(arrivals, keys, "left")
            .withColumn("new", F.coalesce(new, double_array()))
            .withColumn("seen_values", F.concat(F.reverse(new), "seen_values"))
            .withColumn(
                "recent_errors",
                _update_residuals(new, F.col("seen_values"), F.col("recent_errors")),
            )
            .withColumn("last_date", F.date_add("last_date", F.size(new)))
        )
        return replace(self, table=advanced.select(*self.table.columns))

    def revise(self, days: DataFrame) -> Self:
        """The models as if they had seen the given ``log_sales`` on the days that they have already taken in.

        Errors are linear in the values, so only the differences are run through the recursion, from the oldest on.
        """
        keys = series_keys(self.table)
        values = F.col("seen_values")
        shifts = F.col("shifts")
        age = F.datediff("last_date", "sale_date")
        entry = F.struct(age, "log_sales")
        corrections = (
            days.select(*keys, "sale_date", "log_sales")
            .join(self.table.select(*keys, "last_date", values), keys)
            .where(F.get(values, age) != F.col("log_sales"))
            .groupBy(*keys)
            .agg(
                F.map_from_entries(F.collect_list(entry)).alias("by_age"),
                F.max(age).alias("age"),
            )
        )
        corrected = F.transform(
            values, lambda value, i: F.coalesce(F.try_element_at("by_age", i), value)
        )
        differences = F.zip_with(corrected, values, lambda new, old: new - old)
        at_rest = {
            name: F.array_repeat(F.lit(0.0), F.size(f"{name}_weights"))
            for name in ("value", "error")
        }
        echoes = _update_residuals(F.col("replayed"), shifts, at_rest["error"])
        revised = (
            self.table.join(corrections, keys)
            .withColumn("shifts", F.concat(differences, at_rest["value"]))
            .withColumn("replayed", F.reverse(F.slice(shifts, 1, F.col("age") + 1)))
            .withColumn(
                "recent_errors",
                F.zip_with("recent_errors", echoes, lambda error, echo: error + echo),
            )
            .withColumn("seen_values", corrected)
        )
        unchanged = self.table.join(corrections, keys, "left_anti")
        return replace(
            self, table=unchanged.unionByName(revised.select(*self.table.columns))
        )

    def backtest(self, history: History) -> DataFrame:
        """Both modes get the same multi-step forecast from the last train day."""
        test_days = history.days.where(F.col("day_index") == 0).select(
            *history.keys, (F.col("n_days") - F.col("split_idx")).alias("horizon")
        )
        return _forecast_paths(
            self.table.join(test_days, history.keys),
            F.explode(F.lit(list(MODES))).alias("mode"),
        )

    def paths(self, orders: DataFrame, stores: DataFrame) -> DataFrame:
        """Each model forecasts from the last day that it has taken in."""
        keys = series_keys(orders)
        return _forecast_paths(
            self.table.join(orders.select(*keys, "scenario", "horizon"), keys),
            "scenario",
        )

    def project(self, horizon: int) -> DataFrame:
        """Each model's path from the last day taken in, with that day's value and the days since its fit."""
        n_appended = (
            F.datediff("last_date", "train_end").cast("bigint").alias("n_appended")
        )
        last_log = F.col("seen_values")[0].alias("last_log")
        return _forecast_paths(
            self.table.withColumn("horizon", F.lit(horizon)), n_appended, last_log
        )


def differencing_paths(panel: DataFrame, horizon: int) -> DataFrame:
    """Paths of the model without coefficients, y(t) = y(t-1) + y(t-7) - y(t-8), which needs no fit."""
    memory = len(DIFFERENCING) - 1
    recent = F.collect_list(
        F.when(days_back() < memory, F.struct(days_back(), "log_sales"))
    )
    models = (
        with_differences(panel.where(F.col("n_days") > memory))
        .groupBy(*series_keys(panel))
        .agg(
            F.max("sale_date").alias("last_date"),
            F.avg(F.col("diff_1_7") * F.col("diff_1_7")).alias("sigma2"),
            F.sort_array(recent)["log_sales"].alias("seen_values"),
            double_array(*(-weight for weight in DIFFERENCING[1:])).alias(
                "value_weights"
            ),
            double_array().alias("error_weights"),
            double_array().alias("recent_errors"),
            F.lit(horizon).alias("horizon"),
        )
    )
    return _forecast_paths(models)
