"""Log transforms of the target, error metrics and prediction intervals."""

from __future__ import annotations

from collections.abc import Iterable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUND_COLUMNS = ("lower_80", "upper_80", "lower_95", "upper_95")
FORECAST_COLUMNS = ("predicted_sales", *BOUND_COLUMNS)

# Residual quantiles for the 80% and 95% prediction intervals, and the quantile used for each bound.
QUANTILES = {"q025": 0.025, "q100": 0.10, "q900": 0.90, "q975": 0.975}
BOUND_QUANTILES = {
    "lower_80": "q100",
    "upper_80": "q900",
    "lower_95": "q025",
    "upper_95": "q975",
}

# Standard normal z-scores for the same bounds.
BOUND_Z_SCORES = {
    "lower_80": -1.281552,
    "upper_80": 1.281552,
    "lower_95": -1.959964,
    "upper_95": 1.959964,
}

# Rank scores at this precision so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 6


def to_log(sales: Column | str) -> Column:
    """Return ln(1 + sales), clipping negative sales (net refunds) to zero."""
    return F.log1p(F.greatest(sales, F.lit(0)))


def to_sales(log_sales: Column | str) -> Column:
    """Invert ``to_log``. The result is not clipped at zero."""
    return F.expm1(log_sales)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null if either is null or ``base`` is 0."""
    return 100 * (F.try_divide(value, base) - 1)


def mean_where(value: Column, condition: Column) -> Column:
    """Aggregate: mean over the rows matching ``condition``."""
    return F.avg(F.when(condition, value))


def mae(actual: Column, predicted: Column) -> Column:
    """Aggregate: mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate: root mean squared error, floored at the MAE to guard against rounding when all errors are equal."""
    error = actual - predicted
    return F.greatest(F.sqrt(F.avg(error * error)), mae(actual, predicted))


def mape(actual: Column, predicted: Column) -> Column:
    """Aggregate: mean absolute percentage error over the days with positive sales."""
    return 100 * mean_where(F.try_divide(F.abs(actual - predicted), actual), actual > 0)


def mase(actual: Column, predicted: Column, naive_mae: Column) -> Column:
    """Aggregate: mean absolute scaled error; null if the series' ``naive_mae`` is null or 0."""
    return F.try_divide(mae(actual, predicted), F.max(naive_mae))


def band_quantiles(residual: Column | str) -> Column:
    """Aggregate: exact ``QUANTILES`` as an array, sorted because interpolation rounding can make quantiles cross."""
    return F.sort_array(F.percentile(residual, list(QUANTILES.values())))


def interval_offsets(residual: Column | str, probabilities: Iterable[float]) -> Column:
    """Aggregate: the exact ``quantile`` and normal ``z_score`` for each ``probability``, in ascending order."""
    levels = sorted(set(probabilities))
    return F.arrays_zip(
        F.lit(levels).alias("probability"),
        F.sort_array(F.percentile(residual, levels)).alias("quantile"),
        F.lit([NormalDist().inv_cdf(probability) for probability in levels]).alias(
            "z_score"
        ),
    )


def residual_offsets() -> dict[str, Column]:
    """Return each bound's offset from the log forecast, using the row's residual quantile columns."""
    return {bound: F.col(quantile) for bound, quantile in BOUND_QUANTILES.items()}


def gaussian_offsets(standard_error: Column) -> dict[str, Column]:
    """Return each bound's offset from the log forecast, assuming normally distributed errors."""
    return {bound: z * standard_error for bound, z in BOUND_Z_SCORES.items()}


def forecast_with_intervals(
    log_forecast: Column, offsets: dict[str, Column]
) -> dict[str, Column]:
    """Return the point forecast and its four interval bounds in sales units."""
    bounds = {bound: to_sales(log_forecast + offsets[bound]) for bound in BOUND_COLUMNS}
    return {"predicted_sales": to_sales(log_forecast), **bounds}
