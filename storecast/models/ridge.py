"""Ridge regression on the lookback windows of a single series, inside a Spark task.

Predictions are never clipped. A linear model can diverge when fed its own predictions, or when extrapolating to a
season missing from a short series, so both cases are prevented at fit time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np

from storecast.config import Settings
from storecast.functions.dates import DAYS_PER_YEAR
from storecast.operators.windows import CHANNELS

# Schema of the fields that ``fit`` returns in addition to the weights and validation MSE.
DETAILS = "penalty double"

_YEARLY_CHANNELS = ("sin_doy", "cos_doy")

# The dual system is rebuilt for each penalty, so it is only faster below this ratio of windows to distinct features.
_DUAL_FORM_RATIO = 0.7


def predict(weights: np.ndarray, windows: np.ndarray, settings: Settings) -> np.ndarray:
    """Predict one value per window. A weight vector holds the intercept, then one coefficient per window element."""
    return weights[..., 0] + np.vecdot(
        windows.reshape(len(windows), -1), weights[..., 1:]
    )


def is_stable(ar_coefs: np.ndarray) -> bool:
    """Return whether an autoregression with these coefficients (oldest lag first) is stable.

    The Schur-Cohn test reduces the order one lag at a time, until the L1 norm is small enough to guarantee stability.
    """
    coefs = ar_coefs
    while not np.abs(coefs).sum() < 1:
        reflection, remaining = coefs[0], coefs[1:]
        if not abs(reflection) < 1:
            return False
        coefs = (remaining + reflection * remaining[::-1]) / (
            1 - reflection * reflection
        )
    return True


def _first_equal_column_indices(features: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """For each column, return the index of the first column with the same values and kind."""
    first_index = {}
    columns = zip(kinds.tolist(), np.ascontiguousarray(features.T), strict=True)
    return np.array(
        [
            first_index.setdefault((kind, values.tobytes()), i)
            for i, (kind, values) in enumerate(columns)
        ]
    )


def _make_ridge_solver(
    x_centred: np.ndarray, y: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a solver that maps per-column penalties to coefficients, using the dual form when there are few rows."""

    def solve_dual(penalties: np.ndarray) -> np.ndarray:
        scales = penalties**-0.5
        x_scaled = x_centred * scales
        return (
            np.linalg.solve(x_scaled @ x_scaled.T + np.eye(len(y)), y - y.mean())
            @ x_scaled
            * scales
        )

    if len(y) < _DUAL_FORM_RATIO * x_centred.shape[1]:
        return solve_dual
    gram = x_centred.T @ x_centred
    xty = x_centred.T @ y
    diagonal = gram.diagonal().copy()

    def solve_primal(penalties: np.ndarray) -> np.ndarray:
        np.fill_diagonal(gram, diagonal + penalties)
        return np.linalg.solve(gram, xty)

    return solve_primal


def fit(
    windows: np.ndarray, targets: np.ndarray, n_fit: int, settings: Settings
) -> dict[str, Any]:
    """Fit one model per penalty on the first ``n_fit`` windows, validate on the rest, and return the best.

    The penalty on lagged sales is doubled until the autoregression is stable. Day-of-year features are used only if
    the windows span a full year. Duplicate columns, such as weekday features a week apart, get equal coefficients, so
    they are deduplicated before solving and their penalty is divided by the number of copies.
    """
    channels = np.tile(CHANNELS, settings.lookback)
    is_sales = channels == CHANNELS[-1]
    is_used = ~np.isin(channels, _YEARLY_CHANNELS) | (n_fit >= DAYS_PER_YEAR)
    x_train = windows[:n_fit].reshape(n_fit, -1)
    y_train = targets[:n_fit]
    x_mean = x_train.mean(axis=0)
    first_equal_idx = _first_equal_column_indices(
        np.where(is_used, x_train, 0), is_sales
    )
    unique_idx, inverse_idx, counts = np.unique(
        first_equal_idx, return_inverse=True, return_counts=True
    )
    solve = _make_ridge_solver(
        (x_train.take(unique_idx, axis=1) - x_mean[unique_idx]) * is_used[unique_idx],
        y_train,
    )

    def fit_candidate(penalty: float) -> dict[str, Any]:
        penalties = np.full(len(channels), penalty * n_fit, float)
        while True:
            coefs = (solve(penalties[unique_idx] / counts) / counts)[inverse_idx]
            if is_stable(coefs[is_sales]):
                break
            penalties[is_sales] *= 2
        weights = np.append(y_train.mean() - x_mean @ coefs, coefs)
        errors = predict(weights, windows[n_fit:], settings) - targets[n_fit:]
        return {
            "weights": weights,
            "validation_mse": np.mean(errors**2),
            "penalty": penalty,
        }

    return min(
        map(fit_candidate, settings.ridge_penalties),
        key=lambda model: model["validation_mse"],
    )
