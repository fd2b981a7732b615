"""Tests for SARIMA fitting, state updates and forecasting against a reference implementation."""

from __future__ import annotations

import numpy as np
import pytest

from storecast.models import arma
from storecast.models.sarima import ORDERS, SarimaModels, differencing_paths
from tests import samples
from tests.compare import assert_same_rows


def build_lag_polynomial(coefficients, sign, period):
    polynomial = np.zeros(1 + period * len(coefficients))
    polynomial[::period] = [1, *(sign * np.array(coefficients))]
    return polynomial


def polynomials(orders, coefficients):
    ar, ma, seasonal_ar, seasonal_ma = np.split(
        np.array(coefficients), np.cumsum(orders)[:-1]
    )
    return (
        np.convolve(
            build_lag_polynomial(ar, -1, 1), build_lag_polynomial(seasonal_ar, -1, 7)
        ),
        np.convolve(
            build_lag_polynomial(ma, 1, 1), build_lag_polynomial(seasonal_ma, 1, 7)
        ),
    )


def apply_linear_filter(series, numerator, denominator):
    """Solve denominator(B) x = numerator(B) series for x, with zero initial conditions."""
    result = np.convolve(series, numerator)[: len(series)]
    for t in range(len(series)):
        result[t] -= sum(
            denominator[lag] * result[t - lag]
            for lag in range(1, min(t + 1, len(denominator)))
        )
    return result


def reference_forecast(model, log_sales, horizon):
    ar, ma = polynomials([model[name] for name in ORDERS], model.coefficients)
    first_diff = np.diff(log_sales)
    residuals = apply_linear_filter(first_diff[7:] - first_diff[:-7], ar, ma)
    values = list(log_sales)
    for differenced in apply_linear_filter(
        np.append(residuals, np.zeros(horizon)), ma, ar
    )[-horizon:]:
        values.append(differenced + values[-1] + values[-7] - values[-8])
    integrated_ar = np.convolve(
        ar,
        np.convolve(build_lag_polynomial([1], -1, 1), build_lag_polynomial([1], -1, 7)),
    )
    impulse_response = apply_linear_filter(np.eye(horizon)[0], ma, integrated_ar)
    return values[-horizon:], np.sqrt(model.sigma2 * np.cumsum(impulse_response**2))


@pytest.fixture(scope="module")
def models(history):
    return SarimaModels.fit(history)


@pytest.mark.parametrize(
    ("orders", "coefficients"),
    [
        ((0, 1, 0, 1), [-0.6, -0.8]),
        ((2, 0, 1, 0), [0.5, -0.3, 0.4]),
        ((1, 0, 0, 1), [0.7, 0.5]),
    ],
)
def test_best_arma_recovers_simulated_process(orders, coefficients):
    ar, ma = polynomials(orders, coefficients)
    series = apply_linear_filter(np.random.default_rng(1).normal(0, 0.5, 3000), ma, ar)
    fit = arma.best_arma(series)
    fitted_ar, fitted_ma = polynomials(fit.orders, fit.coefficients)
    impulse = np.eye(30)[0]
    np.testing.assert_allclose(
        apply_linear_filter(impulse, fitted_ma, fitted_ar),
        apply_linear_filter(impulse, ma, ar),
        atol=0.07,
    )
    np.testing.assert_allclose(
        fit.errors, apply_linear_filter(series, fitted_ar, fitted_ma), atol=1e-6
    )
    assert fit.variance == pytest.approx(0.25, rel=0.06)


@pytest.mark.parametrize(
    "series",
    [
        np.eye(40)[0],
        np.eye(40)[-1],
        np.ones(64),
        (-1.0) ** np.arange(50),
        1e-15 * np.arange(40),
        1.5 ** np.arange(40),
    ],
)
def test_degenerate_series_yield_stationary_invertible_model(series):
    fit = arma.best_arma(series)
    assert sum(fit.orders) <= arma.MAX_TOTAL_ORDER
    assert fit.variance <= np.mean(series**2) * (1 + 1e-9)
    for polynomial in polynomials(fit.orders, fit.coefficients):
        assert (np.abs(np.roots(polynomial)) < 1).all()


def test_backtest_and_forecast_match_reference_implementation(history, models):
    models_by_store = {row.store_id: row for row in models.table.collect()}
    backtests = {row.store_id: row for row in models.backtest(history).collect()}
    forecasts = {
        row.store_id: row for row in models.advance(history.days).project(20).collect()
    }
    assert set(forecasts) == set(samples.READY_STORES)
    for store_id, days_pdf in (
        history.days.toArrow().to_pandas().sort_values("sale_date").groupby("store_id")
    ):
        for forecast, observed_pdf in (
            (backtests[store_id], days_pdf[days_pdf.is_train]),
            (forecasts[store_id], days_pdf),
        ):
            means, standard_errors = reference_forecast(
                models_by_store[store_id],
                observed_pdf.log_sales.to_numpy(),
                len(forecast.pred_logs),
            )
            assert forecast.last_date == observed_pdf.sale_date.max()
            np.testing.assert_allclose(forecast.pred_logs, means, atol=1e-6)
            np.testing.assert_allclose(
                forecast.standard_errors, standard_errors, atol=1e-9
            )


def test_advance_is_idempotent_and_independent_of_batching(history, models):
    single_batch_models = models.advance(history.days)
    incremental_models = (
        models.advance(history.days.where("day_index < n_days - 9"))
        .advance(history.days)
        .advance(history.days)
    )
    assert_same_rows(
        incremental_models.table.toArrow(), single_batch_models.table.toArrow()
    )


def test_revise_matches_state_computed_from_correct_data(history, models):
    is_corrupted = "store_id < 4 and n_days - day_index in (1, 2, 11, 40)"
    corrupted_df = history.days.selectExpr(
        "store_id", "sale_date", f"if({is_corrupted}, 1, log_sales) as log_sales"
    )
    revised_models = models.advance(corrupted_df).revise(history.days)
    assert_same_rows(
        revised_models.table.toArrow(), models.advance(history.days).table.toArrow()
    )


def test_advance_treats_missing_days_as_zero_sales(history, models):
    is_missing = "n_days - day_index in (2, 3, 12)"
    zero_filled_df = history.days.selectExpr(
        "store_id", "sale_date", f"if({is_missing}, 0, log_sales) as log_sales"
    )
    models_with_gaps = models.advance(history.days.where(f"not {is_missing}"))
    assert_same_rows(
        models_with_gaps.table.toArrow(), models.advance(zero_filled_df).table.toArrow()
    )


def test_constant_series_has_no_coefficients_and_matches_differencing_forecast(
    history, models
):
    is_constant = f"store_id = {samples.CONSTANT_STORE}"
    model = models.table.where(is_constant).first()
    assert (model.coefficients, model.sigma2, model.base_mse) == ([], 0, 0)
    pred_logs = models.project(10).where(is_constant).first().pred_logs
    assert (
        pred_logs
        == differencing_paths(history.panel.where(is_constant), 10).first().pred_logs
    )
    assert pred_logs == pytest.approx([np.log1p(500)] * 10)
