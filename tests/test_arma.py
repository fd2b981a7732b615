"""Tests that the ARMA order search skips redundant work without changing its result."""

from __future__ import annotations

import numpy as np

from storecast.models import arma


def test_candidates_with_same_initial_coefficients_filter_series_once(monkeypatch):
    original, calls = arma._LeastSquares._filter, []
    monkeypatch.setattr(
        arma._LeastSquares,
        "_filter",
        lambda self, coefs: calls.append(coefs) or original(self, coefs),
    )
    best = arma.best_arma(
        np.convolve(np.random.default_rng(0).normal(size=600), [1, -0.6])
    )
    assert 0.9 < best.variance < 1.1
    assert sum(not coefs.any() for coefs in calls) == 1


def test_model_is_admissible_iff_reflection_coefficients_are_below_limit():
    rng = np.random.default_rng(0)
    for _ in range(2000):
        reflection_coefs = [
            rng.choice([0, 0, 0, 0.1, -0.5, 0.9, -0.998, 0.9995, -1.2], n)
            for n in arma.MAX_ORDERS
        ]
        signed_coefs = []
        for factor_reflections in reflection_coefs:
            poly_coefs = np.empty(0)
            for reflection in factor_reflections:
                poly_coefs = np.append(
                    poly_coefs + reflection * poly_coefs[::-1], reflection
                )
            signed_coefs.extend(poly_coefs)
        expected = np.abs(np.concatenate(reflection_coefs)).max() < arma.MAX_REFLECTION
        assert arma._is_admissible(arma._SIGN * signed_coefs) == expected


def test_batched_fits_match_individual_fits_with_fewer_filter_calls(monkeypatch):
    rng = np.random.default_rng(0)
    all_series = [
        np.zeros(50),
        *(np.convolve(rng.normal(size=n), [1, -0.6]) for n in range(40, 100)),
    ]
    original, calls = arma._LeastSquares._filter, []
    monkeypatch.setattr(
        arma._LeastSquares,
        "_filter",
        lambda self, coefs: calls.append(coefs) or original(self, coefs),
    )
    batched_fits = arma.best_armas(all_series)
    n_batched_calls = len(calls)
    for fit, single_fit in zip(
        batched_fits, map(arma.best_arma, all_series), strict=True
    ):
        assert fit.orders == single_fit.orders
        np.testing.assert_allclose(
            np.append(fit.slots, fit.errors),
            np.append(single_fit.slots, single_fit.errors),
            atol=1e-12,
        )
    assert n_batched_calls < (len(calls) - n_batched_calls) / 3
