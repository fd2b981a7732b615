"""Tests that ridge regression solves for each distinct window feature only once."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from storecast.config import Settings
from storecast.models import ridge
from storecast.operators.windows import CHANNELS


@pytest.mark.parametrize("n_fit", [100, 400])
def test_deduplicating_features_shrinks_linear_system_and_preserves_coefficients(
    monkeypatch, n_fit
):
    rng = np.random.default_rng(0)
    daily_features = rng.normal(size=(480, len(CHANNELS)))
    targets = rng.normal(size=451)
    daily_features[:, CHANNELS.index("is_weekend")] = np.arange(480) % 7 > 4
    daily_features[:, CHANNELS.index("promo2")] = 0
    windows = sliding_window_view(daily_features, (30, len(CHANNELS)))[:, 0]
    features = windows[:n_fit].reshape(n_fit, -1)
    centred = (features - features.mean(axis=0)) * np.tile(
        [n_fit > 365 or "doy" not in name for name in CHANNELS], 30
    )
    expected = np.linalg.solve(
        centred.T @ centred + n_fit * np.eye(390), centred.T @ targets[:n_fit]
    )

    solve, system_sizes = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: system_sizes.append(len(rhs)) or solve(lhs, rhs),
    )
    fitted = ridge.fit(windows, targets, n_fit, Settings(ridge_penalties=(1.0,)))
    np.testing.assert_allclose(fitted["weights"][1:], expected, atol=1e-12)
    assert max(system_sizes) <= 390 - (30 - 7) - (30 - 1)


def test_stability_check_matches_root_criterion_without_computing_roots(monkeypatch):
    ar_coefs = (
        np.random.default_rng(0).normal(size=(300, 30))
        * np.linspace(0, 0.25, 300)[:, None]
    )
    expected = [
        np.abs(np.roots(np.append(1, -coefs[::-1]))).max() < 1 for coefs in ar_coefs
    ]
    monkeypatch.delattr(np, "roots")
    assert list(map(ridge.is_stable, ar_coefs)) == expected
    assert 50 < sum(expected) < 250


@pytest.mark.parametrize("n_fit", [1, 10, 60])
def test_linear_system_size_is_bounded_by_window_count_for_short_series(
    monkeypatch, n_fit
):
    rng = np.random.default_rng(0)
    windows = rng.normal(size=(80, 30, len(CHANNELS)))
    targets = rng.normal(size=80)
    features = windows[:n_fit].reshape(n_fit, -1)
    centred = (features - features.mean(axis=0)) * np.tile(
        ["doy" not in name for name in CHANNELS], 30
    )
    expected = np.linalg.solve(
        centred.T @ centred + n_fit * np.eye(390), centred.T @ targets[:n_fit]
    )

    solve, system_sizes = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: system_sizes.append(len(rhs)) or solve(lhs, rhs),
    )
    fitted = ridge.fit(windows, targets, n_fit, Settings(ridge_penalties=(1.0,)))
    np.testing.assert_allclose(fitted["weights"][1:], expected, atol=1e-12)
    assert max(system_sizes) == n_fit
