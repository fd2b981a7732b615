"""Tests that the LSTM layer computes in place, using a few buffers that span all time steps."""

from __future__ import annotations

import tracemalloc

import numpy as np

from storecast.config import DEFAULTS
from storecast.models import recurrent


def test_lstm_forward_matches_reference_equations_without_copying_outputs():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4 * 5, 5 + 3 + 1))
    inputs = rng.normal(size=(30, 3, 8))
    hidden_state = np.zeros((5, 8))
    cell_state = 0
    expected = []
    for step_input in inputs:
        *gates, candidate = np.split(
            weights @ np.vstack([hidden_state, step_input, np.ones(8)]), 4
        )
        output_gate, input_gate, forget_gate = 1 / (1 + np.exp(-np.array(gates)))
        cell_state = forget_gate * cell_state + input_gate * np.tanh(candidate)
        expected.append(hidden_state := output_gate * np.tanh(cell_state))
    outputs, (stacked_inputs, *other_buffers) = recurrent._lstm_forward(weights, inputs)
    np.testing.assert_allclose(outputs, expected, atol=1e-12)
    assert len(other_buffers) == 4 and np.shares_memory(outputs, stacked_inputs)


def test_batched_predictions_match_individual_predictions_with_low_peak_memory():
    rng = np.random.default_rng(0)
    n_weights = sum(map(np.prod, recurrent._layer_shapes(13, DEFAULTS.network)))
    weights = rng.normal(0, 0.2, (500, n_weights))
    windows = rng.normal(size=(500, 30, 13))
    tracemalloc.start()
    try:
        outputs = recurrent.predict(weights, windows, DEFAULTS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        recurrent.predict(weights[[i]], windows[[i]], DEFAULTS)[0] for i in range(500)
    ]
    np.testing.assert_allclose(outputs, expected, atol=1e-6)
    assert peak_bytes < weights.nbytes / 2
