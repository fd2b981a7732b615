"""A small recurrent network trained on the lookback windows of a single series, inside a Spark task.

It has stacked LSTM layers and a ReLU head. Training is over 100 times as expensive as ridge regression,
so ridge is the default backend for the sequence model.

Arrays have shape (day, ..., unit, example), so the same forward pass handles either a batch of windows for one
network or one window for each of many networks.
"""

from __future__ import annotations

from typing import Any

import numpy as np

from storecast.config import NetworkSettings, Settings

# Schema of the fields that ``fit`` returns in addition to the weights and validation MSE.
DETAILS = "best_epoch int, n_epochs int"

# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# Networks per prediction batch, sized to keep their weights in the CPU cache across all time steps of a window.
_NETWORKS_PER_BATCH = 96

_HALF = np.array(0.5, np.float32)


def _layer_shapes(n_channels: int, network: NetworkSettings) -> list[tuple[int, int]]:
    """Return the (outputs, inputs + bias) shape of each LSTM layer, followed by the two head layers."""
    units = network.units
    head_units = network.head_units
    input_sizes = [n_channels] + [units] * (network.layers - 1)
    return [
        *((4 * units, units + size + 1) for size in input_sizes),
        (head_units, units + 1),
        (1, head_units + 1),
    ]


def _layer_matrices(
    weights: np.ndarray, shapes: list[tuple[int, int]]
) -> list[np.ndarray]:
    """Split flat weight vectors into one matrix view per layer."""
    parts = np.split(
        weights, np.cumsum([rows * columns for rows, columns in shapes])[:-1], axis=-1
    )
    return [
        part.reshape(*weights.shape[:-1], *shape)
        for part, shape in zip(parts, shapes, strict=True)
    ]


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, np.ones_like(values[..., :1, :])], axis=-2)


def _lstm_forward(matrix: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Return the layer's output at every time step and the cache for the backward pass."""
    n, (n_days, *network_dims, _, batch_size) = matrix.shape[-2] // 4, inputs.shape
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so halving the gate weights lets one tanh cover the gates and the candidate.
    scaled_matrix = matrix * np.repeat(np.float32([0.5, 0.5, 0.5, 1]), n)[:, None]
    concat_inputs = np.empty(
        (n_days + 1, *network_dims, matrix.shape[-1], batch_size), scaled_matrix.dtype
    )
    (
        concat_inputs[0, ..., :n, :],
        concat_inputs[:-1, ..., n:-1, :],
        concat_inputs[..., -1, :],
    ) = (0, inputs, 1)
    activations = np.empty(
        (n_days, *network_dims, 4 * n, batch_size), scaled_matrix.dtype
    )
    cell_carry, cell_update, cell_tanh = np.empty(
        (3, n_days, *network_dims, n, batch_size), scaled_matrix.dtype
    )
    o_gate, i_gate, f_gate, candidate = (
        activations[..., i * n : (i + 1) * n, :] for i in range(4)
    )
    outputs = concat_inputs[1:, ..., :n, :]
    cell = np.zeros_like(cell_carry[0])
    for t, (logits, gates) in enumerate(
        zip(activations, activations[..., : 3 * n, :], strict=True)
    ):
        np.tanh(np.matmul(scaled_matrix, concat_inputs[t], logits), logits)
        gates *= _HALF
        gates += _HALF
        np.add(
            np.multiply(f_gate[t], cell, cell_carry[t]),
            np.multiply(i_gate[t], candidate[t], cell_update[t]),
            cell,
        )
        np.multiply(o_gate[t], np.tanh(cell, cell_tanh[t]), outputs[t])
    return outputs, (concat_inputs, activations, cell_carry, cell_update, cell_tanh)


def _lstm_backward(
    matrix: np.ndarray, cache: tuple, d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradients with respect to the layer's weights and inputs, given the output gradient.

    Factors that don't depend on later time steps are precomputed for all steps at once.
    """
    concat_inputs, activations, cell_carry, cell_update, cell_tanh = cache
    (n_days, n, batch_size), transposed = cell_carry.shape, np.ascontiguousarray(
        matrix[:, :-1].T
    )
    o_gate, i_gate, f_gate, candidate = activations.reshape(
        n_days, 4, n, batch_size
    ).swapaxes(0, 1)
    outputs = concat_inputs[1:, :n]
    d_logits = 1 - activations
    d_gates = d_logits.reshape(n_days, 4, n, batch_size)
    output_cell_derivative = o_gate - outputs * cell_tanh
    for gate_idx, factor in enumerate(
        (outputs, cell_update, cell_carry, i_gate + cell_update)
    ):
        d_gates[:, gate_idx] *= factor
    d_concat_inputs = np.zeros((n_days + 1, len(transposed), batch_size), matrix.dtype)
    d_matrix = np.zeros_like(matrix)
    d_cell = np.zeros_like(cell_carry[0])
    for t in reversed(range(n_days)):
        d_output = d_outputs[t] + d_concat_inputs[t + 1, :n]
        d_o_gate = d_gates[t, 0]
        d_cell_gates = d_gates[t, 1:]
        d_cell += d_output * output_cell_derivative[t]
        d_o_gate *= d_output
        d_cell_gates *= d_cell
        d_cell *= f_gate[t]
        np.matmul(transposed, d_logits[t], d_concat_inputs[t])
        d_matrix += d_logits[t] @ concat_inputs[t].T
    return d_matrix, d_concat_inputs[:-1, n:]


def _forward(
    matrices: list[np.ndarray], inputs: np.ndarray, masks: list | None = None
) -> tuple[np.ndarray, tuple]:
    """Return the network's outputs and forward-pass cache. ``masks`` apply dropout to each LSTM layer's inputs."""
    *lstm_layers, hidden_layer, output_layer = matrices
    caches = []
    for matrix, mask in zip(lstm_layers, masks or [1] * len(lstm_layers), strict=True):
        inputs, cache = _lstm_forward(matrix, inputs * mask)
        caches.append(cache)
    state = _with_bias(inputs[-1])
    activations = _with_bias(np.maximum(hidden_layer @ state, 0))
    return (output_layer @ activations).ravel(), (caches, state, activations)


def _gradient(
    matrices: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray, masks: list
) -> np.ndarray:
    """Return the gradient of the mean squared error with respect to the flat weight vector."""
    *lstm_layers, hidden_layer, output_layer = matrices
    outputs, (caches, state, activations) = _forward(matrices, inputs, masks)
    d_output = (2 / len(targets) * (outputs - targets))[None]
    d_hidden = (output_layer.T @ d_output * (activations > 0))[:-1]
    gradients = [d_hidden @ state.T, d_output @ activations.T]
    d_sequence = np.zeros((len(inputs), *state[:-1].shape), inputs.dtype)
    d_sequence[-1] = hidden_layer[:, :-1].T @ d_hidden
    for matrix, cache, mask in reversed(
        list(zip(lstm_layers, caches, masks, strict=True))
    ):
        d_matrix, d_inputs = _lstm_backward(matrix, cache, d_sequence)
        gradients.insert(0, d_matrix)
        d_sequence = d_inputs * mask
    return np.concatenate([part.ravel() for part in gradients])


def fit(
    windows: np.ndarray, targets: np.ndarray, n_fit: int, settings: Settings
) -> dict[str, Any]:
    """Train on the first ``n_fit`` windows with Adam, validate on the rest, and keep the best epoch's weights."""
    network = settings.network
    rng = np.random.default_rng(settings.seed)
    _, n_days, n_channels = windows.shape
    shapes = _layer_shapes(n_channels, network)
    limit = network.units**-0.5
    weights = rng.uniform(
        -limit, limit, sum(rows * columns for rows, columns in shapes)
    ).astype(np.float32)
    matrices = _layer_matrices(weights, shapes)
    moments = np.zeros((2, len(weights)), np.float32)
    decays = np.float32(ADAM_DECAYS)[:, None]
    keep_prob = np.float32(1 - network.dropout)

    def get_inputs(indices: np.ndarray | slice) -> np.ndarray:
        return np.ascontiguousarray(windows[indices].transpose(1, 2, 0), np.float32)

    best = {"validation_mse": np.inf, "best_epoch": 0}
    n_steps = 0
    for epoch in range(1, network.max_epochs + 1):
        order = rng.permutation(n_fit)
        for batch in np.split(
            order, range(network.batch_size, len(order), network.batch_size)
        ):
            masks = (
                rng.random(
                    (network.layers - 1, n_days, network.units, len(batch)), np.float32
                )
                < keep_prob
            )
            grad = _gradient(
                matrices,
                get_inputs(batch),
                targets[batch].astype(np.float32),
                [1, *(masks / keep_prob)],
            )
            n_steps += 1
            moments = decays * moments + (1 - decays) * np.stack([grad, grad**2])
            first_moment, second_moment = moments / (1 - decays**n_steps)
            weights -= (
                network.learning_rate
                * first_moment
                / (np.sqrt(second_moment) + ADAM_EPSILON)
            )
        validation_mse = np.mean(
            (_forward(matrices, get_inputs(slice(n_fit, None)))[0] - targets[n_fit:])
            ** 2
        )
        if validation_mse < best["validation_mse"]:
            best = {
                "weights": weights.astype(np.float64),
                "validation_mse": validation_mse,
                "best_epoch": epoch,
            }
        elif epoch - best["best_epoch"] >= network.patience:
            break
    return {**best, "n_epochs": epoch}


def predict(weights: np.ndarray, windows: np.ndarray, settings: Settings) -> np.ndarray:
    """Return the prediction of each network in ``weights`` for the window at the same index."""
    shapes = _layer_shapes(windows.shape[-1], settings.network)
    outputs = np.empty(len(windows), np.float32)
    for start in range(0, len(windows), _NETWORKS_PER_BATCH):
        batch = slice(start, start + _NETWORKS_PER_BATCH)
        matrices = _layer_matrices(weights[batch].astype(np.float32), shapes)
        outputs[batch] = _forward(
            matrices, windows[batch].transpose(1, 0, 2)[..., None].astype(np.float32)
        )[0]
    return outputs
