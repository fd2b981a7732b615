"""Fit a seasonal ARMA model to each differenced series in a Spark task.

Coefficients minimise the conditional sum of squares using Gauss-Newton steps. Orders are selected by the stepwise
search of Hyndman and Khandakar (2008), moving to the neighbour with the lowest AIC. NumPy call overhead dominates a
step for a single series, so steps are vectorised across all series that evaluate the same orders.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from copy import copy
from functools import cache
from itertools import accumulate, batched, pairwise, product
from typing import NamedTuple, Self

import numpy as np

from storecast.config import DAYS_PER_WEEK

# Limits on the orders of the four factors (AR, MA, seasonal AR, seasonal MA), and on their sum.
MAX_ORDERS = (3, 3, 2, 2)
MAX_TOTAL_ORDER = 5

INITIAL_CANDIDATES = ((1, 0, 1, 0), (0, 1, 0, 1), (2, 1, 1, 1))
MAX_ITERATIONS = 30
MIN_RELATIVE_GAIN = 1e-4

# Upper bound on the magnitude of reflection coefficients, which keeps every root away from the unit circle.
MAX_REFLECTION = 0.999

# A model is a vector with a slot for every possible coefficient. These give each slot's factor, degree, lag and sign.
_FACTOR = np.repeat(np.arange(4), MAX_ORDERS)
_DEGREE = np.concatenate([np.arange(1, order + 1) for order in MAX_ORDERS])
_LAG = _DEGREE * np.array([1, 1, DAYS_PER_WEEK, DAYS_PER_WEEK])[_FACTOR]
_SIGN = np.array([-1.0, 1.0, -1.0, 1.0])[_FACTOR]
_SIGN_BY_FACTOR = (np.arange(4)[:, None] == _FACTOR) * _SIGN
_SLOTS_BY_FACTOR = [
    slice(*bounds) for bounds in pairwise(accumulate(MAX_ORDERS, initial=0))
]

# Backtracking line search: halve the step until the loss decreases.
_STEP_SIZES = 0.5 ** np.arange(10)[:, None]

# Damping exponent applied to each series, which limits the wraparound error of FFT filtering to about 1e-8.
_DAMPING = 18.0

# Batch size for the order search, in days including padding.
_DAYS_PER_BATCH = 1 << 17


class ArmaFit(NamedTuple):
    """A fitted candidate model with its one-step residuals."""

    orders: tuple[int, ...]
    slots: np.ndarray
    errors: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        """The active coefficients, ordered as AR, MA, seasonal AR, seasonal MA."""
        return self.slots[_slots_in_use(self.orders)]

    @property
    def variance(self) -> float:
        """The mean squared one-step residual."""
        return float(self.errors @ self.errors) / len(self.errors)

    @property
    def aic(self) -> float:
        """The Akaike information criterion, up to a constant shared by all candidates."""
        return len(self.errors) * np.log(self.variance) + 2 * sum(self.orders)

    def polynomials(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the AR and MA lag polynomials, each multiplied by its seasonal factor."""
        terms = (_SIGN_BY_FACTOR * self.slots) @ (
            _LAG[:, None] == np.arange(1, _LAG.max() + 1)
        )
        ar, ma, seasonal_ar, seasonal_ma = (
            np.trim_zeros(np.append(1.0, row), "b") for row in terms
        )
        return np.convolve(ar, seasonal_ar), np.convolve(ma, seasonal_ma)


def _slots_in_use(orders: tuple[int, ...]) -> np.ndarray:
    return np.array(orders)[_FACTOR] >= _DEGREE


def _is_admissible(coeffs: np.ndarray) -> np.ndarray:
    """Check whether each model is stationary and invertible, using the Schur-Cohn test on each factor."""
    signed_coeffs = np.ascontiguousarray((_SIGN * coeffs).T)
    is_stable = True
    for factor_slice in _SLOTS_BY_FACTOR:
        terms = signed_coeffs[factor_slice]
        while len(terms):
            is_stable &= np.abs(terms[-1]) < MAX_REFLECTION
            terms, reflection = terms[:-1], np.where(is_stable, terms[-1], 0)
            if len(terms) and reflection.any():
                terms = (terms - reflection * terms[::-1]) / (
                    1 - reflection * reflection
                )
    return is_stable.T


class _LeastSquares:
    """Batched least-squares solver for the ``chosen`` series, all shorter than ``size``, with one array row per series.

    Filters are applied in the frequency domain to avoid looping over days. Padding is excluded from sums.
    """

    def __init__(self, all_series: Sequence[np.ndarray], size: int) -> None:
        radius = np.exp(-_DAMPING / size)
        self.damping = radius ** np.arange(size)
        self.lengths = np.array(list(map(len, all_series)))
        self.spectra = np.array(
            [
                np.fft.rfft(series * self.damping[: len(series)], size)
                for series in all_series
            ]
        )
        self.lag_operators = (
            radius * np.exp(-2j * np.pi * np.fft.rfftfreq(size))
        ) ** _LAG[:, None]
        self.chosen = np.arange(len(all_series))
        self.starts = {}

    def only(self, rows: Sequence[int]) -> Self:
        subset = copy(self)
        subset.chosen = self.chosen[rows]
        return subset

    def _unpadded(self, padded: np.ndarray) -> list[np.ndarray]:
        return [
            row[..., :length]
            for row, length in zip(
                padded, self.lengths[self.chosen].tolist(), strict=True
            )
        ]

    def _losses(self, errors: np.ndarray) -> np.ndarray:
        return np.array([row @ row for row in self._unpadded(errors)])

    def _filter(self, coeffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        factors = (
            (_SIGN_BY_FACTOR * coeffs[:, None]) @ self.lag_operators.view(float)
        ).view(complex)
        factors += 1
        spectra = (
            self.spectra[self.chosen]
            * factors[:, 0]
            * factors[:, 2]
            / (factors[:, 1] * factors[:, 3])
        )
        return np.fft.irfft(spectra) / self.damping, spectra, factors

    def _start(self, initial_coeffs: np.ndarray) -> list[np.ndarray]:
        """Return admissible initial coefficients and their filter outputs, cached because many candidates share them."""
        coeffs = np.where(_is_admissible(initial_coeffs)[:, None], initial_coeffs, 0)
        keys = list(zip(self.chosen.tolist(), map(tuple, coeffs.tolist()), strict=True))
        if uncached := [row for row, key in enumerate(keys) if key not in self.starts]:
            for row, *outputs in zip(
                uncached, *self.only(uncached)._filter(coeffs[uncached]), strict=True
            ):
                self.starts[keys[row]] = outputs
        return [coeffs, *map(np.array, zip(*map(self.starts.get, keys), strict=True))]

    def _descend(
        self, state: list[np.ndarray], steps: np.ndarray, losses: np.ndarray
    ) -> None:
        """Update each model in place with the largest admissible step size that lowers its loss, if any."""
        trials = state[0][:, None] + _STEP_SIZES * steps[:, None]
        is_pending = _is_admissible(trials)
        while len(rows := np.flatnonzero(is_pending.any(axis=1))):
            solver = self.only(rows)
            step_indices = is_pending[rows].argmax(axis=1)
            outputs = solver._filter(coeffs := trials[rows, step_indices])
            improved = solver._losses(outputs[0]) < losses[rows]
            for current, updated in zip(state, (coeffs, *outputs), strict=True):
                current[rows[improved]] = (
                    updated if improved.all() else updated[improved]
                )
            is_pending[rows, step_indices] = is_pending[rows[improved]] = False

    def fit(
        self, orders: tuple[int, ...], initial_coeffs: np.ndarray
    ) -> dict[int, ArmaFit]:
        used = _slots_in_use(orders)
        factor_ids = np.flatnonzero(orders)
        solver = self
        fits = {}
        operators = self.lag_operators[used]
        factor_pos = factor_ids.searchsorted(_FACTOR[used])
        state = self._start(initial_coeffs * used)
        for iteration in range(1, MAX_ITERATIONS + 1):
            coeffs, errors, spectra, factors = state
            jacobians = np.fft.irfft(
                operators
                * (spectra[:, None] / factors.take(factor_ids, axis=1)).take(
                    factor_pos, axis=1
                )
            )
            jacobians /= self.damping
            steps = np.zeros_like(coeffs)
            prev_losses = solver._losses(errors)
            unpadded_errors = solver._unpadded(errors)
            problems = zip(solver._unpadded(jacobians), unpadded_errors, strict=True)
            steps[:, used] = [
                np.linalg.lstsq(jac @ jac.T, jac @ target, rcond=1e-8)[0]
                for jac, target in problems
            ]
            solver._descend(state, steps, prev_losses)
            is_active = (
                solver._losses(errors) <= prev_losses * (1 - MIN_RELATIVE_GAIN)
            ) & (iteration < MAX_ITERATIONS)
            for row in np.flatnonzero(~is_active):
                fits[int(solver.chosen[row])] = ArmaFit(
                    orders, coeffs[row].copy(), unpadded_errors[row].copy()
                )
            if not is_active.any():
                break
            if not is_active.all():
                solver, state = solver.only(is_active), [
                    values[is_active] for values in state
                ]
        return fits


@cache
def _neighbouring_orders(orders: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Return allowed orders that differ by at most one in the two non-seasonal orders, or in the two seasonal ones."""
    shifts = list(product((-1, 0, 1), repeat=2))
    shifted = (
        np.array(
            [(*shift, 0, 0) for shift in shifts] + [(0, 0, *shift) for shift in shifts]
        )
        + orders
    )
    allowed = ((shifted >= 0) & (shifted <= MAX_ORDERS)).all(axis=1) & (
        shifted.sum(axis=1) <= MAX_TOTAL_ORDER
    )
    return [tuple(row) for row in shifted[allowed].tolist()]


def _search_orders(all_series: Sequence[np.ndarray], size: int) -> list[ArmaFit]:
    best = [
        ArmaFit((0, 0, 0, 0), np.zeros(len(_FACTOR)), series) for series in all_series
    ]
    solver = _LeastSquares(all_series, size)
    visited = [{fit.orders} for fit in best]
    pending = {
        i: INITIAL_CANDIDATES for i, series in enumerate(all_series) if series.any()
    }
    while pending:
        initial_coeffs, fits = np.array([fit.slots for fit in best]), {}
        for orders in set().union(*pending.values()):
            rows = [i for i, candidates in pending.items() if orders in candidates]
            fits[orders] = solver.only(rows).fit(orders, initial_coeffs[rows])
        for i, candidates in pending.items():
            visited[i].update(candidates)
            best[i] = min(
                [best[i], *(fits[orders][i] for orders in candidates)],
                key=lambda fit: fit.aic,
            )
        neighbours = {
            i: [
                orders
                for orders in _neighbouring_orders(best[i].orders)
                if orders not in visited[i]
            ]
            for i in pending
        }
        pending = {i: candidates for i, candidates in neighbours.items() if candidates}
    return best


def best_armas(all_series: Sequence[np.ndarray]) -> list[ArmaFit]:
    """Return the ``best_arma`` of each series. Each result is independent of the other series in its batch."""
    indices_by_size, best = defaultdict(list), {}
    for i, series in enumerate(all_series):
        indices_by_size[1 << len(series).bit_length()].append(i)
    for size, indices in indices_by_size.items():
        for batch in batched(indices, max(1, _DAYS_PER_BATCH // size)):
            best.update(
                zip(
                    batch,
                    _search_orders([all_series[i] for i in batch], size),
                    strict=True,
                )
            )
    return [best[i] for i in range(len(all_series))]


def best_arma(series: np.ndarray) -> ArmaFit:
    """Return the stationary, invertible model with the lowest AIC found, or white noise if none is better."""
    return best_armas([series])[0]
