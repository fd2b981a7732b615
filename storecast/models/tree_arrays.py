"""Train and evaluate gradient-boosted regression trees for one pool of series, inside a Spark task.

Follows MLlib's ``GBTRegressor``: split candidates are quantile bin boundaries, each node samples a subset of the
features, the first tree has weight 1, and later trees fit the negative squared-error gradient and are weighted by the
learning rate.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from storecast.config import TreeSettings

# Leaves have feature -1. Values are scaled by the tree weight, and child ids are local to each tree.
NODE_TYPE = pa.struct(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left": pa.int32(),
        "right": pa.int32(),
        "value": pa.float64(),
        "gain": pa.float64(),
    }
)

# Features with at most this many distinct bin combinations, such as calendar fields, share one histogram.
_MAX_BIN_COMBINATIONS = 512

# Minimum rows per node at which it is faster to aggregate two features at a time in a 2D histogram (grid).
_MIN_ROWS_FOR_GRIDS = 4096

# Batch sizes for row-wise and bitset tree traversal, chosen to fit in the CPU cache.
_ROWS_WALKED, _ROWS_IN_A_SET = 64, 1024

# Gains and relative gain differences below this tolerance are treated as rounding errors.
_EPSILON = 1e-10


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
    )
    return np.unique(midpoints.take(quantile_idx, mode="clip"))


def bin_features(
    inputs: np.ndarray, n_train: int, max_bins: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return bin codes for ``inputs`` (feature, row) and per-feature thresholds fitted on the first ``n_train`` rows."""
    thresholds = [
        _compute_bin_thresholds(values[:n_train], max_bins) for values in inputs
    ]
    return (
        np.array(
            list(map(np.searchsorted, thresholds, inputs)), np.min_scalar_type(max_bins)
        ),
        thresholds,
    )


def _bundle_features(
    codes: np.ndarray, max_bins: int
) -> list[tuple[list[int], np.ndarray]]:
    """Group features into bundles, returning each bundle's feature indices and per-row bin combination ids."""
    bundles = []
    for feature, bins in enumerate(codes):
        for members, combinations in bundles:
            joint_codes = combinations * max_bins + bins
            dense_ranks = (np.bincount(joint_codes) > 0).cumsum()
            if dense_ranks[-1] <= _MAX_BIN_COMBINATIONS:
                members.append(feature)
                combinations[:] = dense_ranks[joint_codes] - 1
                break
        else:
            bundles.append(([feature], bins.astype(np.intp)))
    return bundles


def _grids(
    axes: list[tuple[range, np.ndarray]],
) -> Iterator[tuple[list[range], np.ndarray]]:
    """Pair low-cardinality bundles into grids. Yield each grid's cell range per axis and flat index per row."""
    axes = sorted(axes, key=lambda axis: -len(axis[0]))
    while axes:
        span, indices = axes.pop()
        spans = [span]
        if axes and len(span) * len(axes[-1][0]) <= _MIN_ROWS_FOR_GRIDS:
            col_span, col_indices = axes.pop()
            spans = [span, col_span]
            indices = indices * len(col_span) + col_indices
        yield spans, indices


class _FeatureBins:
    """A flat index of all features' bins, with thresholds fitted on the first ``n_train`` rows only.

    For each bin, ``features`` holds its feature index, ``thresholds`` its upper bound, and ``rows_up_to`` a bitset of
    the rows at or below that bound.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        n_train: int,
        max_bins: int,
        thresholds: list | None = None,
    ) -> None:
        codes, thresholds = (
            (inputs, thresholds)
            if thresholds
            else bin_features(inputs, n_train, max_bins)
        )
        self.n_inputs, self.n_rows = codes.shape
        sizes = np.array([len(edges) + 1 for edges in thresholds])
        self.features = np.arange(len(sizes)).repeat(sizes)
        self._firsts = sizes.cumsum() - sizes
        self.thresholds = np.concatenate(
            [np.append(edges, np.inf) for edges in thresholds]
        )
        self.rows_up_to = np.array(
            [
                np.packbits(codes[i] <= code)
                for i, n in enumerate(sizes)
                for code in range(n)
            ]
        )
        cells, links, axes, n_cells = [], [], [], 0
        for members, combinations in _bundle_features(codes[:, :n_train], max_bins):
            sample_rows = np.full(combinations.max() + 1, -1)
            sample_rows[combinations] = np.arange(n_train)
            seen = np.flatnonzero(sample_rows >= 0)
            links += [
                (
                    n_cells + seen,
                    self._firsts[member] + codes[member, sample_rows[seen]],
                )
                for member in members
            ]
            cells.append(n_cells + combinations)
            axes.append((range(n_cells, n_cells + len(sample_rows)), combinations))
            n_cells += len(sample_rows)
        # Map bins with no training rows to an extra cell that stays empty.
        unused = np.setdiff1d(
            np.arange(sizes.sum()), np.concatenate([bins for _, bins in links])
        )
        linked_cells, linked_bins = np.concatenate(
            [*links, (np.full_like(unused, n_cells), unused)], axis=1
        )
        self._linked_cells = linked_cells[linked_bins.argsort(kind="stable")]
        self._first_links = np.sort(linked_bins).searchsorted(np.arange(sizes.sum()))
        self._cells = np.column_stack(cells).astype(np.min_scalar_type(n_cells))
        self._n_cells = n_cells + 1
        self._grids = list(_grids(axes))
        self._of_one_input = slice(sizes[0])
        grid_indices = np.column_stack(
            [grid_indices for _, grid_indices in self._grids]
        )
        self._places = grid_indices.astype(np.min_scalar_type(grid_indices.max()))

    def _running(self, cell_hist: np.ndarray) -> np.ndarray:
        bin_hist = np.add.reduceat(
            cell_hist.take(self._linked_cells, axis=1), self._first_links, axis=1
        )
        # Every feature's bins have the same total, so subtracting it resets the cumulative sum for each feature.
        bin_hist[:, self._firsts[1:]] -= bin_hist[:, self._of_one_input].sum(
            axis=1, keepdims=True
        )
        return bin_hist.cumsum(axis=1)

    def _on_grids(
        self,
        indices_by_grid: Iterable[np.ndarray],
        n_groups: int,
        row_stats: np.ndarray,
    ) -> np.ndarray:
        cell_hist = np.zeros((n_groups, self._n_cells), complex)
        for (spans, _), indices in zip(self._grids, indices_by_grid, strict=True):
            grid = np.zeros((n_groups, *map(len, spans)), complex)
            np.add.at(grid.ravel(), indices, row_stats)
            marginals = (
                [grid.sum(axis=2), grid.sum(axis=1)] if len(spans) > 1 else [grid]
            )
            for span, marginal in zip(spans, marginals, strict=True):
                cell_hist[:, span.start : span.stop] = marginal
        return self._running(cell_hist)

    def running_totals(
        self, rows: np.ndarray, groups: np.ndarray, n_groups: int, row_stats: np.ndarray
    ) -> np.ndarray:
        """Return cumulative (group, bin) sums of ``row_stats`` for the training rows in the sorted ``rows``."""
        n_train = rows.searchsorted(len(row_stats))
        rows, groups, stats = (
            rows[:n_train],
            groups[:n_train],
            row_stats.take(rows[:n_train]),
        )
        if n_train >= _MIN_ROWS_FOR_GRIDS * n_groups:
            sizes = [math.prod(map(len, spans)) for spans, _ in self._grids]
            offsets = {size: groups * size for size in set(sizes)}
            return self._on_grids(
                map(np.add, map(offsets.get, sizes), self._places.take(rows, axis=0).T),
                n_groups,
                stats,
            )
        cell_hist = np.zeros(n_groups * self._n_cells, complex)
        offsets = groups * self._n_cells
        for cells in self._cells.take(rows, axis=0).T:
            np.add.at(cell_hist, offsets + cells, stats)
        return self._running(cell_hist.reshape(n_groups, -1))

    def root_totals(self, row_stats: np.ndarray) -> np.ndarray:
        """Return ``running_totals`` for all training rows as a single group."""
        if len(row_stats) >= _MIN_ROWS_FOR_GRIDS:
            return self._on_grids((indices for _, indices in self._grids), 1, row_stats)
        return self.running_totals(
            np.arange(len(row_stats)), np.zeros(len(row_stats), np.intp), 1, row_stats
        )


def _best_splits(
    bins: _FeatureBins,
    cum_hist: np.ndarray,
    node_stats: np.ndarray,
    trees: TreeSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best bin to split after and its gain (squared-error reduction). Ties go to the first bin."""
    min_rows = max(1, trees.min_leaf_rows)
    n_rows = node_stats.imag[:, None]
    splittable = np.flatnonzero(n_rows >= 2 * min_rows)
    is_sampled = np.zeros((len(cum_hist), bins.n_inputs), bool)
    shuffled = rng.permuted(
        np.arange(bins.n_inputs)[None].repeat(len(splittable), axis=0), axis=1
    )
    is_sampled[
        splittable[:, None], shuffled[:, : math.ceil(trees.input_share * bins.n_inputs)]
    ] = True
    left_counts = cum_hist.imag.copy()
    count_products = left_counts * (n_rows - left_counts)
    is_allowed = is_sampled.take(bins.features, axis=1) & (
        count_products >= min_rows * (n_rows - min_rows)
    )
    means = node_stats.real[:, None] / np.maximum(n_rows, 1)
    gains = (cum_hist.real - left_counts * means) ** 2 / np.where(
        is_allowed, count_products, np.inf
    )
    max_gains = gains.max(axis=1)
    return (gains >= max_gains[:, None] * (1 - _EPSILON)).argmax(
        axis=1
    ), max_gains * node_stats.imag


def _grow_tree(
    bins: _FeatureBins,
    targets: np.ndarray,
    weight: float,
    trees: TreeSettings,
    rng: np.random.Generator,
) -> tuple[list[tuple], np.ndarray]:
    """Grow one tree level by level and return its nodes and its prediction for every row.

    Each sampled row is encoded as ``target + 1j``, so one sum gives both the target total and the row count. Only the
    smaller child's rows are aggregated and moved to a new slot; its sibling is derived by histogram subtraction.
    """
    row_stats = targets + 1j
    row_stats[np.flatnonzero(rng.random(len(targets)) >= trees.row_share)] = 0
    node_stats = row_stats.sum(keepdims=True)
    cum_hist = bins.root_totals(row_stats)
    node_masks = bins.rows_up_to[-1:]
    nodes = []
    slots = np.zeros(1, np.intp)
    row_to_slot = np.zeros(bins.n_rows, np.intp)
    outputs = np.empty(1)
    for remaining_depth in range(trees.max_depth, -1, -1):
        offset, values = (
            len(nodes),
            (weight * node_stats.real / np.maximum(node_stats.imag, 1)).tolist(),
        )
        nodes += [
            (node, -1, 0.0, -1, -1, value, 0.0)
            for node, value in enumerate(values, offset)
        ]
        outputs[slots] = values
        if not remaining_depth:
            break
        best_bins, gains = _best_splits(bins, cum_hist, node_stats, trees, rng)
        if not len(parents := np.flatnonzero(gains > _EPSILON)):
            break
        best_bins = best_bins[parents]
        split_ids = np.arange(len(parents))
        splits = (
            parents,
            bins.features[best_bins],
            bins.thresholds[best_bins],
            len(nodes) + 2 * split_ids,
            gains[parents],
        )
        for i, feature, threshold, left, gain in zip(
            *(column.tolist() for column in splits), strict=True
        ):
            nodes[offset + i] = (
                offset + i,
                feature,
                threshold,
                left,
                left + 1,
                values[i],
                gain,
            )

        left_stats = cum_hist[parents, best_bins]
        node_stats = np.column_stack(
            [left_stats, node_stats[parents] - left_stats]
        ).ravel()
        is_right_smaller = node_stats[1::2].imag < left_stats.imag
        child_order = (
            split_ids[:, None]
            + len(parents) * (is_right_smaller[:, None] ^ [False, True])
        ).ravel()
        node_masks = node_masks[parents]
        smaller_masks = node_masks & (
            bins.rows_up_to[best_bins] ^ (is_right_smaller[:, None] * np.uint8(255))
        )
        rows = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(smaller_masks)).view(bool)
        )
        slot_to_split = np.empty(len(outputs), np.intp)
        slot_to_split[slots[parents]] = split_ids
        groups = slot_to_split.take(row_to_slot.take(rows))
        row_to_slot[rows] = len(outputs) + groups
        slots = np.concatenate([len(outputs) + split_ids, slots[parents]])[child_order]
        outputs = np.concatenate([outputs, np.empty(len(parents))])
        if remaining_depth > 1:
            smaller_hist = bins.running_totals(rows, groups, len(parents), row_stats)
            cum_hist = np.concatenate([smaller_hist, cum_hist[parents] - smaller_hist])[
                child_order
            ]
            node_masks = np.concatenate([smaller_masks, node_masks ^ smaller_masks])[
                child_order
            ]
    return nodes, outputs.take(row_to_slot)


def fit_ensemble(
    inputs: np.ndarray,
    labels: np.ndarray,
    trees: TreeSettings,
    seed: int,
    thresholds: list | None = None,
) -> tuple[list[tuple], np.ndarray]:
    """Fit on the first ``len(labels)`` rows of ``inputs`` (feature, row); return nodes and predictions for all rows.

    If ``thresholds`` is given, ``inputs`` must hold the matching bin codes from ``bin_features``.
    """
    bins = _FeatureBins(inputs, len(labels), trees.max_bins, thresholds)
    rng = np.random.default_rng(seed % 2**64)
    nodes, predictions = [], np.zeros(inputs.shape[1])
    for tree in range(trees.max_trees):
        targets, weight = (
            (2 * (labels - predictions[: len(labels)]), trees.learning_rate)
            if tree
            else (labels, 1.0)
        )
        tree_nodes, outputs = _grow_tree(bins, targets, weight, trees, rng)
        nodes += [(tree, *node) for node in tree_nodes]
        predictions += outputs
    return nodes, predictions


def flatten_ensembles(ensembles: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Flatten per-ensemble node lists into lookup arrays in which leaves point to themselves.

    ``roots`` has one row per ensemble. Shorter rows are padded with the index of an appended zero-valued sentinel leaf.
    """
    node_lists = ensembles.combine_chunks()
    flat = node_lists.flatten()
    ensemble = node_lists.value_parent_indices().to_numpy()
    sentinel = {
        "tree": 0,
        "node": 0,
        "feature": -1,
        "threshold": 0,
        "left": 0,
        "right": 0,
        "value": 0,
    }
    nodes = {
        name: np.append(flat.field(name).to_numpy(), value)
        for name, value in sentinel.items()
    }
    node_idx = np.arange(len(flat) + 1)
    root_idx = np.flatnonzero(nodes["node"][:-1] == 0)
    roots = np.full((len(node_lists), nodes["tree"].max() + 1), len(flat))
    roots[ensemble[root_idx], nodes["tree"][root_idx]] = root_idx
    children = [
        np.where(nodes["feature"] < 0, 0, nodes[side] - nodes["node"]) + node_idx
        for side in ("right", "left")
    ]
    node_fields = {name: nodes[name] for name in ("feature", "threshold", "value")}
    return {
        "roots": roots,
        "children": np.column_stack(children).ravel(),
        **node_fields,
    }


def predict(
    arrays: dict[str, np.ndarray], ensemble: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Predict each row of ``inputs`` with its assigned ensemble."""
    predictions = np.empty(len(inputs))
    row_order = ensemble.argsort(kind="stable")
    for start in range(0, len(inputs), _ROWS_WALKED):
        rows = row_order[start : start + _ROWS_WALKED]
        flat_inputs = inputs[rows].ravel()
        row_offsets = np.arange(len(rows))[:, None] * inputs.shape[1]
        node_idx = arrays["roots"][ensemble[rows]]
        while (split_features := arrays["feature"].take(node_idx)).max() >= 0:
            goes_left = flat_inputs.take(row_offsets + split_features) <= arrays[
                "threshold"
            ].take(node_idx)
            node_idx = arrays["children"].take(node_idx + node_idx + goes_left)
        predictions[rows] = arrays["value"].take(node_idx).sum(axis=1)
    return predictions


def splits_passed(
    arrays: dict[str, np.ndarray], ensemble: int, inputs: np.ndarray
) -> np.ndarray:
    """Count, per feature, the ensemble's split nodes that at least one row reaches.

    Each node's rows are stored as a bitset. Split conditions shared by nodes at the same depth are evaluated once.
    """
    features = arrays["feature"]
    visited = [np.empty(0, int)]
    for start in range(0, len(inputs), _ROWS_IN_A_SET):
        columns = np.ascontiguousarray(inputs[start : start + _ROWS_IN_A_SET].T)
        nodes = arrays["roots"][ensemble]
        masks = np.packbits(np.ones((len(nodes), columns.shape[1]), bool), axis=1)
        while (is_active := (features[nodes] >= 0) & masks.any(axis=1)).any():
            nodes, masks = nodes[is_active], masks[is_active]
            visited.append(nodes)
            splits, split_idx = np.unique(
                features[nodes] + 1j * arrays["threshold"][nodes], return_inverse=True
            )
            left = (
                masks
                & np.packbits(
                    columns[splits.real.astype(int)] <= splits.imag[:, None], axis=1
                )[split_idx]
            )
            nodes = arrays["children"][np.append(2 * nodes, 2 * nodes + 1)]
            masks = np.concatenate([masks ^ left, left])
    return np.bincount(
        features[np.unique(np.concatenate(visited))], minlength=inputs.shape[1]
    )


def count_splits_by_series(
    nodes: list[tuple], codes: np.ndarray, thresholds: list, owners: np.ndarray
) -> np.ndarray:
    """Compute ``splits_passed`` (series, feature) for a whole pool, from the binned rows given to ``fit_ensemble``.

    ``owners`` holds each row's series index. Each series' rows are repeated to fill whole 64-bit words of a bitset, so
    a single traversal covers all series.
    """
    lengths = np.bincount(owners)
    n_words = -(-lengths // 64)
    rows_by_series = np.split(owners.argsort(kind="stable"), lengths.cumsum()[:-1])
    rows = np.concatenate(list(map(np.resize, rows_by_series, 64 * n_words)))
    codes, word_offsets = codes.take(rows, axis=1), n_words.cumsum() - n_words

    @cache
    def get_left_mask(feature: int, threshold: float) -> np.ndarray:
        return np.packbits(
            codes[feature] <= bisect_left(thresholds[feature], threshold)
        ).view(np.uint64)

    counts = np.zeros((len(codes), len(lengths)), int)
    root_mask = ~np.zeros(n_words.sum(), np.uint64)
    pending = {}
    for _, node, feature, threshold, left, right, *_ in nodes:
        node_mask = pending.pop(node) if node else root_mask
        if feature >= 0:
            counts[feature] += np.bitwise_or.reduceat(node_mask, word_offsets) > 0
            pending[left] = node_mask & get_left_mask(feature, threshold)
            pending[right] = node_mask ^ pending[left]
    return counts.T
