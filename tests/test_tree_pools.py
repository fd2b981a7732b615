"""Tests for training gradient-boosted trees per store pool: Spark job count, row coverage and MLlib parity."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from storecast import runtime
from storecast.config import TreeSettings
from storecast.models import boosting, tree_arrays, trees
from storecast.models.suite import predict_holdout
from storecast.models.trees import TreeModels
from storecast.operators.features import tree_feature_names
from storecast.operators.panel import get_date_ranges
from storecast.operators.splits import build_expanding_folds, fold_bounds
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def pooled(history):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "ROWS_PER_POOL", 400)
        return TreeModels.tuned(history)


def test_fit_runs_fewer_spark_jobs_than_trees(spark, history):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "thirty trees")
    try:
        models = TreeModels.fit(
            replace(
                history,
                settings=replace(history.settings, trees=TreeSettings(max_trees=30)),
            )
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup("thirty trees"))
        < models.ensembles.first().n_trees
        == 30
    )


def test_trees_match_mllib_without_subsampling(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, [2, 7, 12, 40, 40], (1500, 5)).astype(float)
    labels = (
        features[:, 0] * np.sin(features[:, 1])
        + features[:, 2] * features[:, 3] / 200
        + rng.normal(0, 0.3, 1500)
    )
    df = spark.createDataFrame(
        zip(labels.tolist(), map(Vectors.dense, features), strict=True),
        ["label", "features"],
    )
    mllib_model = GBTRegressor(
        maxIter=6, stepSize=0.05, maxDepth=4, maxBins=64, minInstancesPerNode=20
    ).fit(df.limit(1200))
    expected = [row.prediction for row in mllib_model.transform(df).collect()]

    settings = TreeSettings(max_trees=6, max_depth=4, row_share=1, input_share=1)
    nodes, predictions = tree_arrays.fit_ensemble(
        features.T, labels[:1200], settings, seed=0
    )
    arrays = tree_arrays.flatten_ensembles(
        pa.chunked_array([[nodes]], pa.list_(tree_arrays.NODE_TYPE))
    )
    np.testing.assert_allclose(predictions, expected, atol=1e-9)
    np.testing.assert_allclose(
        tree_arrays.predict(arrays, np.zeros(1500, int), features), expected, atol=1e-9
    )


def test_tuning_covers_all_rows_and_applies_best_params_to_all_pools(history, pooled):
    fold_counts_df = (
        build_expanding_folds(get_date_ranges(history.days), history.settings)
        .groupBy("fold")
        .sum("n_train", "n_validation")
    )
    assert set(
        pooled.trials.select("fold", "n_train", "n_validation").collect()
    ) == set(fold_counts_df.collect())
    best_params = (
        pooled.trials.where("is_best").select("learning_rate", "max_depth").first()
    )
    ensembles = pooled.ensembles.select(
        "learning_rate", "max_depth", "n_trees"
    ).collect()
    assert len(ensembles) > 1
    assert set(ensembles) == {(*best_params, history.settings.trees.max_trees)}


def test_pool_predictions_match_standalone_fit_on_same_stores(history, pooled):
    pool_stores_df = pooled.table.where(
        pooled.table.model_id == pooled.table.where("store_id = 1").first().model_id
    )
    days_df = history.days.where(
        history.days.store_id.isin([row.store_id for row in pool_stores_df.collect()])
    )
    pool_history = replace(history, days=days_df, settings=pooled.settings)
    expected = predict_holdout(pool_history, TreeModels.fit(pool_history)).toArrow()
    assert_same_rows(predict_holdout(pool_history, pooled).toArrow(), expected)


def test_feature_importance_counts_splits_across_all_pools(pooled):
    ranking = pooled.importance().collect()
    n_splits = sum(
        node.feature >= 0
        for ensemble in pooled.ensembles.collect()
        for node in ensemble.nodes
    )
    assert (len(ranking), sum(row.splits for row in ranking)) == (31, n_splits)


def test_ensembles_above_broadcast_limit_give_same_results_without_collect(
    history, pooled, monkeypatch
):
    def compute_results():
        store_history = replace(history, days=history.days.where("store_id = 1"))
        result_dfs = (
            pooled.backtest(history),
            pooled.backtest(store_history),
            pooled.series_importance(history),
        )
        return [sorted(df.collect()) for df in result_dfs]

    expected = compute_results()
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 1)
    monkeypatch.delattr(trees, "_lookup_arrays")
    assert compute_results() == expected


@pytest.mark.parametrize("limit", [1, trees.MAX_BROADCAST_NODES])
def test_series_importance_after_fit_matches_saved_models_without_rebuilding_matrix(
    history, pooled, monkeypatch, limit
):
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", limit)
    expected = (
        TreeModels(pooled.table, pooled.settings, pooled.ensembles)
        .series_importance(history)
        .toArrow()
    )
    monkeypatch.delattr(boosting, "centred_matrix")
    assert_same_rows(pooled.series_importance(history).toArrow(), expected)


def test_pooled_split_counts_match_per_series_traversal(grown):
    features, (_, nodes), _, arrays = grown
    series_ids = np.repeat(np.arange(5), [1, 63, 64, 65, 4807])[
        features[:, 1].argsort().argsort()
    ]
    binned = tree_arrays.bin_features(
        features.T, len(features), TreeSettings().max_bins
    )
    expected = [
        tree_arrays.splits_passed(arrays, 1, features[series_ids == series_id])
        for series_id in range(5)
    ]
    np.testing.assert_array_equal(
        tree_arrays.count_splits_by_series(nodes, *binned, series_ids), expected
    )


def test_paired_and_single_feature_histograms_produce_same_trees(monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(7, 20_000))
    labels = (np.sin(features).sum(axis=0) + rng.normal(size=20_000))[:18_000]
    settings = TreeSettings(max_trees=5)
    assert (
        len(tree_arrays._FeatureBins(features, len(labels), settings.max_bins)._grids)
        == 4
    )
    paired_result = tree_arrays.fit_ensemble(features, labels, settings, seed=0)
    monkeypatch.setattr(tree_arrays, "_MIN_ROWS_FOR_GRIDS", 20_000)
    for actual, expected in zip(
        paired_result,
        tree_arrays.fit_ensemble(features, labels, settings, seed=0),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize(
    ("fit", "n_copies"), [(TreeModels.fit, 0), (TreeModels.tuned, 1)]
)
def test_training_examples_are_materialized_only_for_multiple_fits(
    history, monkeypatch, fit, n_copies
):
    original_write = runtime._written
    written_columns = []
    monkeypatch.setattr(
        runtime,
        "_written",
        lambda df, path: written_columns.extend(df.columns) or original_write(df, path),
    )
    fit(history)
    assert written_columns.count("matrix") == n_copies


@pytest.fixture(scope="module")
def grown():
    """Fit two ensembles and return the feature matrix, nodes, predictions and lookup arrays."""
    features = np.random.default_rng(0).normal(size=(5000, 4))
    settings = TreeSettings(max_trees=50)
    nodes, predictions = zip(
        *(
            tree_arrays.fit_ensemble(features.T, features[:, i] ** 2, settings, i)
            for i in (0, 1)
        ),
        strict=True,
    )
    return (
        features,
        nodes,
        predictions,
        tree_arrays.flatten_ensembles(
            pa.chunked_array([nodes], pa.list_(tree_arrays.NODE_TYPE))
        ),
    )


def test_predict_with_mixed_ensembles_has_low_peak_memory(grown):
    features, _, expected, arrays = grown
    ensemble_ids = np.arange(len(features)) % 2
    tracemalloc.start()
    try:
        predictions = tree_arrays.predict(arrays, ensemble_ids, features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        predictions, np.choose(ensemble_ids, expected), atol=1e-9
    )
    assert peak_bytes < 1 << 20


@pytest.mark.parametrize("n_rows", [0, 1, 13, 2500])
def test_bitset_split_counts_match_row_by_row_traversal(grown, n_rows):
    features, (_, nodes), _, arrays = grown
    rows = features[features[:, 1].argsort()][:n_rows]
    nodes_by_id = {node[:2]: node[2:6] for node in nodes}
    visited_splits = {}
    for row, tree in product(rows.tolist(), range(50)):
        node = 0
        while nodes_by_id[tree, node][0] >= 0:
            feature, threshold, left, right = nodes_by_id[tree, node]
            visited_splits[tree, node] = feature
            node = left if row[feature] <= threshold else right
    assert tree_arrays.splits_passed(arrays, 1, rows).tolist() == [
        [*visited_splits.values()].count(i) for i in range(4)
    ]


def test_split_search_runs_once_per_level_regardless_of_node_count(monkeypatch):
    features = np.random.default_rng(0).normal(size=(3001, 4))
    settings = TreeSettings(max_trees=3, max_depth=9)
    original_best_splits = tree_arrays._best_splits
    calls = []
    monkeypatch.setattr(
        tree_arrays,
        "_best_splits",
        lambda *args: calls.append(args) or original_best_splits(*args),
    )
    nodes, predictions = tree_arrays.fit_ensemble(
        features.T, features[:2500].sum(axis=1), settings, seed=0
    )
    assert len(calls) <= 3 * 9 < len(nodes) / 10
    arrays = tree_arrays.flatten_ensembles(
        pa.chunked_array([[nodes]], pa.list_(tree_arrays.NODE_TYPE))
    )
    np.testing.assert_allclose(
        predictions,
        tree_arrays.predict(arrays, np.zeros(len(features), int), features),
        atol=1e-9,
    )


def test_fold_uses_one_byte_per_feature_value_and_matches_raw_feature_score(history):
    levels_df = boosting.series_levels(history)
    settings = history.settings
    fold_examples = boosting.training_examples(
        history, levels_df, lambda df: runtime.materialize(df, "examples")
    ).fold(0)
    validation_start, validation_end = fold_bounds(0, settings)
    df = boosting.centred_matrix(history.days.where("is_train"), levels_df, history)
    df = df.where(df.day_index < validation_end).withColumn(
        "is_scored", df.day_index >= validation_start
    )
    df = df.orderBy("is_scored", "store_id", "day_index").toPandas()
    features = df[tree_feature_names(settings)].to_numpy(float).T
    labels = df.label[~df.is_scored].to_numpy()
    assert len(fold_examples.packed.first().matrix.codes) == features.size
    residuals = (
        df.label
        - tree_arrays.fit_ensemble(features, labels, settings.trees, settings.seed)[1]
    )[df.is_scored]
    assert boosting.boost(
        fold_examples, settings
    ).pools.first().absolute_error == pytest.approx(residuals.abs().sum(), rel=1e-12)
