"""Tests for the gradient-boosted tree, ridge and recurrent models: fitting, rollouts and data leakage."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from storecast.config import NetworkSettings, TreeSettings
from storecast.models import boosting, recurrent, ridge, trees
from storecast.models.family import cached_history
from storecast.models.sequence import SequenceModels
from storecast.models.suite import ModelSuite, predict_holdout
from storecast.models.trees import TreeModels
from storecast.operators import evaluation, windows
from storecast.operators.features import tree_feature_names, with_known_features
from storecast.operators.future import build_forecast_specs
from storecast.operators.series import union_all
from storecast.plans.training import estimate_promo_impact
from storecast.runtime import materialize
from tests import samples
from tests.compare import assert_same_rows

REGULAR_STORES_FILTER = f"store_id in {samples.REGULAR_STORES}"


def fit_trees(history):
    """Fit 12 trees and return the TreeModels along with the underlying MLlib model."""
    original_boost, fitted_models = boosting.boost, []

    def boost_spy(examples, settings):
        fitted_models.append(original_boost(examples, settings))
        return fitted_models[0]

    settings = replace(history.settings, trees=TreeSettings(max_trees=12))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "boost", boost_spy)
        return TreeModels.fit(replace(history, settings=settings)), fitted_models[0]


def predict_with_mllib(models, mllib_model, days_df, history):
    """Return MLlib predictions for the regular stores' test days, using features built in Spark."""
    features_df = boosting.centred_matrix(days_df, models.table, history).filter(
        f"not is_train and {REGULAR_STORES_FILTER}"
    )
    scored_df = mllib_model.transform(
        features_df.withColumn(
            "features", array_to_vector(F.array(*tree_feature_names()))
        )
    )
    return scored_df.selectExpr(
        "store_id", "sale_date", "prediction + level as pred_log"
    ).toArrow()


@pytest.fixture(scope="module")
def boosted(history):
    return fit_trees(history)


@pytest.fixture(scope="module")
def families(history, boosted):
    recurrent_history = replace(
        history, settings=replace(history.settings, sequence_form="recurrent")
    )
    return {
        "gbt": boosted[0],
        "ridge": SequenceModels.fit(history),
        "recurrent": SequenceModels.fit(recurrent_history),
    }


@pytest.fixture(scope="module")
def predictions(history, families):
    prediction_dfs = (
        predict_holdout(history, models).withColumn("model", F.lit(name))
        for name, models in families.items()
    )
    return materialize(union_all(prediction_dfs), "predictions")


def replace_actuals_with_predictions(days_df, predictions_df, model):
    """Replace log sales in the test period with the model's recursive predictions."""
    recursive_df = predictions_df.filter(
        f"model = '{model}' and mode = 'recursive'"
    ).select("store_id", "sale_date", "pred_log")
    joined_df = days_df.join(recursive_df, ["store_id", "sale_date"], "left")
    return joined_df.withColumn("log_sales", F.coalesce("pred_log", "log_sales")).drop(
        "pred_log"
    )


def of(predictions_df, model, mode):
    return predictions_df.filter(f"model = '{model}' and mode = '{mode}'").select(
        "store_id", "sale_date", "pred_log"
    )


@pytest.mark.parametrize("mode", ["one_step", "recursive"])
def test_tree_rollout_matches_mllib_on_spark_features(
    history, boosted, predictions, mode
):
    days_df = (
        history.days
        if mode == "one_step"
        else replace_actuals_with_predictions(history.days, predictions, "gbt")
    )
    assert_same_rows(
        of(predictions, "gbt", mode).filter(REGULAR_STORES_FILTER).toArrow(),
        predict_with_mllib(*boosted, days_df, history),
    )


def test_recursive_tree_forecast_distinguishes_sunday_closures_from_low_sales(planted):
    is_closed = "weekday(sale_date) = 6 and store_id <= 3"
    closure_cols = {
        name: F.expr(f"if({is_closed}, 0, {name})") for name in ("sales", "log_sales")
    }
    with cached_history(
        planted.panel().filter(REGULAR_STORES_FILTER).withColumns(closure_cols),
        planted.stores(),
    ) as history:
        models, mllib_model = fit_trees(history)
        predictions_df = materialize(predict_holdout(history, models), "predictions")
        expected = predict_with_mllib(
            models,
            mllib_model,
            replace_actuals_with_predictions(history.days, predictions_df, "gbt"),
            history,
        )
    assert_same_rows(of(predictions_df, "gbt", "recursive").toArrow(), expected)
    assert predictions_df.filter(f"({is_closed}) != (predicted_sales < 10)").isEmpty()


@pytest.mark.parametrize("mode", ["one_step", "recursive"])
def test_sequence_rollout_matches_weights_applied_to_exported_windows(
    history, families, predictions, mode
):
    models_df = families["ridge"].table
    days_df = (
        history.days
        if mode == "one_step"
        else replace_actuals_with_predictions(history.days, predictions, "ridge")
    )
    windows_df = windows.build_lookback_windows(
        windows.standardize(with_known_features(days_df, history.stores), models_df)
    )
    predicted_df = families["ridge"].with_scaled_predictions(
        of(predictions, "ridge", mode)
    )
    rows = (
        windows_df.join(predicted_df, ["store_id", "sale_date"])
        .join(models_df, "store_id")
        .collect()
    )
    assert len(rows) == history.days.filter("not is_train").count()
    for row in rows:
        intercept, *coefficients = row.weights
        assert row.pred_scaled == pytest.approx(
            intercept + np.ravel(row.window) @ coefficients, abs=1e-9
        )
        assert row.pred_log == pytest.approx(
            row.pred_scaled * row.deviations[-1] + row.means[-1], abs=1e-9
        )


def test_ridge_extrapolates_trend_beyond_training_range(planted):
    trending_df = (
        planted.panel()
        .filter("store_id = 1")
        .withColumn("log_sales", 7 + 0.002 * F.col("day_index"))
    )
    with cached_history(trending_df, planted.stores()) as history:
        train_max = history.days.filter("is_train").agg(F.max("log_sales")).first()[0]
        rows = (
            predict_holdout(history, SequenceModels.fit(history))
            .filter("mode = 'one_step'")
            .collect()
        )
    assert min(row.pred_log for row in rows if row.step > 30) > train_max
    assert max(abs(row.residual) for row in rows) < 0.07


def test_one_year_ridge_forecast_stays_near_mean_even_with_short_history(
    history, families
):
    models = families["ridge"]
    forecasts = (
        models.forecast(history, build_forecast_specs(history.origins, 365))
        .join(models.table, "store_id")
        .collect()
    )
    assert samples.BARELY_READY_STORE in {forecast.store_id for forecast in forecasts}
    assert all(
        np.abs(np.array(forecast.pred_logs) - forecast.means[-1]).max() < 2
        for forecast in forecasts
    )


@pytest.mark.parametrize(
    ("model", "predict"), [("ridge", ridge.predict), ("recurrent", recurrent.predict)]
)
def test_validation_mse_is_computed_from_stored_weights(
    history, families, model, predict
):
    models = families[model]
    scaled_df = windows.standardize(
        with_known_features(history.days.filter("store_id = 1"), history.stores),
        models.table,
    )
    examples = (
        windows.build_lookback_windows(scaled_df)
        .filter("stage = 'validation'")
        .collect()
    )
    model_row = models.table.filter("store_id = 1").first()
    weights = np.tile(model_row.weights, (len(examples), 1))
    outputs = predict(
        weights, np.array([row.window for row in examples]), models.settings
    )
    assert model_row.n_validation == len(examples)
    assert model_row.validation_mse == pytest.approx(
        np.mean((outputs - [row.target for row in examples]) ** 2), rel=1e-4
    )


def test_all_model_families_beat_seasonal_naive_baseline(predictions):
    scores = (
        evaluation.build_scorecard(predictions.filter(REGULAR_STORES_FILTER))
        .groupBy("model", "mode")
        .avg("mase")
        .collect()
    )
    assert len(scores) == 6
    assert max(mase for _, _, mase in scores) < 0.8


def test_one_step_and_recursive_predictions_match_on_first_test_day(predictions):
    first_step_groups = predictions.filter("step = 1").groupBy("store_id", "model")
    spreads = first_step_groups.agg(F.max("pred_log") - F.min("pred_log")).collect()
    assert len(spreads) == 3 * len(samples.READY_STORES)
    assert max(spread for _, _, spread in spreads) < 1e-9


def test_holdout_sales_do_not_leak_into_training_or_recursive_predictions(
    planted, history
):
    def fit_and_predict_recursive(input_history):
        recursive_df = predict_holdout(
            input_history, *ModelSuite.fit(input_history)
        ).filter("mode = 'recursive'")
        return recursive_df.select("store_id", "model", "step", "pred_log").toArrow()

    perturbed_cols = {
        name: F.expr(f"if(day_index < floor(0.8 * n_days), {name}, 3)")
        for name in ("sales", "log_sales")
    }
    with cached_history(
        planted.panel().withColumns(perturbed_cols), planted.stores(), history.settings
    ) as perturbed_history:
        assert_same_rows(
            fit_and_predict_recursive(perturbed_history),
            fit_and_predict_recursive(history),
        )


def test_trees_recover_synthetic_promo_lift(history, boosted):
    models, _ = boosted
    lifts = [
        row.lift_pct
        for row in estimate_promo_impact(history, models)
        .filter(REGULAR_STORES_FILTER)
        .collect()
    ]
    assert lifts == pytest.approx(
        [100 * (samples.PROMO_FACTOR - 1)] * len(samples.REGULAR_STORES), abs=3
    )


def test_feature_importance_matches_mllib_split_counts(boosted):
    models, mllib_model = boosted
    ranking = models.importance().orderBy("importance_rank").collect()
    split_counts = {
        name: mllib_model.toDebugString.count(f"If (feature {i} ")
        for i, name in enumerate(tree_feature_names())
    }
    assert [(row.feature, row.splits) for row in ranking] == sorted(
        split_counts.items(), key=lambda item: (-item[1], item[0])
    )
    assert (ranking[0].relative_importance, sum(row.is_top for row in ranking)) == (
        1,
        20,
    )
    assert split_counts["holiday_a"] == 0 < split_counts["promo"]


def test_tuning_trials_and_final_fit_train_max_trees(history, monkeypatch):
    original_boost, tree_counts = boosting.boost, []

    def boost_spy(examples, settings):
        tree_counts.append((model := original_boost(examples, settings)).getNumTrees)
        return model

    monkeypatch.setattr(boosting, "boost", boost_spy)
    constant_history = replace(
        history, days=history.days.filter(f"store_id = {samples.CONSTANT_STORE}")
    )
    tuned_models = TreeModels.tuned(constant_history)
    assert tree_counts == [samples.FAST_SETTINGS.trees.max_trees] * (
        tuned_models.trials.count() + 1
    )
    assert (
        tuned_models.ensembles.first().n_trees == samples.FAST_SETTINGS.trees.max_trees
    )
    assert TreeSettings().max_trees == 200


def test_series_importance_counts_splits_visited_by_training_rows(history, boosted):
    models = boosted[0]
    feature_names = tree_feature_names()
    nodes = {(node.tree, node.node): node for node in models.ensembles.first().nodes}
    visited_splits = set()
    for row in boosting.centred_matrix(
        history.days.filter("is_train"), models.table, history
    ).collect():
        for node in (node for node in nodes.values() if node.node == 0):
            while node.feature >= 0:
                visited_splits.add((row.store_id, node))
                node = nodes[
                    node.tree,
                    (
                        node.left
                        if row[feature_names[node.feature]] <= node.threshold
                        else node.right
                    ),
                ]
    ranking = models.series_importance(history).collect()
    assert len(ranking) == len(feature_names) * len(samples.READY_STORES)
    expected = Counter(
        (store_id, feature_names[node.feature]) for store_id, node in visited_splits
    )
    assert {
        (row.store_id, row.feature): row.splits for row in ranking if row.splits
    } == expected


def test_each_store_uses_its_own_ensemble_regardless_of_broadcast_limit(
    history, boosted, workspace, monkeypatch
):
    old_models, _ = boosted
    new_models = TreeModels.fit(
        replace(history, days=history.days.filter("store_id = 2"))
    )
    old_models.save(workspace)
    new_models.save(workspace)
    specs_df = build_forecast_specs(history.origins, 10)
    expected = (
        old_models.forecast(history, specs_df.filter("store_id != 2"))
        .union(new_models.forecast(history, specs_df))
        .toArrow()
    )
    assert_same_rows(
        TreeModels.load(workspace).forecast(history, specs_df).toArrow(), expected
    )
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 1)
    assert_same_rows(
        TreeModels.load(workspace).forecast(history, specs_df).toArrow(), expected
    )


def test_saving_models_with_different_inputs_to_same_directory_raises(
    families, workspace
):
    models = families["ridge"]
    models.save(workspace)
    assert SequenceModels.load(workspace).settings == models.settings
    with pytest.raises(ValueError, match="new folder"):
        replace(models, settings=replace(models.settings, lookback=14)).save(workspace)


def test_network_early_stopping_respects_patience(families):
    network_settings = samples.FAST_SETTINGS.network
    for row in families["recurrent"].table.collect():
        assert row.n_epochs == min(
            network_settings.max_epochs, row.best_epoch + network_settings.patience
        )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = recurrent._layer_shapes(3, NetworkSettings(units=4, head_units=5))
    weights = rng.normal(0, 0.5, sum(n_rows * n_cols for n_rows, n_cols in shapes))
    inputs = rng.normal(size=(6, 3, 8))
    targets = rng.normal(size=8)
    dropout_masks = [1, (rng.random((6, 4, 8)) < 0.8) / 0.8]

    def compute_loss(params):
        return np.mean(
            (
                recurrent._forward(
                    recurrent._layer_matrices(params, shapes), inputs, dropout_masks
                )[0]
                - targets
            )
            ** 2
        )

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    gradient = recurrent._gradient(
        recurrent._layer_matrices(weights, shapes), inputs, targets, dropout_masks
    )
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)
