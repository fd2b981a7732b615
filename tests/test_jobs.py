"""End-to-end tests for training, publishing, serving and retraining in one workspace."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from storecast import Workspace, forecast_sales, train_and_forecast
from storecast.config import MODELS
from storecast.models import boosting, trees
from storecast.models.sarima import SarimaModels
from storecast.models.sequence import SequenceModels
from storecast.operators.cleaning import clean_reports
from storecast.operators.future import build_forecast_specs
from storecast.plans import catalog
from tests import samples
from tests.running import stopped_before_writing
from tests.samples import FAST_SETTINGS, READY_STORES, retrain_job

UNTUNED_SETTINGS = replace(
    FAST_SETTINGS, trees=replace(FAST_SETTINGS.trees, depth_grid=(3,))
)


def run_batch(chain, workspace):
    return train_and_forecast(
        chain.spark,
        chain.folder,
        workspace.root,
        settings=FAST_SETTINGS,
        run_id=workspace.run_id,
    )


def forbid_fitting(patch):
    def fail_on_fit(*args):
        raise AssertionError("a model was fitted")

    for target, name in (
        (boosting, "boost"),
        (SarimaModels, "fit"),
        (SequenceModels, "fit"),
    ):
        patch.setattr(target, name, fail_on_fit)


@pytest.fixture(scope="module")
def batch_run(spark, planted, tmp_path_factory):
    """Interrupt a batch run before it writes summaries, then resume it. The resumed run must not refit any model."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("trained")), "first")
    with stopped_before_writing("summaries"):
        run_batch(planted, workspace)
    with pytest.MonkeyPatch.context() as patch:
        forbid_fitting(patch)
        return workspace, run_batch(planted, workspace)


@pytest.fixture
def trained(batch_run, workspace):
    """Return a copy of the batch run's workspace that a test can safely modify."""
    shutil.copytree(batch_run[0].root, workspace.root)
    return workspace


def test_run_records_skipped_stores_quarantined_rows_and_diagnostics(batch_run):
    workspace, _ = batch_run
    not_ready_df = workspace.table("readiness").read().filter("status != 'ready'")
    assert not_ready_df.count() == 3
    assert workspace.table("quarantine").read().count() == 2
    assert len(list(Path(workspace.root, "diagnostics").iterdir())) == 8


def test_saved_gbt_ensemble_uses_best_hyperparameters(batch_run):
    workspace, _ = batch_run
    trials_df = workspace.table("models/gbt_trials").read()
    best_params = (
        trials_df.filter("is_best")
        .select("learning_rate", "max_depth")
        .distinct()
        .collect()
    )
    assert (
        best_params
        == workspace.table("models/gbt_ensembles")
        .read()
        .select("learning_rate", "max_depth")
        .collect()
    )
    assert workspace.table("feature_importance").read().count() == 31


def test_summaries_are_nested_json_and_corrupt_records_are_skipped(trained):
    folder = Path(catalog.summary_table(trained).live_folders()[-1])
    records = [
        json.loads(line)
        for file in folder.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    summary = next(record for record in records if record["store_id"] == 1)
    assert [
        len(summary[name]) for name in ("scores", "test_dates", "feature_importance")
    ] == [6, 58, 20]
    assert summary["insights"]["peak_dow"] == "Mon"
    # Synthetic corrupt records: truncated JSON, non-JSON text and missing fields.
    (folder / "damaged.json").write_text(
        '{"store_id": 1, "best_mo\nnot json\n{"store_id": 77}\n'
    )
    for file in Path(trained.root, "forecasts").rglob("*.csv"):
        file.write_text("The overview must not need this file.")
    overview = catalog.build_store_overview(trained).collect()
    assert sorted(row.store_id for row in overview) == list(READY_STORES)
    assert overview[0].forecasts == [
        f"{days}d_{model}"
        for days in FAST_SETTINGS.horizons
        for model in sorted(MODELS)
    ]


def test_forecast_sales_supports_custom_horizon_without_store_attributes(planted):
    sales_df = planted.reports().select(
        "store_id", "sale_date", "sales", "promo", "state_holiday", "school_holiday"
    )
    rows = forecast_sales(sales_df, horizon=3, settings=FAST_SETTINGS).collect()
    expected = [
        (store_id, step)
        for store_id in (*READY_STORES, samples.UNLISTED_STORE)
        for step in (1, 2, 3)
    ]
    assert sorted((row.store_id, row.step) for row in rows) == expected
    assert [
        row.predicted_sales for row in rows if row.store_id == samples.CONSTANT_STORE
    ] == pytest.approx([500] * 3)
