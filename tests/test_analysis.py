"""Tests for diagnostics, metrics, intervals and approximate quantiles against NumPy and hand-computed values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storecast.config import MODELS
from storecast.functions.measures import QUANTILES
from storecast.operators import evaluation, forecasts, insights
from storecast.queries import benchmarks
from storecast.queries.chain import RetailChain
from tests.samples import MONDAY, make_panel_df


def test_box_plot_excludes_outlier_from_whiskers(spark):
    stats = insights.compute_promo_distribution(
        make_panel_df(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100])
    ).first()
    assert (
        stats.q1,
        stats.median,
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.n_outliers,
    ) == (3, 5, 7, 1, 8, 1)


def score(spark, actual, predicted, residual=0.0, naive_mae=7.0):
    constant_columns = {
        "store_id": 1,
        "model": "m",
        "mode": "one_step",
        "split_idx": 14,
        "sale_date": MONDAY,
    }
    columns = {
        "actual_sales": actual,
        "predicted_sales": predicted,
        "residual": residual,
        "naive_mae": naive_mae,
    }
    return evaluation.build_scorecard(
        spark.createDataFrame(pd.DataFrame(constant_columns | columns))
    )


def test_error_metrics_match_hand_computed_values(spark):
    row = score(spark, [100, 0, 200, 400], [110.0, 10.0, 180.0, 400.0]).first()
    assert (row.mae, row.rmse, row.mape, row.mase) == pytest.approx(
        (10, 12.247449, 6.666667, 1.428571)
    )


def test_relative_metrics_are_null_when_denominator_is_zero(spark):
    row = score(spark, [0, 0], [1.0, 2.0], naive_mae=0.0).first()
    assert (row.mape, row.mase) == (None, None)


def test_prediction_intervals_use_interpolated_residual_quantiles(spark):
    scores_df = score(spark, [1] * 5, 1.0, [-0.2, -0.1, 0, 0.1, 0.3])
    forecast_df = scores_df.withColumns(
        {"last_date": F.lit(MONDAY), "pred_logs": F.lit([math.log(100)])}
    )
    row = forecasts.explode_with_intervals(forecast_df).first()
    assert [row[name] for name in QUANTILES] == pytest.approx(
        [-0.19, -0.16, 0.22, 0.28]
    )
    values = row.lower_95, row.lower_80, row.predicted_sales, row.upper_80, row.upper_95
    assert values == pytest.approx((81.6959, 84.2144, 99, 123.6077, 131.3130), abs=1e-4)


def test_best_model_breaks_ties_by_preference_order(spark):
    errors = [
        (1, "gbt", 5.0),
        (1, "sequence", 5.0),
        (1, "sarima", 5.0),
        (2, "gbt", 5.0),
        (2, "sequence", 5.0),
    ]
    errors += [(2, "sarima", None), (3, "sarima", math.inf), (3, "gbt", 9.0)]
    scores_df = evaluation.with_best_model(
        spark.createDataFrame(errors, "store_id long, model string, rmse double"),
        MODELS,
    )
    assert dict(scores_df.where("is_best").select("store_id", "model").collect()) == {
        1: "sarima",
        2: "sequence",
        3: "gbt",
    }


def assert_within_rank_error(estimate, values, probability, rank_error):
    sorted_values, n = np.sort(values), len(values)
    low = math.floor((probability - rank_error) * n)
    high = math.ceil((probability + rank_error) * n) + 1
    assert (
        sorted_values[max(low, 1) - 1] - 1e-6
        <= estimate
        <= sorted_values[min(high, n) - 1] + 1e-6
    )


@pytest.fixture(scope="module")
def chain(spark, data_root):
    return RetailChain(spark, str(data_root / "sf0.01"))


def test_pooled_residual_quantiles_are_within_rank_error(spark, chain):
    residuals = (
        chain.benchmarks()
        .predictions()
        .toArrow()
        .to_pandas()
        .groupby(["model", "mode"])
        .residual
    )
    rows = benchmarks.approx_residual_quantiles(spark, chain.folder).collect()
    assert len(rows) == 16
    for row in rows:
        values = residuals.get_group((row.model, row.mode))
        assert row.n_residuals == len(values)
        assert_within_rank_error(row.estimate, values, row.probability, 0.001)
