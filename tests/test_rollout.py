"""Tests that a rollout prepares and copies only the data its model needs."""

from __future__ import annotations

import pyarrow as pa

from storecast.models import rollout


def test_predictor_receives_only_requested_known_days(spark):
    days_df = spark.range(-2, 4).selectExpr(
        "1L as store_id",
        "'none' as scenario",
        "int(id) as step",
        "date_from_unix_date(int(id)) as sale_date",
        "if(id < 1, double(id), null) as log_sales",
        "10 * int(id) as promo",
    )
    runs_df = rollout.pack_runs(days_df, "scenario", ["promo"])
    input_shapes = set()

    def predict(runs, sales, known_features):
        input_shapes.add((sales.shape, known_features.shape))
        return sales[:, -1] + known_features[:, -1, 0]

    (batch,) = runs_df.toArrow().combine_chunks().to_batches()
    forecasts = rollout.rollout_batch(
        batch,
        rollout.path_schema(runs_df),
        predict,
        n_inputs=1,
        lead_in=3,
        known_days=1,
    )
    assert forecasts["pred_logs"].equals(pa.array([[10.0, 30.0, 60.0]]))
    assert input_shapes == {((1, 3), (1, 1, 1))}


def test_holdout_modes_share_packed_row_and_only_one_step_includes_test_sales(history):
    runs_df = rollout.holdout_runs(history, 3, ["promo", "month"]).filter(
        "store_id = 1"
    )
    plan = runs_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
    days = (
        history.days.filter("store_id = 1 and day_index >= split_idx - 3")
        .orderBy("sale_date")
        .collect()
    )
    one_step, recursive = runs_df.orderBy("mode").collect()
    assert (
        one_step.known
        == recursive.known
        == [value for day in days for value in (day.promo, day.sale_date.month)]
    )
    assert one_step.log_sales == [day.log_sales for day in days]
    assert recursive.log_sales == [
        day.log_sales if day.is_train else None for day in days
    ]
