"""Workspace catalog: training summaries and published forecasts per store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.operators.series import series_keys, union_all
from storecast.operators.uploads import accepted
from storecast.sources.forecast_files import forecast_index, read_forecasts
from storecast.sources.table import Table
from storecast.sources.workspace import Workspace

# Dataset name for the retail chain's own reports.
CHAIN_DATASET = "demo"

_OUTCOME_COLUMNS = {"best_model": "string", "test_start": "date", "test_end": "date"}


def summary_table(workspace: Workspace) -> Table:
    """Return the JSON Lines table with one summary per trained series."""
    return workspace.table("summaries", "json")


def write_summaries(summaries: DataFrame, workspace: Workspace) -> None:
    """Upsert summaries by series key."""
    summary_table(workspace).upsert(summaries, series_keys(summaries))


def read_summaries(workspace: Workspace) -> DataFrame:
    """Read the summaries with the schema they were written with, skipping corrupt records."""
    summaries = summary_table(workspace).read()
    return summaries.dropna(subset=[*series_keys(summaries), "best_model"])


def read_best_forecasts(workspace: Workspace, horizon: int) -> DataFrame:
    """Read the published forecast of each series' best model for the scenario that repeats last week's promotions."""
    summaries = read_summaries(workspace)
    best_models = summaries.select(
        *series_keys(summaries), F.col("best_model").alias("model")
    )
    return (
        read_forecasts(workspace, horizon=horizon)
        .filter("scenario = 'repeat'")
        .join(best_models, best_models.columns)
    )


def build_store_overview(workspace: Workspace) -> DataFrame:
    """Return each trained series' best model, test period and published forecast labels, such as '30d_gbt'."""
    summaries = read_summaries(workspace)
    keys = series_keys(summaries)
    overview = summaries.select(*keys, *_OUTCOME_COLUMNS)
    labels = F.array().cast("array<string>")
    if forecast_index(workspace).exists():
        index_df = forecast_index(workspace).read()
        series_forecasts = index_df.groupBy(*keys).agg(
            F.sort_array(F.collect_set(F.struct("horizon", "model"))).alias("held")
        )
        overview = overview.join(series_forecasts, keys, "left")
        labels = F.coalesce(
            F.transform(
                "held",
                lambda entry: F.concat_ws("d_", entry["horizon"], entry["model"]),
            ),
            labels,
        )
    return overview.select(
        *keys,
        *_OUTCOME_COLUMNS,
        labels.alias("forecasts"),
        F.size(labels).alias("n_forecasts"),
    )


def _dataset_name(df: DataFrame) -> Column:
    name = (
        F.concat(F.lit("upload:"), "upload_id")
        if "upload_id" in df.columns
        else F.lit(CHAIN_DATASET)
    )
    return name.alias("dataset")


def get_training_status(
    reports: DataFrame, validation_results: DataFrame, *workspaces: Workspace
) -> DataFrame:
    """List all stores in the chain and in accepted uploads, marked as trained if any workspace has their summary."""
    uploaded_stores = accepted(validation_results).select(
        _dataset_name(validation_results),
        F.explode("stores").alias("store_id"),
        F.col("train_filename").alias("label"),
    )
    stores = union_all(
        [
            reports.select("store_id")
            .distinct()
            .select(_dataset_name(reports), "store_id"),
            uploaded_stores,
        ]
    )
    summaries = [
        read_summaries(workspace)
        for workspace in workspaces
        if summary_table(workspace).exists()
    ]
    if summaries:
        outcomes = union_all(
            df.select(_dataset_name(df), "store_id", *_OUTCOME_COLUMNS)
            for df in summaries
        )
        stores = stores.join(outcomes, ["dataset", "store_id"], "left")
    else:
        stores = stores.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in _OUTCOME_COLUMNS.items()}
        )
    return stores.select(
        "dataset",
        "store_id",
        "label",
        F.col("best_model").isNotNull().alias("trained"),
        *_OUTCOME_COLUMNS,
    )
