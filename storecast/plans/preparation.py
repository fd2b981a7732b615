"""Jobs that transform raw reports into fact, panel, feature and model input tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.config import DEFAULTS, Settings
from storecast.operators import windows
from storecast.operators.cleaning import (
    clean_metadata,
    clean_reports,
    repartition_by_series,
    get_invalid_reports,
    filter_valid_reports,
)
from storecast.operators.features import build_features, with_known_features
from storecast.operators.future import OBSERVED_COLUMNS
from storecast.operators.panel import (
    join_metadata,
    build_daily_panel,
    find_series_without_metadata,
)
from storecast.operators.series import select_stores, series_keys
from storecast.operators.updates import updatable_panel
from storecast.runtime import run_concurrently, materialize, temporary_tables
from storecast.sources.csv_dataset import open_dataset
from storecast.sources.day_tables import DayTable
from storecast.sources.workspace import Workspace


def _build_quarantine_rows(raw_reports: DataFrame) -> DataFrame:
    """Return invalid reports with a ``source`` key: the source file if available, otherwise the report id."""
    invalid_df = get_invalid_reports(raw_reports)
    source = (
        F.col("source")
        if "source" in raw_reports.columns
        else F.concat_ws(" ", F.lit("report"), "report_id")
    )
    return invalid_df.select(*invalid_df.drop("source").columns, source.alias("source"))


def quarantine_invalid_reports(raw_reports: DataFrame, workspace: Workspace) -> None:
    """Quarantine invalid reports with their rejection reason, upserting by source so reloads add no duplicates."""
    workspace.table("quarantine").upsert(
        _build_quarantine_rows(raw_reports), ["source"]
    )


def load_dataset(dataset_dir: str, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Clean a dataset and load it into the ``facts``, ``stores`` and ``quarantine`` tables; return the first two.

    The first two are overwritten, while the quarantine retains rows from earlier loads. Sales files are parsed once.
    """
    with temporary_tables(workspace.spark, "parsed") as persist_parsed:
        raw_reports, raw_metadata = open_dataset(
            workspace.spark, dataset_dir, persist_parsed
        )
        cleaned = {
            "facts": clean_reports(raw_reports),
            "stores": clean_metadata(raw_metadata),
        }
        writes = [
            lambda: workspace.replace_tables(cleaned),
            lambda: quarantine_invalid_reports(raw_reports, workspace),
        ]
        tables, _ = run_concurrently(workspace.spark, writes)
    return tables["facts"], tables["stores"]


def save_panel(raw_reports: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the full daily panel, with day indices and forward-filled notes, to the ``daily_panel`` table."""
    return (
        workspace.table("daily_panel")
        .replace(build_daily_panel(clean_reports(raw_reports)))
        .read()
    )


def prepare_stores(
    raw_reports: DataFrame,
    raw_metadata: DataFrame,
    store_ids: DataFrame | Collection[int],
    workspace: Workspace,
) -> DataFrame:
    """Return the selected stores' panel joined with metadata, and record stores without metadata in the workspace."""
    stores = clean_metadata(raw_metadata)
    unmatched_stores = select_stores(
        find_series_without_metadata(filter_valid_reports(raw_reports), stores),
        store_ids,
    )
    workspace.table("stores_without_metadata").replace(unmatched_stores)
    return join_metadata(
        build_daily_panel(select_stores(clean_reports(raw_reports), store_ids)), stores
    )


def save_features(
    raw_reports: DataFrame,
    raw_metadata: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all features to the ``features`` table, and record the stores excluded for missing metadata."""
    stores = clean_metadata(raw_metadata)
    panel = updatable_panel(
        build_daily_panel(clean_reports(repartition_by_series(raw_reports))), "history"
    )
    features_table = DayTable(workspace, "features")
    unmatched_table = workspace.table("stores_without_metadata")
    writes = [
        lambda: features_table.replace(build_features(panel, stores, settings)),
        lambda: unmatched_table.replace(
            find_series_without_metadata(filter_valid_reports(raw_reports), stores)
        ),
    ]
    run_concurrently(workspace.spark, writes)
    return features_table.read()


def scale_inputs(
    split_panel: DataFrame, stores: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the split panel with scaled sequence model channels, and upsert the statistics into ``scalers``."""
    projected = split_panel.select(
        *series_keys(split_panel),
        "sale_date",
        "day_index",
        "is_train",
        "stage",
        *OBSERVED_COLUMNS,
    )
    channels = with_known_features(materialize(projected, "days"), stores)
    scalers = workspace.upsert_series({"scalers": windows.fit_scalers(channels)})[
        "scalers"
    ]
    return windows.standardize(channels, scalers)


def export_windows(
    split_panel: DataFrame,
    stores: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    packed: bool = False,
) -> DataFrame:
    """Write every lookback window with its target and stage, for training sequence models with external tools.

    The table is ORC, which stores overlapping windows in a third of Parquet's space and writes them twice as fast.
    ``packed`` windows hold the same values and are far cheaper to write and read; see ``windows.unpack_windows``.
    """
    examples = windows.build_lookback_windows(
        scale_inputs(split_panel, stores, workspace), settings.lookback, packed
    )
    return workspace.table("lookback_windows", "orc").replace(examples).read()
