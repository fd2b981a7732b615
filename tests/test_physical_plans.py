"""Tests for the physical plan properties that determine whether queries scale on a large cluster."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storecast import runtime
from storecast.operators.cleaning import clean_reports
from storecast.operators.series import salted_join, select_stores
from storecast.queries import all_queries
from storecast.queries.chain import RetailChain
from tests.compare import assert_same_rows

# These queries shuffle exactly twice: by store and date to deduplicate reports, then by store.
PANEL_QUERIES = (
    *(
        "calendar_features",
        "lag_features",
        "rolling_trailing",
        "differenced_series",
        "chronological_split",
    ),
    *(
        "baseline_predictions",
        "error_metrics",
        "error_segments",
        "residual_quantiles",
        "baseline_leaderboard",
    ),
    *(
        "banded_forecasts",
        "history_with_forecast",
        "stock_plan",
        "differencing_forecast",
    ),
)


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session that simulates large tables by disabling automatic broadcasts and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", PANEL_QUERIES)
def test_panel_queries_scan_once_shuffle_twice_and_stay_in_the_jvm(
    cluster_like, awkward, name
):
    plan = get_physical_plan(all_queries()[name](cluster_like, awkward.folder))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize("name", ["training_matrix", "future_frame"])
def test_store_attributes_are_joined_after_deduplication_without_extra_shuffle(
    cluster_like, awkward, name
):
    plan_above_scan = get_physical_plan(
        all_queries()[name](cluster_like, awkward.folder)
    ).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 2
    assert "Join" not in plan_above_scan.partition("Exchange")[2]


def test_store_filter_is_pushed_down_to_scan(cluster_like, awkward):
    plan = get_physical_plan(
        select_stores(RetailChain(cluster_like, awkward.folder).panel(), [1, 2])
    )
    assert re.search(r"PushedFilters: \[.*In\(store_id", plan)


def test_skewed_store_is_spread_across_partitions(cluster_like, awkward):
    raw_df = (
        RetailChain(cluster_like, awkward.folder)
        .read("store_days")
        .where("store_id = 1")
    )
    assert largest_partition_fraction(clean_reports(raw_df)) < 0.3


def test_salted_join_matches_left_join_and_spreads_hot_key(cluster_like):
    df = cluster_like.range(6000).selectExpr(
        "id", "case id % 10 when 0 then null when 1 then id else 7 end as key"
    )
    lookup_df = cluster_like.range(3000).selectExpr("id as key", "-id as value")
    joined_df = salted_join(df, lookup_df, ["key"], spread_by="id")
    assert (
        joined_df.orderBy("id").collect()
        == df.join(lookup_df, "key", "left").orderBy("id").collect()
    )
    assert largest_partition_fraction(joined_df) < 0.2


@pytest.fixture
def three_waves(spark, awkward, monkeypatch):
    """Lower the bytes per task so the reports need three tasks per core, and yield the total task count."""
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    n_bytes = Path(awkward.folder, "store_days.parquet").stat().st_size
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", n_bytes // n_tasks + 1)
    original_conf = spark.conf.getAll
    yield n_tasks
    for key in spark.conf.getAll.keys() - original_conf.keys():
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "band_coverage",
            "banded_forecasts",
            "baseline_predictions",
            "approx_residual_quantiles",
            "error_by_lead",
        ),
        *(
            "residual_quantiles",
            "forecast_preview",
            "history_with_forecast",
            "stock_plan",
            "error_metrics",
        ),
        *(
            "baseline_leaderboard",
            "differenced_series",
            "rolling_inclusive",
            "lag_features",
            "rolling_trailing",
        ),
    ],
)
def test_large_history_is_sorted_in_more_partitions(
    cluster_like, awkward, three_waves, name
):
    plan = get_physical_plan(all_queries()[name](cluster_like, awkward.folder))
    assert re.findall(
        r"Exchange hashpartitioning\(store_id#\w+, (\d+)\), REPARTITION", plan
    ) == [str(three_waves)]
    assert name not in PANEL_QUERIES or plan.count("Exchange") == 2


def test_extra_partitions_are_not_coalesced_and_give_same_panel(
    spark, awkward, three_waves, tmp_path, monkeypatch
):
    panel_df = RetailChain(
        spark, str(shutil.copytree(awkward.folder, tmp_path / "100% of the chain"))
    ).panel()
    monkeypatch.undo()
    assert panel_df.rdd.getNumPartitions() == three_waves
    assert_same_rows(panel_df.toArrow(), awkward.panel().toArrow())


def test_large_history_is_scanned_and_deduplicated_in_more_partitions(
    spark, awkward, tmp_path, monkeypatch
):
    session = spark.newSession()
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 2)
    source_file = Path(awkward.folder, "store_days.parquet")
    table_dir = tmp_path / "store_days.parquet"
    table_dir.mkdir()
    for i in range(n_tasks):
        shutil.copy(source_file, table_dir / f"{i}.parquet")
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", source_file.stat().st_size)
    raw_df = RetailChain(session, str(tmp_path)).read("store_days")
    assert re.findall(
        r"Exchange .*sale_date#\w+, (\d+)\)", get_physical_plan(clean_reports(raw_df))
    ) == [str(n_tasks)]
    assert raw_df.rdd.getNumPartitions() == n_tasks


def test_small_history_leaves_session_conf_unchanged(spark, awkward):
    session = spark.newSession()
    original_conf = session.conf.getAll
    RetailChain(session, awkward.folder).panel()
    assert session.conf.getAll == original_conf


def test_higher_shuffle_partitions_setting_is_preserved(spark, awkward, three_waves):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2 * three_waves)
    plan = get_physical_plan(RetailChain(session, awkward.folder).reports())
    assert re.findall(r"Exchange .*sale_date#\w+, (\d+)\)", plan) == [
        str(2 * three_waves)
    ]


@pytest.mark.parametrize(("given", "expected"), [(None, str(16 << 20)), ("5m", "5m")])
def test_large_history_lowers_advisory_partition_size_unless_configured(
    spark, awkward, three_waves, given, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if given:
        session.conf.set(conf_key, given)
    RetailChain(session, awkward.folder).reports()
    assert session.conf.get(conf_key) == expected
