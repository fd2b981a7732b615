"""Tests for output tables: upserts, interrupted writes, idempotency and compaction."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storecast.sources import files
from storecast.sources.table import MAX_LIVE_VERSIONS
from tests.running import stopped_before_writing


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values = ", ".join(
            f"({store_id}L, double('{value}'), 'm{store_id % 2}')"
            for store_id, value in pairs
        )
        return spark.sql(
            f"select * from values {values} as rows(store_id, value, model)"
        )

    return make_df


def read_sorted_rows(table):
    return sorted((row.store_id, row.value) for row in table.read().collect())


@pytest.mark.parametrize(
    ("file_format", "partition_by"), [("parquet", []), ("json", []), ("csv", ["model"])]
)
def test_upserts_replace_all_rows_with_matching_keys_and_survive_compaction(
    workspace, rows, file_format, partition_by
):
    table = workspace.table("t", file_format, partition_by)
    table.upsert(rows((1, 1), (1, 2), (2, 3), (3, 0.1 + 0.2)), ["store_id"])
    table.upsert(rows((1, 5), (2, 6), (2, 7)), ["store_id"])
    table.upsert(rows((9, 9)).limit(0), ["store_id"])
    table.upsert(rows((2, 8), (4, "Infinity")), ["store_id"])
    expected = [(1, 5), (2, 8), (3, 0.1 + 0.2), (4, math.inf)]
    reopened_table = workspace.table("t")
    assert read_sorted_rows(reopened_table) == expected
    assert read_sorted_rows(reopened_table.compact()) == expected
    assert len(table.live_folders()) == 1


def test_interrupted_write_leaves_table_unchanged(workspace, rows):
    table = workspace.table("t").replace(rows((1, 1)))
    failing_df = (
        rows((1, 2), (2, 3))
        .repartition(2)
        .withColumn("value", F.raise_error("stopped").cast("double"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df, ["store_id"])
    with stopped_before_writing("t"):
        table.upsert(rows((1, 7)), ["store_id"])
    assert read_sorted_rows(table) == [(1, 1)]
    assert read_sorted_rows(table.append(rows((2, 3)))) == [(1, 1), (2, 3)]


@pytest.mark.parametrize("appending", [False, True])
def test_auto_compaction_caps_versions_skips_large_base_and_survives_interruptions(
    spark, workspace, rows, appending
):
    base_df = spark.range(100, 20_100).selectExpr(
        "id as store_id", "rand(0) as value", "'m' as model"
    )
    table = workspace.table("t").replace(base_df)
    expected = {}
    base_folder = table.live_folders()[0]

    def write_batch(batch_id):
        run_table = workspace.for_run(f"batch-{batch_id}").table("t")
        store_id = batch_id if appending else batch_id % 5
        (
            run_table.append(rows((store_id, batch_id)))
            if appending
            else run_table.upsert(rows((store_id, batch_id)), ["store_id"])
        )
        expected[store_id] = batch_id

    for batch_id in range(2 * MAX_LIVE_VERSIONS):
        if len(table.live_folders()) == MAX_LIVE_VERSIONS:
            with stopped_before_writing("t"):
                write_batch(batch_id)
        write_batch(batch_id)
        write_batch(batch_id)
        assert len(table.live_folders()) <= MAX_LIVE_VERSIONS
    assert read_sorted_rows(table)[: -base_df.count()] == sorted(expected.items())
    assert table.live_folders()[0] == base_folder
    assert workspace.for_run("batch-0").table("t").written_by_this_run()


def test_reads_and_writes_do_not_list_version_history(workspace, rows, monkeypatch):
    monkeypatch.delattr(files, "list_names")
    table = (
        workspace.table("t")
        .append(rows((1, 1)))
        .append(rows((2, 2)))
        .append(rows((3, 3)))
    )
    assert read_sorted_rows(table) == [(1, 1), (2, 2), (3, 3)]


def test_writes_are_idempotent_per_run_id(workspace, rows):
    table = workspace.for_run("nightly/2024-01-01").table("t")
    table.append(rows((1, 1))).append(rows((1, 1)))
    replace(table, run_id="other").append(rows((2, 2))).compact()
    assert read_sorted_rows(table.append(rows((1, 1)))) == [(1, 1), (2, 2)]
    assert [row.store_id for row in table.read_last_write().collect()] == [1]


def test_replace_preserves_existing_files_and_reader_snapshot(workspace, rows):
    table = workspace.table("t").replace(rows((1, 1)))
    snapshot_df = table.read()
    original_files = set(Path(table.path).rglob("*"))
    assert read_sorted_rows(table.replace(rows((2, 2)))) == [(2, 2)]
    assert snapshot_df.first().store_id == 1
    assert original_files < set(Path(table.path).rglob("*"))


def test_append_rejects_schema_mismatch(workspace, rows):
    table = workspace.table("t").replace(rows((1, 1)))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows((2, 2)).drop("model"))


def test_reading_missing_table_raises_error_with_path(workspace):
    with pytest.raises(FileNotFoundError, match="nothing"):
        workspace.table("nothing").read()
