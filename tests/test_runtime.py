"""Tests for scratch paths, caching and concurrent Spark actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from storecast.runtime import cached, run_concurrently, materialize, new_scratch_path


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    first_path, second_path = (new_scratch_path(session, "job") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(f"{tmp_path}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "job")


def test_materialized_dataframe_is_computed_once(spark):
    df = materialize(
        spark.range(3).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') as token"
        ),
        "test",
    )
    assert sorted(df.collect()) == sorted(df.collect())


def test_cached_coalesces_small_dataframe_and_unpersists_on_exit(spark):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 5 * parallelism)
    df = session.range(100).repartition("id")
    with cached(df, by=["id"]) as cached_df:
        assert (cached_df.rdd.getNumPartitions(), cached_df.count()) == (
            parallelism,
            100,
        )
    assert not (df.storageLevel.useMemory or cached_df.storageLevel.useMemory)


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 2, 1)]) == [
        3,
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
