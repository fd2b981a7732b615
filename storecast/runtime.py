"""Job runtime utilities: shared scratch storage, materialization, caching and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import fmean
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storecast.sources import files

Result = TypeVar("Result")

# Writes a DataFrame to scratch storage and reads it back.
Stage = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 16

# A partition smaller than this costs more to schedule than to scan.
MIN_ROWS_PER_PARTITION = 20_000

# Compressed input size of nearly a million store-days, which need a few hundred MB of memory to sort.
FILE_BYTES_PER_TASK = 12 << 20

# Shuffle size of about a million daily forecast rows, which need a similar amount of memory to sort.
SHUFFLE_BYTES_PER_TASK = 16 << 20

# Maximum number of files to sample when estimating a table's size.
_MAX_SAMPLED_FILES = 64


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is shared by all executors and survives their loss.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder on storage that the whole cluster shares."
            )
        root = tempfile.mkdtemp(prefix="storecast-")
    if sc.getCheckpointDir() is None:
        # Register the directory so that later calls reuse it.
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/storecast-{label}-{uuid.uuid4().hex}"


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate from file sizes the tasks needed to sort ``df`` in memory. Return ``None`` if one per core is enough.

    Spark coalesces shuffle partitions by compressed size, which greatly underestimates the memory needed to sort
    narrow rows. The count is rounded up to a multiple of the core count to avoid idle cores in the last wave.
    """
    spark = df.sparkSession
    paths = sorted(df.inputFiles())
    if not paths:
        return None
    sampled_sizes = [
        files.total_bytes(spark, unquote(path))
        for path in paths[:: math.ceil(len(paths) / _MAX_SAMPLED_FILES)]
    ]
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(
        fmean(sampled_sizes) * len(paths) / (FILE_BYTES_PER_TASK * n_cores)
    )
    return n_waves * n_cores if n_waves > 1 else None


def ensure_parallelism(df: DataFrame) -> None:
    """Raise the session's scan and shuffle partition counts to ``estimate_task_count(df)``, keeping higher values.

    Use this for sorts that cannot be preceded by a repartition, such as one in the scan stage. Spark reads these
    settings only at execution time, so they are not restored; small scans and shuffles are still coalesced.
    The advisory size for coalescing and splitting shuffle partitions defaults to ``SHUFFLE_BYTES_PER_TASK`` if unset.
    """
    if n_tasks := estimate_task_count(df):
        conf = df.sparkSession.conf
        defaults = {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": conf.get(
                "spark.sql.shuffle.partitions"
            ),
        }
        for key, default in defaults.items():
            if int(conf.get(key, default)) < n_tasks:
                conf.set(key, n_tasks)
        advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        conf.set(
            advisory_size_key, conf.get(advisory_size_key, str(SHUFFLE_BYTES_PER_TASK))
        )


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This avoids recomputation, provides size statistics and allows column pruning.
    """
    return _written(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files.remove_folder(spark, folder)


@contextmanager
def cached(df: DataFrame, by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context.

    Unlike writing a table, caching preserves partitioning, so per-series operations need no extra shuffle. Partitions
    on a lost executor are recomputed from lineage. Spark never coalesces the partitions of a cached shuffle, so a
    DataFrame partitioned on the ``by`` columns is repartitioned here if it is far too small for its partition count.
    """
    spark = df.sparkSession
    df.persist()
    try:
        target_partitions = max(
            spark.sparkContext.defaultParallelism, df.count() // MIN_ROWS_PER_PARTITION
        )
        if by and 2 * target_partitions < int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ):
            with cached(df.repartition(target_partitions, *by)) as repartitioned_df:
                yield repartitioned_df
        else:
            yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently to use otherwise idle cores. Return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
