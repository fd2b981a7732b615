"""The output folder shared by jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storecast.operators.series import series_keys
from storecast.runtime import run_concurrently, new_scratch_path
from storecast.sources.table import Table


@dataclass(frozen=True)
class Workspace:
    """A folder of tables on any file system that Spark can access.

    A job restarted with the same ``run_id`` skips the tables it has already written.
    """

    spark: SparkSession
    root: str
    run_id: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty workspace in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, label))

    def for_run(self, run_id: str | None) -> Workspace:
        """Return a workspace with the same root that records writes under ``run_id``."""
        return replace(self, run_id=run_id)

    def subfolder(self, name: str) -> Workspace:
        """Return a workspace rooted at the subfolder ``name``."""
        return replace(self, root=f"{self.root}/{name}")

    def table(
        self, name: str, file_format: str = "parquet", partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, f"{self.root}/{name}", file_format, partition_by, self.run_id
        )

    def replace_tables(
        self, dfs_by_table: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Overwrite each named table with its DataFrame and return the written rows by table name."""
        return self._write_all(dfs_by_table, file_format, Table.replace)

    def upsert_series(
        self, dfs_by_table: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Like ``replace_tables``, but upsert on the series keys, keeping existing series absent from the input."""
        return self._write_all(
            dfs_by_table,
            file_format,
            lambda table, df: table.upsert(df, series_keys(df)),
        )

    def _write_all(
        self,
        dfs_by_table: Mapping[str, DataFrame],
        file_format: str,
        write_fn: Callable[[Table, DataFrame], Table],
    ) -> dict[str, DataFrame]:
        def write_and_read_back(name: str) -> DataFrame:
            return write_fn(
                self.table(name, file_format), dfs_by_table[name]
            ).read_last_write()

        return dict(
            zip(
                dfs_by_table,
                run_concurrently(
                    self.spark,
                    (partial(write_and_read_back, name) for name in dfs_by_table),
                ),
                strict=True,
            )
        )
