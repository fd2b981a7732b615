"""Versioned output tables with atomic replace, append and upsert on plain files.

Each write claims the next version number N, writes to ``version=N`` and becomes visible only once its empty commit
marker exists in ``_commits``. An interrupted write therefore leaves the table unchanged, and existing files are never
modified or deleted. Upserts are merge-on-read: only incoming rows are written, and reads apply them to older versions.
The writer compacts the newest versions to limit the version count. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from storecast.sources import files

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Maximum number of versions that a read has to merge.
MAX_LIVE_VERSIONS = 8

_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "orc": {},
    "csv": {"header": "true", "escape": '"', "timestampFormat": TIMESTAMP_FORMAT},
    "json": {
        "ignoreNullFields": "false",
        "mode": "DROPMALFORMED",
        "timestampFormat": TIMESTAMP_FORMAT,
    },
}

TableMetadata = Mapping[str, Any]


class Version(NamedTuple):
    """A committed write. ``kind`` is 'replace', 'append' or 'upsert'."""

    number: int
    kind: str
    n_bytes: int


def _get_live_versions(metadata: TableMetadata) -> list[Version]:
    return [Version(*entry) for entry in metadata["live"]]


def _get_column_names(metadata: TableMetadata) -> list[str]:
    return StructType.fromJson(metadata["schema"]).names


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. Reads need only the path, since schema, format and key are stored with the data.

    Setting ``run_id`` makes writes idempotent: the table accepts one write per run and skips any others, so a
    restarted job or a replayed micro-batch does not duplicate its output.

    ``untouched`` optionally overrides the anti join that reads use to find existing rows not replaced by an upsert.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    run_id: str | None = None
    untouched: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit() is not None

    def written_by_this_run(self) -> bool:
        """Return whether a write has already been committed for ``run_id``."""
        return self._own_commit() is not None

    def replace(self, df: DataFrame, rebalance: bool = True) -> Table:
        """Overwrite the table with ``df``.

        With ``rebalance=False`` there is no shuffle, and each task writes its own file to every partition it touches.
        """
        return self._write("replace", df, rebalance=rebalance)

    def append(self, df: DataFrame) -> Table:
        """Append ``df``, whose rows must not already be in the table."""
        return self._write("append", df)

    def upsert(
        self,
        df: DataFrame,
        on: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> Table:
        """Upsert ``df``, replacing all existing rows that match on the key columns ``on``, which must be non-null."""
        return self._write("upsert", df, on, properties)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        metadata = self._layout(self._last_commit())
        return self._combine(_get_live_versions(metadata), metadata)

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by this run, or by the latest write if ``run_id`` is not set."""
        metadata = self._layout(
            self._own_commit() if self.run_id else self._last_commit()
        )
        return self._combine(_get_live_versions(metadata)[-1:], metadata)

    def properties(self) -> dict[str, Any]:
        """Return the properties stored with the latest write."""
        return self._layout(self._last_commit())["properties"]

    def compact(self) -> Table:
        """Compact the table into a single version so that reads need no join."""
        self._fold(self._layout(self._last_commit()), 0)
        return self

    def live_folders(self) -> list[str]:
        """Return the version folders in the current snapshot, oldest first. All others can be expired."""
        return [
            self._folder(version.number)
            for version in _get_live_versions(self._layout(self._last_commit()))
        ]

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/version={version_number}"

    def _run_folder(self) -> str:
        return f"{self.path}/_runs/id={quote(self.run_id, safe='')}"

    def _is_marked(self, marker_type: str, version_number: int) -> bool:
        return files.exists(self.spark, f"{self.path}/_{marker_type}/{version_number}")

    def _last_claim(self) -> int:
        """Find the last claimed version number. Claims are contiguous, so binary search avoids a directory listing."""
        upper_bound = 1
        while self._is_marked("claims", upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._is_marked("claims", n),
            )
            - 1
        )

    def _last_commit(self) -> int | None:
        return next(
            (
                number
                for number in range(self._last_claim(), 0, -1)
                if self._is_marked("commits", number)
            ),
            None,
        )

    def _own_commit(self) -> int | None:
        attempted_versions = (
            map(int, files.list_names(self.spark, self._run_folder()))
            if self.run_id
            else ()
        )
        return next(
            (
                number
                for number in attempted_versions
                if self._is_marked("commits", number)
            ),
            None,
        )

    def _layout(self, version_number: int | None) -> TableMetadata:
        if version_number is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return json.loads(
            files.read_text(self.spark, f"{self._folder(version_number)}/_layout")
        )

    def _scan(self, versions: Sequence[Version], metadata: TableMetadata) -> DataFrame:
        return (
            self.spark.read.format(metadata["format"])
            .schema(
                StructType.fromJson(metadata["schema"]).add("version", IntegerType())
            )
            .options(basePath=self.path, **_FORMAT_OPTIONS[metadata["format"]])
            .load([self._folder(version.number) for version in versions])
        )

    def _combine(
        self, versions: Sequence[Version], metadata: TableMetadata
    ) -> DataFrame:
        """Merge ``versions`` by applying later appends and upserts to the oldest one."""
        upserts = [version for version in versions[1:] if version.kind == "upsert"]
        df = self._scan(
            [version for version in versions if version not in upserts], metadata
        )
        if upserts:
            key_columns = metadata["key"]
            updates_df = self._scan(upserts, metadata)
            if self.untouched:
                unchanged_df = self.untouched(df, updates_df)
            else:
                unchanged_df = df.join(
                    updates_df.select(*key_columns).distinct(), key_columns, "left_anti"
                )
            if len(upserts) > 1:
                version_rank = F.rank().over(
                    Window.partitionBy(*key_columns).orderBy(F.desc("version"))
                )
                updates_df = (
                    updates_df.withColumn("_age", version_rank)
                    .filter(F.col("_age") == 1)
                    .drop("_age")
                )
            df = unchanged_df.unionByName(updates_df)
        return df.select(*_get_column_names(metadata))

    def _fold(self, metadata: TableMetadata, n_retained: int) -> TableMetadata:
        """Compact all live versions except the oldest ``n_retained`` into one."""
        retained_versions = _get_live_versions(metadata)[:n_retained]
        versions_to_compact = _get_live_versions(metadata)[n_retained:]
        mode = (
            "upsert"
            if any(version.kind == "upsert" for version in versions_to_compact)
            else "append"
        )
        return replace(self, run_id=None)._commit(
            self._combine(versions_to_compact, metadata),
            mode,
            retained_versions,
            metadata,
        )

    def _with_room(self, metadata: TableMetadata) -> TableMetadata:
        """Compact the newest versions if the table has reached ``MAX_LIVE_VERSIONS``.

        Compaction extends back to an older version only once the newer ones together match or exceed its size.
        """
        sizes = [version.n_bytes for version in _get_live_versions(metadata)]
        if len(sizes) < MAX_LIVE_VERSIONS:
            return metadata
        candidate_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        return self._fold(metadata, next(candidate_indices, len(sizes) - 2))

    def _write(
        self,
        mode: str,
        df: DataFrame,
        key_columns: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ) -> Table:
        if self.written_by_this_run():
            return self
        previous_versions: list[Version] = []
        if mode != "replace" and (last_commit := self._last_commit()):
            current_metadata = self._layout(last_commit)
            if df.columns != _get_column_names(current_metadata):
                raise ValueError(
                    f"{self.path} has the columns {_get_column_names(current_metadata)}, not {df.columns}"
                )
            previous_versions = _get_live_versions(self._with_room(current_metadata))
            key_columns = key_columns or current_metadata["key"]
        metadata = {
            "format": self.file_format,
            "schema": df.schema.jsonValue(),
            "partition_by": list(self.partition_by),
            "key": list(key_columns),
            "properties": properties or {},
        }
        self._commit(df, mode, previous_versions, metadata, rebalance)
        return self

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        previous_versions: Sequence[Version],
        metadata: TableMetadata,
        rebalance: bool = True,
    ) -> TableMetadata:
        # An interrupted write keeps its claimed version number, so new writes never collide with its orphan files.
        version_number = self._last_claim() + 1
        partition_by = metadata["partition_by"]
        folder = self._folder(version_number)
        files.create_text(self.spark, f"{self.path}/_claims/{version_number}", "")
        if partition_by:
            # Rebalancing writes each small partition as one file and splits large ones across multiple tasks.
            df = df.hint("rebalance", *partition_by) if rebalance else df
            df = df.sortWithinPartitions(*partition_by, *df.columns)
        writer = df.write.format(metadata["format"]).options(
            **_FORMAT_OPTIONS[metadata["format"]]
        )
        writer.partitionBy(*partition_by).save(folder)
        version = Version(
            version_number,
            mode if previous_versions else "replace",
            files.total_bytes(self.spark, folder),
        )
        metadata = {**metadata, "live": [*previous_versions, version]}
        files.create_text(self.spark, f"{folder}/_layout", json.dumps(metadata))
        if self.run_id:
            files.create_text(self.spark, f"{self._run_folder()}/{version_number}", "")
        files.create_text(self.spark, f"{self.path}/_commits/{version_number}", "")
        return metadata
