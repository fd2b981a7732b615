"""Apply NumPy functions to a DataFrame in chunks of a few megabytes to limit per-task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storecast.llm.ragged import lengths_to_offsets

CHUNK_SIZE = 2 << 20
CHUNK_ROWS = 8192

# Slightly less than four chunks, so that a batch's last row doesn't overflow into a fifth chunk.
BATCH_BYTES = 8_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and text batches reach Spark's 64 MB default. The limit is read at
    execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_chunks(
    columns: tuple[pa.Array, ...], size: int
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield chunks with at most ``size`` bytes or list elements in the first column, or one whole oversized row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(columns[0]).fill_null(0).to_numpy())
    start = 0
    while start < len(columns[0]):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
        )
        n_rows = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
        yield tuple(column.slice(start, n_rows) for column in columns)
        start += n_rows
    # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_chunks_to_column(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to chunks of ``columns`` as an Arrow UDF that returns one value per row."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(
                batch if isinstance(batch, tuple) else (batch,), size
            ):
                yield func(*chunk).cast(arrow_type)

    return F.arrow_udf(process_batches, return_type)(*columns)


def flat_map_chunks(
    func: Callable[..., pa.StructArray],
    schema: str,
    df: DataFrame,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to the columns of each chunk of ``df``, producing any number of output rows per chunk."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(tuple(batch.columns), size):
                yield pa.RecordBatch.from_struct_array(func(*chunk).cast(arrow_type))

    return df.mapInArrow(process_batches, schema)
