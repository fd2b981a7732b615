"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b \u00a0 c\u2003d \x1c\x85",
    "😀 𝔘nicode İ ß",
    "x" * 70_000,
]

# Column names the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    "_work_0",
    "_WORK_1",
    "anchor",
    "variant",
    "digest",
    "size",
    "key",
    "node",
    "root",
    "score",
    "row",
    "count",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"wé{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("untouched") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with internal names."""
    table = pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    return with_colliding_columns(spark.createDataFrame(table).repartition(3))


def assert_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"untouched"}


def read_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
