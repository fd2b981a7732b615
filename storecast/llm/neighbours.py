"""Approximate nearest neighbour (ANN) search by Euclidean distance, using binary quantization from ``bit_codes``.

Query blocks are compared against blocks of quantized codes rather than full vectors. The codes give lower and upper
bounds on each distance. A vector is pruned if its lower bound exceeds the query's k-th smallest upper bound. Only the
remaining candidates are fetched and reranked by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.batches import CHUNK_SIZE, map_chunks_to_column
from storecast.llm.bit_codes import CODE_FIELDS, CodeBlock, Quantizer
from storecast.llm.frames import staged
from storecast.llm.ragged import concat_ranges
from storecast.runtime import materialize

BLOCK_BITS = 1 << 24
BLOCK_QUERIES = 4096
QUERY_BATCH_SIZE = 32

_SHORTLIST_SCHEMA = (
    "query_id long, vec_id array<long>, lower array<double>, least_uppers array<double>"
)
_SHORTLIST_ARROW_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "lower": pa.list_(pa.float64()),
        "least_uppers": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """The valid ``vectors`` and their ``codes``, both keyed by ``vec_id``, and the quantizer used to encode them."""

    quantizer: Quantizer
    codes: DataFrame
    vectors: DataFrame


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select finite, nonzero vectors with a non-null ID, keeping the minimum ``vector`` per ``vec_id``."""
    df = df.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    embeddings: DataFrame,
    min_bits: int = 512,
    seed: int = 0,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Build an index by quantizing mean-centred vectors to one bit per dimension, with at least ``min_bits`` bits.

    Rows are dropped if the ID or vector is null, or if the vector is zero, has a null or non-finite component, or does
    not have the most common length. For duplicate IDs, the minimum vector is kept. Other columns are ignored.
    """
    vectors = materialize(_select_valid_vectors(embeddings, vec_id, vector), "vectors")
    top_lengths = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .take(1)
    )
    vectors = vectors.filter(
        F.size("vector") == (top_lengths[0].length if top_lengths else 0)
    )
    means = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.avg("col").cast("float"))
        .collect()
    )
    quantizer = Quantizer.random(
        np.array([mean for _, mean in sorted(means)]), min_bits, seed
    )
    encoded = map_chunks_to_column(
        quantizer.encode, CODE_FIELDS, F.col("vector"), size=CHUNK_SIZE // 8
    )
    codes = vectors.select(
        "vec_id", F.xxhash64("vector").alias("digest"), encoded.alias("coded")
    )
    return VectorIndex(
        quantizer,
        materialize(codes.select("vec_id", "digest", "coded.*"), "codes"),
        vectors,
    )


@dataclass(frozen=True)
class _IndexScanner:
    quantizer: Quantizer
    k: int
    confidence: float
    exclude_self: bool

    def shortlists(self, queries: pa.Table, codes: pa.Table) -> pa.Table:
        """Return each query's candidates from one code block, pruned using only that block's distance bounds."""
        results = []
        if queries.num_rows and codes.num_rows:
            # Ties go to the smaller ID, so keep only the first k copies of a vector, plus one for the query itself.
            codes = codes.sort_by([("digest", "ascending"), ("vec_id", "ascending")])
            codes = codes.filter(
                concat_ranges(
                    0, np.unique(codes["digest"].to_numpy(), return_counts=True)[1]
                )
                <= self.k
            )
            ids, radii, alignments = (
                codes[name].to_numpy() for name in ("vec_id", "radius", "alignment")
            )
            block = CodeBlock(
                codes["code"].combine_chunks(), radii, alignments, self.confidence
            )
            for batch in queries.to_batches(QUERY_BATCH_SIZE):
                bounds = block.bounds(*self.quantizer.rotate(batch["query"]))
                for query_id, lower, upper in zip(
                    batch["query_id"].to_pylist(), *bounds, strict=True
                ):
                    results.append(self._shortlist(query_id, ids, lower, upper))
        return pa.Table.from_struct_array(pa.array(results, _SHORTLIST_ARROW_TYPE))

    def _shortlist(
        self, query_id: int, ids: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> tuple:
        is_excluded = (ids == query_id) & self.exclude_self
        upper[is_excluded] = np.inf
        top_k_upper = np.partition(upper, min(self.k, len(upper)) - 1)[: self.k].copy()
        is_candidate = (lower <= top_k_upper[-1]) & ~is_excluded
        return query_id, ids[is_candidate], lower[is_candidate], top_k_upper


def _replicate_for_block_join(
    df: DataFrame,
    key: str,
    n_blocks: int,
    n_other_blocks: int,
    block_cols: tuple[str, str],
) -> DataFrame:
    """Hash rows into ``n_blocks`` blocks and replicate them for each of the other side's ``n_other_blocks`` blocks."""
    block_col, other_block_col = block_cols
    bucketed = df.withColumn(
        block_col, F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")
    )
    return bucketed.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _place(*order_cols: str) -> Column:
    return F.row_number().over(Window.partitionBy("query_id").orderBy(*order_cols))


def _worth_reranking(shortlists: DataFrame, k: int) -> DataFrame:
    """Return the (query, vector) pairs that remain after pruning with the distance bounds from all blocks."""
    upper_bounds = shortlists.select(
        "query_id", F.explode("least_uppers").alias("upper")
    )
    top_k_upper = upper_bounds.withColumn("place", _place("upper")).filter(
        F.col("place") <= k
    )
    thresholds = top_k_upper.groupBy("query_id").agg(F.max("upper").alias("limit"))
    pairs = shortlists.join(thresholds, "query_id").select(
        "query_id", "limit", F.inline(F.arrays_zip("vec_id", "lower"))
    )
    return pairs.filter(F.col("lower") <= F.col("limit")).select("query_id", "vec_id")


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 1.9,
    exclude_self: bool = False,
    *,
    query_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``distance``.

    ``confidence`` is the width of the error bounds in standard deviations. Higher values rerank more candidates and
    improve recall. ``exclude_self`` excludes the vector with the same ID as the query. Ties go to the smaller ID, and
    if there are fewer than ``k`` candidates all are returned. Queries are validated as in ``build_index``. Invalid
    queries and queries against an empty index return no rows.
    """
    if k < 1 or confidence < 0:
        raise ValueError("k must be positive, and confidence not negative")
    n_dimensions, n_bits = index.quantizer.rotation.shape
    scanner = _IndexScanner(index.quantizer, k, confidence, exclude_self)
    with staged(queries.sparkSession, "search") as stage:
        valid_queries = _select_valid_vectors(queries, query_id, vector).filter(
            F.size("vector") == n_dimensions
        )
        valid_queries = stage(valid_queries.toDF("query_id", "query"))
        n_query_blocks = ceil(valid_queries.count() / BLOCK_QUERIES) or 1
        n_code_blocks = ceil(index.codes.count() * n_bits / BLOCK_BITS) or 1
        block_cols = ("query_block", "code_block")
        query_blocks = _replicate_for_block_join(
            valid_queries, "query_id", n_query_blocks, n_code_blocks, block_cols
        ).groupBy(*block_cols)
        code_blocks = _replicate_for_block_join(
            index.codes, "vec_id", n_code_blocks, n_query_blocks, block_cols[::-1]
        ).groupBy(*block_cols)
        cogrouped = query_blocks.cogroup(code_blocks)
        shortlists = stage(
            cogrouped.applyInArrow(
                lambda left, right: scanner.shortlists(left, right), _SHORTLIST_SCHEMA
            )
        )

        diffs = F.zip_with(
            "query", "vector", lambda a, b: a.cast("double") - b.cast("double")
        )
        distance = F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )
        pairs = (
            _worth_reranking(shortlists, k)
            .join(index.vectors, "vec_id")
            .join(valid_queries, "query_id")
        )
        ranked = pairs.withColumn("distance", distance).withColumn(
            "rank", _place("distance", "vec_id")
        )
        return materialize(
            ranked.filter(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "distance"
            ),
            "nearest",
        )
