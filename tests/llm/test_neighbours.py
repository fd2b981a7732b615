"""Test approximate nearest neighbour search against exact brute-force distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from storecast.llm import neighbours, queries
from storecast.llm.bit_codes import CodeBlock, Quantizer
from storecast.llm.neighbours import build_index, search
from tests.llm.corpora import read_rows, with_colliding_columns


def make_embeddings_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def test_distance_estimates_are_unbiased_and_bounds_have_expected_coverage():
    vectors = (
        np.random.default_rng(0).standard_normal((2000, 40)) * np.linspace(0.1, 3, 40)
        + 5
    )
    arrow_vectors = pa.array(vectors.tolist())
    quantizer = Quantizer.random(vectors.mean(axis=0), 256, seed=1)
    codes, radii, alignments = quantizer.encode(arrow_vectors).flatten()
    lower, upper = CodeBlock(
        codes, radii.to_numpy(), alignments.to_numpy(), 1.9
    ).bounds(*quantizer.rotate(arrow_vectors[:50]))
    exact = ((vectors[:50, None] - vectors) ** 2).sum(axis=2)
    assert 0.92 < np.mean((lower <= exact) & (exact <= upper)) < 0.98
    assert abs(np.mean((lower + upper) / 2 - exact)) < 0.005 * exact.mean()


def test_multi_block_search_has_high_recall_with_few_rerank_candidates(
    spark, data_root, monkeypatch
):
    select_candidates = neighbours._worth_reranking
    candidate_counts = []

    def select_candidates_spy(*args):
        candidate_counts.append(select_candidates(*args).count())
        return select_candidates(*args)

    monkeypatch.setattr(neighbours, "_worth_reranking", select_candidates_spy)
    monkeypatch.setattr(neighbours, "BLOCK_BITS", 512 * 600)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(data_root / "sf0.1", "embeddings")
    }
    results = sorted(
        queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    hits = 0
    for query_id in query_ids:
        exact = {
            vec_id: np.linalg.norm(vector - vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        rows = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(exact[row.vec_id] for row in rows), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(sorted(exact, key=exact.get)[:10])
        )
    assert hits / len(results) >= 0.98
    assert candidate_counts[0] < 0.15 * len(query_ids) * len(vectors)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(40)] + [
        (50, [4.0, 6.0]),
        (50, [4.0, 6.0]),
        (51, [3e38, -3e38]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (None, [1.0, 2.0]), *enumerate(invalid_vectors, 100)]
    )
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id in (1, 50) or vec_id >= 100"),
        3,
        exclude_self=True,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *[(1, rank, vec_id, 0.0) for rank, vec_id in enumerate([0, 2, 3], 1)],
        *[(50, rank, vec_id, 5.0) for rank, vec_id in enumerate([0, 1, 2], 1)],
    ]


def test_single_vector_and_empty_index(spark):
    single_vector_df = make_embeddings_df(spark, [(7, [1.0, 1.0])])
    index = build_index(single_vector_df)
    assert list(map(tuple, search(index, single_vector_df).collect())) == [
        (7, 1, 7, 0.0)
    ]
    assert search(index, single_vector_df, exclude_self=True).collect() == []
    assert (
        search(build_index(make_embeddings_df(spark, [])), single_vector_df).collect()
        == []
    )
