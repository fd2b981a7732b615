"""Test document statistics against brute-force counts, and boosted trees for monotonicity and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from storecast.llm import queries
from storecast.llm.boosted_trees import BoostingParams, fit_forest
from storecast.llm.quality import (
    STATISTICS,
    assess_quality,
    count_statistics,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    read_rows,
    split_words,
)


def brute_force_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "é ", "#", "\n", "\r", "\x1c"]), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_statistics_match_brute_force(texts):
    counts = count_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in STATISTICS), strict=True)) == [
        brute_force_quality_counts(text) for text in texts
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (
        (features[:, 0] > 0.3)
        & (features[:, 1] < 0.6)
        & (abs(features[:, 2] - 0.5) < 0.4)
    )
    forest = fit_forest(
        features[:2000], labels[:2000] * 1.0, [1, -1, 0], BoostingParams()
    )
    assert np.mean((forest.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1] * features[:, 2]) > 0
    ) * 1.0

    def compute_min_delta(constraints, feature_index, sign):
        grid = np.repeat(rng.random((60, 1, 3)), 50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        scores = fit_forest(
            features, labels, constraints, BoostingParams(depth=4)
        ).probability(grid.reshape(-1, 3))
        return (sign * np.diff(scores.reshape(60, 50))).min()

    assert (
        compute_min_delta([1, -1, 0], 0, 1) > -1e-12
        and compute_min_delta([1, -1, 0], 1, -1) > -1e-12
    )
    assert compute_min_delta([0, 0, 0], 0, 1) < -0.1


def test_held_out_accuracy_with_capped_training_set(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, str(data_dir), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1000
    )
    rows = (
        assess_quality(
            docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
        )
        .drop("text")
        .collect()
    )
    assert np.mean([(row.quality_score >= 0.5) == row.quality for row in rows]) > 0.98
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed]) > 0.99
    )


def test_handles_edge_case_documents_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(map(str, range(400_000))), "again and " * 40]
    docs_df = documents(spark, [*enumerate(texts), (0, None), (None, None)])
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 0), (3, 1), (4, None), (None, 0), (99, 0)],
        "doc_id long, quality int",
    )
    rows = assess_quality(docs_df, train_quality_model(docs_df, labels_df)).collect()
    assert len(rows) == len(texts) + 2 and [row.doc_id for row in rows if row.kept] == [
        len(EDGE_CASE_TEXTS)
    ]
    assert all(
        tuple(row[name] for name in STATISTICS) == brute_force_quality_counts(row.text)
        for row in rows
    )
    assert_columns_preserved(rows)


def test_empty_tables(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert assess_quality(documents(spark, []), model).collect() == []
    assert (
        assess_quality(documents(spark, [(1, "text")]), model).first().quality_score
        == 0.5
    )


def test_query_on_sample_data(spark, sample, sample_texts):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = queries.quality_rules(spark, str(sample)).collect()
    assert {row[0]: row[1:6] for row in rows} == {
        doc_id: brute_force_quality_counts(text)
        for doc_id, text in sample_texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(
        row.kept for row in rows if row.base_failed or labels.get(row.doc_id) == 0
    )
