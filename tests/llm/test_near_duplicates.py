"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storecast.llm import near_duplicates, queries
from storecast.llm.near_duplicates import (
    drop_near_duplicates,
    similarity_components,
    similarity_join,
)
from storecast.llm.segments import SizeBands
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)


def make_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        " ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {""}


def brute_force_clusters(rows, threshold_pct=80, width=5):
    shingle_sets = [(doc_id, make_shingles(text, width)) for doc_id, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for (a, left), (b, right) in combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if doc_id is not None and shingles
        ],
        2,
    ):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
    return Counter(
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingle_sets
    )


def test_components_match_brute_force_on_clusters_chains_boilerplate_and_edge_cases(
    spark,
):
    rng = random.Random(2)
    texts = []
    for length in (3, 6, 9, 14, 24, 40, 55, 70, 100, 160, 400, 3000):
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 25))
            for _ in range(rng.choice([3, 25]))
        ]
        texts += [base[: 4 + (length - 4) * 4 // 5], [word.upper() for word in base]]
    chain = random_words(rng, 400)
    boilerplate = random_words(rng, 100)
    texts += [chain[i : i + 100] for i in range(0, 300, 10)]
    texts += [
        boilerplate + random_words(rng, rng.randrange(10, 40)) for _ in range(200)
    ]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["One TWO", "one\ttwo", "two one"]
    )
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts, strict=True))
    rows += [rows[0], (None, texts[0]), (6000, texts[40]), (6000, texts[90])]
    actual = similarity_components(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows)


@pytest.mark.parametrize(("percent", "n_distinct"), [(80, 22), (60, 30)])
def test_components_match_brute_force_with_small_vocabulary(spark, percent, n_distinct):
    rng = random.Random(percent)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(8, 20), n_distinct)))
        for doc_id in range(700)
    ]
    expected = brute_force_clusters(rows, percent, 1)
    assert 100 < len({component for *_, component in expected}) < 690
    assert (
        Counter(
            map(
                tuple,
                similarity_components(documents(spark, rows), percent, 1).collect(),
            )
        )
        == expected
    )


@given(st.integers(1, 5000), st.floats(0, 1), st.integers(50, 95))
def test_compatible_sizes_share_a_band_with_non_negative_spare_levels(
    min_size, gap_fraction, threshold_pct
):
    bands = SizeBands(threshold_pct)
    sizes = np.array(
        [
            min_size,
            min_size + int(gap_fraction * (min_size * 100 // threshold_pct - min_size)),
        ]
    )
    elements = np.zeros(sizes.sum(), np.uint64)
    primary, lower = (
        bands.split(elements, sizes, is_primary) for is_primary in (True, False)
    )
    if set(primary.key[primary.row == 0]) != set(primary.key[primary.row == 1]):
        assert set(primary.key[primary.row == 0]) == set(lower.key[lower.row == 1])
        assert (
            bands.takes_part(sizes, False)[1]
            and bands.spare_levels(sizes, False, 1)[1] >= 0
        )
    assert (bands.spare_levels(sizes, True, 1) >= 0).all()


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    base = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, 2)))
        for doc_id in range(1, 1501)
    ]
    original_verify = near_duplicates._verify
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    deduplicated = drop_near_duplicates(
        documents(spark, [*rows, rows[0], (None, "a"), (None, "a"), (0, None)])
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == {0: 1, 1: 1, None: 2}
    assert sum(pair_counts) < 40 * len(rows)
    assert_columns_preserved(deduplicated)


@pytest.mark.parametrize("width", [1, 5])
def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, width
):
    rng = random.Random(width)
    texts = [random_words(rng, rng.randrange(8, 20), 22) for _ in range(300)]
    for length in (12, 60, 400):
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 40))
            for _ in range(40)
        ]
    rows = list(enumerate([" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS))
    rows += [rows[-1], rows[310]]
    shingle_sets = [
        (doc_id, frozenset(make_shingles(text, width))) for doc_id, text in rows
    ]
    first_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets) if shingles
    }
    expected_links = {
        (
            min(first_ids[a], first_ids[b]),
            max(first_ids[a], first_ids[b]),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(first_ids, 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    }
    expected_members = [
        (doc_id, len(shingles), first_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets
    ]

    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_BLOCK", 4)
    result = similarity_join(
        documents(spark, [*rows, (None, rows[0][1])]), shingle_words=width
    )
    assert len(expected_links) > 100
    assert Counter(map(tuple, result.links.collect())) == Counter(expected_links)
    assert Counter(map(tuple, result.members.collect())) == Counter(
        [*expected_members, (None, len(shingle_sets[0][1]), None)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    result = similarity_join(documents(spark, []))
    assert result.members.collect() == result.links.collect() == []


def test_query_on_sample_data(spark, sample, sample_texts):
    assert Counter(
        map(tuple, queries.jaccard_join(spark, str(sample)).collect())
    ) == brute_force_clusters(sample_texts.items())
