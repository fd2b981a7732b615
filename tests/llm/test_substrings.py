"""Test seed-and-extend substring deduplication against a brute-force sliding window search."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from storecast.llm import queries
from storecast.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_words,
    sha256,
    split_words,
)


def brute_force_deduplicate(rows, width):
    """Yield the document ID, removed word positions and remaining words for each row."""
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenize_rows(rows)
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        if doc_id is not None:
            min_doc_ids |= {
                window: min(min_doc_ids.get(window, doc_id), doc_id)
                for window in doc_windows
            }
    for (doc_id, text), doc_windows in zip(rows, windows, strict=True):
        starts = [
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = frozenset(
            start + offset for start in starts for offset in range(width)
        )
        yield doc_id, removed, tuple(
            word for i, word in enumerate(split_words(text)) if i not in removed
        )


def tokenize_rows(rows):
    return [split_words(text) for _, text in rows]


def assert_matches_brute_force(spark, rows, width, anchor_words):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), width, anchor_words
    ).collect()
    actual = Counter()
    for row in result_rows:
        removed = frozenset(i for start, end in row.repeats for i in range(start, end))
        assert (row.n_removed, row.n_words) == (
            len(removed),
            len(removed) + len(split_words(row.text)),
        )
        assert all(end not in removed for _, end in row.repeats)
        actual[row.doc_id, removed, tuple(split_words(row.text))] += 1
    assert actual == Counter(brute_force_deduplicate(rows, width))
    assert_columns_preserved(result_rows)
    return {row.doc_id: row for row in result_rows}


def test_matches_brute_force_on_shared_passages_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    passages = [random_words(rng, length) for length in (49, 50, 51, 80, 1500)] + [
        ["ho", "hum"] * 200
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
            for _ in range(rng.randrange(3))
        ]
        words = [
            word
            for part in parts
            for word in random_words(rng, rng.randrange(3), 2) + part
        ]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    long_text = " ".join(random_words(rng, 40_000))
    short_text = " ".join(random_words(rng, 60))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += [
        (600, long_text),
        (601, long_text),
        (601, long_text),
        (601, short_text),
        (602, short_text),
        (None, short_text),
    ]
    assert_matches_brute_force(spark, rows, 50, 16)


@pytest.mark.parametrize(("width", "anchor_words"), [(12, 3), (9, 9)])
def test_matches_brute_force_with_frequent_anchor_collisions(
    spark, width, anchor_words
):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), 2)))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, rows, width, anchor_words)


def test_preserves_whitespace_outside_duplicates_and_repeats_within_a_document(spark):
    rows = [(1, "a b c d  a b c d"), (2, " x\ty\n\na b\nc d z\n")]
    results_by_id = assert_matches_brute_force(spark, rows, 4, 2)
    assert (results_by_id[1].text, results_by_id[2].text) == (
        rows[0][1],
        " x\ty\n\nz\n",
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample, sample_texts):
    expected = {
        (
            doc_id,
            len(removed) + len(remaining_words),
            len(removed),
            sha256(" ".join(remaining_words)),
        )
        for doc_id, removed, remaining_words in brute_force_deduplicate(
            list(sample_texts.items()), 50
        )
    }
    assert (
        set(map(tuple, queries.substring_dedup(spark, str(sample)).collect()))
        == expected
    )
