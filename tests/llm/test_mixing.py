"""Test source mixing against an iterative reallocation reference and check that sources are interleaved evenly."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from storecast.llm import queries
from storecast.llm.mixing import cycled_weights, mix_sources, mixed_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    random_words,
    read_rows,
    with_colliding_columns,
    split_words,
)

BLOCK = 16
WEIGHTS = {"Z": 3, "a": 1, "hot": 2, "silent": 3, "é": 1, "￮": 2, "😀": 3, None: 1}


def table(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def brute_force_targets(rows, weights, budget_factor=1.5):
    sizes = Counter()
    for _, source, text in set(rows):
        sizes[source] += len(split_words(text))
    capped = {}
    while True:
        remaining_budget, uncapped = budget_factor * sizes.total() - sum(
            capped.values()
        ), set(sizes) - set(capped)
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_targets_are_met(actual, rows, weights):
    targets = brute_force_targets(rows, weights)
    sampled_counts = Counter()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, _, text in set(rows)
    )
    for row in actual:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 6 + ["a"] * 3 + [source for source in WEIGHTS if source != "silent"]
    )
    texts = (
        ["\t".join(random_words(rng, rng.randrange(60))) for _ in range(600)]
        + EDGE_CASE_TEXTS
        + [" w" * 3000]
    )
    base_rows = [
        (doc_id, rng.choice(sources), text) for doc_id, text in enumerate(texts)
    ]
    return [
        *base_rows,
        base_rows[5],
        (5, "a", "another text"),
        (None, None, "no id"),
        (900, "silent", None),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        table(spark, rows),
        cycled_weights(table(spark, rows), (3, 1, 2)),
        1.5,
        block_words=BLOCK,
    )


def test_source_word_counts_match_targets(mix, rows):
    assert_targets_are_met(mix.documents.collect(), rows, WEIGHTS)


def test_blocks_are_full_and_schedule_prefixes_preserve_source_proportions(mix):
    blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(
            previous.n_words for previous in blocks[piece.slot]
        )
        blocks[piece.slot].append(piece)
    assert all(len({piece.source for piece in block}) == 1 for block in blocks.values())
    totals = Counter(block[0].source for block in blocks.values())
    running_counts = Counter()
    for prefix_length, block in enumerate(blocks.values(), 1):
        source = block[0].source
        running_counts[source] += 1
        assert (
            sum(piece.n_words for piece in block) == BLOCK
            or running_counts[source] == totals[source]
        )
        assert all(
            abs(running_counts[name] - prefix_length * total / len(blocks)) < 5
            for name, total in totals.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    docs_df = table(spark, rows[::-1]).repartition(5)
    repartitioned_mix = mix_sources(
        docs_df, cycled_weights(docs_df, (3, 1, 2)), 1.5, block_words=BLOCK
    )
    assert set(repartitioned_mix.pieces.collect()) == set(mix.pieces.collect())


def test_mixed_documents_contain_exactly_the_sampled_words(spark, mix, rows):
    mixed_rows = mixed_documents(table(spark, rows), mix).collect()
    actual_counts = Counter()
    expected_counts = Counter()
    for row in mixed_rows:
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            text.startswith(row.text)
            for doc_id, _, text in rows
            if doc_id == row.doc_id
        )
    for row in mix.documents.collect():
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts
    first_pieces = (
        mix.pieces.filter("first_word = 0").orderBy("slot", "position").collect()
    )
    assert [row.doc_id for row in mixed_rows] == [
        piece.doc_id for piece in first_pieces
    ]
    assert_columns_preserved(mixed_rows)


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs_df = table(
        spark, [(doc_id, source, "two words") for doc_id, source in enumerate("abcd")]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("c", float("nan"))], "source string, weight double"
    )
    assert {
        row.source: row.taken
        for row in mix_sources(docs_df, weights_df).documents.collect()
    } == dict(a=4, b=0, c=0, d=0)


def test_empty_table(spark):
    mix = queries.default_mix(table(spark, []))
    assert (
        mix.documents.collect()
        == mixed_documents(table(spark, []), mix).collect()
        == []
    )


def test_query_on_sample_data(spark, sample):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_rows(sample, "documents")
    ]
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted({row[1] for row in rows}))
    }
    assert_targets_are_met(
        queries.source_mix(spark, str(sample)).collect(), rows, weights
    )
