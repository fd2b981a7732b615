"""Test language identification against a byte-level reference coder and check held-out accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from storecast.llm import queries
from storecast.llm.context_trees import code_lengths
from storecast.llm.language import identify_language, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    read_rows,
)

NGRAM_ORDER = 3
LABELLED_TEXTS = [
    ("en", "the cat sat on the mat with the other cats"),
    ("en", "then the weather changed"),
    ("en", "then the weather changed"),
    ("de", "die Katze saß mit den anderen Katzen auf der Matte"),
    ("ru", "кошка сидела на коврике"),
    ("twin", "кошка сидела на коврике"),
    ("silent", None),
    (None, "nobody labelled this"),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def contexts_and_bytes(text):
    data = b" " * NGRAM_ORDER + text.encode()
    return [
        ([data[i - depth : i] for depth in range(NGRAM_ORDER, -1, -1)], data[i])
        for i in range(NGRAM_ORDER, len(data))
    ]


def brute_force_bits(language, text):
    counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for lang, train_text in LABELLED_TEXTS
        if lang == language
        for pair in contexts_and_bytes(train_text)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in contexts_and_bytes(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, LABELLED_TEXTS), NGRAM_ORDER)


def test_code_lengths_match_brute_force(model):
    texts = ["the other mat", "", "Katzen sitzen", "кот", "zq😀\x00", "t"]
    expected = [
        [brute_force_bits(language, text) for language in ("de", "en", "ru", "twin")]
        for text in texts
    ]
    np.testing.assert_allclose(
        code_lengths(list(model.trees.values()), pa.array(texts)), expected, rtol=1e-12
    )


def test_probabilities_sum_to_one_in_full_and_pruned_trees(spark, model):
    pruned_model = train_language_model(
        make_labelled_df(spark, LABELLED_TEXTS), NGRAM_ORDER, max_entries=4 * 300
    )
    text = pa.array([LABELLED_TEXTS[0][1]])
    assert code_lengths([pruned_model.trees["en"]], text) > code_lengths(
        [model.trees["en"]], text
    )
    for tree in (model.trees["en"], pruned_model.trees["en"]):
        for context in (b" th", b"cat", b"zzt", b"zzz"):
            ngrams = np.arange(256) << 8 * NGRAM_ORDER | int.from_bytes(
                context, "little"
            )
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_scores_full_text_and_handles_ties_and_edge_cases(spark, model):
    texts = [
        "the cat " * 50 + "die Katze " * 300_000,
        "кошка",
        "12 + 3",
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        identify_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, round(row.score, 3)) for row in rows[:6]] == [
        ("de", 1),
        ("ru", 0.5),
        *[("und", 0)] * 4,
    ]
    assert all(row.lang_pred in model.trees and 0 < row.score <= 1 for row in rows[6:])
    assert_columns_preserved([row.asDict() | {"score": "untouched"} for row in rows])


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_language(documents(spark, [(None, "hello")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = queries.language_id(spark, str(sample)).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.97
