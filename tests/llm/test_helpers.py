"""Tests for chunking, tokenization, staging tables and connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storecast.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    iter_chunks,
    limit_arrow_batch_size,
    map_chunks_to_column,
)
from storecast.llm.components import connected_components
from storecast.llm.frames import staged
from storecast.llm.ragged import coverage_mask
from storecast.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    text_bytes,
    word_byte_ranges,
)
from storecast.sources import files
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=12), min_size=1, max_size=8
)


@given(TEXTS)
def test_tokens_and_byte_ranges_match_reference_regex(texts):
    sliced = pa.array(["skipped text", *texts])[1:]
    expected = [word for text in texts for word in split_words(text)]
    tokenized = TokenizedTexts.of(sliced)
    data = text_bytes(sliced)[0]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        data[start:end].tobytes().decode()
        for start, end in zip(*word_byte_ranges(sliced), strict=True)
    ] == expected


@given(TEXTS, st.integers(1, 30))
def test_chunking_preserves_rows_and_only_single_row_chunks_exceed_limit(
    texts, max_bytes
):
    chunks = [
        chunk.to_pylist() for (chunk,) in iter_chunks((pa.array(texts),), max_bytes)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


def test_arrow_batches_of_long_texts_respect_byte_limit(spark):
    text_size, n_rows = BATCH_BYTES // 10, 35
    text_col = F.rpad(F.col("id").cast("string"), text_size, "x")
    batch_size_col = map_chunks_to_column(
        lambda batch: pa.repeat(len(batch), len(batch)),
        "long",
        text_col,
        size=n_rows * text_size,
    )
    batch_sizes = [
        count
        for (count,) in spark.range(n_rows, numPartitions=1)
        .select(batch_size_col)
        .collect()
    ]
    assert len(batch_sizes) == n_rows and max(batch_sizes) == 10


def test_existing_session_batch_limit_is_preserved(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "32m")
    try:
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 9))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(token_ids, ngram_size):
    ngrams = [
        tuple(token_ids[i : i + ngram_size])
        for i in range(len(token_ids) - ngram_size + 1)
    ]
    hashes = ngram_hashes(np.array(token_ids, int), ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20))))
def test_coverage_mask_is_union_of_ranges(spans):
    starts, ends = np.array(spans, int).reshape(-1, 2).T
    assert coverage_mask(starts, ends, 20).tolist() == [
        any(start <= i < end for start, end in spans) for i in range(20)
    ]


def test_connected_components_on_path_and_star_graphs_with_staging_cleanup(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((999, leaf) for leaf in range(100, 300)),
        (7000, 7000),
    ]
    with staged(spark, "test") as stage:
        roots_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), stage
        )
        assert dict(roots_df.collect()) == dict.fromkeys(
            range(1, 40), 0
        ) | dict.fromkeys([*range(101, 300), 999], 100)
        staged_file = roots_df.inputFiles()[0]
    assert not files.exists(spark, staged_file)
