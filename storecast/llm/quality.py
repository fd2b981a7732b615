"""Document quality filtering: two heuristic rules, then gradient-boosted trees trained on labelled documents."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.llm.batches import map_chunks_to_column
from storecast.llm.boosted_trees import BoostingParams, Forest, fit_forest
from storecast.llm.frames import clean_text_column
from storecast.llm.ragged import (
    as_lists,
    as_structs,
    coverage_mask,
    factorize,
    element_row_indices,
    row_sums,
)
from storecast.llm.words import TokenizedTexts, text_bytes

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is (numerator, denominator, monotonic constraint on the score): 1 increasing, -1 decreasing, 0 none.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "symbol_rate": ("n_symbols", "n_words", -1),
    "punctuation_share": ("n_punctuation", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "repeated_line_share": ("n_dup_lines", "n_lines", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
}


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    rows = element_row_indices(split.value_lengths().to_numpy())[has_word]
    distinct_line_rows = np.unique(
        rows * len(lines) + factorize(lines)[has_word]
    ) // len(lines)
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    starts, n_windows = words.windows(3)
    radix = len(words.vocabulary)
    bigrams = factorize(
        (element_row_indices(n_windows) * radix + words.codes[starts]) * radix
        + words.codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams = factorize(bigrams[is_repeated] * radix + words.codes[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    return row_sums(coverage_mask(starts, starts + 3, len(words.codes)), words.offsets)


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact counts used by the rules and features for a chunk of texts."""
    data, offsets = text_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histograms = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)

    def count_chars(characters: str) -> np.ndarray:
        return histograms[:, list(characters.encode())].sum(axis=1)

    words = TokenizedTexts.of(texts)
    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(string.whitespace),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_punctuation": count_chars(string.punctuation),
        "n_digits": count_chars(string.digits),
        "n_capitals": count_chars(string.ascii_uppercase),
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts[denom], 1)
            for numer, denom, _ in FEATURES.values()
        ]
    )


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    return as_lists(
        feature_matrix(count_statistics(texts)).ravel(),
        np.full(len(texts), len(FEATURES)),
    )


def _assess_chunk(model: Forest, texts: pa.Array) -> pa.StructArray:
    counts = count_statistics(texts)
    return as_structs(
        **{name: counts[name] for name in STATISTICS},
        score=model.probability(feature_matrix(counts)),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    boosting: BoostingParams | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Forest:
    """Fit boosted trees on up to ``max_rows`` labelled documents, sampled by id hash. Labels above 0 mean good quality.

    Only the sample's features are collected to the driver. Null labels, null ids and labels with no matching document
    are ignored. If an id has several labels, the lowest is used. With no labels, the model scores every text 0.5.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), clean_text_column(text).alias("text")
    )
    id_hash = F.xxhash64("doc_id")
    sample = (
        labels.select(
            F.col(doc_id).alias("doc_id"),
            (F.col(label).cast("double") > 0).alias("good"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    features = map_chunks_to_column(
        _feature_lists, "array<double>", F.col("text")
    ).alias("features")
    examples = texts.join(F.broadcast(sample), "doc_id").select(
        "doc_id", "good", features
    )
    examples = (
        examples.groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_forest(
        matrix,
        examples["good"].to_numpy().astype(float),
        constraints,
        boosting or BoostingParams(),
    )


def assess_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
    *,
    text: str = "text",
) -> DataFrame:
    """Add text statistics, the model's ``quality_score``, and the ``base_failed`` and ``kept`` flags.

    The statistics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters in ``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that
    occur more than once in the text). A text fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of its words are repeated. It is kept if it passes both and scores at least ``min_score``.

    Null text is treated as empty, so it fails. Long texts are not truncated. Rows are scored independently, so
    duplicate rows get the same result and empty input produces empty output.
    """
    schema = ", ".join([*(f"{name} long" for name in STATISTICS), "score double"])
    stats = map_chunks_to_column(
        partial(_assess_chunk, model), schema, clean_text_column(text)
    )
    failed = (stats.n_words < min_words) | (
        100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
    )
    quality_cols = {
        "base_failed": failed,
        "kept": ~failed & (stats.score >= min_score),
        "quality_score": stats.score,
    }
    return docs.withColumns({name: stats[name] for name in STATISTICS} | quality_cols)
