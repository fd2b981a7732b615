"""Byte-level prediction by partial matching (PPM), with escape method C and exclusions (Moffat, 1990).

An *n-gram* packs a byte and the ``order`` preceding bytes into one integer, with the oldest byte least significant. A
*context* is an n-gram without its newest byte, so a right shift drops the oldest byte of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storecast.llm.ragged import (
    coverage_mask,
    lengths_to_offsets,
    element_row_indices,
    row_sums,
)
from storecast.llm.words import text_bytes

MAX_ORDER = 6


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and the byte length of each text. Texts are left-padded with spaces."""
    data, offsets = text_bytes(pc.binary_replace_slice(texts, 0, 0, " " * order))
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data), "<i8", padded, strides=1)
    ngrams = windows[coverage_mask(offsets[:-1], offsets[1:] - order, len(data))]
    ngrams &= (1 << 8 * (order + 1)) - 1
    return ngrams, np.diff(offsets) - order


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and their indices in ``keys``."""
    indices = np.searchsorted(keys, queries)
    found = keys.take(indices, mode="clip") == queries
    return found, indices[found]


@dataclass(frozen=True)
class _ContextLevel:
    """Counts for contexts of one length. ``in_parent`` sums the parent's counts of the bytes seen in each context."""

    contexts: np.ndarray
    totals: np.ndarray
    n_distinct: np.ndarray
    in_parent: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Static n-gram counts for one language. Branch depths vary, and every suffix of a context is also a context."""

    def __init__(
        self, order: int, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build the tree from n-gram counts. Each n-gram has ``depth`` context bytes followed by one more byte."""
        self.order = order
        self._levels: list[_ContextLevel] = []
        for depth in range(depths.max() + 1):
            level_ngrams = ngrams[depths == depth]
            level_counts = counts[depths == depth]
            level_contexts = level_ngrams & (1 << 8 * depth) - 1
            by_context = np.argsort(level_contexts)
            by_ngram = np.argsort(level_ngrams)
            contexts, n_distinct = np.unique(level_contexts, return_counts=True)
            offsets = lengths_to_offsets(n_distinct)
            in_parent = n_distinct
            if depth:
                parent = self._levels[-1]
                in_parent = row_sums(
                    parent.counts[
                        np.searchsorted(parent.grams, level_ngrams[by_context] >> 8)
                    ],
                    offsets,
                )
            totals = row_sums(level_counts[by_context], offsets)
            self._levels.append(
                _ContextLevel(
                    contexts,
                    totals,
                    n_distinct,
                    in_parent,
                    level_ngrams[by_ngram],
                    level_counts[by_ngram],
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        Coding starts at the longest known context and escapes to shorter ones until the byte is found, falling back to
        a uniform distribution over byte values. Bytes seen in a longer context are excluded from the shorter ones.
        """
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(pending)
            suffixes = ngrams[rows] >> 8 * (self.order - depth)
            context_found, context_indices = _lookup_sorted(
                level.contexts, suffixes & (1 << 8 * depth) - 1
            )
            rows = rows[context_found]
            ngram_found, ngram_indices = _lookup_sorted(
                level.grams, suffixes[context_found]
            )
            weights = level.n_distinct[context_indices]
            total_weights = level.totals[context_indices] - excluded[rows] + weights
            weights[ngram_found] = level.counts[ngram_indices]
            bits[rows] += np.log2(total_weights / weights)
            excluded[rows] = level.in_parent[context_indices]
            pending[rows[ngram_found]] = False
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


def code_lengths(trees: list[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return code lengths in bits, with a row per text and a column per tree. All trees must share one ``order``."""
    ngrams, lengths = byte_ngrams(texts, trees[0].order)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    sort_order = np.argsort(distinct)
    indices = np.argsort(sort_order)[encoded.indices.to_numpy()]
    rows = element_row_indices(lengths)
    return np.column_stack(
        [
            np.bincount(rows, tree.bits(distinct[sort_order])[indices], len(texts))
            for tree in trees
        ]
    )
