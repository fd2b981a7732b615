"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if each token encodes to itself and each adjacent pair encodes to
that same pair. The encoder therefore proposes tokens by greedy longest match, verifies all adjacent pairs in one batch,
and falls back to iterative merging only for words with an invalid pair.

A word is represented as a sequence of symbols: its bytes, with 256 added to the last one. Token IDs are assigned in
creation order: the 512 base symbols, then the result of each merge. A lower ID thus means a higher-priority merge.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from storecast.llm.ragged import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    row_sums,
)

N_SYMBOLS = 512
NO_MERGE = np.iinfo(np.int32).max
GAP = -1

# The vectorized path processes words in lockstep, so words longer than this would stall the whole batch.
MAX_VECTORIZED_SYMBOLS = 256


class Merges:
    """An ordered BPE merge table, where each merge is a pair of previously defined tokens."""

    def __init__(self, pairs: Sequence[tuple[int, int]]) -> None:
        parts = np.array(
            [(symbol, symbol) for symbol in range(N_SYMBOLS)] + list(pairs), np.int64
        )
        self._left, self._right = parts.T.copy()
        self._pairs = pd.Index((self._left << 32 | self._right)[N_SYMBOLS:])

        sequences = [(symbol,) for symbol in range(N_SYMBOLS)]
        for left, right in pairs:
            sequences.append(sequences[left] + sequences[right])
        lengths = np.array([len(sequence) for sequence in sequences])
        merged = self.merge(np.concatenate(sequences), lengths)
        edges: dict[int, int] = {}
        token_by_node = {}
        for token in np.flatnonzero(
            merged[lengths_to_offsets(lengths)[:-1]] == np.arange(len(sequences))
        ).tolist():
            node = 0
            for symbol in sequences[token]:
                node = edges.setdefault(node * N_SYMBOLS + symbol, len(edges) + 1)
            token_by_node[node] = token
        # Trie of the tokens that encode to themselves. The edge at index i leads to node i + 1.
        self._edges = pd.Index(list(edges))
        self._token_at_node = np.array(
            [token_by_node.get(node, GAP) for node in range(len(edges) + 1)]
        )

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token ID for each pair, or ``NO_MERGE`` if there is none."""
        indices = self._pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, NO_MERGE, indices + N_SYMBOLS)

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize words by greedy longest match, storing each token at its start offset and ``GAP`` elsewhere."""
        encoded = np.full(len(symbols), GAP)
        while len(starts):
            next_starts = starts + 1
            active = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            pos = starts
            while len(active):
                nodes = self._edges.get_indexer(nodes * N_SYMBOLS + symbols[pos]) + 1
                pos = pos + 1
                tokens = self._token_at_node[nodes]
                is_token = tokens != GAP
                encoded[starts[active[is_token]]], next_starts[active[is_token]] = (
                    tokens[is_token],
                    pos[is_token],
                )
                can_advance = (nodes > 0) & (pos < ends[active])
                active = active[can_advance]
                nodes = nodes[can_advance]
                pos = pos[can_advance]
            unfinished = next_starts < ends
            starts = next_starts[unfinished]
            ends = ends[unfinished]
        return encoded

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated symbols of each token pair encode back to that pair.

        Undoes the merges that built the tokens in reverse order. A pair conflicts if, at any step, the two subtokens
        at the boundary have a merge with higher priority than the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        rank_limits = np.full(len(left), NO_MERGE)
        while len(rows):
            has_conflict = self._product(left, right) < rank_limits
            is_compatible[rows[has_conflict]] = False
            is_active = ~has_conflict & (np.maximum(left, right) >= N_SYMBOLS)
            rows = rows[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = left > right
            rank_limits = np.where(left_is_later, left, right + 1)
            left, right = np.where(
                left_is_later, [self._right[left], right], [left, self._left[right]]
            )
        return is_compatible

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply each word's highest-priority merge until none remain. The output layout matches ``propose``."""
        encoded = np.full(len(symbols), GAP)
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        while len(tokens):
            offsets = lengths_to_offsets(lengths)
            merge_ids = self._product(tokens, np.roll(tokens, -1))
            merge_ids[offsets[1:] - 1] = NO_MERGE
            best_merge_ids = np.repeat(
                np.minimum.reduceat(merge_ids, offsets[:-1]), lengths
            )
            done = best_merge_ids == NO_MERGE
            encoded[positions[done]] = tokens[done]
            merge_mask = (merge_ids == best_merge_ids) & ~done
            merge_mask[1:] &= ~merge_mask[:-1]
            tokens[merge_mask] = merge_ids[merge_mask]
            keep_mask = ~done & ~np.roll(merge_mask, 1)
            lengths = row_sums(keep_mask, offsets)
            tokens = tokens[keep_mask]
            positions = positions[keep_mask]
            lengths = lengths[lengths > 0]
        return encoded

    @cached_property
    def _products(self) -> dict[int, int]:
        return {
            pair: token for token, pair in enumerate(self._pairs.tolist(), N_SYMBOLS)
        }

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Encode a single word like ``merge``, using a heap over a linked list."""
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        merge_ids, heap = self._products, []

        def get_merge_id(pos: int) -> int | None:
            return (
                merge_ids.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if pos >= 0 and next_pos[pos] < len(tokens)
                else None
            )

        def push_merges(*positions: int) -> None:
            for pos in positions:
                if merge_id := get_merge_id(pos):
                    heapq.heappush(heap, merge_id << 32 | pos)

        push_merges(*range(len(tokens)))
        while heap:
            merge_id, pos = divmod(heapq.heappop(heap), 1 << 32)
            if merge_id == get_merge_id(pos):
                tokens[pos], tokens[next_pos[pos]] = merge_id, GAP
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merges(prev_pos[pos], pos)
        return tokens

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the flattened tokens and the token count per word."""
        starts, ends = offsets[:-1], offsets[1:]
        lengths = ends - starts
        is_short = lengths <= MAX_VECTORIZED_SYMBOLS
        encoded = self.propose(symbols, starts[is_short], ends[is_short])

        tokens = encoded[encoded != GAP]
        word_ids = element_row_indices(lengths)[encoded != GAP]
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed_words = np.unique(
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        )

        fallback_positions = concat_ranges(starts[failed_words], lengths[failed_words])
        encoded[fallback_positions] = self.merge(
            symbols[fallback_positions], lengths[failed_words]
        )
        for start, end in zip(starts[~is_short], ends[~is_short], strict=True):
            encoded[start:end] = self._merge_long_word(symbols[start:end].tolist())
        return encoded[encoded != GAP], row_sums(encoded != GAP, offsets)
