"""Shingle sets and their partitioning into segments for the pigeonhole filter (Deng et al., 2015).

Two sets that meet the similarity threshold differ in at most H elements, where H depends on their sizes. Hash all
possible elements into segments, and assign each segment a level of 0, 1 or 2 so that the levels sum to more than H.
Then in some segment the two sets differ in fewer elements than its level: their subsets in that segment are equal or,
at level 2, equal after deleting one element from either.

Sets are grouped into bands by size, each with its own partitioning. A pair is compared in the band of the smaller
set, which is either the larger set's own (*home*) band or the one below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storecast.llm.ragged import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    row_sums,
)
from storecast.llm.words import TokenizedTexts, combine_hashes, ngram_hashes

MAX_SET_SIZE = 1 << 31

# Each band gets one spare segment per this many required segments, so a set can skip its most frequent subsets.
SEGMENTS_PER_SPARE = 8


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    starts, n_windows = words.windows(width)
    shingles = ngram_hashes(hashes, width)[starts]

    short_rows = np.flatnonzero((words.counts > 0) & (n_windows == 0))
    lengths = words.counts[short_rows]
    pos_hashes = combine_hashes(
        hashes[concat_ranges(words.offsets[short_rows], lengths)],
        concat_ranges(0, lengths),
    )
    shingles = np.insert(
        shingles,
        lengths_to_offsets(n_windows)[short_rows],
        row_sums(pos_hashes, lengths_to_offsets(lengths)),
    )
    n_windows[short_rows] = 1

    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], row_sums(is_new[:-1], offsets)


@dataclass(frozen=True)
class Subsets:
    """Sets partitioned into segments. Each subset has its set's ``row``, a ``segment`` index and a hash ``key``.

    Keys are sums over elements, so deleting an element is a subtraction. ``holders`` maps each element to its subset.
    """

    row: np.ndarray
    segment: np.ndarray
    key: np.ndarray
    holders: np.ndarray


class SizeBands:
    """Size bands and their partitioning for a Jaccard similarity threshold of ``percent``."""

    def __init__(self, percent: int) -> None:
        if not 0 < percent < 100:
            raise ValueError(
                "the similarity must lie strictly between 0 and 100 percent"
            )
        self.percent = percent
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                max(upper_bounds[-1] + 1, upper_bounds[-1] * 100 // percent)
            )
        self._largest = np.array(upper_bounds)
        min_segments = (
            self._max_difference(self._largest, self._largest * 100 // percent) + 1
        )
        self._n_segments = min_segments + min_segments // SEGMENTS_PER_SPARE

    def _max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def _band(self, sizes: np.ndarray, is_home_band: bool) -> np.ndarray:
        return np.maximum(np.searchsorted(self._largest, sizes) - (not is_home_band), 0)

    def takes_part(self, sizes: np.ndarray, is_home_band: bool) -> np.ndarray:
        """Return whether sets of these sizes can have matches in the selected band (home or lower)."""
        if is_home_band:
            return sizes > 0
        return (sizes > 1) & (
            100 * self._largest[self._band(sizes, is_home_band)] >= self.percent * sizes
        )

    def spare_levels(
        self, sizes: np.ndarray, is_home_band: bool, max_level: int | np.ndarray
    ) -> np.ndarray:
        """Return the number of surplus levels per set when all its segments are at ``max_level``.

        A ``max_level`` of 1 covers matches of any size; 2 covers only matches no larger than the set itself.
        """
        band = self._band(sizes, is_home_band)
        max_sizes = (
            np.where(max_level == 1, sizes * 100 // self.percent, sizes)
            if is_home_band
            else self._largest[band]
        )
        return (
            max_level * self._n_segments[band]
            - self._max_difference(sizes, max_sizes)
            - 1
        )

    def split(
        self, elements: np.ndarray, sizes: np.ndarray, is_home_band: bool
    ) -> Subsets:
        """Partition the sets returned by ``shingle_sets`` into the segments of their home or lower band."""
        band = self._band(sizes, is_home_band)
        n_segments = self._n_segments[band]
        subset_offsets = lengths_to_offsets(n_segments)
        # The segment index is monotonic in the hash, so each subset is a contiguous slice of its sorted set.
        segment_indices = (elements >> 32) * np.repeat(
            n_segments.astype(np.uint64), sizes
        ) >> 32
        subset_indices = np.repeat(subset_offsets[:-1], sizes) + segment_indices.view(
            np.int64
        )
        sums = row_sums(
            elements,
            lengths_to_offsets(
                np.bincount(subset_indices, minlength=subset_offsets[-1])
            ),
        )
        row = element_row_indices(n_segments)
        segment = concat_ranges(0, n_segments)
        return Subsets(
            row, segment, sums + combine_hashes(band[row], segment), subset_indices
        )
