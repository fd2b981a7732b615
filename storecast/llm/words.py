"""Whitespace tokenization and word n-gram hashing for chunks of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from storecast.llm.ragged import lengths_to_offsets, concat_ranges, row_sums

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_FIRST, _SECOND, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into 64-bit hashes."""
    hashes = first.astype(np.uint64, copy=False)
    for other in others:
        hashes = (hashes + np.uint64(1)) * _GOLDEN + other.astype(np.uint64, copy=False)
        hashes ^= hashes >> 30
        hashes *= _FIRST
        hashes ^= hashes >> 27
        hashes *= _SECOND
        hashes ^= hashes >> 31
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash the ``width``-word n-gram at each position by repeated doubling from ``current_width``-word hashes."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the byte offset of each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_byte_ranges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets in the buffer returned by ``text_bytes``."""
    data, offsets = text_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words. ``codes`` index ``vocabulary``; ``counts`` and ``offsets`` are per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        counts = row_sums(is_word, tokens.offsets.to_numpy())
        return cls(
            codes[is_word], encoded.dictionary, counts, lengths_to_offsets(counts)
        )

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit hash. Unlike dictionary codes, hashes are stable across chunks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every ``width``-word window that fits within one text, and the window count per text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], n_windows), n_windows
