"""Exact substring deduplication: remove passages that occur in an earlier document, using seed-and-extend.

1. *Winnow.* For every window of ``min_words`` words, select the n-gram of ``anchor_words`` words with the minimum hash
   as its anchor. Identical windows get identical anchors, and adjacent windows usually share one, so anchors are sparse.
2. *Seed.* Join each occurrence of an anchor to the anchor's first occurrence in the corpus, its *origin*.
   This produces one seed per occurrence, regardless of how many documents share the passage.
3. *Extend.* Chain aligned seeds, extract their context from both texts, and extend each seed word by word in both
   directions. Matches of at least ``min_words`` words are duplicates.
4. *Reseed.* Two later documents may still match each other after both diverge from the origin. Windows around a seed
   that its match doesn't cover are therefore matched against each other, keyed by their position in the origin and
   their 64-bit hash. This ensures no duplicate window is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.batches import flat_map_chunks, map_chunks_to_column
from storecast.llm.frames import staged, clean_text_column, unused_column_name
from storecast.llm.ragged import (
    as_lists,
    as_structs,
    coverage_mask,
    lengths_to_offsets,
    element_row_indices,
    row_sums,
)
from storecast.llm.words import (
    TokenizedTexts,
    combine_hashes,
    ngram_hashes,
    text_bytes,
    word_byte_ranges,
)
from storecast.runtime import materialize

# Seeds are chained within blocks of this many words to limit the amount of text per row.
CHAIN_WORDS = 512

_ANCHOR_SCHEMA = (
    "anchor long, doc_id long, variant int, word int, first_byte int, end_byte int"
)
_MATCH_SCHEMA = "doc_id long, variant int, origin_id long, origin_start int, start int, end int, open_window long"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start int, end int>>"


@dataclass(frozen=True)
class _SubstringMatcher:
    """Per-chunk steps of substring deduplication. Positions are zero-based word indices and ranges are half-open."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor on either side."""
        return self.min_words - self.anchor_words

    def winnow(
        self, texts: pa.Array, doc_ids: pa.Array, variants: pa.Array
    ) -> pa.StructArray:
        """Select anchors and return each with the byte range of its context.

        Anchors with identical context in a text are deduplicated, keeping the first, so repetitive texts yield few.
        """
        words = TokenizedTexts.of(texts)
        ngrams = ngram_hashes(words.hashes(), self.anchor_words)
        starts, n_windows = words.windows(self.min_words)
        minimizers = _sliding_argmin(ngrams, self.reach + 1)[starts]
        is_new = np.diff(minimizers, prepend=-1) != 0
        pos = minimizers[is_new]
        row = element_row_indices(n_windows)[is_new]
        first = np.maximum(pos - self.reach, words.offsets[row])
        last = np.minimum(pos, words.offsets[row + 1] - self.min_words)
        window_hashes = ngram_hashes(ngrams, self.min_words, self.anchor_words)
        context_hashes = combine_hashes(
            window_hashes[first], window_hashes[last], pos - first, pos - last, row
        )
        unique_idx = np.sort(np.unique(context_hashes, return_index=True)[1])
        pos = pos[unique_idx]
        row = row[unique_idx]
        first = first[unique_idx]
        last = last[unique_idx]
        word_starts, word_ends = word_byte_ranges(texts)
        text_starts = text_bytes(texts)[1][row]
        return as_structs(
            anchor=ngrams[pos].view(np.int64),
            doc_id=doc_ids.take(row),
            variant=variants.take(row),
            word=pos - words.offsets[row],
            first_byte=word_starts[first] - text_starts,
            end_byte=word_ends[last + self.min_words - 1] - text_starts,
        )

    def extend(
        self, excerpts: pa.Array, origin_excerpts: pa.Array, chains: pa.StructArray
    ) -> pa.StructArray:
        """Return each chain's matches of at least ``min_words`` words, and the unmatched windows around its seeds."""
        n_chains = len(chains)
        words = TokenizedTexts.of(pa.concat_arrays([excerpts, origin_excerpts]))
        offsets = words.offsets[: n_chains + 1]
        origin_offsets = words.offsets[n_chains:]
        row = element_row_indices(words.counts[:n_chains])
        text_shift = chains.field("first_word").to_numpy() - offsets[:-1]
        origin_shift = text_shift - chains.field("shift").to_numpy()
        alignment_shift = (
            origin_shift
            - chains.field("origin_first_word").to_numpy()
            + origin_offsets[:-1]
        )
        aligned_pos = np.arange(len(row)) + alignment_shift[row]
        is_match = (aligned_pos >= origin_offsets[row]) & (
            aligned_pos < origin_offsets[row + 1]
        )
        is_match &= words.codes[: len(row)] == words.codes.take(
            aligned_pos, mode="clip"
        )

        seed_row = element_row_indices(chains.field("seeds").value_lengths().to_numpy())
        seeds = chains.field("seeds").flatten().to_numpy() - text_shift[seed_row]
        mismatches = np.concatenate([[-1], np.flatnonzero(~is_match), [len(row)]])
        next_mismatch = np.searchsorted(mismatches, seeds)
        left = np.maximum(mismatches[next_mismatch - 1] + 1, offsets[seed_row])
        right = np.minimum(mismatches[next_mismatch], offsets[seed_row + 1])
        meets_min_length = right - left >= self.min_words
        left = np.unique(left[meets_min_length])
        right = np.unique(right[meets_min_length])

        first_windows = np.maximum(seeds - self.reach, offsets[seed_row])
        last_windows = np.minimum(seeds, offsets[seed_row + 1] - self.min_words)
        matched = coverage_mask(left, right - self.min_words + 1, len(row))
        unmatched_starts = np.flatnonzero(
            coverage_mask(first_windows, last_windows + 1, len(row)) & ~matched
        )
        hashes = ngram_hashes(words.hashes()[: len(row)], self.min_words)[
            unmatched_starts
        ].view(np.int64)

        starts = np.append(left, unmatched_starts)
        ends = np.append(right, unmatched_starts + self.min_words)
        chain_idx = row[starts]
        return as_structs(
            **{
                name: chains.field(name).take(chain_idx)
                for name in ("doc_id", "variant", "origin_id")
            },
            origin_start=starts + origin_shift[chain_idx],
            start=starts + text_shift[chain_idx],
            end=ends + text_shift[chain_idx],
            open_window=pa.concat_arrays(
                [pa.nulls(len(left), pa.int64()), pa.array(hashes)]
            ),
        )

    def cut(self, texts: pa.Array, matches: pa.ListArray) -> pa.StructArray:
        """Remove matched windows and their other occurrences in the same text, merging them into maximal ranges."""
        words = TokenizedTexts.of(texts)
        n_words = len(words.codes)
        flat_matches = matches.flatten()
        text_offsets = np.repeat(
            words.offsets[:-1], matches.value_lengths().fill_null(0).to_numpy()
        )
        last_windows = (
            text_offsets + flat_matches.field("end").to_numpy() - self.min_words
        )
        matched = coverage_mask(
            text_offsets + flat_matches.field("start").to_numpy(),
            last_windows + 1,
            n_words,
        )
        starts, n_windows = words.windows(self.min_words)
        hashes = combine_hashes(
            ngram_hashes(words.codes, self.min_words)[starts],
            element_row_indices(n_windows),
        )
        starts = starts[
            pc.is_in(hashes, pa.array(hashes[matched[starts]])).to_numpy(
                zero_copy_only=False
            )
        ]
        removed = coverage_mask(starts, starts + self.min_words, n_words)

        continues_run = np.zeros(n_words + 1, bool)
        continues_run[1:-1] = removed[:-1] & removed[1:]
        continues_run[words.offsets] = False
        first = np.flatnonzero(removed & ~continues_run[:-1])
        end = np.flatnonzero(removed & ~continues_run[1:]) + 1
        run_offsets = np.searchsorted(first, words.offsets)
        row = element_row_indices(np.diff(run_offsets))

        data, byte_offsets = text_bytes(texts)
        word_starts = np.append(word_byte_ranges(texts)[0], len(data))
        first_byte = word_starts[first]
        end_byte = np.minimum(word_starts[end], byte_offsets[row + 1])
        output_offsets = byte_offsets - lengths_to_offsets(
            row_sums(end_byte - first_byte, run_offsets)
        )
        output_data = data[~coverage_mask(first_byte, end_byte, len(data))]
        removed_ranges = as_structs(
            start=first - words.offsets[row], end=end - words.offsets[row]
        )
        return as_structs(
            text=pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(output_offsets), pa.py_buffer(output_data)
            ),
            n_words=words.counts,
            n_removed=row_sums(end - first, run_offsets),
            repeats=as_lists(removed_ranges, np.diff(run_offsets)),
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32).astype(np.int64)


def _chain_seeds(anchors: DataFrame, context_words: int) -> DataFrame:
    """Join each occurrence of a shared anchor to its origin, and group aligned seeds into chains."""
    location = F.struct("doc_id", "variant", "word", "first_byte", "end_byte")
    origins = (
        anchors.groupBy("anchor")
        .agg(F.min(location).alias("origin"), F.max("doc_id").alias("last_id"))
        .filter(F.col("origin.doc_id") < F.col("last_id"))
    )
    # The hint forces a separate shuffle of the origins, which Spark needs to split a skewed join on a hot anchor.
    seeds = anchors.join(origins.hint("rebalance"), "anchor").filter(
        location != F.col("origin")
    )
    return seeds.groupBy(
        "doc_id",
        "variant",
        F.col("origin.doc_id").alias("origin_id"),
        F.col("origin.variant").alias("origin_variant"),
        (F.col("word") - F.col("origin.word")).alias("shift"),
        F.floor(F.col("word") / CHAIN_WORDS).alias("stretch"),
    ).agg(
        F.collect_list("word").alias("seeds"),
        F.greatest(F.min("word") - context_words, F.lit(0)).alias("first_word"),
        F.greatest(F.min("origin.word") - context_words, F.lit(0)).alias(
            "origin_first_word"
        ),
        F.array(F.min("first_byte"), F.max("end_byte")).alias("bytes"),
        F.array(F.min("origin.first_byte"), F.max("origin.end_byte")).alias(
            "origin_bytes"
        ),
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each chain's context excerpts from its own text and from the origin text."""

    def extract_excerpt(bounds: Column) -> Column:
        return (
            F.col("text")
            .cast("binary")
            .substr(bounds[0] + 1, bounds[1] - bounds[0])
            .cast("string")
        )

    # Both joins use the same column names and join keys for the texts, so Spark reuses a single shuffle.
    chain = F.col("chain")
    origin_condition = (chain.origin_id == F.col("doc_id")) & (
        chain.origin_variant == F.col("variant")
    )
    doc_condition = (chain.doc_id == F.col("doc_id")) & (
        chain.variant == F.col("variant")
    )
    return (
        chains.select(F.struct("*").alias("chain"))
        .join(texts, origin_condition)
        .select("chain", extract_excerpt(chain.origin_bytes).alias("origin_excerpt"))
        .join(texts, doc_condition)
        .select(
            extract_excerpt(chain.bytes).alias("excerpt"), "origin_excerpt", "chain"
        )
    )


def _matches_with_earlier(candidates: DataFrame) -> DataFrame:
    """Collect each document's word ranges that also occur in a document with a smaller id."""
    extended = candidates.filter(
        F.col("open_window").isNull() & (F.col("origin_id") < F.col("doc_id"))
    )
    join_keys = ["origin_id", "origin_start", "open_window"]
    windows = candidates.filter(F.col("open_window").isNotNull())
    shared_windows = (
        windows.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    reseeded = windows.join(shared_windows.hint("rebalance"), join_keys).filter(
        F.col("first_id") < F.col("doc_id")
    )
    return (
        extended.unionByName(reseeded.select(*candidates.columns))
        .groupBy("doc_id", "variant")
        .agg(F.collect_set(F.struct("start", "end")).alias("matches"))
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 16,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Sequences are compared word by word on the original input, ignoring whitespace differences. Returns ``docs`` with
    the deduplicated text, ``n_words`` (before removal), ``n_removed`` and ``repeats`` (the maximal removed word ranges,
    zero-based and half-open). A duplicate's trailing whitespace is also removed. ``anchor_words`` affects only cost.

    Null text is treated and returned as empty. Repetition confined to one text is not removed. Rows with a null id
    are excluded from matching. Rows that share an id are not deduplicated against each other, and all are returned.
    Long texts are not truncated, and empty input produces empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    matcher = _SubstringMatcher(min_words, anchor_words)
    # The variant is a text hash that distinguishes different texts with the same id.
    id_col = F.col(doc_id).cast("long")
    variant_col = F.hash(clean_text_column(text))
    texts = docs.select(
        clean_text_column(text).alias("text"),
        id_col.alias("doc_id"),
        variant_col.alias("variant"),
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    with staged(docs.sparkSession, "seeds") as stage:
        anchors = stage(flat_map_chunks(matcher.winnow, _ANCHOR_SCHEMA, texts))
        chains = stage(_chain_seeds(anchors, matcher.reach))
        candidates = stage(
            flat_map_chunks(
                matcher.extend, _MATCH_SCHEMA, _with_excerpts(chains, texts)
            )
        )
        matches = materialize(_matches_with_earlier(candidates), "repeats")

    temp_name = unused_column_name(docs)
    match_col = F.col(temp_name)
    join_condition = (id_col == match_col.doc_id) & (variant_col == match_col.variant)
    out = map_chunks_to_column(
        matcher.cut, _DEDUP_RESULT_SCHEMA, clean_text_column(text), match_col.matches
    )
    return (
        docs.join(
            matches.select(F.struct("*").alias(temp_name)), join_condition, "left"
        )
        .withColumns(
            {
                text: out.text,
                "n_words": out.n_words,
                "n_removed": out.n_removed,
                "repeats": out.repeats,
            }
        )
        .drop(temp_name)
    )
