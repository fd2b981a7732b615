"""First stage of the Jaccard join: prune documents that provably have no match.

A document with enough unique subsets can be assigned all its required levels at no cost, so it has no candidates.
This applies to most of a corpus. The check counts every subset of every document, so subsets are shuffled as short
keys packed into arrays. Key collisions make subsets appear shared, which adds work but causes no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.llm.batches import CHUNK_SIZE, flat_map_chunks
from storecast.llm.ragged import as_lists, as_structs, factorize, lengths_to_offsets
from storecast.llm.segments import SizeBands, shingle_sets
from storecast.llm.words import combine_hashes
from storecast.runtime import Stage

# A subset key is heavy (flagged as "crowded") if it occurs in more than this many documents.
HEAVY_KEY_THRESHOLD = 8

TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS_PER_PARTITION = 4

_PACKED_KEYS_SCHEMA = "bucket int, keys array<int>, doc_ids array<long>, at_home array<boolean>, crowded array<boolean>"
_SUBSET_COUNTS_SCHEMA = "doc_id long, at_home boolean, n_shared long, n_crowded long"
_SCREENED_SCHEMA = "doc_id long, n_shingles long, home_level byte, lower_level byte, digest binary, shingles array<long>"


@dataclass(frozen=True)
class _CandidateScreener:
    bands: SizeBands
    shingle_words: int
    n_buckets: int

    def pack(self, texts: pa.Array, doc_ids: pa.Array) -> pa.StructArray:
        """Pack the subset keys of a chunk of documents into one row per hash bucket."""
        elements, sizes = shingle_sets(texts, self.shingle_words)
        parts = []
        for is_home_band in (True, False):
            subsets = self.bands.split(elements, sizes, is_home_band)
            mask = self.bands.takes_part(sizes, is_home_band)[subsets.row]
            parts.append(
                (
                    subsets.key[mask],
                    doc_ids.to_numpy()[subsets.row[mask]],
                    np.full(mask.sum(), is_home_band),
                )
            )
        keys, key_doc_ids, is_home_band = map(np.concatenate, zip(*parts, strict=True))

        # Emit one flagged entry per key that is already heavy in this chunk. Salt the rest to avoid bucket skew.
        key_codes = factorize(keys)
        is_heavy = np.bincount(key_codes)[key_codes] > HEAVY_KEY_THRESHOLD
        salt_indices = np.delete(
            np.flatnonzero(is_heavy),
            np.unique(key_codes[is_heavy], return_index=True)[1],
        )
        keys[salt_indices] = combine_hashes(
            keys[salt_indices], key_doc_ids[salt_indices], salt_indices
        )

        buckets = ((keys >> 32) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_ids, counts = np.unique(buckets, return_counts=True)
        columns = {
            "keys": keys.astype(np.int32),
            "doc_ids": key_doc_ids,
            "at_home": is_home_band,
            "crowded": is_heavy,
        }
        return as_structs(
            bucket=bucket_ids,
            **{name: as_lists(col[order], counts) for name, col in columns.items()},
        )

    def judge(
        self,
        texts: pa.Array,
        doc_ids: pa.Array,
        home: pa.StructArray,
        lower: pa.StructArray,
    ) -> pa.StructArray:
        """Return each document's maximum level in its home and lower bands, plus its shingles unless both are 0."""
        elements, sizes = shingle_sets(texts, self.shingle_words)

        def compute_level(
            subset_counts: pa.StructArray, is_home_band: bool
        ) -> np.ndarray:
            slack = self.bands.spare_levels(sizes, is_home_band, 1)
            exceeds_slack = [
                count.fill_null(0).to_numpy() > slack
                for count in subset_counts.flatten()
            ]
            return np.sum(exceeds_slack, axis=0) * self.bands.takes_part(
                sizes, is_home_band
            )

        home_level = compute_level(home, True)
        lower_level = compute_level(lower, False)
        is_candidate = home_level + lower_level > 0
        offsets = lengths_to_offsets(sizes)
        digests = [
            (
                xxhash.xxh3_128_digest(elements[offsets[row] : offsets[row + 1]])
                if needs_digest
                else None
            )
            for row, needs_digest in enumerate(is_candidate)
        ]
        return as_structs(
            doc_id=doc_ids,
            n_shingles=sizes,
            home_level=home_level,
            lower_level=lower_level,
            digest=pa.array(digests, pa.binary()),
            shingles=as_lists(
                elements[np.repeat(is_candidate, sizes)].view(np.int64),
                sizes * is_candidate,
            ),
        )


def _count_shared_subsets(packed_keys: pa.Table) -> pa.Table:
    """Count each document's subsets in one bucket that are shared with a potential match, and those that are heavy."""
    keys, doc_ids, is_home_band, heavy_flags = (
        pc.list_flatten(packed_keys[name]).to_numpy()
        for name in ("keys", "doc_ids", "at_home", "crowded")
    )
    key_codes = factorize(keys)
    key_counts = np.bincount(key_codes)
    heavy = (key_counts > HEAVY_KEY_THRESHOLD) | (
        np.bincount(key_codes, heavy_flags) > 0
    )
    shared = (heavy | (key_counts > 1) & (np.bincount(key_codes, is_home_band) > 0))[
        key_codes
    ]
    entries = pa.table(
        {
            "doc_id": doc_ids[shared],
            "at_home": is_home_band[shared],
            "n": heavy[key_codes[shared]] * 1,
        }
    )
    counts = entries.group_by(["doc_id", "at_home"], use_threads=False).aggregate(
        [("n", "count"), ("n", "sum")]
    )
    return counts.rename_columns({"n_count": "n_shared", "n_sum": "n_crowded"})


def screen_candidates(
    texts: DataFrame, bands: SizeBands, shingle_words: int, stage: Stage
) -> DataFrame:
    """Compute the shingle count and the maximum level required in each band for every (``text``, ``doc_id``) row.

    Level 0 means the document has no match in that band. Level 1 means its matches can be found without heavy keys.
    Otherwise it gets level 2. ``shingles`` and ``digest`` are populated only for documents with a level above 0.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    screener = _CandidateScreener(
        bands,
        shingle_words,
        max(n_bytes // TEXT_BYTES_PER_BUCKET, MIN_BUCKETS_PER_PARTITION * n_partitions),
    )
    packed = flat_map_chunks(
        screener.pack,
        _PACKED_KEYS_SCHEMA,
        texts.filter(F.col("doc_id").isNotNull()),
        2 * CHUNK_SIZE,
    )
    band_aggs = [
        F.struct(
            *(
                F.sum(F.when(in_band, F.col(name))).alias(name)
                for name in ("n_shared", "n_crowded")
            )
        ).alias(band)
        for band, in_band in (("home", F.col("at_home")), ("lower", ~F.col("at_home")))
    ]
    counts = stage(
        packed.groupBy("bucket")
        .applyInArrow(_count_shared_subsets, _SUBSET_COUNTS_SCHEMA)
        .groupBy("doc_id")
        .agg(*band_aggs)
    )
    return flat_map_chunks(
        screener.judge,
        _SCREENED_SCHEMA,
        texts.join(counts, "doc_id", "left").select("text", *counts.columns),
    )
