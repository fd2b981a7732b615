"""Exact Jaccard similarity self-join on word shingles, using the pigeonhole filter from ``segments``.

1. *Screen.* Filter out documents that cannot have a match, and deduplicate identical shingle sets.
2. *Index.* Add the subsets of the remaining sets to an inverted index. A set that cannot avoid high-frequency subsets
   is *heavy*, and their one-deletion neighbours are indexed too. Light sets probe for all their matches, so heavy sets
   only need to probe for other heavy sets.
3. *Allocate.* For each set, choose the segment levels that minimize total posting list length, and probe those lists.
4. *Verify.* Join probes to their posting lists in rounds of increasing size, and verify each candidate pair on the
   full sets. Pairs already connected in earlier rounds are skipped, so a very large cluster of near-duplicates costs
   only a few comparisons per member while still producing the connected components of the full similarity graph.

``similarity_join`` returns the edges of that graph. It cannot skip pairs, so it joins each probe to its entire posting
list, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.batches import CHUNK_SIZE, flat_map_chunks, map_chunks_to_column
from storecast.llm.components import connected_components
from storecast.llm.frames import staged, clean_text_column, unused_column_name
from storecast.llm.ragged import as_lists, as_structs, element_row_indices
from storecast.llm.screening import screen_candidates
from storecast.llm.segments import SizeBands
from storecast.runtime import Stage, materialize

# Approximate number of postings per list in the first round, and the growth factor for each later round.
FIRST_ROUND_SIZE = 4
ROUND_GROWTH_FACTOR = 32

# When probing entire posting lists, split them into blocks of about this size to spread the work across tasks.
MEMBERS_PER_BLOCK = 256

SKETCH_WORDS = 8

_CHUNK_ELEMENTS = CHUNK_SIZE // 8
_INDEX_ENTRY_SCHEMA = "key long, doc_id long, at_home boolean, heavy boolean, spare int, segment int, is_subset boolean"


@dataclass(frozen=True)
class SimilarityJoin:
    """All similar pairs in a corpus, with identical shingle sets deduplicated to avoid redundant pairs.

    ``members`` contains each row's ``doc_id``, ``n_shingles`` and ``representative`` (the minimum ID with the same set).
    ``links`` contains one row per similar pair of representatives, with ``left`` < ``right`` and their ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def _index_entries(
    bands: SizeBands,
    sets: pa.ListArray,
    doc_ids: pa.Array,
    home_levels: pa.Array,
    lower_levels: pa.Array,
) -> pa.StructArray:
    """Build entries for each set's subsets in bands with a nonzero level, plus deletion neighbours for heavy sets."""
    elements = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    entries = []
    for is_home_band, levels in (
        (True, home_levels.to_numpy()),
        (False, lower_levels.to_numpy()),
    ):
        subsets = bands.split(elements, sizes, is_home_band)
        subset_indices = np.flatnonzero(levels[subsets.row] > 0)
        deletion_mask = np.repeat(levels == 2, sizes)
        entry_indices = np.append(subset_indices, subsets.holders[deletion_mask])
        keys = subsets.key[entry_indices]
        rows = subsets.row[entry_indices]
        keys[len(subset_indices) :] -= elements[deletion_mask]
        entries.append(
            as_structs(
                key=keys.view(np.int64),
                doc_id=doc_ids.take(rows),
                at_home=np.full(len(rows), is_home_band),
                heavy=levels[rows] == 2,
                spare=bands.spare_levels(sizes, is_home_band, levels)[rows],
                segment=subsets.segment[entry_indices],
                is_subset=np.arange(len(rows)) < len(subset_indices),
            )
        )
    return pa.concat_arrays(entries)


def _parity_sketches(sets: pa.ListArray) -> pa.ListArray:
    """Build a parity bitmap for each set, in which every element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS
    rows = element_row_indices(sets.value_lengths().fill_null(0).to_numpy())
    flip_counts = np.bincount(
        rows * n_bits + sets.flatten().to_numpy() % n_bits, minlength=len(sets) * n_bits
    )
    return as_lists(
        np.packbits(flip_counts % 2 == 1).view(np.int64),
        np.full(len(sets), SKETCH_WORDS),
    )


def _distinct_sets(candidate_docs: DataFrame) -> DataFrame:
    """Deduplicate shingle sets, keeping the minimum ID for each, and add a sketch to heavy sets."""
    sets = candidate_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(
            F.max(name).alias(name)
            for name in ("n_shingles", "home_level", "lower_level")
        ),
        F.first("shingles").alias("shingles"),
    )
    is_heavy = F.greatest("home_level", "lower_level") == 2
    sketch = map_chunks_to_column(
        _parity_sketches,
        "array<long>",
        F.when(is_heavy, F.col("shingles")),
        size=_CHUNK_ELEMENTS,
    )
    return sets.withColumn("sketch", F.when(is_heavy, sketch))


def _random_rank() -> Column:
    """Hash ``doc_id`` to a pseudorandom rank in [0, 1) that is consistent across posting lists."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53


def _with_list_lengths(entries: DataFrame, stage: Stage) -> DataFrame:
    """Keep the entries that could match another set, and add the lengths of the three posting lists for their key."""
    is_subset = F.col("is_subset")
    is_heavy = F.col("heavy")
    lengths = entries.groupBy("key").agg(
        F.count_if(is_subset).alias("subsets"),
        F.count_if(is_subset & is_heavy).alias("heavy_subsets"),
        F.count_if(~is_subset).alias("neighbours"),
        F.min(F.when(is_subset, _random_rank())).alias("least_draw"),
    )
    can_match = (F.col("subsets") > 1) | (F.col("heavy_subsets") > 0) & (
        F.col("neighbours") > 0
    )
    return entries.join(stage(lengths.filter(can_match)), "key")


def _route_to_posting_lists(
    entries: DataFrame, *routes: tuple[Column, str, int]
) -> DataFrame:
    """Emit one row per entry and matching route. Each route is a (condition, posting list type, level) tuple."""
    targets = [
        F.when(
            condition,
            F.struct(
                F.xxhash64("key", F.lit(kind)).alias("list"),
                F.col(kind).alias("length"),
                F.lit(level).alias("level"),
            ),
        )
        for condition, kind, level in routes
    ]
    return entries.select("*", F.inline(F.array(*targets))).filter(
        F.col("list").isNotNull()
    )


def _round_for_position(position: Column) -> Column:
    """Return the verification round for a position in a posting list."""
    return F.ceil(
        F.log(
            float(ROUND_GROWTH_FACTOR),
            F.greatest(position / FIRST_ROUND_SIZE, F.lit(1.0)),
        )
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Select the posting lists each set probes, dropping up to ``spare`` of its most expensive levels."""
    is_subset = F.col("is_subset")
    is_heavy = F.col("heavy")
    lookups = _route_to_posting_lists(
        entries,
        (is_subset & ~is_heavy, "subsets", 1),
        (is_subset & is_heavy, "heavy_subsets", 1),
        (is_subset & is_heavy, "neighbours", 2),
        (~is_subset, "heavy_subsets", 2),
    )
    # Exclude the set's own posting from its level 1 lists. Level 2 includes level 1, so the cost is cumulative.
    n_candidates = F.col("length") - (F.col("level") == 1).cast("int")
    partition_cols = ["doc_id", "at_home", "heavy", "spare"]
    cost = F.sum(n_candidates).over(
        Window.partitionBy(*partition_cols, "segment").orderBy("level")
    )
    cost_desc_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("cost"), F.desc("level"), "segment"
    )
    return (
        lookups.repartition("doc_id", "at_home")
        .withColumn("cost", cost)
        .withColumn("dearness", F.dense_rank().over(cost_desc_window))
        .filter((F.col("dearness") > F.col("spare")) & (n_candidates > 0))
        .select(
            "list",
            "doc_id",
            "heavy",
            _round_for_position(F.col("length")).alias("last_wave"),
        )
    )


def _build_postings(entries: DataFrame) -> DataFrame:
    """Build the postings for every list and assign each to a verification round (``wave``)."""
    is_subset = F.col("is_subset")
    routes = (
        (is_subset, "subsets", 1),
        (is_subset & F.col("heavy"), "heavy_subsets", 1),
        (~is_subset, "neighbours", 2),
    )
    position = (_random_rank() - F.col("least_draw")) * F.col("length")
    return _route_to_posting_lists(entries, *routes).select(
        "list", "doc_id", _round_for_position(position).alias("wave")
    )


def _index(
    sets: DataFrame, bands: SizeBands, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Build the inverted index, returning the probes for all sets and the postings of the probed lists."""
    index_input = sets.select("shingles", "doc_id", "home_level", "lower_level")
    entries = flat_map_chunks(
        partial(_index_entries, bands),
        _INDEX_ENTRY_SCHEMA,
        index_input,
        _CHUNK_ELEMENTS,
    )
    entries = stage(_with_list_lengths(entries, stage))
    probes = stage(_allocate_probes(entries))
    return probes, stage(
        _build_postings(entries).join(
            probes.select("list").distinct().hint("rebalance"), "list"
        )
    )


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct probe (``own``) and posting (``other``) pairs that pass the size and sketch filters."""
    probe, posting = F.col("own"), F.col("other")
    hamming_distance = reduce(
        add,
        (
            F.bit_count(probe.sketch[i].bitwiseXOR(posting.sketch[i]))
            for i in range(SKETCH_WORDS)
        ),
    )
    min_difference = F.greatest(
        F.abs(probe.n_shingles - posting.n_shingles), hamming_distance
    )
    is_larger = F.struct(probe.n_shingles, probe.doc_id) > F.struct(
        posting.n_shingles, posting.doc_id
    )
    return (
        pairs.filter(is_larger | ~F.col("heavy"))
        .filter(
            min_difference * (100 + percent)
            <= (probe.n_shingles + posting.n_shingles) * (100 - percent)
        )
        .select(
            F.least(probe.doc_id, posting.doc_id).alias("left"),
            F.greatest(probe.doc_id, posting.doc_id).alias("right"),
        )
        .distinct()
    )


def _all_candidates(
    probes: DataFrame, postings: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Generate filtered candidate pairs by joining each probe to every other document in its posting list."""
    nodes = sets.select(
        "doc_id", F.struct("doc_id", "n_shingles", "sketch").alias("node")
    )
    block_counts = (
        postings.groupBy("list")
        .agg(F.ceil(F.count("*") / MEMBERS_PER_BLOCK).alias("n_blocks"))
        .hint("rebalance")
    )

    def assign_blocks(entries: DataFrame, block: Column, node_col: str) -> DataFrame:
        joined = entries.join(nodes, "doc_id").join(block_counts, "list")
        return joined.withColumn("block", block).withColumnRenamed("node", node_col)

    posting_side = assign_blocks(
        postings, F.pmod(F.xxhash64("doc_id"), "n_blocks"), "other"
    )
    probe_side = assign_blocks(
        probes, F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)), "own"
    )
    pairs = probe_side.join(posting_side, ["list", "block"])
    return _filter_candidate_pairs(
        pairs.filter(F.col("own.doc_id") != F.col("other.doc_id")), percent
    )


def _unconnected_candidates(
    probes: DataFrame, postings: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Generate filtered candidate pairs of probes and postings that are not yet in the same component."""
    postings = postings.join(nodes, "doc_id")
    # Split each posting list into a random member's component (most likely the largest) and the rest. Probes from
    # that component join only to the rest, so pairs within the component are never generated.
    main_components = (
        postings.groupBy("list")
        .agg(F.min_by("component", _random_rank()).alias("main"))
        .hint("rebalance")
    )
    in_main = F.col("component") == F.col("main")
    target_sides = F.when(in_main, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    node = F.struct(*nodes.columns)
    posting_side = postings.join(main_components, "list").select(
        "list", in_main.alias("side"), node.alias("other")
    )
    probe_side = (
        probes.join(nodes, "doc_id")
        .join(main_components, "list")
        .select(
            "list", F.explode(target_sides).alias("side"), "heavy", node.alias("own")
        )
    )
    pairs = probe_side.join(posting_side, ["list", "side"])
    return _filter_candidate_pairs(
        pairs.filter(F.col("own.component") != F.col("other.component")), percent
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs that meet the similarity threshold, and add their exact similarity as ``jaccard``."""
    for side in ("left", "right"):
        pairs = pairs.join(
            sets.select(
                F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")
            ),
            side,
        )
    overlap = F.size(F.array_intersect("left_set", "right_set")).cast("long")
    total_size = F.size("left_set").cast("long") + F.size("right_set")
    similar_pairs = pairs.filter(
        overlap * (100 + percent) >= total_size * percent
    ).withColumn("common", overlap)
    return similar_pairs.select(
        "left",
        "right",
        (F.col("common") / (total_size - F.col("common"))).alias("jaccard"),
    )


def _with_component(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    joined = df.join(roots, F.col("doc_id") == F.col("node"), "left")
    return joined.select(*df.columns, F.coalesce("root", "doc_id").alias(output_col))


def _screen_documents(
    docs: DataFrame,
    bands: SizeBands,
    shingle_words: int,
    doc_id: str,
    text: str,
    stage: Stage,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        clean_text_column(text).alias("text"),
        F.col(doc_id).cast("long").alias("doc_id"),
    )
    return stage(screen_candidates(texts, bands, shingle_words, stage))


def _with_representative(candidate_docs: DataFrame, sets: DataFrame) -> DataFrame:
    return candidate_docs.join(
        sets.select("digest", F.col("doc_id").alias("representative")), "digest"
    )


def _cluster_candidates(
    candidate_docs: DataFrame, bands: SizeBands, stage: Stage
) -> DataFrame:
    """Compute the connected components of the candidate documents that remain after screening."""
    sets = stage(_distinct_sets(candidate_docs))
    roots = connected_components(
        _with_representative(candidate_docs, sets).select("doc_id", "representative"),
        stage,
    )
    probes, postings = _index(sets, bands, stage)
    for round_id in sorted(
        row.wave for row in postings.select("wave").distinct().collect()
    ):
        nodes = _with_component(
            sets.select("doc_id", "n_shingles", "sketch"), roots, "component"
        )
        round_probes = probes.filter(F.col("last_wave") >= round_id)
        round_postings = postings.filter(F.col("wave") == round_id)
        candidate_pairs = _unconnected_candidates(
            round_probes, round_postings, nodes, bands.percent
        )
        edges = stage(
            _verify(candidate_pairs, sets, bands.percent).select("left", "right")
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges), stage)
    return roots


def similarity_components(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum ID in its connected component).

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter
    text has a single shingle of all its words. Two documents match if the Jaccard similarity of their shingle sets is
    at least ``percent`` / 100. There are no false negatives. Shingles are compared by their 64-bit hashes.

    Null or blank texts have an empty set and match nothing. Rows with a null ID also match nothing, and get a null
    component. Rows with a duplicate ID are all returned, in the same component. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    bands = SizeBands(percent)
    with staged(docs.sparkSession, "jaccard") as stage:
        screened = _screen_documents(docs, bands, shingle_words, doc_id, text, stage)
        roots = _cluster_candidates(
            screened.filter(F.col("digest").isNotNull()), bands, stage
        )
        return materialize(
            _with_component(
                screened.select("doc_id", "n_shingles"), roots, "component_id"
            ),
            "groups",
        )


def similarity_join(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SimilarityJoin:
    """Return the matching pairs, as defined in ``similarity_components``, using one representative per distinct set.

    Identical sets collapse to a single representative, but n distinct, mutually similar sets produce n(n-1)/2 edges.
    Use ``similarity_components`` if you only need the clusters.

    A null or blank text is its own representative and has no edges. Rows with a null ID have no representative. Rows
    with a duplicate ID all appear in ``members``; an ID never matches itself, and an edge between two IDs has the
    highest similarity among their sets. Texts are never truncated, other columns are ignored, and empty input produces
    empty results.
    """
    bands = SizeBands(percent)
    with staged(docs.sparkSession, "jaccard") as stage:
        screened = _screen_documents(docs, bands, shingle_words, doc_id, text, stage)
        candidate_docs = screened.filter(F.col("digest").isNotNull())
        sets = stage(_distinct_sets(candidate_docs))
        similar_pairs = _verify(
            _all_candidates(*_index(sets, bands, stage), sets, percent), sets, percent
        )
        edges = similar_pairs.groupBy("left", "right").agg(
            F.max("jaccard").alias("jaccard")
        )
        singletons = screened.filter(F.col("digest").isNull()).withColumn(
            "representative", F.col("doc_id")
        )
        members = _with_representative(candidate_docs, sets).unionByName(singletons)
        members = members.select("doc_id", "n_shingles", "representative")
        return SimilarityJoin(
            materialize(members, "members"), materialize(edges, "links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first row, ordered by ID and then text, of each cluster found by ``similarity_components``.

    Rows with a null ID and texts with no words belong to no cluster and are retained.
    """
    components = similarity_components(
        docs, percent, shingle_words, doc_id=doc_id, text=text
    )
    temp_col = unused_column_name(docs)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias(temp_col)
    )
    first_per_id = (
        docs.filter(F.col(doc_id).isNotNull())
        .withColumn(
            temp_col,
            F.row_number().over(
                Window.partitionBy(doc_id).orderBy(F.asc_nulls_last(text))
            ),
        )
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    return first_per_id.join(
        duplicate_ids, F.col(doc_id) == F.col(temp_col), "left_anti"
    ).union(docs.filter(F.col(doc_id).isNull()))
