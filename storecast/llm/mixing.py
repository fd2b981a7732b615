"""Mix data sources to target weights on a low-discrepancy schedule, using only native Spark expressions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count. The
unit interval is divided among the sources in proportion to their block counts. Slot i of the schedule is assigned to
the source whose range contains the i-th van der Corput point, and a source's n-th slot gets its n-th block. These
points cover the interval evenly at every step, so any contiguous range of slots approximates the overall mixture.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.frames import clean_text_column, unused_column_name
from storecast.runtime import materialize

# Bin size for matching points to sources. Binning turns the range join into an equi-join.
POINTS_PER_CELL = 64


@dataclass(frozen=True)
class Mix:
    """Per-document statistics and training order for a data mixture.

    ``documents`` contains each document's ``size`` in words, its source's ``source_size`` and ``target``, and the
    number of words ``taken`` from it, including repeats. ``pieces`` defines the training order: for each ``slot``, the
    document spans in its block, with their ``position`` in the block, ``epoch``, ``first_word`` and ``n_words``. Slots
    are increasing but not consecutive. Both tables are keyed by ``doc_id``, ``source`` and ``digest``, a hash of the
    ID, source and text.
    """

    documents: DataFrame
    pieces: DataFrame


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.get(weights, source_index % len(cycle)))
    )


def _document_hash() -> Column:
    return F.xxhash64(
        F.col("doc_id"), F.col("source").isNull(), "source", clean_text_column("text")
    )


def _exclusive_running_sum(value_col: str | Column, window) -> Column:
    return F.coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _with_offset(df: DataFrame, value_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``value_col`` per stream, ordered by ``part`` then ``order_cols``.

    Only the per-part totals are combined in a single task, so this tolerates arbitrary skew across streams.
    """
    totals = df.groupBy("stream", "part").agg(F.sum(value_col).alias("total"))
    part_offset = _exclusive_running_sum(
        "total", Window.partitionBy("stream").orderBy("part")
    )
    local_offset = _exclusive_running_sum(
        value_col, Window.partitionBy("stream", "part").orderBy(*order_cols)
    )
    joined = df.join(
        totals.select("stream", "part", part_offset.alias("before")), ["stream", "part"]
    )
    return joined.withColumn("offset", F.col("before") + local_offset).drop(
        "before", "part"
    )


def _plan_sources(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target, integer word ``quota``, point range and ``stream`` ID."""
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .join(weights, F.col("source").eqNullSafe(F.col("weighed")), "left")
        .withColumn(
            "weight",
            F.when(
                (F.col("weight") > 0) & (F.col("weight") < float("inf")),
                F.col("weight"),
            ),
        )
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    # Water-filling: for each source, assume those that saturate earlier are capped and the rest share the remaining
    # budget. This never overestimates the words per unit of weight, and is exact for the first unsaturated source.
    saturation_window = Window.orderBy(
        F.asc_nulls_last(F.col("cap") / F.col("weight")), F.asc_nulls_last("source")
    )
    global_window = Window.partitionBy()
    remaining = F.sum("source_size").over(global_window) * float(
        volume
    ) - _exclusive_running_sum("cap", saturation_window)
    level = F.try_divide(
        remaining,
        F.sum("weight").over(global_window)
        - _exclusive_running_sum("weight", saturation_window),
    )
    allocation = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        sources.withColumn("level", F.when(F.col("weight").isNotNull(), level))
        .withColumn("target", F.least("cap", allocation))
        .withColumn("quota", F.least(F.round("target").cast("long"), F.floor("cap")))
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
        .withColumns(
            {
                "stream": F.row_number().over(name_window),
                "first_point": _exclusive_running_sum("n_blocks", name_window),
            }
        )
        .select(
            "source",
            "stream",
            "n_documents",
            "source_size",
            "target",
            "quota",
            "n_blocks",
            "first_point",
        )
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``stream``.

    The first 2^n van der Corput points, scaled by 2^n, are the bit-reversal permutation of the integers below 2^n, so
    every source gets exactly one slot per block. Slots whose points fall beyond the last source's range are unused.
    """
    n_bits = max((sources.agg(F.sum("n_blocks")).first()[0] or 0) - 1, 1).bit_length()
    point = reduce(
        add,
        (
            F.shiftleft(F.shiftright("slot", bit) % 2, n_bits - 1 - bit)
            for bit in range(n_bits)
        ),
    )
    points = (
        sources.sparkSession.range(1 << n_bits).toDF("slot").withColumn("point", point)
    )

    def to_cell(col: Column) -> Column:
        return F.floor(col / POINTS_PER_CELL)

    first = F.col("first_point")
    last = F.col("first_point") + F.col("n_blocks") - 1
    source_cells = sources.filter(F.col("n_blocks") > 0).withColumn(
        "cell", F.explode(F.sequence(to_cell(first), to_cell(last)))
    )
    slots = (
        points.withColumn("cell", to_cell(F.col("point")))
        .join(source_cells, "cell")
        .filter(F.col("point").between(first, last))
        .select(
            "stream",
            "slot",
            F.shiftright("slot", n_bits // 2).alias("part"),
            F.lit(1).alias("one"),
        )
    )
    return _with_offset(slots, "one", ["slot"]).select(
        "stream", F.col("offset").alias("block"), "slot"
    )


def _split_into_blocks(
    planned_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split shuffled documents into spans for each ``block`` of each ``stream``, up to the source's quota."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
    )
    n_parts = F.ceil(F.sqrt("n_documents"))
    doc_epochs = (
        planned_docs.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64("digest", "epoch", F.lit(seed)))
        .withColumn("part", F.col("epoch") * n_parts + F.pmod("draw", n_parts))
    )
    start = F.col("offset")
    end = F.least(F.col("offset") + F.col("size"), "quota")
    span_start = F.greatest(start, F.col("block") * block_words)
    span_end = F.least(end, (F.col("block") + 1) * block_words)
    return (
        _with_offset(doc_epochs, "size", ["draw", "doc_id", "digest"])
        .filter(start < end)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(start / block_words), F.floor((end - 1) / block_words)
                )
            ),
        )
        .withColumns(
            {
                "position": span_start % block_words,
                "first_word": span_start - start,
                "n_words": span_end - span_start,
            }
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) according to ``weights`` (``source``, ``weight``).

    A budget of ``volume`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. Targets are rounded to the
    nearest word, so a source's last block may be short and its last document truncated. The result is deterministic
    for a given input and seed. The source table (one row per source) is ranked in a single task.

    Null sources and IDs are treated as regular values. Sources without a positive weight are not sampled, and if a
    source has several weights the largest is used. Null texts have zero words, and long texts span multiple blocks.
    Rows are deduplicated on ID, source and text. Other columns are ignored, and empty input produces an empty mix.
    """
    if volume < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs and block_words must be positive"
        )
    word_count = F.regexp_count(clean_text_column("text"), F.lit(r"\S+")).cast("long")
    sizes = docs.select(
        "doc_id", "source", _document_hash().alias("digest"), word_count.alias("size")
    )
    sizes = materialize(sizes.distinct(), "sizes")
    sources = materialize(
        _plan_sources(sizes, weights, volume, max_epochs, block_words), "sources"
    )
    planned_docs = sizes.join(
        sources.withColumnRenamed("source", "planned"),
        F.col("source").eqNullSafe(F.col("planned")),
    )
    pieces = _split_into_blocks(planned_docs, block_words, seed).join(
        _schedule_blocks(sources), ["stream", "block"]
    )
    columns = (
        "slot",
        "position",
        "doc_id",
        "source",
        "digest",
        "epoch",
        "first_word",
        "n_words",
    )
    pieces = materialize(pieces.select(*columns), "mix")

    doc_key = F.struct("doc_id", "digest")
    sampled_counts = pieces.groupBy(doc_key.alias("document")).agg(
        F.sum("n_words").alias("taken")
    )
    documents = planned_docs.join(
        sampled_counts, doc_key == F.col("document"), "left"
    ).fillna({"taken": 0})
    return Mix(
        documents.select(
            "doc_id", "source", "digest", "size", "source_size", "target", "taken"
        ),
        pieces,
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``mix``, once per epoch, ordered by where they start in the schedule.

    Each source's last document is truncated after the last sampled word. All other texts are unchanged.
    """
    row_col = unused_column_name(docs)
    doc_epochs = mix.pieces.groupBy("doc_id", "digest", "epoch").agg(
        F.min(F.struct("slot", "position")).alias("place"),
        F.sum("n_words").alias("n_words"),
    )
    doc_key = F.struct("doc_id", "digest").alias("document")
    doc_epochs = doc_epochs.select(doc_key, "place", "n_words").join(
        mix.documents.select(doc_key, "size"), "document"
    )
    input_key = F.struct("doc_id", _document_hash().alias("digest"))
    unique_docs = docs.select(
        input_key.alias("document"), F.struct("*").alias(row_col)
    ).dropDuplicates(["document"])

    text = F.col(row_col).text
    truncated_text = F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, F.col("n_words").cast("int")), ""
    )
    output_row = F.col(row_col).withField(
        "text", F.when(F.col("n_words") < F.col("size"), truncated_text).otherwise(text)
    )
    return (
        unique_docs.join(doc_epochs, "document")
        .select("place", output_row.alias(row_col))
        .orderBy("place")
        .select(f"{row_col}.*")
    )
