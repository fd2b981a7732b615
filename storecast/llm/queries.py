"""Predefined corpus queries. Each takes a Spark session and a data directory, and runs one operator on a full table.

Queries return counts and SHA-256 digests instead of text, so runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import (
    bpe,
    credentials,
    language,
    mixing,
    neighbours,
    personal_data,
    quality,
)
from storecast.llm.chat import ChatTemplate, format_conversations
from storecast.llm.near_duplicates import similarity_components
from storecast.llm.substrings import remove_duplicate_substrings

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Return the vocabulary in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def default_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix of 1.5 times the corpus size, cycling source weights 3, 1, 2, with at most two epochs per source."""
    return mixing.mix_sources(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, max_epochs=2
    )


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)


def _span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def serialize(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    digest = _sha256(serialize(base_spans)).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        serialize(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and a digest of the remaining words."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-contributing text parsed back from the output."""
    template = ChatTemplate()
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss).text, ""
    )
    parts = format_conversations(turns, template).select(
        "*",
        template.read_turns(F.col("text")).alias("turns"),
        template.unescaped(loss_text).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    # Digests need the full conversation. Only the few multi-part conversations are shuffled again to reassemble them.
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "turns", "trained")))
    reassembled = (
        parts.filter(F.col("n_parts") > 1)
        .groupBy("conv_id", "valid", "complete")
        .agg(
            F.flatten(sorted_parts.turns).alias("turns"),
            F.array_join(sorted_parts.trained, "").alias("trained"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    formatted = (
        parts.filter(F.col("n_parts") == 1)
        .select(*reassembled.columns)
        .union(reassembled)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _sha256("trained").alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "complete",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are excluded from training (``held_out``) to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and a model trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = quality.assess_quality(docs, model)
    return scored.select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "quality_score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, using the most frequent words in the corpus as the dictionary."""
    docs = read_table(spark, data_dir, "documents")
    return _span_report(
        credentials.find_secrets(docs, credentials.frequent_words(docs)),
        credentials.BASE_KINDS,
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers."""
    return _span_report(
        personal_data.find_personal_data(read_table(spark, data_dir, "documents")),
        personal_data.KINDS,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is a multiple of 100. ``score`` is the distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    nearest = neighbours.search(
        neighbours.build_index(embeddings), queries, exclude_self=True
    )
    return nearest.withColumnRenamed("distance", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words ``default_mix`` samples from each document, with its source's size and target."""
    mix = default_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), default_vocabulary(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )
