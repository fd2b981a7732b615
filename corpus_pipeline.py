"""Corpus pipeline: filter, deduplicate, redact, mix and tokenize raw documents into a training mixture.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import bpe
from storecast.llm.mixing import mixed_documents
from storecast.llm.near_duplicates import drop_near_duplicates
from storecast.llm.personal_data import find_personal_data
from storecast.llm.quality import assess_quality, train_quality_model
from storecast.llm.queries import default_mix, default_vocabulary, read_table
from storecast.runtime import materialize, temporary_tables


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the base quality rules and a model trained on ``labels``. Drops null and empty texts."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return assess_quality(_nest_row(docs), model).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. No rows are dropped, and null texts stay null."""
    redacted = F.col("row").withField("text", F.col("redacted"))
    return _refresh_char_count(
        find_personal_data(_nest_row(docs))
        .select(redacted.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights in schedule order, preserving ids. Drops documents with no words."""
    return _refresh_char_count(mixed_documents(docs, default_mix(docs)))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and their decoded text. A null text yields no tokens."""
    encoded_df = bpe.round_trip(docs, default_vocabulary())
    return encoded_df.select(
        "doc_id",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("quality_rules", keep_good),
    ("jaccard_join", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark, "stages") as write_temp_table:
        for _, stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
