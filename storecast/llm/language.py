"""Compression-based language identification: predict the language whose context tree gives the shortest code length."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.batches import flat_map_chunks, map_chunks_to_column
from storecast.llm.context_trees import (
    MAX_ORDER,
    ContextTree,
    byte_ngrams,
    code_lengths,
)
from storecast.llm.frames import staged, clean_text_column
from storecast.llm.ragged import as_structs

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, its posterior probability and the code length for each text in a chunk."""
        if not self.trees:
            return pa.repeat(
                {"lang_pred": UNDETERMINED, "score": 0.0, "code_bits": None}, len(texts)
            )
        bits = code_lengths(list(self.trees.values()), texts)
        min_bits = bits.min(axis=1)
        has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.trees, UNDETERMINED])
        return as_structs(
            lang_pred=labels.take(
                np.where(has_no_letters, len(self.trees), bits.argmin(axis=1))
            ),
            score=np.where(
                has_no_letters, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            code_bits=pa.array(min_bits, mask=has_no_letters),
        )


def _count_ngrams(order: int, texts: pa.Array, languages: pa.Array) -> pa.StructArray:
    language_counts = []
    for language in languages.unique():
        ngrams, counts = np.unique(
            byte_ngrams(texts.filter(pc.equal(languages, language)), order)[0],
            return_counts=True,
        )
        language_counts.append(
            as_structs(lang=pa.repeat(language, len(ngrams)), gram=ngrams, count=counts)
        )
    return pa.concat_arrays(language_counts)


def _context_counts(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per ``lang`` and ``depth``, and add ``tier``, the floor of the context's log2 frequency."""
    ngrams_df = flat_map_chunks(
        partial(_count_ngrams, order), "lang string, gram long, count long", labelled_df
    )
    context = F.col("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * depth) - 1"))
    return (
        ngrams_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(
            "lang",
            "depth",
            F.expr(f"shiftright(gram, 8 * ({order} - depth))").alias("gram"),
        )
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "tier",
            F.floor(
                F.log2(
                    F.sum("count").over(Window.partitionBy("lang", "depth", context))
                )
            ),
        )
    )


def _prune_contexts(counts_df: DataFrame, entries_per_language: int) -> DataFrame:
    """Keep each language's root and its most frequent contexts within the entry budget.

    A suffix is at least as frequent as its context, so the suffixes of retained contexts are also retained.
    """
    tier_window = Window.partitionBy("lang").orderBy(F.desc("tier"))
    tiers_df = counts_df.filter(F.col("depth") > 0).groupBy("lang", "tier").count()
    top_tiers_df = tiers_df.withColumn("total", F.sum("count").over(tier_window))
    top_tiers_df = top_tiers_df.filter(F.col("total") <= entries_per_language - 256)
    branches_df = counts_df.filter(F.col("depth") > 0).join(
        top_tiers_df, ["lang", "tier"], "left_semi"
    )
    return counts_df.filter(F.col("depth") == 0).unionByName(branches_df).drop("tier")


def train_language_model(
    docs_df: DataFrame,
    order: int = 4,
    max_entries: int = 1_000_000,
    *,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on the full labelled texts by counting the bytes that follow each context of up to ``order`` bytes.

    The model stores at most ``max_entries`` counts, with an equal budget per language. If a language exceeds its
    budget, its rarest contexts are pruned and back off to shorter suffixes. Rows without a label or text contribute no
    counts, duplicate rows are counted each time, and empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled_df = docs_df.select(
        clean_text_column(text).alias("text"), F.col(lang).cast("string").alias("lang")
    ).dropna()
    with staged(docs_df.sparkSession, "contexts") as stage:
        counts_df = stage(_context_counts(labelled_df, order))
        entries_per_language = max_entries // max(
            counts_df.select("lang").distinct().count(), 1
        )
        if entries_per_language < 256:
            raise ValueError(
                "max_entries leaves no room for the 256 bytes of every language"
            )
        entries = _prune_contexts(counts_df, entries_per_language).toArrow()
    trees = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        lang_entries = entries.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            order,
            *(lang_entries[name].to_numpy() for name in ("depth", "gram", "count")),
        )
    return LanguageModel(trees)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under uniform priors, and its code length ``code_bits``.

    Only the text column is used, without truncation. Ties go to the language whose name sorts first. A text that is
    null or has no letters gets 'und', score 0 and a null code length, as does every text if the model has no languages.
    Rows are scored independently, so duplicates get identical results and empty input produces empty output.
    """
    prediction = map_chunks_to_column(
        model.predict,
        "lang_pred string, score double, code_bits double",
        clean_text_column(text),
    )
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "code_bits")}
    )
