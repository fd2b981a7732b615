"""Detect secrets using three regex patterns and strength estimates for values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.batches import CHUNK_SIZE, flat_map_chunks
from storecast.llm.frames import staged, clean_text_column
from storecast.llm.guessing import StrengthEstimator
from storecast.llm.ragged import as_structs
from storecast.llm.spans import Span, find_uncovered_spans, sort_spans, scan_and_redact

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
MIN_ASSIGNED_LENGTH = 8

_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_KEY_FORMATS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

_NAME = "(?:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[ _-]?key)"
# An unquoted value followed by a bracket is source code. It is matched and then discarded to avoid rescanning it.
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`,;<>()\[\]{}]++)(?P<code>[(\[{])?)"""

# Credential contexts: assignments, prose, command-line options, authorisation headers and URLs.
_CONTEXT = re.compile(
    rf"""(?ai)(?:{_NAME}["']?(?:[ \t]*+(?:=>|:=|[:=])[ \t]*+| +is:? +)|--{_NAME} +"""
    rf"|\bbearer +|authorization: *basic +){_VALUE}|://[^\s/:@]++:([^\s/@]++)@"
)
_VARIABLE = re.compile(r"\$[A-Z_]+|\$?\{.*\}|<.*>|%\w+%")
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{_NAME}|bearer|authorization)",
        "://",
        *(regex.pattern for regex in _KEY_FORMATS.values()),
    ]
)


def _estimate_strength(estimator: StrengthEstimator, value: str) -> tuple[float, str]:
    """Return a value's strength in bits and a summary that does not leak the value."""
    bits, matches = estimator.cheapest(value)
    return (
        bits,
        f"{bits:.1f} bits: {', '.join(dict.fromkeys(match.pattern for match in matches))}",
    )


def _base_spans(estimator: StrengthEstimator, text: str) -> Iterator[Span]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= MIN_ASSIGNED_LENGTH:
            yield Span(
                "assign",
                *match.span(),
                detail=_estimate_strength(estimator, match[2])[1],
            )
    for kind, pattern in _KEY_FORMATS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def secret_spans(
    estimator: StrengthEstimator, min_bits: float, text: str
) -> list[Span]:
    """Return the secret spans in one text. See ``find_secrets`` for the detection rules."""
    spans = list(_base_spans(estimator, text))
    context_matches = (match for match in _CONTEXT.finditer(text) if not match["code"])
    candidates = (
        Span("credential", *match.span(match.lastindex), base=False)
        for match in context_matches
    )
    for span in find_uncovered_spans(candidates, spans, len(text)):
        if not _VARIABLE.fullmatch(value := text[span.start : span.end]):
            bits, summary = _estimate_strength(estimator, value)
            if bits >= min_bits:
                spans.append(span._replace(detail=summary))
    return sort_spans(spans, KINDS)


def _count_words(texts: pa.Array) -> pa.StructArray:
    words, counts = pc.value_counts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten()
    ).flatten()
    return as_structs(word=words, count=counts).filter(
        pc.match_substring_regex(words, r"^\pL{3,24}$")
    )


def frequent_words(
    docs_df: DataFrame, n_words: int = 30_000, *, text: str = "text"
) -> list[str]:
    """Build an attack dictionary of the most frequent words of 3 to 24 letters, breaking ties lexicographically."""
    texts_df = docs_df.select(clean_text_column(text).alias("text"))
    counts_df = flat_map_chunks(
        _count_words, "word string, count long", texts_df, 4 * CHUNK_SIZE
    )
    with staged(docs_df.sparkSession, "words") as stage:
        totals_df = stage(counts_df.groupBy("word").agg(F.sum("count").alias("total")))
        # Without a minimum frequency cutoff, every partition would return its own top ``n_words`` rows.
        histogram_df = totals_df.groupBy("total").count()
        n_more_frequent = F.sum("count").over(Window.orderBy(F.desc("total"))) - F.col(
            "count"
        )
        cutoff = (
            histogram_df.withColumn("in_reach", n_more_frequent < n_words)
            .filter("in_reach")
            .agg(F.min("total"))
            .first()[0]
        )
        ranked_df = totals_df.filter(F.col("total") >= cutoff).orderBy(
            F.desc("total"), "word"
        )
        return [row.word for row in ranked_df.take(n_words)]


def find_secrets(
    docs_df: DataFrame,
    dictionary: Iterable[str] = (),
    min_bits: float = 30.0,
    *,
    text: str = "text",
) -> DataFrame:
    """Add each text's secret ``spans``, sorted by start offset and then ``KINDS`` order, and its ``redacted`` form.

    Base spans come from regex patterns: 'assign' (a credential name with a value of eight or more characters),
    'access' (cloud access keys) and 'hex' (32 or more hexadecimal digits). Any other value in a credential context
    is a 'credential' if its strength is at least ``min_bits`` against an attacker using ``dictionary``. This excludes
    placeholders and ordinary words. A span's ``detail`` reports the value's strength and matched patterns.

    A null text has no spans and stays null. Texts are scanned in linear time without truncation. Rows are processed
    independently, so duplicates get identical results and empty input produces empty output.
    """
    return scan_and_redact(
        docs_df,
        partial(secret_spans, StrengthEstimator(dictionary), min_bits),
        _PREFILTER_PATTERN,
        text,
    )
