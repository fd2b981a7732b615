"""Utilities for collecting and redacting the character spans detected by text scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.llm.batches import map_chunks_to_column
from storecast.llm.frames import clean_text_column

_SCAN_RESULT_SCHEMA = "spans array<struct<kind string, start int, end int, base boolean, detail string>>, redacted string"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "base": pa.bool_(),
        "detail": pa.string(),
    }
)


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``base`` is true if a plain pattern matched it in the unmodified text."""

    kind: str
    start: int
    end: int
    base: bool = True
    detail: str | None = None


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by the index of their kind in ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def find_uncovered_spans(
    spans: Iterable[Span], known_spans: Iterable[Span], text_length: int
) -> list[Span]:
    """Return the ``spans`` that are not fully covered by ``known_spans``."""
    covered = np.zeros(text_length, bool)
    for span in known_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a label such as [EMAIL]. Spans must be sorted by start; overlapping ones share a label."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _scan_chunk(
    find_spans: Callable[[str], list[Span]], prefilter: str, texts: pa.Array
) -> pa.StructArray:
    results: list[tuple[list[Span], str | None]] = [([], None)] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        text = texts[row].as_py()
        if spans := find_spans(text):
            results[row] = (spans, redact(text, spans))
    return pa.array(
        results,
        pa.struct({"spans": pa.list_(_SPAN_ARROW_TYPE), "redacted": pa.string()}),
    )


def scan_and_redact(
    docs: DataFrame, find_spans: Callable[[str], list[Span]], prefilter: str, text: str
) -> DataFrame:
    """Add a ``spans`` column with the output of ``find_spans``, and a ``redacted`` column with those spans masked.

    ``prefilter`` is an RE2 pattern that must match every text that could contain a span. Other texts stay in Arrow.
    """
    result = map_chunks_to_column(
        partial(_scan_chunk, find_spans, prefilter),
        _SCAN_RESULT_SCHEMA,
        clean_text_column(text),
    )
    return docs.withColumns(
        {"spans": result.spans, "redacted": F.coalesce(result.redacted, F.col(text))}
    )
