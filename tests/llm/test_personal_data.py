"""Tests for detecting plain and obfuscated PII. All addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storecast.llm import queries
from storecast.llm.disguises import deobfuscate
from storecast.llm.personal_data import KINDS, find_personal_data, personal_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sha256,
)

PLAIN_FRAGMENTS = [
    *"a_@.- +😀\n0",
    "@b.c",
    "+1 (",
    ")",
    "1.2",
    "256.",
    "0000",
    "4111 1111 ",
    "18",
]
OBFUSCATION_FRAGMENTS = [
    "one ",
    "two",
    " Nine-",
    "oh ",
    "plus ",
    " at ",
    " dot ",
    "[at]",
    " (.) ",
    *"４\u200bоlﬁİ",
]

OBFUSCATED_CASES = [
    ("ann.lee [at] mail (dot) example {DOT} org", "email", "ann.lee@mail.example.org"),
    ("ann dot lee at example dot org", "email", "ann.lee@example.org"),
    ("ann at mail point example point fr", "email", "ann@mail.example.fr"),
    ("ann at example . org", "email", "ann@example.org"),
    ("ann at mail dot example", "email", "ann@mail.example"),
    ("ann_at_example_dot_org", "email", "ann@example.org"),
    ("ann @ example.org", "email", "ann@example.org"),
    ("аnn＠ехаmple．org", "email", "ann@example.org"),
    ("an\u200bn@exam\u00adple.org", "email", "ann@example.org"),
    ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
    ("one nine two dot zero dot two dot 17", "ip", "192.0.2.17"),
    ("４１１１ １１１１ １１１１ １１１１", "card", "4111 1111 1111 1111"),
    ("4l11 1111 11I1 1111", "card", "4111 1111 1111 1111"),
    ("four one one one 1111 1111 one-one-one-one", "card", "41111111 11111111"),
    ("plus one two oh two 555 zero one four three", "phone", "+12025550143"),
    ("null drei null, fünf fünf fünf, null eins vier drei", "phone", "0305550143"),
    ("+١ ٢٠٢ ٥٥٥ ٠١٤٣", "phone", "+1 202 555 0143"),
]
PII_FREE_TEXTS = [
    "Look at example.org for one or two hints.",
    "We meet at noon. The dot on the map is at four.",
    "We are at this point in time, and the water is at boiling point now.",
    "Look at the dot on the map.",
    "They arrived at noon . Then they left .",
    "Count one two three four five six seven eight nine ten, then nine eight seven six five four three two one zero",
    "Version 1.2.3 has 4111 1111 1111 1112 lines, un deux trois.",
    "Привет, мир! Order 123456789012 – shipped.",
]


def is_luhn_valid(digits):
    return (
        sum(
            int(d)
            for i, digit in enumerate(digits[::-1])
            for d in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


def brute_force_pii_spans(text):
    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules, strict=True)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(("written", "kind", "plain"), OBFUSCATED_CASES)
def test_obfuscated_pii_spans_map_to_original_offsets(written, kind, plain):
    text = f"😀 ﬁrst, write to: {written}; thanks"
    assert [
        (span.kind, text[span.start : span.end], span.detail)
        for span in personal_spans(text)
    ] == [(kind, written, plain)]


@pytest.mark.parametrize("text", PII_FREE_TEXTS)
def test_no_false_positives_on_pii_free_text(text):
    assert personal_spans(text) == []


@given(
    st.lists(
        st.sampled_from(PLAIN_FRAGMENTS + OBFUSCATION_FRAGMENTS)
        | st.characters(exclude_categories=["Cs"])
    ).map("".join)
)
def test_source_offsets_are_sorted_and_in_bounds(text):
    deobfuscated = deobfuscate(text)
    starts = deobfuscated.starts.tolist()
    ends = deobfuscated.ends.tolist()
    assert (
        len(deobfuscated.text) == len(starts)
        and starts == sorted(starts)
        and ends == sorted(ends)
    )
    assert all(
        0 <= start < end <= len(text) for start, end in zip(starts, ends, strict=True)
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "@a", "one ", "a at ", "a at b point ", "+1"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    personal_spans(unit * 100_000 + " @")
    assert time.process_time() - start_time < 10


def test_base_spans_match_brute_force_and_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=12))
        for fragments in (PLAIN_FRAGMENTS, PLAIN_FRAGMENTS + OBFUSCATION_FRAGMENTS)
        for _ in range(2000)
    ]
    texts += [obfuscated for obfuscated, *_ in OBFUSCATED_CASES]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    assert {span.kind for row in rows for span in row.spans if span.base} == set(KINDS)
    for row in rows:
        assert [span[:3] for span in row.spans if span.base] == brute_force_pii_spans(
            row.text
        )
        assert list(map(tuple, row.spans)) == personal_spans(row.text)


def test_redacts_pii_and_preserves_edge_case_texts(spark):
    texts = ["a@192.0.2.1 or ann [at] example.org, +1 202 555 0143!", *EDGE_CASE_TEXTS]
    rows = (
        find_personal_data(documents(spark, [*enumerate(texts), (0, texts[0])]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in rows] == [
        "[EMAIL] or [EMAIL], [PHONE]!"
    ] * 2 + EDGE_CASE_TEXTS
    assert_columns_preserved(rows)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample, sample_texts):
    rows = queries.personal_data_scan(spark, str(sample)).collect()
    assert len(rows) == len(sample_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force_pii_spans(sample_texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:] == (
            *(sum(span[0] == kind for span in spans) for kind in KINDS),
            sha256(serialized),
            serialized,
        )
