"""Tests for chat formatting. All turns defined here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from storecast.llm import queries
from storecast.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows, sha256, with_colliding_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "n": None}
OTHER_TEMPLATE = ChatTemplate("[in]", "|", "$.\n", "^")


def make_turns_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    )


@pytest.mark.parametrize("part_turns", [2, 100])
def test_role_state_machine_matches_reference_regex(spark, part_turns):
    sequences = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, i, ROLES[letter], "hi")
        for conv_id, sequence in enumerate(sequences)
        for i, letter in enumerate(sequence)
    ]
    for row in format_conversations(
        make_turns_df(spark, rows), part_turns=part_turns
    ).collect():
        sequence = sequences[row.conv_id]
        n_valid_turns = re.match("s?(u(a[ut])*a?)?", sequence).end()
        assert (row.valid, row.first_bad_turn) == (
            (True, None) if n_valid_turns == len(sequence) else (False, n_valid_turns)
        )
        assert row.complete == (row.valid and sequence.endswith("a"))


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        part for marker in markers for part in (marker, marker[:-1], marker[-1])
    ] + [template.escape, *"0123"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)
    ] + EDGE_CASE_TEXTS
    rows = [
        (i // 6, i, rng.choice(["assistant", rng.choice(texts)]), text)
        for i, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), template, part_turns=4
    )
    actual = (
        formatted_df.withColumn("turns", template.read_turns(F.col("text")))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [tuple(turn) for row in actual for turn in row.turns] == [
        (role or "", text or "") for *_, role, text in rows
    ]
    for row in actual:
        assert row.text == "".join(segment.text for segment in row.segments)
        assert {row.text.count(marker) for marker in markers} == {len(row.turns)}


def test_template_controls_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "Why?"), (1, 1, "assistant", "So.")]
    )
    segments = (
        format_conversations(
            turns_df, ChatTemplate(loss={"assistant": ("text", "closing")})
        )
        .first()
        .segments
    )
    assert [segment.text for segment in segments if segment.loss] == ["So.", "</turn>"]


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "d"),
        (None, 1, "user", "c"),
        *[(None, 1, "user", "b")] * 2,
        (None, 1, None, None),
    ]
    text = "".join(
        row.text
        for row in format_conversations(make_turns_df(spark, rows))
        .orderBy("part")
        .collect()
    )
    assert text == "<turn><says></turn>" + "".join(
        f"<turn>user<says>{content}</turn>" for content in "bbcd"
    )


def test_long_conversation_is_split_into_parts_and_aggregated_in_report(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(5000)
    ]
    assert format_conversations(make_turns_df(spark, rows)).count() == 5
    report = queries.chat_report(make_turns_df(spark, rows[::-1])).first()
    loss_text = "".join(text for *_, text in rows[1::2])
    assert (report.n_turns, report.loss_sha256, report.complete) == (
        5000,
        sha256(loss_text),
        True,
    )


def test_empty_table(spark):
    assert queries.chat_report(make_turns_df(spark, [])).collect() == []


def test_report_on_sample_data_matches_reference_without_python_udfs(spark, sample):
    report_df = queries.chat_report(
        queries.read_table(spark, str(sample), "conversations")
    )
    rows = sorted(
        read_rows(sample, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    expected = set()
    for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
        turns = [(row["role"], row["text"]) for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        expected.add((conv_id, len(turns), digest, len(loss_text), sha256(loss_text)))
    assert {row[:5] for row in report_df.collect()} == expected
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
