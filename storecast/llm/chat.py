"""Format conversations for training using only native Spark expressions.

A template defines the turn delimiters, which segments contribute to the loss, and the allowed role order as a
finite-state machine. Delimiters inside roles and texts are escaped, so message content cannot inject a turn.

Conversations are split into parts by turn number range, so even a very long one is distributed across tasks. The state
machine runs over each part from every possible state, and only those results are combined per conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.frames import clean_text_column

START, REJECTED = "start", "rejected"
TURNS_PER_PART = 1024
SEGMENT_KINDS = ("opening", "role", "separator", "text", "closing")


def _default_transitions() -> dict[str, dict[str, str]]:
    return {
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


def _state_struct(state: Column, accepted: Column) -> Column:
    return F.struct(state.alias("state"), accepted.cast("long").alias("accepted"))


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``opening``, role, ``separator``, text, ``closing``.

    ``loss`` maps each role to the segment kinds to train on. ``transitions`` maps each state, beginning with 'start',
    to its allowed roles and their next states. A conversation is complete if it ends in one of the ``final_states``.
    Inside roles and texts, ``escape`` and each delimiter are encoded as ``escape`` followed by a digit.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    escape: str = "\\"
    loss: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"assistant": ("text",)}
    )
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_transitions
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        reserved = self._reserved()
        if len(self.escape) != 1 or any(
            not marker or set(marker) & set("0123") for marker in reserved
        ):
            raise ValueError(
                "The escape must be one character, and no marker may be empty or hold a digit up to 3"
            )
        for (i, first), (j, second) in product(enumerate(reserved), repeat=2):
            if (i != j and first in second) or any(
                second.startswith(first[pos:]) for pos in range(1, len(first))
            ):
                raise ValueError(
                    f"The markers {first!r} and {second!r} can overlap, so turns could not be read back"
                )
        if unknown := {kind for kinds in self.loss.values() for kind in kinds} - set(
            SEGMENT_KINDS
        ):
            raise ValueError(f"Unknown kinds of segment: {sorted(unknown)}")

    def _reserved(self) -> tuple[str, ...]:
        return self.escape, self.opening, self.separator, self.closing

    def _codes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(marker), F.lit(f"{self.escape}{digit}"))
            for digit, marker in enumerate(self._reserved())
        ]

    def escaped(self, text: Column) -> Column:
        """Replace delimiters and the escape character in ``text`` with escape sequences."""
        return reduce(lambda acc, pair: F.replace(acc, *pair), self._codes(), text)

    def unescaped(self, text: Column) -> Column:
        """Restore text encoded by ``escaped``."""
        return reduce(
            lambda acc, pair: F.replace(acc, *pair[::-1]), self._codes()[::-1], text
        )

    def segments(self, turn: Column) -> Column:
        """Convert a ``role`` and ``text`` struct to segments, each with a ``kind``, ``text`` and ``loss`` flag."""

        def build_segment(kind: str) -> Column:
            text = (
                self.escaped(turn[kind])
                if kind in ("role", "text")
                else F.lit(getattr(self, kind))
            )
            loss = turn.role.isin(
                [role for role, kinds in self.loss.items() if kind in kinds]
            )
            return F.struct(
                F.lit(kind).alias("kind"), text.alias("text"), loss.alias("loss")
            )

        return F.array(*map(build_segment, SEGMENT_KINDS))

    @property
    def states(self) -> list[str]:
        """All states, 'start' first and 'rejected' last."""
        target_states = (
            state for allowed in self.transitions.values() for state in allowed.values()
        )
        return list(dict.fromkeys([START, *target_states, REJECTED]))

    def run(self, roles: Column, initial_state: str) -> Column:
        """Return the ``state`` and ``accepted`` turn count after processing ``roles``. Rejection is terminal."""

        def apply_transition(acc: Column, role: Column) -> Column:
            cases = (
                F.when((acc.state == state) & (role == allowed_role), next_state)
                for state, allowed in self.transitions.items()
                for allowed_role, next_state in allowed.items()
            )
            state = F.coalesce(*cases, F.lit(REJECTED))
            return _state_struct(state, acc.accepted + (state != REJECTED).cast("long"))

        return F.aggregate(
            roles, _state_struct(F.lit(initial_state), F.lit(0)), apply_transition
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def split_on_literal(text: Column, delimiter: str) -> Column:
            return F.split(
                text, "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
            )

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescaped(role).alias("role"),
                self.unescaped(parts[1]).alias("text"),
            )

        turns = F.array_remove(split_on_literal(formatted, self.closing), "")
        return F.transform(
            F.transform(turns, lambda turn: split_on_literal(turn, self.separator)),
            parse_turn,
        )


def _group_turns_by_part(
    turns_df: DataFrame, fields: tuple[str, ...], part_turns: int
) -> DataFrame:
    """Collect sorted ``turns`` per ``place`` key (conversation and part). Null turn numbers form the last part."""
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1))
    turn = F.struct("turn", *(clean_text_column(name).alias(name) for name in fields))
    group_key = F.struct("conv_id", part.alias("part")).alias("place")
    return turns_df.groupBy(group_key).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def validate_turn_order(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Return each ``conv_id`` with its ``parts`` and validation result, ordering turns as in ``format_conversations``.

    A conversation is ``valid`` if every role transition is allowed. Otherwise, ``first_bad_turn`` is the zero-based
    position of the first rejected turn. It is ``complete`` if it ends in a final state.
    """
    template = template or ChatTemplate()
    outcomes = F.array(
        *(template.run(F.col("turns.role"), state) for state in template.states)
    )

    def merge_outcome(acc: Column, by_state: Column) -> Column:
        outcome = F.element_at(
            by_state, F.array_position(F.lit(template.states), acc.state).cast("int")
        )
        return _state_struct(
            F.coalesce(outcome.state, F.lit(REJECTED)), acc.accepted + outcome.accepted
        )

    part_outcomes = F.sort_array(
        F.collect_list(F.struct("part", outcomes.alias("outcomes")))
    ).outcomes
    result = F.col("machine")
    parts = F.sort_array(F.collect_list("part")).alias("parts")
    return (
        _group_turns_by_part(turns_df, ("role",), part_turns)
        .select("place.*", "turns")
        .groupBy("conv_id")
        .agg(
            F.aggregate(
                part_outcomes, _state_struct(F.lit(START), F.lit(0)), merge_outcome
            ).alias("machine"),
            parts,
        )
        .select(
            "conv_id",
            "parts",
            (result.state != REJECTED).alias("valid"),
            F.when(result.state == REJECTED, result.accepted).alias("first_bad_turn"),
            result.state.isin(list(template.final_states)).alias("complete"),
        )
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns one row per ``conv_id`` and ``part``. A part covers ``part_turns`` turn numbers, so most conversations have
    one. Each row has ``n_parts``, the formatted ``text``, its ``segments``, and the conversation-level result of
    ``validate_turn_order``. Invalid conversations are formatted too, so the caller decides what to drop.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows are kept. A null role or text
    becomes an empty string, and rows with a null ``conv_id`` form one conversation. Texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    template = template or ChatTemplate()
    status_df = validate_turn_order(turns_df, template, part_turns)
    parts_df = status_df.select(
        "*", F.size("parts").alias("n_parts"), F.explode("parts").alias("part")
    ).drop("parts")
    # Join the validation results on the grouping key to reuse its partitioning, so the texts are shuffled only once.
    return (
        _group_turns_by_part(turns_df, ("role", "text"), part_turns)
        .join(parts_df.withColumn("place", F.struct("conv_id", "part")), "place")
        .withColumn("segments", F.flatten(F.transform("turns", template.segments)))
        .withColumn("text", F.array_join("segments.text", ""))
        .select(
            "conv_id",
            "part",
            "n_parts",
            "text",
            "segments",
            "valid",
            "first_bad_turn",
            "complete",
        )
    )
