"""Estimate password strength from the minimum-cost segmentation into known patterns (based on Wheeler, 2016).

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

import ahocorasick

# Well-known weak passwords and placeholder words, most likely first.
COMMON_WORDS = """
password secret admin token key api your my here change me example test dummy sample placeholder default none null
true false redacted hidden insert enter replace todo value string name user username access auth client private pass
passwd root guest login welcome letmein master hello iloveyou monkey dragon sunshine princess football baseball
shadow trustno spring summer autumn winter required optional invalid incorrect expired missing undefined unknown
get set new old env config settings self the this goes with not
""".split()

# US keyboard rows as (offset in half-key widths, unshifted keys, shifted keys).
KEYBOARD = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)
KEY_STEPS = {(0, 2), (0, -2), (1, 1), (1, -1), (-1, 1), (-1, -1)}

# Per-segment penalty, since an attacker does not know which pattern comes next.
SEGMENT_BITS = 1.0
N_YEARS = 140
MIN_RUN = 3

_KEY_POSITIONS = {
    key: (row, offset + 2 * column)
    for row, (offset, *layers) in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED = frozenset("".join(shifted for _, _, shifted in KEYBOARD))
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_TRANSLATIONS = [
    str.maketrans("4@3105$7!", f"aae{letter}osst{letter}") for letter in "il"
]
_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19[0-9]|20[0-3])[0-9]"
_DATES = [(re.compile(f"(?=({_YEAR}))"), log2(N_YEARS))] + [
    (re.compile(rf"(?=({first}([-./]?){second}\2{third}))"), log2(365 * N_YEARS * 3))
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]
_REPEATS = (
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{1,32})\1+", re.DOTALL),
)


class PatternMatch(NamedTuple):
    """A span of a value, the pattern it matches, and its cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, bits in _DATES:
        for match in pattern.finditer(value):
            yield PatternMatch(
                *match.span(1), "date", bits + (0 if match[1].isdigit() else 2)
            )


def _find_runs(steps: Iterable[object]) -> Iterator[tuple[int, int, list]]:
    """Yield ``(start, end, steps)`` for each run of at least ``MIN_RUN`` characters connected by non-None steps."""
    start = 0
    for connected, group in groupby(steps, lambda step: step is not None):
        run = list(group)
        if connected and len(run) + 1 >= MIN_RUN:
            yield start, start + len(run) + 1, run
        start += len(run)


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
        _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
    )
    return step if step in KEY_STEPS else None


def _alphabet_step(first: str, second: str) -> int | None:
    return step if abs(step := ord(second) - ord(first)) == 1 else None


def _match_walks(value: str) -> Iterator[PatternMatch]:
    """Match keyboard walks and character sequences, both in full and split at each change of direction.

    The cost accounts for the starting key, the length, and the position and new direction of each turn.
    """
    for pattern, step_fn, n_directions in (
        ("keyboard", _key_step, len(KEY_STEPS)),
        ("sequence", _alphabet_step, 2),
    ):
        for start, end, steps in _find_runs(step_fn(*pair) for pair in pairwise(value)):
            turns = [
                start + i for i in range(1, len(steps)) if steps[i] != steps[i - 1]
            ]
            straight_runs = [
                (first, last + 1, 0)
                for first, last in pairwise([start, *turns, end - 1])
            ]
            for first, stop, n_turns in [(start, end, len(turns)), *straight_runs]:
                shifts = sum(
                    a != b
                    for a, b in pairwise(
                        [False, *(key in _SHIFTED for key in value[first:stop])]
                    )
                )
                bits = (
                    log2(len(_KEY_POSITIONS) / 2)
                    + (n_turns + 1) * log2(n_directions * (stop - first))
                    + shifts
                )
                yield PatternMatch(first, stop, pattern, bits)


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    chars = set(value)
    if chars <= set("0123456789abcdef") or chars <= set("0123456789ABCDEF"):
        return log2(10 if chars <= set(string.digits) else 16)
    alphabet_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(
        alphabet_size + len(string.punctuation) * bool(chars.difference(*_ALPHABETS))
    )


class StrengthEstimator:
    """A password strength estimator that ranks ``COMMON_WORDS`` before ``words`` (lowercase, most likely first)."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self._dictionary = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, words)), 1):
            self._dictionary.add_word(word, (len(word), log2(rank)))
        self._dictionary.make_automaton()

    def _words(self, value: str) -> Iterator[PatternMatch]:
        """Match dictionary words case-insensitively, allowing leetspeak and an optional trailing separator."""
        lowered = value.translate(_LOWER)
        for variant in dict.fromkeys(
            [lowered, *map(lowered.translate, _LEET_TRANSLATIONS)]
        ):
            for last_index, (length, bits) in self._dictionary.iter(variant):
                start, end = last_index + 1 - length, last_index + 1
                original = value[start:end]
                if original != lowered[start:end]:
                    bits += (
                        1 if original.isupper() or original[1:].islower() else length
                    )
                bits += sum(
                    a != b
                    for a, b in zip(lowered[start:end], variant[start:end], strict=True)
                )
                yield PatternMatch(start, end, "word", bits)
                if value.startswith(("_", "-", ".", " "), end):
                    yield PatternMatch(start, end + 1, "word", bits + 1)

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        repeats = {
            (*match.span(), match[1])
            for pattern in _REPEATS
            for match in pattern.finditer(value)
        }
        for start, end, unit in sorted(repeats):
            unit = unit[: (unit + unit).find(unit, 1)]
            yield PatternMatch(
                start,
                end,
                "repeat",
                self.cheapest(unit)[0] - SEGMENT_BITS + log2((end - start) / len(unit)),
            )

    def pieces(self, value: str) -> list[PatternMatch]:
        """Return all pattern matches in ``value``."""
        return [
            *self._words(value),
            *_match_dates(value),
            *self._repeats(value),
            *_match_walks(value),
        ]

    def cheapest(self, value: str) -> tuple[float, list[PatternMatch]]:
        """Return the minimum cost of ``value`` and its segmentation. Unmatched spans are scored as brute force."""
        matches_by_end = defaultdict(list)
        for match in self.pieces(value):
            matches_by_end[match.end].append(match)
        char_bits = bits_per_character(value)
        costs, backpointers = [0.0], [None]
        # Brute force has a constant cost per character, so its best start position is tracked as a running minimum.
        start, start_cost = 0, inf
        for end in range(1, len(value) + 1):
            if costs[-1] - char_bits * (end - 1) < start_cost:
                start = end - 1
                start_cost = costs[-1] - char_bits * (end - 1)
            candidates = [
                PatternMatch(start, end, "brute_force", char_bits * (end - start)),
                *matches_by_end.get(end, ()),
            ]
            best = min(candidates, key=lambda match: costs[match.start] + match.bits)
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)
        segmentation, end = [], len(value)
        while end:
            segmentation.append(backpointers[end])
            end = segmentation[-1].start
        return costs[-1], segmentation[::-1]
