"""Transducers that deobfuscate identifiers while tracking each character's source offsets."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np

# Cyrillic and Greek letters, dashes and dots, mapped to the ASCII characters they resemble.
HOMOGLYPH_GROUPS = {
    "аеорсухіјѕԁһ": "aeopcyxijsdh",
    "АВЕКМНОРСТХІЈЅ": "ABEKMHOPCTXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−": "-----",
    "。｡·": "...",
}

# The names of the digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|point|punto"

# Words after 'at' that indicate English prose rather than a hostname.
DETERMINERS = "a|an|the|this|that|which|what|some|any|one|no|each|every|another"

# Common top-level domains that aren't also common English words.
TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu|ca|ch"

Edit = tuple[int, int, str]

_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char
    for group in HOMOGLYPH_GROUPS.items()
    for glyph, ascii_char in zip(*group, strict=True)
}
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME = "|".join(sorted(_DIGIT_BY_NAME, key=len, reverse=True))

# Any character except ASCII and the accented Latin-1 letters, which need no normalisation.
_NON_LATIN1 = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_NUMBER_PART = re.compile(
    rf"(?i)(?<![^\W\d])(?:({_DIGIT_NAME})|(oh)|(plus))(?![^\W\d])|[0-9]+"
)
_NUMBER_GAP = re.compile("[ ,-]{0,3}")
_LETTERED_NUMBER = re.compile(r"\b[0-9OoIl]{3,}+\b")
_BRACKETED = rf" ?[\[({{<] ?(?:(?P<marked_at>{AT_NAMES}|@)|{DOT_NAMES}|\.) ?[\])}}>] ?"
_SPELLED_OUT = rf"(?<=[a-z0-9])[ _](?:(?P<bare_at>{AT_NAMES})|(?P<spaced_at>@)|{DOT_NAMES}|\.)[ _](?=[a-z0-9])"
_AT_OR_DOT = re.compile(f"(?i){_BRACKETED}|{_SPELLED_OUT}")
_LABEL = re.compile("[A-Za-z0-9._%+-]+")
_DETERMINER = re.compile(f"(?i)(?:{DETERMINERS}) ")
_TOP_LEVEL_DOMAIN = re.compile(rf"(?i)(?:{TOP_LEVEL_DOMAINS})\b")
_PROSE_DOTS = (" point ", " . ")

# RE2 prefilter for possibly obfuscated texts. It does not cover obfuscation adjacent to a digit or an at sign.
OBFUSCATION_PREFILTER = (
    rf"{_NON_LATIN1.pattern}|(?i:(?:{_DIGIT_NAME})(?:[ ,.-]|oh|plus)+(?:{_DIGIT_NAME})"
    rf"|[\[({{<] ?(?:{AT_NAMES}|{DOT_NAMES}|\.) ?[\])}}>]|[ _](?:{DOT_NAMES}|\.)[ _])"
)


@dataclass(frozen=True)
class OffsetMappedText:
    """Rewritten text with source offsets. Character ``i`` maps to ``source[starts[i]:ends[i]]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, source: str) -> OffsetMappedText:
        """Wrap ``source`` with an identity offset mapping."""
        positions = np.arange(len(source) + 1, dtype=np.int32)
        return cls(source, positions[:-1], positions[1:])

    def rewritten(self, edits: Iterable[Edit]) -> OffsetMappedText:
        """Apply ``edits``, whose ranges must be sorted, non-empty and non-overlapping."""
        segments, starts, ends, cursor = [], [], [], 0
        for start, end, replacement in edits:
            segments += [self.text[cursor:start], replacement]
            starts += [
                self.starts[cursor:start],
                self.starts[start].repeat(len(replacement)),
            ]
            ends += [
                self.ends[cursor:start],
                self.ends[end - 1].repeat(len(replacement)),
            ]
            cursor = end
        if not segments:
            return self
        offsets = np.concatenate([*starts, self.starts[cursor:]]), np.concatenate(
            [*ends, self.ends[cursor:]]
        )
        return OffsetMappedText("".join([*segments, self.text[cursor:]]), *offsets)

    def translated(self, table: dict[str, str]) -> OffsetMappedText:
        """Apply a translation table that maps single characters to strings of any length."""
        if not table:
            return self
        lengths = np.fromiter(
            (len(table.get(character, character)) for character in self.text),
            int,
            len(self.text),
        )
        text = self.text.translate(str.maketrans(table))
        return OffsetMappedText(
            text, self.starts.repeat(lengths), self.ends.repeat(lengths)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this text back to source offsets."""
        return int(self.starts[start]), int(self.ends[end - 1])


def _fold(character: str) -> str:
    if character in _HOMOGLYPH_TO_ASCII:
        return _HOMOGLYPH_TO_ASCII[character]
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if character.isdecimal():
        return string.digits[unicodedata.decimal(character)]
    folded = unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character


def find_homoglyphs(text: str) -> dict[str, str]:
    """Map the text's homoglyphs, styled letters and non-ASCII digits to ASCII, and format or combining marks to ''."""
    return {
        glyph: folded
        for glyph in set(_NON_LATIN1.findall(text))
        if (folded := _fold(glyph)) != glyph
    }


def _group_adjacent_matches(
    matches: Iterable[re.Match], gap_pattern: re.Pattern
) -> Iterator[list[re.Match]]:
    """Group consecutive matches when the text between them fully matches ``gap_pattern``."""
    group: list[re.Match] = []
    for match in matches:
        if group and not gap_pattern.fullmatch(
            match.string, group[-1].end(), match.start()
        ):
            yield group
            group = []
        group.append(match)
    if group:
        yield group


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that turn 'plus four 4 oh two' into '+4402'. A single digit word is ignored unless next to a dot."""
    for tokens in _group_adjacent_matches(_NUMBER_PART.finditer(text), _NUMBER_GAP):
        n_digit_words = sum(bool(token[1]) for token in tokens)
        has_adjacent_dot = text.endswith(".", 0, tokens[0].start()) or text.startswith(
            ".", tokens[-1].end()
        )
        if n_digit_words >= (1 if has_adjacent_dot else 2):
            for previous, token in zip([None, *tokens], tokens, strict=False):
                if (
                    previous
                    and (previous.lastindex or token.lastindex)
                    and previous.end() < token.start()
                ):
                    yield previous.end(), token.start(), ""
                if token.lastindex:
                    yield *token.span(), (
                        "+"
                        if token[3]
                        else _DIGIT_BY_NAME.get(token[0].casefold(), "0")
                    )


def lettered_digits(text: str) -> Iterator[Edit]:
    """Yield edits that turn '4l1O' into '4110', if at least half of the token's characters are digits."""
    for match in _LETTERED_NUMBER.finditer(text):
        if len(match[0]) > sum(map(str.isdigit, match[0])) >= len(match[0]) / 2:
            for offset, character in enumerate(match[0], match.start()):
                if character.isalpha():
                    yield offset, offset + 1, "0" if character in "Oo" else "1"


def _is_followed_by_hostname(
    at_match: re.Match, next_matches: Iterable[re.Match]
) -> bool:
    """Return whether a bare 'at' precedes an obfuscated hostname rather than prose, as in 'at this point in time'."""
    dots = list(takewhile(lambda match: not match.lastgroup, next_matches))
    if any(_TOP_LEVEL_DOMAIN.match(dot.string, dot.end()) for dot in dots):
        return True
    return any(
        dot[0].lower() not in _PROSE_DOTS for dot in dots
    ) and not _DETERMINER.match(at_match.string, at_match.end())


def at_and_dot(text: str) -> Iterator[Edit]:
    """Yield edits that turn 'ann [at] host dot org' into 'ann@host.org'.

    Bracketed forms are always replaced. A bare 'at' is a common word, so it is replaced only before an obfuscated host.
    """
    for matches in _group_adjacent_matches(_AT_OR_DOT.finditer(text), _LABEL):
        for next_index, match in enumerate(matches, 1):
            if match.lastgroup != "bare_at" or _is_followed_by_hostname(
                match, (matches[i] for i in range(next_index, len(matches)))
            ):
                yield *match.span(), "@" if match.lastgroup else "."


def deobfuscate(source: str) -> OffsetMappedText:
    """Apply all transducers in sequence, preserving the mapping to source offsets."""
    mapped = OffsetMappedText.of(source).translated(find_homoglyphs(source))
    for transducer in (at_and_dot, spelled_digits, lettered_digits):
        mapped = mapped.rewritten(transducer(mapped.text))
    return mapped
