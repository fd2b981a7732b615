"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated forms.

The detectors run twice: on the original text and on the deobfuscated text from ``disguises``. Spans from the second
pass are mapped back to their original offsets, so redaction removes exactly the obfuscated form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import regex
from pyspark.sql import DataFrame

from storecast.llm.disguises import OBFUSCATION_PREFILTER, deobfuscate
from storecast.llm.spans import Span, find_uncovered_spans, sort_spans, scan_and_redact


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(value: str) -> bool:
    """Check whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _digits(value)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


# A match can only start at the beginning of a run of its leading characters, or at the end of the previous match.
# Anchoring the patterns there keeps matching linear on very long runs.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
KINDS = tuple(_DETECTORS)

_BARE_NUMBER = regex.compile(r"(?<![0-9+])[0-9]{9,15}(?![0-9])")
_SEQUENTIAL_DIGITS = "0123456789 9876543210"


def _detect_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _detect_obfuscated_spans(text: str) -> Iterator[Span]:
    deobfuscated = deobfuscate(text)
    if deobfuscated.text == text:
        return
    spans = list(_detect_spans(deobfuscated.text))
    # Treat a long spelled-out number as a phone number even without a country code, unless its digits are sequential.
    candidates = (
        Span("phone", *match.span())
        for match in _BARE_NUMBER.finditer(deobfuscated.text)
        if match[0] not in _SEQUENTIAL_DIGITS
    )
    for candidate in find_uncovered_spans(candidates, spans, len(deobfuscated.text)):
        if any(
            map(
                str.isalpha,
                text[slice(*deobfuscated.source_span(candidate.start, candidate.end))],
            )
        ):
            spans.append(candidate)
    for kind, start, end, *_ in spans:
        yield Span(
            kind,
            *deobfuscated.source_span(start, end),
            base=False,
            detail=deobfuscated.text[start:end],
        )


def personal_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text. See ``find_personal_data`` for the detection rules."""
    base_spans = list(_detect_spans(text))
    return sort_spans(
        base_spans
        + find_uncovered_spans(_detect_obfuscated_spans(text), base_spans, len(text)),
        KINDS,
    )


def find_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add each text's PII ``spans``, sorted by start offset and then ``KINDS`` order, and its ``redacted`` form.

    Base spans are the leftmost matches of each kind in the original text that pass validation: IP addresses must have
    no octet above 255, card numbers need 12 to 19 digits and a valid Luhn checksum, and phone numbers need a leading
    plus and 9 to 15 digits. PII found only after deobfuscation is also added, with the deobfuscated value in ``detail``.

    Null texts have no spans and remain null. Texts of any length are scanned in full, in linear time. Rows are scanned
    independently, so duplicate rows get identical results and empty input produces an empty result.
    """
    return scan_and_redact(
        docs, personal_spans, f"[0-9@]|{OBFUSCATION_PREFILTER}", text
    )
