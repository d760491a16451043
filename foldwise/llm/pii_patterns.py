"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret", "id")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The two lookbehinds do not affect results. They avoid retrying at every character of a long run.
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span covering the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``KINDS``."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield match
        pos = match.end()


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(text))]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT.findall(text)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, is_card),
    ("phone", _PHONE, _is_phone),
)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each PII kind that pass validation.

    Invalid matches are dropped without trying a shorter one. Spans of different kinds may overlap.
    """
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if first_digit := _DIGIT.search(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sort_spans(spans)
