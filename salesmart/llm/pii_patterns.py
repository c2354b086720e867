"""Regex patterns and validators for PII that can be detected without context."""

from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labelled text span. Offsets are zero-based code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether ``text`` has 12 to 19 digits and passes the Luhn check."""
    digits = _digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


# The lookbehinds do not affect the matches. They stop the regex engine from retrying at every
# position in a long run of letters or digits.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_NUMERIC_PATTERNS = (
    ("ip", regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    ("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    ("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind that pass validation."""
    spans = []
    if "@" in text:
        spans += [Span("email", *match.span()) for match in _EMAIL.finditer(text)]
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in _NUMERIC_PATTERNS:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans
