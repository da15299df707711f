"""Detect PII in standard formats using regexes and validity checks."""

from __future__ import annotations

from collections.abc import Iterator

import regex

PII_KINDS = ("email", "ip", "card", "phone")
PREFILTER_PATTERN = "[0-9@]"

# The lookbehinds don't affect what matches. They stop a failed match from being retried at every
# later character of a long word or number.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each valid match, leftmost and non-overlapping per kind."""
    for kind in PII_KINDS:
        for match in regex.finditer(_PATTERNS[kind], text):
            if _is_valid(kind, match[0]):
                yield kind, *match.span()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
