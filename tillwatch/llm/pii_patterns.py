"""High-precision PII detection using regex patterns and validators.

Matches are leftmost and non-overlapping within a kind. A match that fails validation is dropped and
no part of it is rescanned. Each pattern consumes runs that can't start a match, so matching takes
linear time.
"""

from __future__ import annotations

import re

Span = tuple[int, int, str]

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9]((?:[ -]?[0-9])++)")
_PHONE = re.compile(r"\+[0-9]([ ().0-9-]+[0-9])")
_DIGIT = re.compile("[0-9]")


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in _DIGIT.findall(text)]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT.findall(text)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return (start, end, kind) spans sorted by start, then in the order email, ip, card, phone."""
    rules = [("email", _EMAIL, bool)] if "@" in text else []
    if _DIGIT.search(text):
        rules += [
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
    spans = [
        (*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])
