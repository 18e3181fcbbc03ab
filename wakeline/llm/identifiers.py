"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re

from wakeline.llm.spans import Span

# The email domain is optional so that a long run without one is scanned once, not once per character.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Prefilter that matches every text containing an identifier, with few false positives.
ANY_IDENTIFIER = r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){12}|\+[0-9]"


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each of `PATTERNS` that pass validation, ordered by kind, then start offset."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def normalize_identifier(kind: str, value: str) -> str:
    """Return a canonical key for an identifier, regardless of its case or formatting."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
