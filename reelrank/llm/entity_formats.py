"""Pattern-based PII detection. Every finder runs in linear time, even on pathological input."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[0-9A-Z]{16}")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of email addresses, matching outwards from the ``@`` to avoid quadratic scans of long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of IPv4 addresses: four dot-separated numbers of at most 255."""
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def card_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of 16- to 19-digit numbers, optionally grouped by spaces or hyphens, that pass the Luhn check."""
    for match in _CARD_PATTERN.finditer(text):
        digits = [int(char) for char in match[0] if char.isdigit()]
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of international phone numbers with 8 to 15 digits."""
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= sum(map(str.isdigit, match[0])) <= 15
    )


def access_keys(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of AWS access key IDs."""
    return (match.span() for match in _ACCESS_KEY_PATTERN.finditer(text))


ENTITY_FINDERS: dict[str, SpanFinder] = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
    "secret": access_keys,
}
