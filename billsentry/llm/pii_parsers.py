"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start (``at``) and end (``after``) offsets, and the minimum
start offset of the span (``floor``). It returns the candidate span and whether it is valid, or None
if there is no match. No parser backtracks, so parsing is linear in the length of the text.
"""

from __future__ import annotations

import string
from collections.abc import Container
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_UPPERCASE = frozenset(string.ascii_uppercase)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _LETTERS | _DIGITS
_LABEL_CHARS = _ALPHANUMERIC | set("-")
_KEY_CHARS = _LABEL_CHARS | set("_")
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_LOGIN_CHARS = _ALPHANUMERIC | set("-._~%!$&*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~%!$&*+=/@#^?")
_QUOTES = frozenset(" \"'")

_MIN_SECRET_LENGTH = 6
_MIN_KEY_LENGTH = 16
_MAX_STREET_WORDS = 4
_NUMBER_WORDS = ("number", "num", "no", "nr", "id")


class ParseResult(NamedTuple):
    """A candidate span. Scanning for the same kind resumes at ``end``, even if it is invalid."""

    start: int
    end: int
    valid: bool = True


def email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse an email address around an at-sign: a local part and at least two domain labels."""
    start = _skip_back(text, at, _MAILBOX_CHARS, floor)
    labels, end = _parse_dotted_parts(text, after, _LABEL_CHARS)
    return ParseResult(start, end) if start < at and len(labels) > 1 else None


def ip_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address starting at a digit: four dot-separated octets, each at most 255."""
    parts, end = _parse_dotted_parts(text, at, _DIGITS, most=4)
    if len(parts) < 4:
        return ParseResult(at, at + len(parts[0]), False)
    octets = (part.lstrip("0") for part in parts)
    return ParseResult(
        at, end, all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def card(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 12 to 19 digits, allowing single spaces or hyphens."""
    end = _skip(text, at, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _skip(text, end + 1, _DIGITS)
    digits = _extract_digits(text[at:end])
    return ParseResult(at, end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse 9 to 15 digits after a plus sign, allowing spaces, parentheses, dots or hyphens."""
    if text[after : after + 1] not in _DIGITS:
        return None
    number = text[after : _skip(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return ParseResult(at, after + len(number), 9 <= len(_extract_digits(number)) <= 15)


def login(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse ``user:password`` credentials between a URL's scheme and host."""
    end = _skip(text, after, _LOGIN_CHARS)
    _, _, password = text[after:end].partition(":")
    return ParseResult(after, end) if password and text.startswith("@", end) else None


def assigned_secret(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse the value assigned to a keyword such as ``password``, rejecting plain prose."""
    operator_pos = _skip(text, after, _QUOTES)
    if text[operator_pos : operator_pos + 1] not in ("=", ":"):
        return None
    start = _skip(text, operator_pos + 1, _QUOTES)
    value = text[start : _skip(text, start, _SECRET_CHARS)].rstrip(".")
    is_prose = value.isalpha() and text[start - 1] == " "
    return ParseResult(
        start, start + len(value), len(value) >= _MIN_SECRET_LENGTH and not is_prose
    )


def prefixed_key(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse an API key that starts with a known provider prefix."""
    if text[at - 1 : at] in _KEY_CHARS:
        return None
    end = _skip(text, after, _KEY_CHARS)
    key = text[after:end]
    return ParseResult(
        at,
        end,
        len(key) >= _MIN_KEY_LENGTH and (key.isupper() or bool(_extract_digits(key))),
    )


def iban(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse an IBAN (compact or in groups of four) from its first digit and check it mod 97."""
    start = at - 2
    if (
        start < floor
        or not _UPPERCASE.issuperset(text[start:at])
        or text[start - 1 : start] in _KEY_CHARS
    ):
        return None
    compact, end = "", start - 1
    while len(compact) < 34:
        group = text[end + 1 : (end := _skip(text, end + 1, _ALPHANUMERIC))]
        compact += group
        if (
            15 <= len(compact) <= 34
            and compact.isupper()
            and _passes_modulo_97(compact)
        ):
            return ParseResult(start, end)
        if len(group) != 4 or not text.startswith(" ", end):
            break
    return None


def identifier(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse the identifier that follows a keyword such as ``account`` or ``passport``."""
    if text[at - 1 : at] in _LETTERS:
        return None
    start = _skip(text, after, " _.:#=")
    word_end = _skip(text, start, _LETTERS)
    if text[start:word_end].lower() in _NUMBER_WORDS:
        start = _skip(text, word_end, " .:#=")
    value = text[start : _skip(text, start, _LABEL_CHARS)].rstrip("-")
    return ParseResult(
        start, start + len(value), len(value) <= 24 and len(_extract_digits(value)) >= 6
    )


def street_address(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse a street address, anchored at the space before a suffix such as ``Street``.

    Scans backwards over capitalised words until it reaches a house number.
    """
    if text[after : after + 1].isalnum() or text[at + 1] not in _UPPERCASE:
        return None
    for n_words in range(_MAX_STREET_WORDS + 1):
        start = _skip_back(text, at, _ALPHANUMERIC, floor)
        word = text[start:at]
        if word.isdigit():
            return ParseResult(start, after) if n_words and len(word) <= 6 else None
        if not word or word[0].islower() or start == floor or text[start - 1] != " ":
            break
        at = start - 1
    return None


def _skip(text: str, at: int, allowed: Container[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _skip_back(text: str, at: int, allowed: Container[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _parse_dotted_parts(
    text: str, at: int, allowed: Container[str], most: int = -1
) -> tuple[list[str], int]:
    """Parse parts separated by single dots and return them with the end offset."""
    parts, end = [], at
    while len(parts) != most and (part_end := _skip(text, at, allowed)) > at:
        parts.append(text[at:part_end])
        end, at = part_end, part_end + 1
        if not text.startswith(".", end):
            break
    return parts, end


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _passes_modulo_97(account: str) -> bool:
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )
