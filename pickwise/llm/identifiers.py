"""Parsers that extract the identifier around an anchor, such as an at-sign or the word 'account'.

Each parser takes the text, the anchor's span and ``min_pos``: the end of its previous match, which bounds backward
scans. It returns an ``IdentifierMatch``, whose kind is None if validation failed, or None if the format doesn't match.
Parsers never backtrack and, unless they return a match, stop at their next anchor or after a fixed length. This keeps
the running time linear for any input.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from functools import partial
from itertools import product
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "BR": 29,
    "CH": 21,
    "CY": 28,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "EE": 20,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "HR": 21,
    "HU": 28,
    "IE": 22,
    "IL": 23,
    "IS": 26,
    "IT": 27,
    "LI": 21,
    "LT": 20,
    "LU": 20,
    "LV": 21,
    "MC": 27,
    "MT": 31,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SA": 24,
    "SE": 24,
    "SI": 19,
    "SK": 24,
    "TR": 26,
    "UA": 29,
}

# Context keywords and URI schemes that precede a number.
DIAL_CUES = (
    "call",
    "callto:",
    "fax",
    "mobile",
    "phone",
    "sms:",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "tél",
)
ACCOUNT_CUES = (
    "account",
    "acct",
    "compte",
    "cuenta",
    "konto",
    "kontonummer",
    "routing",
)
SSN_CUES = ("social security", "ssn")
PASSPORT_CUES = ("pasaporte", "passeport", "passport", "reisepass")

# Street types by position: after the street name, as a suffix of it, or before it.
STREETS_AFTER_NAME = (
    "ave",
    "avenue",
    "blvd",
    "boulevard",
    "drive",
    "lane",
    "rd",
    "road",
    "st",
    "street",
)
STREETS_ENDING_NAME = ("allee", "gasse", "platz", "str.", "strasse", "straße", "weg")
STREETS_BEFORE_NAME = (
    "avenida",
    "avenue",
    "boulevard",
    "calle",
    "chemin",
    "paseo",
    "rue",
)
_PARTICLES = ("de", "del", "des", "du", "la", "las", "le", "los")

_ALPHANUMERIC = ascii_letters + digits
_CUE_SEPARATOR = re.compile(
    r"(?:[ \t.:#=\"'_°º-]|(?:number|numéro|número|num|nr|no|n|id|is|me|us|at|on)\b){0,12}+",
    re.I,
)
_DOT = re.compile(r"\.| ?[\[(]dot[\])] ?", re.I)
_HOUSE_NUMBER = re.compile(r"[1-9][0-9]{0,4}[A-Za-z]?\b(?![.:-][0-9])")
_STREET_WORD = re.compile(r"[\w'’-]+,?")
_HARDWARE_ADDRESS = re.compile(r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}")
_MAX_NAME_WORDS = 5
_MAX_SCAN_LENGTH = 256


class IdentifierMatch(NamedTuple):
    kind: str | None
    start: int
    end: int


Parser = Callable[[str, int, int, int], IdentifierMatch | None]


def email(text: str, start: int, end: int, min_pos: int) -> IdentifierMatch | None:
    """Parse an email address with an ASCII local part and at least two domain labels."""
    match_start = _scan_left(
        text, start, (_ALPHANUMERIC + "._%+-").__contains__, min_pos
    )
    labels = _dot_separated_spans(text, end, _ALPHANUMERIC + "-")
    return (
        IdentifierMatch("email", match_start, labels[-1][1])
        if match_start < start and len(labels) > 1
        else None
    )


def ip(text: str, start: int, _end: int, min_pos: int) -> IdentifierMatch | None:
    """Parse an IPv4 address, which is valid if all four octets are at most 255."""
    octets = _dot_separated_spans(
        text, _scan_left(text, start, digits.__contains__, min_pos), digits, most=4
    )
    if len(octets) < 4:
        return None
    is_valid = all(
        int(text[octet_start:octet_end].lstrip("0")[:4] or 0) <= 255
        for octet_start, octet_end in octets
    )
    return IdentifierMatch("ip" if is_valid else None, octets[0][0], octets[-1][1])


def card(text: str, start: int, _end: int, _min_pos: int) -> IdentifierMatch:
    """Parse a card number, allowing single spaces or hyphens. It must have 14 to 19 digits and pass the Luhn check."""
    end = _dot_separated_spans(text, start, digits, dots=" -")[-1][1]
    number = _extract_digits(text[start:end])
    checksum = sum(
        sum(divmod(int(digit) << pos % 2, 10))
        for pos, digit in enumerate(reversed(number[-19:]))
    )
    return IdentifierMatch(
        "card" if 14 <= len(number) <= 19 and checksum % 10 == 0 else None, start, end
    )


def phone(text: str, start: int, end: int, _min_pos: int) -> IdentifierMatch:
    """Parse a phone number: a plus sign and 10 to 15 digits, allowing spaces, parentheses, dots and hyphens."""
    number = text[
        start : _scan_right(text, end, (digits + " ().-").__contains__)
    ].rstrip(" ().-")
    return IdentifierMatch(
        "phone" if 10 <= len(_extract_digits(number)) <= 15 else None,
        start,
        start + len(number),
    )


def mailbox(text: str, start: int, end: int, min_pos: int) -> IdentifierMatch | None:
    """Parse an email address in any script, including obfuscated forms like ``ann [at] example [dot] org``."""
    if text[start] != "@":
        start = start - text.endswith(" ", min_pos, start)
        end = end + text.startswith(" ", end)
    local_part = text[
        _scan_left(
            text, start, lambda char: char.isalnum() or char in "._%+-'", min_pos
        ) : start
    ]
    local_part, labels = local_part.lstrip(".'"), []
    while (
        label_end := _scan_right(text, end, lambda char: char.isalnum() or char == "-")
    ) > end:
        labels.append((end, label_end))
        end = dot.end() if (dot := _DOT.match(text, label_end)) else label_end
    if not local_part or len(labels) < 2:
        return None
    is_valid = len(local_part) <= 64 and text[slice(*labels[-1])].isalpha()
    return IdentifierMatch(
        "mailbox" if is_valid else None, start - len(local_part), labels[-1][1]
    )


def login(text: str, _start: int, end: int, _min_pos: int) -> IdentifierMatch | None:
    """Parse the username and optional password between a URL's scheme and host."""
    match_end = _scan_right(
        text, end, (_ALPHANUMERIC + "-._~%!$&'()*+,;=:").__contains__
    )
    return (
        IdentifierMatch("login", end, match_end)
        if match_end > end and text.startswith("@", match_end)
        else None
    )


def device(text: str, start: int, end: int, min_pos: int) -> IdentifierMatch:
    """Parse a standalone MAC address, or a standalone IPv6 address with at least three groups."""
    is_address_char = (hexdigits + ":.").__contains__
    match_start = _scan_left(text, start, is_address_char, min_pos)
    scan_end = _scan_right(text, end, is_address_char)
    # Skip the trailing letters of a label such as 'mac:', which look like a leading hex group.
    if _is_alnum_at(text, match_start - 1):
        match_start = text.index(":", match_start) + 1
    address = text[match_start:scan_end].rstrip(".")
    address = address if address.endswith("::") else address.removesuffix(":")
    kind = (
        "mac"
        if _HARDWARE_ADDRESS.fullmatch(address)
        else "ipv6" if _is_ipv6(address) else None
    )
    is_valid = kind and not _is_alnum_at(text, match_start + len(address))
    return (
        IdentifierMatch(kind, match_start, match_start + len(address))
        if is_valid
        else IdentifierMatch(None, match_start, scan_end)
    )


def iban(text: str, start: int, _end: int, _min_pos: int) -> IdentifierMatch | None:
    """Parse an uppercase IBAN in any grouping, validating its country-specific length and mod-97 checksum."""
    length = IBAN_LENGTHS.get(text[start : start + 2])
    if not length or _is_alnum_at(text, start - 1):
        return None
    groups = _dot_separated_spans(
        text[start : start + 2 * length], 0, ascii_uppercase + digits, dots=" "
    )
    positions = [
        start + pos
        for group_start, group_end in groups
        for pos in range(group_start, group_end)
    ][:length]
    if len(positions) < length or _is_alnum_at(text, positions[-1] + 1):
        return None
    number = int(
        "".join(str(int(text[pos], 36)) for pos in positions[4:] + positions[:4])
    )
    return (
        IdentifierMatch("iban", start, positions[-1] + 1) if number % 97 == 1 else None
    )


def announced(
    kind: str,
    allowed_chars: str,
    is_valid: Callable[[str], object],
    text: str,
    start: int,
    end: int,
    _min_pos: int,
) -> IdentifierMatch | None:
    """Parse the value after a whole-word context keyword, skipping separators such as 'no.:'."""
    if _is_alnum_at(text, start - 1) or text[end : end + 1].isalpha():
        return None
    match_start = _CUE_SEPARATOR.match(text, end).end()
    value = text[
        match_start : _scan_right(
            text,
            match_start,
            allowed_chars.__contains__,
            match_start + _MAX_SCAN_LENGTH,
        )
    ].rstrip(" ()./-")
    match_end = match_start + len(value)
    return (
        IdentifierMatch(kind, match_start, match_end)
        if is_valid(value) and not _is_alnum_at(text, match_end)
        else None
    )


def street_after_name(
    text: str, start: int, end: int, min_pos: int
) -> IdentifierMatch | None:
    """Parse a house number and capitalised words, as in '221B Baker Street'. The anchor starts at the last space."""
    if not text[start + 1].isupper() or _is_alnum_at(text, end):
        return None
    for n_words in range(_MAX_NAME_WORDS):
        word_start = _scan_left(
            text,
            start,
            lambda char: char.isalnum() or char in "'’-",
            max(min_pos, start - _MAX_SCAN_LENGTH),
        )
        word = text[word_start:start]
        if n_words and _HOUSE_NUMBER.fullmatch(word):
            return IdentifierMatch("street", word_start, end)
        if not (word[:1].isupper() or word[:1].isdigit()) or not text.endswith(
            " ", min_pos, word_start
        ):
            return None
        start = word_start - 1
    return None


def street_ending_name(
    text: str, start: int, end: int, min_pos: int
) -> IdentifierMatch | None:
    """A capitalised name and a house number, as in 'Lindenstraße 12a'. The anchor ends with the space."""
    number = _HOUSE_NUMBER.match(text, end)
    name_start = (
        _scan_left(text, start, lambda char: char.isalpha() or char == "-", min_pos)
        if number
        else start
    )
    return (
        IdentifierMatch("street", name_start, number.end())
        if name_start < start and text[name_start].isupper()
        else None
    )


def street_before_name(
    text: str, start: int, end: int, min_pos: int
) -> IdentifierMatch | None:
    """A capitalised name with a house number on either side, as in '8, rue de la Paix' and 'Calle Mayor, 5'."""
    if _is_alnum_at(text, start - 1):
        return None
    name_end = None
    for _ in range(_MAX_NAME_WORDS):
        word = _STREET_WORD.match(text, end, end + _MAX_SCAN_LENGTH)
        if not word or not (
            word[0] in _PARTICLES or word[0] != word[0].lower() and word[0][0].isalpha()
        ):
            break
        name_end = (
            name_end if word[0] in _PARTICLES else word.end() - word[0].endswith(",")
        )
        end = word.end() + text.startswith(" ", word.end())
        if word[0].endswith(","):
            break
    if not name_end:
        return None
    number_end = _scan_left(text, start, ", ".__contains__, max(min_pos, start - 2))
    number_start = _scan_left(
        text, number_end, str.isalnum, max(min_pos, number_end - _MAX_SCAN_LENGTH)
    )
    if _HOUSE_NUMBER.fullmatch(text, number_start, number_end):
        return IdentifierMatch("street", number_start, name_end)
    return (
        IdentifierMatch("street", start, number.end())
        if (number := _HOUSE_NUMBER.match(text, end))
        else None
    )


def _has_digit_count(least: int, most: int, value: str) -> bool:
    """Check that the value has between ``least`` and ``most`` digits, inclusive, and is not formatted as a date."""
    return least <= len(_extract_digits(value)) <= most and not re.fullmatch(
        r"\d{4}(\D\d\d){2}|(\d\d\D){2}\d{4}", value
    )


_IS_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}"
).fullmatch
_IS_PASSPORT = re.compile(r"(?=(?:[A-Z]*[0-9]){2})[A-Z0-9]{7,9}").fullmatch

# Anchors for each parser, matched against ASCII-lowercased text.
ANCHORS: dict[Parser, list[str]] = {
    email: ["@"],
    ip: list(map("".join, product(digits, ".", digits))),
    card: list(map("".join, product(digits, ["", " ", "-"], digits))),
    phone: [f"+{digit}" for digit in digits],
    mailbox: ["@", "[at]", "(at)"],
    login: ["://"],
    device: [f":{next_char}" for next_char in "0123456789abcdef:"],
    iban: [country.lower() + digit for country in IBAN_LENGTHS for digit in digits],
    partial(
        announced, "dial", digits + " +()./-", partial(_has_digit_count, 7, 15)
    ): list(DIAL_CUES),
    partial(
        announced, "account", digits + " -", partial(_has_digit_count, 6, 20)
    ): list(ACCOUNT_CUES),
    partial(announced, "ssn", digits + " -", _IS_SSN): list(SSN_CUES),
    partial(announced, "passport", ascii_uppercase + digits, _IS_PASSPORT): list(
        PASSPORT_CUES
    ),
    street_after_name: [f" {word}" for word in STREETS_AFTER_NAME],
    street_ending_name: [f"{word} " for word in STREETS_ENDING_NAME],
    street_before_name: [f"{word} " for word in STREETS_BEFORE_NAME],
}


def _scan_left(
    text: str, pos: int, predicate: Callable[[str], bool], min_pos: int
) -> int:
    while pos > min_pos and predicate(text[pos - 1]):
        pos -= 1
    return pos


def _scan_right(
    text: str, pos: int, predicate: Callable[[str], bool], max_pos: int | None = None
) -> int:
    max_pos = len(text) if max_pos is None else min(max_pos, len(text))
    while pos < max_pos and predicate(text[pos]):
        pos += 1
    return pos


def _dot_separated_spans(
    text: str, pos: int, allowed_chars: str, dots: str = ".", most: int | None = None
) -> list[tuple[int, int]]:
    """Return up to ``most`` spans of ``allowed_chars`` from ``pos``, separated by single characters from ``dots``."""
    spans = []
    while (
        len(spans) != most
        and (end := _scan_right(text, pos, allowed_chars.__contains__)) > pos
    ):
        spans.append((pos, end))
        if end == len(text) or text[end] not in dots:
            break
        pos = end + 1
    return spans


def _extract_digits(value: str) -> str:
    return "".join(filter(digits.__contains__, value))


def _is_alnum_at(text: str, pos: int) -> bool:
    return 0 <= pos < len(text) and text[pos].isalnum()


def _is_ipv6(value: str) -> bool:
    if (
        len(value) > 45
        or sum(map(bool, value.split(":"))) < 3
        or not _extract_digits(value)
    ):
        return False
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
