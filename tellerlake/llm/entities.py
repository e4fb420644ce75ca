"""Detect PII in text: identifiers by format and checksum, names by dictionary lookup and title."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from tellerlake.llm.names import INTRODUCTIONS, KIND_OF_GIVEN_NAME, SURNAME, TITLES

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_YEAR = r"(?:19|20)[0-9]{2}"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd"
_BIRTH_DATE_PREFIXES = (
    r"born(?:\ on)?|dob|date\ of\ birth|geboren\ am|née?\ le|nacid[oa]\ el"
)
_DATE_FORMATS = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")
_MIN_IBAN_LENGTH = 15

# Each named group captures the identifying part, without calling codes or top-level domains.
_IDENTIFIER_PATTERN = re.compile(
    rf"""(?<!\w)(?:
        (?<![.%+-])(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)*)\.[^\W\d_]{{2,}}
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?)
      | (?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])
      | (?<!:)(?P<ipv6>[0-9A-Fa-f]{{4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}})
      | (?P<card>[2-6][0-9]{{12,18}}|[2-6][0-9]{{3}}(?:(?:[\ -][0-9]{{4}}){{3}}
                                                     |[\ -][0-9]{{6}}[\ -][0-9]{{4,5}}))
      | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?:\+1[\ .-]?)?(?P<phone>(?:\([0-9]{{3}}\)\ ?|[0-9]{{3}}[\ .-])[0-9]{{3}}[\ .-][0-9]{{4}})
      | \+(?:[17]|[0-9]{{3}}(?=[\ -])|[0-9]{{2}})(?P<phone_abroad>(?:[\ ()-]{{0,2}}[0-9]){{7,12}})
      | (?<![0-9][\ .,-])0(?P<phone_national>[1-9](?:[0-9]{{1,3}}\ [0-9]{{3,4}}\ ?[0-9]{{3,4}}
                                                   |(?:[\ .][0-9]{{2}}){{4}}))(?![\ .][0-9])
      | (?<![0-9]:)(?P<mac>[0-9A-Fa-f]{{2}}(?::[0-9A-Fa-f]{{2}}){{5}})(?!:\w)
      | (?!{_YEAR}\ )(?P<street>[1-9][0-9]{{0,4}}(?:\ [A-Z][a-z]+){{1,3}})\ (?:{_STREET_SUFFIXES})
      | (?i:{_BIRTH_DATE_PREFIXES}):?\ (?P<birthday>{_YEAR}(?:-[0-9]{{2}}){{2}}|(?:[0-9]{{2}}[./]){{2}}{_YEAR})
    )(?!\w)""",
    re.VERBOSE,
)
IDENTIFIER_HINT = r"@|[0-9][ .()-]*[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f:]|[0-9] [A-Z]"
"""Prefilter pattern: text that doesn't match contains no detectable identifiers."""

_CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁΑ-ΩΆΈ-Ώ]"
_WORD = rf"(?<!\w)(?:[OD]['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)?(?!\w)"
_GIVEN = "|".join(f"{name.capitalize()}|{name.upper()}" for name in KIND_OF_GIVEN_NAME)
_TITLE = "|".join(TITLES | INTRODUCTIONS)
_PERSON_PATTERN = re.compile(
    rf"(?<!\w)(?:(?:(?P<title>{_TITLE})\.? )+(?P<first>{_WORD})|(?P<given>{_GIVEN})(?= {_CAPITAL}))"
    rf"(?P<middle>(?: (?:{_GIVEN})(?= {_WORD}))*)(?: {_CAPITAL}\.)?(?: (?P<last>{_WORD}))?"
)
NAME_HINT = rf"(?:{_TITLE}|{_GIVEN})\.? {_CAPITAL}"
"""Prefilter pattern: text that doesn't match contains no detectable names."""


class Mention(NamedTuple):
    """A text span and the entity it refers to, as a ``kind`` and a normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield addresses, dates of birth, and phone, card, account and social security numbers.

    A match on grouped digits can include a preceding year or a following amount. A match that
    fails its checksum is therefore retried without its trailing groups, then without its first.
    """
    position = 0
    while match := _IDENTIFIER_PATTERN.search(text, position):
        position = match.start() + 1
        while match and not (mention := _parse_mention(match)):
            last_space = text.rfind(" ", *match.span())
            match = (
                _IDENTIFIER_PATTERN.match(text, match.start(), last_space)
                if last_space > 0
                else None
            )
        if match:
            position = match.end()
            yield mention


def find_names(text: str) -> Iterator[Mention]:
    """Yield each part of names that follow a title or introduction, or have a known given name.

    Once a name is detected, standalone occurrences of its parts anywhere in the text also match.
    """
    kind_by_name: dict[str, str] = {}
    for match in _PERSON_PATTERN.finditer(text):
        first = (match["first"] or match["given"]).lower()
        last = match["last"]
        if last or match["title"]:
            title_kind = TITLES.get(match["title"]) if last else SURNAME
            context_kind = INTRODUCTIONS.get(match["title"]) or title_kind or SURNAME
            kind_by_name.setdefault(first, KIND_OF_GIVEN_NAME.get(first, context_kind))
        for middle in match["middle"].lower().split():
            kind_by_name.setdefault(middle, KIND_OF_GIVEN_NAME.get(middle, SURNAME))
        if last:
            kind_by_name.setdefault(last.lower(), SURNAME)
    for word in re.finditer(_WORD, text) if kind_by_name else ():
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def card_check_digit(digits: str) -> str:
    """Return the Luhn check digit that completes a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Return the two IBAN check digits that follow the country code."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def infer_date_format(date_string: str) -> str | None:
    """Return a date's format, preferring month-first if ambiguous, or None if it is invalid."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            datetime.strptime(date_string, date_format)
            return date_format
    return None


def _parse_mention(match: re.Match) -> Mention | None:
    kind = match.lastgroup.partition("_")[0]
    value = _normalize_value(kind, match[match.lastgroup])
    if value and _is_valid(kind, value):
        return Mention(*match.span(match.lastgroup), kind, value)
    return None


def _normalize_value(kind: str, raw_value: str) -> str | None:
    if kind == "birthday":
        date_format = infer_date_format(raw_value)
        return (
            date_format and datetime.strptime(raw_value, date_format).date().isoformat()
        )
    keep_punctuation = kind in ("email", "ipv4", "ipv6")
    return "".join(
        char.lower()[0] for char in raw_value if keep_punctuation or char.isalnum()
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        return value[-1] == card_check_digit(value[:-1])
    if kind == "iban":
        expected = iban_check_digits(value[:2], value[4:])
        return len(value) >= _MIN_IBAN_LENGTH and value[2:4] == expected
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True
