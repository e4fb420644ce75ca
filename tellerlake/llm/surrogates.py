"""Keyed, format-preserving surrogates for pseudonymizing personal data.

Identifiers go through a keyed permutation of their format's values, so they never collide or map to
themselves. Names are drawn from known names of the same script and gender, or synthesized.
"""

from __future__ import annotations

import hashlib
import string
import unicodedata
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from tellerlake.llm import names
from tellerlake.llm.entities import (
    card_check_digit,
    infer_date_format,
    iban_check_digits,
)

_FEISTEL_ROUNDS = 10
_HEX_LETTERS = "abcdef"
_ASCII_CLASSES = (string.digits, "aeiou", "bcdfghjklmnpqrstvwxyz")
_OCTETS_BY_WIDTH = {
    width: list(octets) for width, octets in groupby(map(str, range(256)), len)
}


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return the surrogate for an entity, in the same normalized form.

    Args:
        attempt: Number of previous surrogates for this name that were already in use.
    """
    key = hashlib.blake2b(key + kind.encode(), digest_size=32).digest()
    if kind in names.NAME_KINDS:
        return _generate_name(key, kind, value, attempt)
    if kind == "ipv4":
        octets = value.split(".")
        return ".".join(
            _permute(key, octets, [_OCTETS_BY_WIDTH[len(octet)] for octet in octets])
        )
    if kind in ("ipv6", "mac"):
        alphabets = [
            _HEX_LETTERS if char in _HEX_LETTERS else _alphabet_for(char)
            for char in value
        ]
        return "".join(_permute(key, value, alphabets))
    if kind in ("phone", "street"):
        leading_digits = "0" if value[0] == "0" else string.digits[1:]
        return "".join(
            _permute(key, value, [leading_digits, *map(_alphabet_for, value[1:])])
        )
    if kind == "birthday":
        # Permute dates within 1,000-day blocks, so an age changes by less than three years.
        ordinal = str(date.fromisoformat(value).toordinal())
        return date.fromordinal(
            int(ordinal[:-3] + _format_preserving_surrogate(key, ordinal[-3:]))
        ).isoformat()
    if kind == "card":
        digits = value[0] + _format_preserving_surrogate(key, value[1:-1])
        return digits + card_check_digit(digits)
    if kind == "iban":
        account = _format_preserving_surrogate(key, value[4:])
        return value[:2] + iban_check_digits(value[:2], account) + account
    return _format_preserving_surrogate(key, value)


def match_format(original: str, kind: str, replacement: str) -> str:
    """Apply the original mention's case, spacing and punctuation to a surrogate."""
    if kind in names.NAME_KINDS:
        return replacement.upper() if original.isupper() else replacement.title()
    if kind == "birthday":
        return date.fromisoformat(replacement).strftime(infer_date_format(original))
    symbols = filter(str.isalnum, replacement)
    replaced = (next(symbols) if char.isalnum() else char for char in original)
    return "".join(
        new.upper()[0] if old.isupper() else new for old, new in zip(original, replaced)
    )


def _keyed_random_ints(key: bytes, message: object, count: int) -> list[int]:
    """Return deterministic pseudorandom integers that are unpredictable without the key."""
    stream = hashlib.shake_256(key + repr(message).encode()).digest(4 * count)
    return [int.from_bytes(stream[i : i + 4]) for i in range(0, len(stream), 4)]


def _permute(
    key: bytes, symbols: Sequence[str], alphabets: Sequence[Sequence[str]]
) -> list[str]:
    """Apply a keyed permutation with no fixed points, keeping each symbol within its alphabet.

    Encrypts with a Feistel network, increments each symbol by one, then decrypts.
    """
    mutable = [i for i, alphabet in enumerate(alphabets) if len(alphabet) > 1]
    halves = mutable[::2], mutable[1::2]
    state = [alphabet.index(symbol) for symbol, alphabet in zip(symbols, alphabets)]

    def shift(positions: list[int], offsets: list[int], sign: int) -> None:
        for i, offset in zip(positions, offsets):
            state[i] = (state[i] + sign * offset) % len(alphabets[i])

    def apply_rounds(rounds: range, sign: int) -> None:
        for round_no in rounds:
            target, source = halves[round_no % 2], halves[1 - round_no % 2]
            shift(
                target,
                _keyed_random_ints(
                    key, [round_no, *(state[i] for i in source)], len(target)
                ),
                sign,
            )

    apply_rounds(range(_FEISTEL_ROUNDS), 1)
    shift(mutable, [1] * len(mutable), 1)
    apply_rounds(range(_FEISTEL_ROUNDS)[::-1], -1)
    return [alphabet[index] for index, alphabet in zip(state, alphabets)]


def _format_preserving_surrogate(key: bytes, value: str) -> str:
    alphabets = {symbol: _alphabet_for(symbol) for symbol in set(value)}
    return "".join(_permute(key, value, [alphabets[symbol] for symbol in value]))


def _alphabet_for(symbol: str) -> str:
    """Return substitutes of the same script and class, or the symbol itself if not alphanumeric."""
    if not symbol.isalnum():
        return symbol
    if symbol.isascii():
        return next(alphabet for alphabet in _ASCII_CLASSES if symbol in alphabet)
    nearby_chars = map(chr, range(ord(symbol) & ~31, (ord(symbol) | 31) + 1))
    return "".join(
        char for char in nearby_chars if _char_class(char) == _char_class(symbol)
    )


def _char_class(symbol: str) -> tuple[str, str]:
    return names.detect_script(symbol), unicodedata.category(symbol)


def _generate_name(key: bytes, kind: str, value: str, attempt: int) -> str:
    script = names.detect_script(value)
    known_names = names.GIVEN_NAMES.get((script, kind), ())
    if value in known_names and not attempt:
        shuffled = sorted(
            known_names, key=lambda name: _keyed_random_ints(key, name, 1)
        )
        return shuffled[shuffled.index(value) - 1]

    consonants, vowels, endings = names.PHONEMES_BY_SCRIPT.get(
        script, names.PHONEMES_BY_SCRIPT["LATIN"]
    )
    suffix = next((s for s in names.SURNAME_SUFFIXES if value.endswith(s)), "")
    # Each attempt adds a syllable, so unused names are never exhausted.
    ending_draw, *draws = _keyed_random_ints(
        key, (value.removesuffix(suffix), attempt), 3 + attempt
    )
    stem = "".join(
        consonants[n % len(consonants)] + vowels[(n >> 16) % len(vowels)] for n in draws
    )
    return stem + endings.get(kind, consonants[ending_draw % len(consonants)] + suffix)
