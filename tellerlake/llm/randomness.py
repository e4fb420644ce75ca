"""Statistical tests for whether a token is uniformly random over its encoding's alphabet.

Each test returns a p-value under the null hypothesis that the token was generated at random.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Alphabets of common key encodings, ordered by increasing size.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": "234567" + _UPPER,
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": "+/" + _DIGITS + _UPPER + _LOWER,
    "base64url": "-_" + _DIGITS + _UPPER + _LOWER,
}

# Maps a character to its class: digit or punctuation, uppercase, vowel, consonant.
_CHAR_CLASSES = str.maketrans(
    dict.fromkeys(_DIGITS + "+/-_", "0")
    | dict.fromkeys(_UPPER, "A")
    | dict.fromkeys(_LOWER, "b")
    | dict.fromkeys("aeiou", "a")
)
_MIN_P_VALUE = 1e-50


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that fits the token, if any. Words and numbers return None."""
    if token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    symbols = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine the tests into one p-value. A low value indicates a non-random token.

    The two frequency tests are dependent, as are the two order tests, so each pair is combined with
    Simes' method. Frequency and order are independent and are combined with Fisher's method.
    """
    product = 1.0
    for test_pair in ((symbol_uniformity, class_balance), (runs, serial_correlation)):
        p_min, p_max = sorted(test(token, alphabet) for test in test_pair)
        product *= max(min(2 * p_min, p_max), _MIN_P_VALUE)
    return min(1.0, product * (1 - math.log(product)))


def symbol_uniformity(token: str, alphabet: str) -> float:
    """Run a chi-squared test for uniform symbol frequencies.

    A token is often shorter than its alphabet, so the reference distribution is fitted to the
    statistic's exact first three moments.
    """
    n, k = len(token), len(alphabet)
    statistic = k / n * sum(count**2 for count in Counter(token).values()) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    return _chi_squared_tail(
        dof + (statistic - k + 1) * math.sqrt(2 * dof / variance), dof
    )


def class_balance(token: str, alphabet: str) -> float:
    """Run a chi-squared test of the token's character class proportions against the alphabet's."""
    observed = Counter(token.translate(_CHAR_CLASSES))
    sizes = Counter(alphabet.translate(_CHAR_CLASSES))
    expected = {name: len(token) * size / len(alphabet) for name, size in sizes.items()}
    statistic = sum(
        (observed[name] - count) ** 2 / count for name, count in expected.items()
    )
    return _chi_squared_tail(statistic, len(expected) - 1)


def runs(token: str, alphabet: str) -> float:
    """Test the number of transitions between the lower and upper halves of the alphabet."""
    in_upper_half = [alphabet.index(symbol) >= len(alphabet) / 2 for symbol in token]
    transitions = sum(a != b for a, b in pairwise(in_upper_half))
    n_pairs = len(token) - 1
    return _two_tailed_p_value((transitions - n_pairs / 2) / math.sqrt(n_pairs / 4))


def serial_correlation(token: str, alphabet: str) -> float:
    """Test for lag-1 autocorrelation in the symbols' alphabet indices."""
    indices = [alphabet.index(symbol) for symbol in token]
    n = len(indices)
    mean = sum(indices) / len(indices)
    sum_squares = sum((index - mean) ** 2 for index in indices)
    if not sum_squares:
        return 0.0
    correlation = (
        sum((a - mean) * (b - mean) for a, b in pairwise(indices)) / sum_squares
    )
    return _two_tailed_p_value((correlation + 1 / n) * n * math.sqrt(n - 1) / (n - 2))


def _two_tailed_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the upper tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    z = (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2
