"""Column expressions that split text into words and lines."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalizing the tokens."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def split_normalized_words(text: Column | str) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A to Z."""
    source_chars = string.ascii_uppercase + _ASCII_SEPARATORS
    return split_on_whitespace(
        F.translate(text, source_chars, string.ascii_lowercase.ljust(len(source_chars)))
    )


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return text.rlike(r"\S")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]
