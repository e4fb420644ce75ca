"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_dataframe

# Column names used by the operators, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "id_key text_key row words lines line site span spans removed window digest signature kept "
    "n_words matches runs start length ids host lot kind value"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text that is distinct for each seed."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiouéü"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 5)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\v\f"),
    (9004, "one"),
    (9005, "İstanbul KK \x00 a b \U0001f600 x\x1cy ΣΊΣΥΦΟΣ é <|endoftext|>"),
    (9006, "x" * 300_000),
    (9007, random_text(9007, 30_000)),
    (9008, random_text(9008, 70)),
    (9008, random_text(9008, 70)),
    (9009, random_text(9009, 60)),
    (9009, random_text(9010, 65)),
    (None, random_text(9011, 60)),
    (None, None),
    (-(2**63), "again " * 200),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, the ``extra_ddl`` columns and clashing columns."""
    return with_clashing_columns(
        create_dataframe(spark, rows, f"doc_id bigint, text string{extra_ddl}")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with :func:`sort_rows`."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
