"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from tellerlake.llm import entities, names
from tellerlake.llm.pseudonyms import assign_surrogates, pseudonymize
from tellerlake.llm.surrogates import surrogate
from tellerlake.session import shared_folder
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted, documents, sort_rows
from tests.support.frames import create_dataframe

KEY = b"made up for the test"
IDENTIFIERS = {
    "Jo.Doe_7@mail.example.com": "email",
    "élan.иван@example.org": "email",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.77": "ipv4",
    "2001:db8::8a2e:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "987-65-4320": "ssn",
    "020 7946 0958": "phone",
    "01 99 00 12 34": "phone",
    "00:00:5E:00:53:af": "mac",
    "7 Old Quibble Road": "street",
    "born on 1984-02-29": "birthday",
    "DOB: 31/12/1990": "birthday",
}


def rewritten(spark, *texts, key=KEY):
    return (
        pseudonymize(documents(spark, enumerate(texts)), key)
        .orderBy("doc_id")
        .collect()
    )


def format_signature(text):
    return [
        (names.detect_script(char), char.isupper()) if char.isalnum() else char
        for char in text
    ]


def test_surrogates_preserve_identifier_kind_script_and_format(spark, either_size):
    texts = [f"é {value}, then more." for value in IDENTIFIERS]
    for row, text, kind in zip(
        rewritten(spark, *texts), texts, IDENTIFIERS.values(), strict=True
    ):
        assert row.text != text and row.text.endswith(", then more.")
        assert format_signature(row.text) == format_signature(text)
        assert [
            mention[:3] for mention in entities.find_identifiers(row.text)
        ] == row.replaced
        assert [span.kind for span in row.replaced] == [kind]


def test_same_entity_gets_same_surrogate_across_formats(spark):
    first_row, second_row = rewritten(
        spark,
        "(202) 555-0143 or 4111111111111111 or jo@example.com",
        "202.555.0143 or 4111-1111-1111-1111 or JO@EXAMPLE.COM",
    )
    assert (
        re.sub(r"\W", "", first_row.text) == re.sub(r"\W", "", second_row.text).lower()
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin_row, cyrillic_row, honorific_row = rewritten(
        spark,
        "Mary Quibble met John Quibble . QUIBBLE thanked Mary and Dr. Zorn",
        "Анна Петрова и Иван Петров",
        "Ms. Quibble",
    )
    (
        female_name,
        surname,
        _,
        male_name,
        repeated_surname,
        _,
        upper_surname,
        _,
        repeated_name,
        _,
        _,
        other_surname,
    ) = latin_row.text.split()
    assert (
        female_name == repeated_name != "Mary"
        and female_name.lower() in names.GIVEN_NAMES["LATIN", names.FEMALE]
    )
    assert (
        male_name != "John"
        and male_name.lower() in names.GIVEN_NAMES["LATIN", names.MALE]
    )
    assert (repeated_surname, upper_surname, honorific_row.text) == (
        surname,
        surname.upper(),
        f"Ms. {surname}",
    )
    assert len({surname, other_surname, "Quibble", "Zorn"}) == 4
    cyrillic_female_name, female_surname, _, _, male_surname = cyrillic_row.text.split()
    assert cyrillic_female_name.lower() in names.GIVEN_NAMES["CYRILLIC", names.FEMALE]
    assert (
        female_surname == f"{male_surname}а" != "Петрова"
        and names.detect_script(male_surname) == "CYRILLIC"
    )


def test_date_and_phone_surrogates_are_consistent_across_formats(spark):
    texts = "born 1984-02-29", "born 29.02.1984", "+44 20 7946 0958", "020 7946 0958"
    iso, dotted, international, national = (
        row.text for row in rewritten(spark, *texts)
    )
    shifted_date = date.fromisoformat(iso.removeprefix("born "))
    assert (
        dotted == f"born {shifted_date:%d.%m.%Y}"
        and 0 < abs((shifted_date - date(1984, 2, 29)).days) < 1000
    )
    assert national == international.replace("+44 ", "0") != texts[-1]


def test_detects_unknown_names_after_introduction_phrases():
    mentions = entities.find_names(
        "Her name is Zuleika Quibble. My name is Orbo. Ask Zuleika."
    )
    assert [mention.kind for mention in mentions] == [
        names.FEMALE,
        names.SURNAME,
        names.GIVEN,
        names.FEMALE,
    ]


def test_years_counts_and_invalid_dates_are_not_detected_as_pii():
    text = "In 2008 Wall Street drew 01 02 03 04 05 06, born 1990-02-30, due 1990-02-03"
    assert list(entities.find_identifiers(text)) == []


def test_resolves_surrogate_name_collisions(spark):
    original_names = {
        "".join(letters) for letters in product("bdklm", "aeiou", repeat=3)
    }
    initial_surrogates = {
        surrogate(KEY, names.SURNAME, name) for name in original_names
    }
    assert len(initial_surrogates) < len(original_names)
    original_names.add(min(initial_surrogates))
    surnames_df = create_dataframe(
        spark,
        [(names.SURNAME, name) for name in original_names],
        "kind string, value string",
    )
    surrogate_by_name = {
        row.value: row.surrogate
        for row in assign_surrogates(surnames_df, KEY).collect()
    }
    assert set(surrogate_by_name) == original_names
    assert len(set(surrogate_by_name.values()) - original_names) == len(original_names)


def test_same_format_identifiers_are_permuted_without_fixed_points():
    addresses = [".".join(digits) for digits in product("0123456789", repeat=4)]
    surrogates = [surrogate(KEY, "ipv4", address) for address in addresses]
    assert sorted(surrogates) == addresses
    assert not any(
        original == replacement for original, replacement in zip(addresses, surrogates)
    )


def test_scratch_directory_retains_no_raw_pii(spark):
    scratch_dir = Path(shared_folder(spark))
    existing_paths = set(scratch_dir.iterdir())
    rewritten(spark, "write to quibble@example.org")
    (new_path,) = set(scratch_dir.iterdir()) - existing_paths
    assert "quibble" not in str(spark.read.parquet(str(new_path)).collect())


def test_surrogates_depend_on_the_key(spark):
    assert surrogate(KEY, "ssn", "987654320") != surrogate(
        b"another", "ssn", "987654320"
    )
    with pytest.raises(ValueError, match="secret key"):
        rewritten(spark, "text", key=b"")


def test_non_pii_text_and_edge_case_rows_are_unchanged(spark):
    non_pii_text = "4111111111111112 on 2026-01-15 at 12:30:45, v1.2.3.4.5, 300.1.2.3, @name, Mary had"
    rows = [(1, non_pii_text), *EDGE_CASE_ROWS]
    assert collect_sorted(
        pseudonymize(documents(spark, rows), KEY), "doc_id", "text"
    ) == sort_rows(rows)


@pytest.mark.parametrize(
    "before, number, after",
    [
        ("Pay to ", "BE68 5390 0754 7034", " 100 EUR"),
        ("Pay to ", "BE68 5390 0754 7034", " 2500 EUR today"),
        ("Pay to ", "BE68539007547034", " BIC follows"),
        ("Pay to ", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "."),
        ("Valid since 2024 ", "4111 1111 1111 1111", " 123"),
        ("Card ", "3056 930902 5904", ""),
    ],
)
def test_grouped_number_span_excludes_adjacent_tokens(before, number, after):
    text = before + number + after
    assert [
        text[mention.start : mention.end] for mention in entities.find_identifiers(text)
    ] == [number]


def test_numbers_with_invalid_checksums_are_not_partially_matched():
    text = "4111 1111 1111 1112 and BE69 5390 0754 7034 100, born on 1984-02-30"
    assert not list(entities.find_identifiers(text))
