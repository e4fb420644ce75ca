"""Tests for pattern-based and randomness-based secret detection. All credentials are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from tellerlake.llm import randomness
from tellerlake.llm.randomness import ALPHABETS
from tellerlake.llm.secret_scan import SECRET_KINDS, find_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

NON_RANDOM_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/doc/python3/examples",
    "abcdefghijklmnopqrstuvwxyz012345",
    "a1a1a1a1a1a1a1a1a1a1a1",
    "test_the_second_version_of_2_things",
    "Donaudampfschifffahrtsgesellschaft",
    "12345678901234567890123",
]


def shaped(text):
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        (m, 0)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [(m, 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    matches += [(m, 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        (match.start(), kind_index, match.end()) for match, kind_index in matches
    )


def test_known_secret_patterns_match_regex_reference(spark):
    random = Random(0)
    parts = [
        "ToKen",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "EXAMPLE0",
    ]
    parts += ["deadbeef0123", "abc", "\U0001f600"]
    rows = [
        (n, "".join(random.choices(parts, k=60))) for n in range(300)
    ] + EDGE_CASE_ROWS
    actual = [
        (
            n,
            [
                (s.start, SECRET_KINDS.index(s.kind), s.end)
                for s in secrets
                if s.kind != "random"
            ],
        )
        for n, secrets in find_secrets(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows((n, shaped(text or "")) for n, text in rows)
    assert {kind_index for _, spans in actual for _, kind_index, _ in spans} == {
        0,
        1,
        2,
    }


def test_detects_random_tokens_and_ignores_non_random_strings(spark):
    random = Random(1)
    alphabets = [
        ALPHABETS[name] for name in ("upper_hex", "base32", "base62", "base64")
    ]
    keys = [
        "".join(random.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(20, 70)
    ]
    tokens = [*keys, f"ghp_{keys[120]}", *NON_RANDOM_STRINGS * 30]
    docs_df = documents(spark, [(n, f"é {token}.") for n, token in enumerate(tokens)])
    spans = {
        n: [(s.start, s.end) for s in secrets]
        for n, secrets in find_secrets(docs_df).collect()
    }
    detected = {
        token for n, token in enumerate(tokens) if spans[n] == [(2, 2 + len(token))]
    }
    assert len(detected & set(keys)) >= 0.97 * len(keys)
    assert detected - set(keys) == {f"ghp_{keys[120]}"}


def test_assignment_match_reports_value_offset(spark):
    text = 'Password = "q7Lw2ZpK9vXs4TnB8eRj1Ucy"'
    (secret,) = find_secrets(documents(spark, [(1, text)])).first().secrets
    assert (secret.kind, secret.start, secret.value_start, secret.end) == (
        "assign",
        0,
        12,
        36,
    )


@pytest.mark.parametrize("size", [20, 64])
@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
def test_p_values_of_random_tokens_are_approximately_uniform(encoding, size):
    random, alphabet = Random(2), ALPHABETS[encoding]
    tokens = ("".join(random.choices(alphabet, k=size)) for _ in range(2000))
    p_values = [randomness.randomness_p_value(token, alphabet) for token in tokens]
    assert sum(p < 0.01 for p in p_values) < 0.025 * len(p_values)
    assert sum(p < 0.5 for p in p_values) == pytest.approx(1000, abs=130)


@pytest.mark.parametrize(
    ("test", "token"),
    [
        (randomness.symbol_uniformity, "0f00ff0f0ff000f0fff00f0f"),
        (randomness.class_balance, "fadebcafdbecacfbedbfcdea"),
        (randomness.runs, "081f2a3c4e5b6d790f1a2c3e"),
        (randomness.serial_correlation, "0123456789abcdeffedcba98"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert test(token, ALPHABETS["hex"]) < 0.001
