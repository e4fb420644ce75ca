"""Tests for license detection: exact matches against a brute-force search, and fuzzy matches."""

from __future__ import annotations

from random import Random

import pytest

from tellerlake.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from tellerlake.llm.licenses import find_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    plain,
    random_text,
    windows,
)


def collect_matches(spark, *texts):
    matches_df = find_licenses(documents(spark, enumerate(texts)))
    return [row.matches for row in matches_df.orderBy("doc_id").collect()]


def test_verbatim_positions_match_brute_force(spark):
    rng = Random(0)
    parts = [
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "under the",
        "MIT_License",
        "apache license version 2.0",
    ]
    rows = [(n, " ".join(rng.choices(parts, k=n))) for n in range(60)]
    rows += [
        (None, "cc by nc"),
        *[(70, "cc by nc")] * 2,
        (71, "cc by ncé; UNDER THE MİT LICENSE"),
    ]
    rows += EDGE_CASE_ROWS

    def find_exact_matches(words):
        phrases = [tuple(plain(template.text)) for template in TEMPLATES]
        return sorted(
            (start, index)
            for index, phrase in enumerate(phrases)
            if phrase[0] in words
            for start, window in enumerate(windows(words, len(phrase)))
            if window == phrase
        )

    actual = [
        (doc_id, n_words, sorted((m.start, m.template) for m in matches if m.verbatim))
        for doc_id, n_words, matches in find_licenses(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (n, len(plain(t)), find_exact_matches(plain(t))) for n, t in rows
    )


def test_matches_edited_notice_as_one_span_and_ignores_scrambled_or_truncated(spark):
    words = plain(NOTICES[0].text)
    edited_words = [
        *words[:10],
        "two",
        "more",
        *words[10:25],
        *words[26:35],
        "other",
        *words[36:],
    ]
    edited, scrambled, truncated = collect_matches(
        spark,
        f"{random_text(1, 7)} {' '.join(edited_words)} {random_text(2, 5)}",
        " ".join(
            word for start in range(45, -1, -5) for word in words[start : start + 5]
        ),
        " ".join(words[:25]),
    )
    score = pytest.approx((len(words) - 2) / len(edited_words))
    assert [(m.label, m.start, m.end, m.score, m.verbatim) for m in edited] == [
        ("mit", 7, 7 + len(edited_words), score, False)
    ]
    assert scrambled == truncated == []


def test_tolerates_single_long_edit_within_score_threshold(spark):
    # These are synthetic edits of the 49-word notice.
    words = plain(NOTICES[0].text)
    inserted = plain(random_text(1, 9))
    shortened = words[:16] + words[22:]
    cases = [
        (shortened, [(0, 43, 43 / 49)]),
        (words[:16] + words[23:], [(0, 42, 42 / 49)]),
        (words[:16] + words[24:], []),
        (words[:16] + inserted[:8] + words[16:], [(0, 57, 49 / 57)]),
        (words[:16] + inserted + words[16:], []),
        (
            words[:3] + inserted[:3] + shortened + inserted[:3] + words[-3:],
            [(6, 49, 43 / 49)],
        ),
        (words[:16] + words[23:26] + words[16:], [(0, 52, 49 / 52)]),
        (shortened * 2, [(0, 43, 43 / 49), (43, 86, 43 / 49)]),
    ]
    actual = collect_matches(spark, *(" ".join(text) for text, _ in cases))
    assert [
        [(m.label, m.start, m.end, m.score) for m in matches] for matches in actual
    ] == [[("mit", *span) for span in spans] for _, spans in cases]


def test_notice_does_not_match_similar_licenses(spark):
    actual = collect_matches(spark, *(notice.text for notice in NOTICES))
    assert [{m.label for m in matches} for matches in actual] == [
        {n.label} for n in NOTICES
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT License")])
