"""Tests for quality metrics against a Python reference, rule ordering and short-circuiting."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tellerlake.llm import quality
from tellerlake.llm.quality import Cascade, Rule, Text
from tellerlake.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    random_text,
    split_on_whitespace,
    windows,
)


def expected_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    is_rejected = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        is_rejected,
    )


def test_metrics_match_python_reference(spark):
    random = Random(0)
    parts = ["a ", "b\n", "<c> ", "\n", "é\U0001f600\t", " \r\n"]
    rows = [(n, "".join(random.choices(parts, k=n))) for n in range(90)]
    rows += [
        (100 + n, f"{random_text(1, 15)} {random_text(2, n)} {random_text(1, 15)}")
        for n in (29, 30)
    ]
    rows += [
        (201, random_text(3, 49)),
        (202, random_text(3, 50)),
        (203, "a a a a"),
        *EDGE_CASE_ROWS,
    ]
    evaluated_df = quality.evaluate_quality(documents(spark, rows))
    assert collect_sorted(evaluated_df, *evaluated_df.columns[:7]) == sort_rows(
        (n, *expected_measures(t)) for n, t in rows
    )


def test_filter_matches_exact_metrics_at_repetition_threshold(spark):
    # Isolated trigrams that occur exactly twice maximize the words covered per repeated hash.
    words = [f"w{n}" for n in range(200)]
    trigrams = [" ".join(words[start : start + 3]) for start in range(0, 30, 3)]
    separated_trigrams = " ".join(
        f"{trigram} gap{n}" for n, trigram in enumerate(trigrams * 2)
    )
    rows = [
        (n, " ".join([separated_trigrams, *words[100 : 100 + n]]))
        for n in (0, 39, 40, 41)
    ]
    assert [expected_measures(text)[-1] for _, text in rows] == [
        True,
        True,
        False,
        False,
    ]
    rows += [
        (n, f"{random_text(1, 15)} {random_text(2, n)} {random_text(1, 15)}")
        for n in (29, 30)
    ] + [*EDGE_CASE_ROWS]
    filtered_df = quality.drop_low_quality(documents(spark, rows), quality.BASE_RULES)
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        (n,) for n, text in rows if not expected_measures(text)[-1]
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = random_text(4, 80).split()
    lines = [random_text(n, 8) for n in range(10)]
    # Synthetic text, deliberately corrupted to trigger each rule.
    text_by_rule = {
        "odd_word_length": " ".join(word * 4 for word in words),
        "many_symbols": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(str(n * 1234) for n in range(80)),
        "repeated_lines": "\n".join([" ".join(words), *["menu"] * 5]),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
        "placeholder": " ".join(["Lorem ipsum dolor", *words]),
        None: "\n".join(lines),
    }
    docs_df = documents(spark, enumerate(text_by_rule.values()))
    results = collect_sorted(
        quality.evaluate_quality(docs_df), "doc_id", "rejected_by", "kept"
    )
    assert results == [(n, name, name is None) for n, name in enumerate(text_by_rule)]
    assert collect_sorted(quality.drop_low_quality(docs_df), "doc_id", "words") == [
        (8, "extra")
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {(True, True, False, False): 50, (False, False, True, False): 10}
    assert quality.optimize_rule_order(outcome_counts, costs=[20, 10, 15, 1]) == [
        1,
        2,
        3,
        0,
    ]


def test_tuning_puts_the_cheap_selective_rule_first(spark):
    rules = [
        Rule("never", lambda metrics: metrics.n_words() < 0),
        Rule("costly", lambda metrics: metrics.n_repeat_words() >= 0),
        Rule("cheap", lambda metrics: metrics.n_words() >= 0),
    ]
    docs_df = documents(spark, [(n, random_text(n, 20_000)) for n in range(8)])
    assert Cascade.tuned(docs_df, rules).rules[0].name == "cheap"


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("fails", lambda metrics: F.raise_error(metrics.text).isNull())
    cascade = Cascade([quality.BASE_RULES[0], raising_rule])
    rejected_by = Text.measure(F.col("text"), cascade.broken_rule)
    assert (
        documents(spark, [(1, "short")]).select(rejected_by).first()[0] == "too_short"
    )


def test_quality_results_match_labels(spark, data):
    corpus_df, labels_df = (
        read_table(spark, str(data / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    evaluated_df = (
        quality.evaluate_quality(corpus_df)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.01
