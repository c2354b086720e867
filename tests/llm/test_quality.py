"""Tests for the quality thresholds and their underlying text metrics."""

import random
from collections import Counter

import pytest

from salesmart.llm import queries
from salesmart.llm.quality import Threshold, apply_quality_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    uses_python_udf,
    read_sample_rows,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "a\n", "<🎁> ", "\r\n", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 20_000) * 3]),
        *[(None, "a a")] * 2,
    ]
    result_df = apply_quality_rules(
        documents(spark, rows, clashing="n_words kept verdict failed")
    )
    assert not uses_python_udf(result_df)
    counts = result_df.select(result_df.columns[:6]).collect()
    assert_same_rows(
        counts, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_low_quality_texts_fail_expected_thresholds(spark):
    rng = random.Random(2)
    lines = [f"the {generate_text(rng, 9)}" for _ in range(6)]
    cases = {
        "\n".join(lines): [],
        lines[0]: ["n_words"],
        " ".join(lines[:3] * 2): ["repeat_word_share"],
        " ".join(lines).replace(" ", "## "): ["symbols_per_word", "stop_word_share"],
        " ".join(generate_words(rng, 60, "xyz")): ["stop_word_share"],
        " ".join(lines).upper(): ["capital_word_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
    }
    results = (
        apply_quality_rules(documents(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed, row.kept) for row in results] == [
        (f, not f) for f in cases.values()
    ]


def test_counts_long_uppercase_runs_in_one_pass(spark):
    # Rescanning the long run from each uppercase letter would take quadratic time.
    expected = {"A AB ABc ÉÉÉ, aBC": 3, "A" * 10**6 + "a AB": 1}
    result_df = apply_quality_rules(documents(spark, enumerate(expected))).orderBy(
        "doc_id"
    )
    assert [row.n_capital_words for row in result_df.collect()] == list(
        expected.values()
    )


def test_thresholds_are_inclusive_and_reject_unknown_metrics(spark):
    docs_df = documents(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    result_df = apply_quality_rules(
        docs_df, [Threshold("n_words", at_least=2, at_most=3)]
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        False,
        True,
        True,
        False,
    ]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 4
    with pytest.raises(ValueError, match="n_wrods"):
        apply_quality_rules(docs_df, [Threshold("n_wrods")])


def test_quality_results_agree_with_sample_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(large_dir, "labels")
    }
    rows = queries.quality_verdicts(spark, large_dir).collect()
    for row in rows:
        fails_base_rules = (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.base_failed == fails_base_rules and not (
            row.base_failed and row.kept
        )
    outcomes = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert outcomes[1, True] >= 0.97 * (outcomes[1, True] + outcomes[1, False])
    assert outcomes[0, False] > 5 * outcomes[1, False]
