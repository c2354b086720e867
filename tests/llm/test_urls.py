"""Tests for URL rules and character-model likelihood ratios. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, randn, when

from salesmart.literals import literal_table
from salesmart.llm import urls
from salesmart.llm.queries import URL_RULES
from tests.llm.corpus import generate_words


def pages(spark, addresses):
    return literal_table(spark, enumerate(addresses), "page_id LONG, url STRING")


def log_likelihood(
    examples: list[str], address: str, order: int, alphabet_size: int
) -> float:
    """Return the address's log-likelihood under a character model with Witten-Bell smoothing."""
    counts_by_context = defaultdict(Counter)
    for text in ("#" * order + example + "?" for example in examples):
        for i in range(order, len(text)):
            for context_len in range(order + 1):
                counts_by_context[text[i - context_len : i]][text[i]] += 1
    text, total = "#" * order + address + "?", 0
    for i in range(order, len(text)):
        probability = 1 / alphabet_size
        for context_len in range(order + 1):
            counts = counts_by_context[text[i - context_len : i]]
            if counts.total() >= 2:
                n_distinct = len(counts)
                probability = (counts[text[i]] + n_distinct * probability) / (
                    counts.total() + n_distinct
                )
        total += math.log(probability)
    return total


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "x://org/fr/://example.com/de/": (
            "org",
            "/fr/://example.com/de/",
            "org/fr/",
            "allow",
        ),
        "http://É.planet/\n": ("É.planet", "/\n", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_rules(pages(spark, expected), URL_RULES).orderBy("page_id")
    assert result_df.drop("page_id").collect() == list(expected.values())


def test_likelihood_ratios_match_reference_implementation(spark, as_if_large):
    rng = random.Random(1)
    examples = {
        "allow": generate_words(rng, 30, "ab./"),
        "block": generate_words(rng, 30, "bc.🎁"),
    }
    rows = [(address, verdict) for verdict in examples for address in examples[verdict]]
    labelled_df = literal_table(spark, rows, "address STRING, verdict STRING")
    models = urls.fit_character_models(labelled_df, order=3)
    addresses = {*generate_words(rng, 20, "abc./🎁z"), "a", "ab" * 500}
    ratios_df = urls.likelihood_ratios(
        literal_table(spark, zip(addresses), "address STRING"), models, 2
    )

    def reference_ratio(address: str) -> float:
        allow_score, block_score = (
            log_likelihood(texts, address, 3, 8) for texts in examples.values()
        )
        return (block_score - allow_score) / (len(address) + 1)

    assert dict(ratios_df.collect()) == pytest.approx(
        {a: reference_ratio(a) for a in addresses}, abs=1e-8
    )


def test_calibration_recovers_true_log_odds_with_imbalanced_classes(spark):
    is_blocked = col("id") % 4 == 0
    holdout_df = spark.range(40_000).select(
        (randn(1) + when(is_blocked, 2).otherwise(0)).alias("log_ratio"),
        when(is_blocked, urls.BLOCK).otherwise(urls.ALLOW).alias("verdict"),
    )
    assert urls.calibrate(holdout_df) == pytest.approx((2, -2), abs=0.1)


def test_unmatched_urls_are_classified_by_model_and_malformed_urls_are_allowed(spark):
    rng = random.Random(2)

    def make_urls(topic: str, domain: str, count: int) -> list[str]:
        return [
            f"http://{topic}-{word}.{domain}/{topic}"
            for word in generate_words(rng, count)
        ]

    rules = [urls.Rule(urls.BLOCK, "bad"), urls.Rule(urls.ALLOW, "good")]
    matched_urls = make_urls("casino", "bad", 100) + make_urls("library", "good", 100)
    expected = dict.fromkeys(make_urls("casino", "test", 20), "block")
    expected |= dict.fromkeys(
        [*make_urls("library", "test", 20), None, "", "://", "casino"], "allow"
    )
    expected["http://x.test/" + "library" * 5000] = "allow"
    pages_df = pages(spark, [*expected, *matched_urls]).withColumns(
        {"verdict": lit(1), "host": lit(1)}
    )
    classified = (
        urls.classify_urls(pages_df.union(pages_df), rules).orderBy("page_id").collect()
    )
    assert (
        len(classified) == 2 * pages_df.count() and classified[::2] == classified[1::2]
    )
    assert [row.verdict for row in classified[: 2 * len(expected) : 2]] == list(
        expected.values()
    )


def test_classifies_from_labelled_examples_without_rules(spark):
    rng = random.Random(3)
    alphabets = {"allow": "aeilnrst", "block": "aexz0189-"}
    rows = [
        (
            f"https://{'.'.join(generate_words(rng, 2, alphabets[verdict]))}.test/",
            verdict,
        )
        for verdict in [*alphabets] * 300
    ]
    train_df = literal_table(spark, rows[:400], "url STRING, verdict STRING")
    holdout = rows[400:]
    classified_df = urls.classify_urls(
        pages(spark, [url for url, _ in holdout]), [], examples=train_df
    )
    correct = [
        row.verdict == holdout[row.page_id][1] for row in classified_df.collect()
    ]
    assert len(correct) == 200 and sum(correct) >= 190


def test_only_rules_block_when_a_class_has_no_examples(spark):
    pages_df = pages(spark, ["http://a.net/x", "http://a.nets/x"])
    classified_df = urls.classify_urls(pages_df, URL_RULES).orderBy("page_id")
    assert classified_df.select("verdict", "log_ratio").collect() == [
        ("block", None),
        ("allow", None),
    ]
