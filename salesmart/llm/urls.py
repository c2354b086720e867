"""Filter URLs with explicit rules, falling back to two character-level language models.

URLs that match a rule provide the training labels. One Markov model is trained on allowed URLs and
one on blocked URLs, and unmatched URLs are classified by likelihood ratio. Both models are stored
as tables, so they can scale with the crawl.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    ifnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from salesmart.operators.joins import join_salted
from salesmart.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# These sentinels are safe because an address (host and path) cannot contain either character.
_START, _END = "#", "?"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class CharacterModels(NamedTuple):
    """N-gram counts for both verdicts, per (``context``, ``symbol``) pair and per ``context``."""

    order: int
    symbols: DataFrame
    contexts: DataFrame


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        ifnull(regexp_extract("url", _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), path.alias("path")


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the longest matching ``rule`` with its ``verdict``.

    The host follows the first ``://``, with A-Z lowercased; the path excludes any query or
    fragment. Both are empty if ``url`` is null or has no ``://``. Block rules take precedence
    among rules of equal length.
    """
    parsed = pages.select("page_id", *_host_and_path())
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("STRUCT<rule STRING, verdict STRING>")
    )
    return parsed.select("*", best_match.alias("best")).select(
        *parsed.columns, "best.*"
    )


def _ngrams(order: int) -> Column:
    """Explode ``address`` into n-grams of length ``order + 1``, one per character and end marker."""
    padded = concat(lit(_START * order), "address", lit(_END))
    ngram_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, ngram_pattern, 1)).alias("ngram")


def _explode_ngram_orders(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.selectExpr("*", f"explode(sequence(0, {order})) AS depth").selectExpr(
        "*",
        f"substr(ngram, {order + 1} - depth, depth) AS context",
        "right(ngram, 1) AS symbol",
    )


def fit_character_models(labelled: DataFrame, order: int) -> CharacterModels:
    """Fit one model per ``verdict`` by counting ``address`` n-grams at every context length."""
    ngrams = (
        labelled.select("verdict", _ngrams(order))
        .groupBy("ngram")
        .agg(
            *(
                count_if(col("verdict") == label).alias(label)
                for label in (ALLOW, BLOCK)
            )
        )
    )
    symbols = (
        _explode_ngram_orders(ngrams, order)
        .groupBy("context", "symbol")
        .agg(*(F.sum(label).alias(f"{label}_seen") for label in (ALLOW, BLOCK)))
    )
    symbols = materialize(symbols, "symbols")
    contexts = symbols.groupBy("context").agg(
        *(expr(f"sum({label}_seen) AS {label}_total") for label in (ALLOW, BLOCK)),
        *(
            expr(f"count_if({label}_seen > 0) AS {label}_kinds")
            for label in (ALLOW, BLOCK)
        ),
    )
    return CharacterModels(order, symbols, materialize(contexts, "contexts"))


def _log_probability(label: str, alphabet_size: int, min_context: int) -> Column:
    """Return the Witten-Bell log probability, interpolating ``levels`` from a uniform prior."""
    return expr(f"""
        ln(aggregate(levels, double(1 / {alphabet_size}), (shorter, level) -> if(
            level.{label}_total >= {min_context},
            (ifnull(level.{label}_seen, 0) + level.{label}_kinds * shorter)
                / (level.{label}_total + level.{label}_kinds),
            shorter)))
    """)


def likelihood_ratios(
    addresses: DataFrame, models: CharacterModels, min_context: int
) -> DataFrame:
    """Return the mean per-character ``log_ratio`` (block over allow) of each distinct ``address``.

    The models are variable-order: each uses only contexts seen at least ``min_context`` times.
    """
    address_ngrams = addresses.select("address", _ngrams(models.order))
    levels = _explode_ngram_orders(
        address_ngrams.groupBy("ngram").count(), models.order
    )
    levels = join_salted(
        levels, models.contexts, ["context"], row_id="ngram", how="left"
    )
    levels = join_salted(
        levels, models.symbols, ["context", "symbol"], row_id="ngram", how="left"
    )
    count_columns = [name for name in levels.columns if name.startswith((ALLOW, BLOCK))]
    ngrams = levels.groupBy("ngram", "count").agg(
        sort_array(collect_list(struct("depth", *count_columns))).alias("levels")
    )
    # Reserve one extra symbol for out-of-vocabulary characters.
    alphabet_size = models.symbols.filter("context = ''").count() + 1
    allow_log_prob, block_log_prob = (
        _log_probability(label, alphabet_size, min_context) for label in (ALLOW, BLOCK)
    )
    ratios = ngrams.select(
        "ngram", "count", (block_log_prob - allow_log_prob).alias("log_ratio")
    )
    scored = join_salted(
        address_ngrams,
        materialize(ratios, "ratios"),
        ["ngram"],
        size="count",
        row_id="address",
    )
    return scored.groupBy("address").agg(
        F.round(avg("log_ratio"), 9).alias("log_ratio")
    )


def calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map ``log_ratio`` to the log odds of a block ``verdict``.

    Uses Platt scaling with balanced class weights, fitted on a histogram of all rows whose size
    is bounded by the range of the ratio. Returns the identity mapping if either verdict is
    missing.
    """
    bins = (
        held_out.groupBy(F.round("log_ratio", 2), col("verdict") == BLOCK)
        .count()
        .collect()
    )
    ratio, blocked, count = np.array(sorted(bins), float).reshape(-1, 3).T
    if len(set(blocked)) < 2:
        return 1.0, 0.0
    class_size = np.where(blocked, count @ blocked, count @ (1 - blocked))
    target = np.where(blocked, class_size + 1, 1) / (class_size + 2)
    weight = count / class_size
    features = np.column_stack([ratio, np.ones_like(ratio)])
    coef = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(features @ coef / 2)) / 2
        hessian = (
            features.T * weight * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        coef -= np.linalg.solve(
            hessian, features.T @ (weight * (predicted - target)) + 1e-6 * coef
        )
    return float(coef[0]), float(coef[1])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    examples: DataFrame | None = None,
    order: int = 4,
    min_context: int = 2,
    block_above: float = 0.5,
) -> DataFrame:
    """Return the ``apply_rules`` columns with a ``verdict`` for every page, plus model scores.

    A page that matches no rule is blocked if its ``block_probability`` exceeds ``block_above``.
    The labelled data consists of the distinct addresses that match a rule, plus any ``examples``:
    rows of ``url`` and ``verdict``, such as a reviewed list. Four fifths are used for training,
    and the rest is held out to calibrate ``log_ratio``.

    If host and path are both empty, or either verdict has no training examples, the scores are
    null and unmatched pages are allowed. Every input row produces one output row, including
    duplicates and rows with a null id. URLs may have any length, the input may be empty, and other
    columns are ignored.
    """
    rule_results = apply_rules(pages, rules).withColumn(
        "address", concat("host", "path")
    )
    rule_results = materialize(rule_results, "urls")
    addresses = rule_results.select("address", "verdict")
    if examples is not None:
        addresses = addresses.union(
            examples.select(concat(*_host_and_path()), "verdict")
        )
    addresses = materialize(addresses.filter("address != ''").distinct(), "addresses")
    labelled = addresses.filter("verdict IS NOT NULL")
    is_held_out = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0

    models = fit_character_models(labelled.filter(~is_held_out), order)
    has_both_classes = not models.contexts.filter(
        f"{ALLOW}_total > 0 AND {BLOCK}_total > 0"
    ).isEmpty()
    ratios = likelihood_ratios(
        addresses.filter(lit(has_both_classes)), models, min_context
    )
    ratios = materialize(ratios, "ratios")
    slope, intercept = calibrate(labelled.filter(is_held_out).join(ratios, "address"))

    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    model_verdict = when(probability > block_above, BLOCK).otherwise(ALLOW)
    scored = join_salted(
        rule_results, ratios, ["address"], row_id="page_id", how="left"
    )
    verdicts = {
        "verdict": coalesce("verdict", model_verdict),
        "block_probability": probability,
    }
    return scored.withColumns(verdicts).drop("address")
