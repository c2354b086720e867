"""Tests for PII patterns and the skip-chain CRF. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from salesmart.llm import crf, queries
from salesmart.llm.pii import detect_pii, train_tagger
from salesmart.llm.pii_examples import inject_synthetic_pii
from salesmart.llm.pii_patterns import pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows


def passes_luhn(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


# The regex for each PII type, and the validator that a match must pass.
REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return train_tagger(queries.read_table(spark, medium_dir, "documents"))


def test_pattern_spans_match_reference_on_dense_texts():
    rng = random.Random(1)
    parts = [*"a@..10", "256", "4242 ", "0000", "-", " ", "+1", *"(_é", "b.c"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(20_000)]
    assert [pattern_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in pattern_spans(text)} == set(
        REFERENCE_PATTERNS
    )


def make_random_crf(
    skip_edges: list, scale: float
) -> tuple[crf.Graph, crf.Weights, dict]:
    """Build a random five-node, three-label CRF and compute the probability of every labelling."""
    rng = np.random.default_rng(1)
    chain_edges = np.array([[0, 1, 3], [1, 2, 4]])
    graph = crf.Graph(rng.integers(4, size=(2, 5)), (chain_edges, np.array(skip_edges)))
    weights = crf.Weights(rng.normal(size=(3, 4)), rng.normal(0, scale, (2, 3, 3)))
    potentials = {}
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_scores = (
            matrix[*labels[endpoints]].sum()
            for matrix, endpoints in zip(weights.of_edges, graph.edges)
        )
        potentials[tuple(labels)] = np.exp(
            weights.of_features[labels, graph.features].sum() + sum(edge_scores)
        )
    return (
        graph,
        weights,
        {
            labels: potentials[labels] / sum(potentials.values())
            for labels in potentials
        },
    )


@pytest.mark.parametrize(
    ("skips", "error"), [([[0], [3]], 0.002), ([[0, 2], [3, 4]], 0.02)]
)
def test_message_passing_approximates_exact_marginals_on_tree_and_loopy_graph(
    skips, error
):
    graph, weights, probabilities = make_random_crf(skips, scale=0.7)
    exact = sum(p * np.eye(3)[:, labels] for labels, p in probabilities.items())
    assert crf.marginals(graph, weights) == pytest.approx(exact, abs=error)


def test_gradients_equal_expected_minus_observed_counts():
    graph, weights, probabilities = make_random_crf([[0], [3]], scale=1)
    observed = (0, 1, 2, 0, 1)
    expected = crf.Weights(*map(np.zeros_like, weights))
    for labels, p in [*probabilities.items(), (observed, -1)]:
        np.add.at(expected.of_features, (np.array(labels), graph.features), p)
        for counts, endpoints in zip(expected.of_edges, graph.edges):
            np.add.at(counts, tuple(np.array(labels)[endpoints]), p)
    for gradient, expected_gradient in zip(
        crf.loss_gradients(graph, weights, np.array(observed)), expected
    ):
        assert gradient == pytest.approx(expected_gradient, abs=0.01)


def test_detects_distant_mentions_only_in_document_that_introduces_name(spark, tagger):
    rng = random.Random(2)
    body = f"{generate_text(rng, 5000)} and Quill wrote, as Quill does"
    texts = [f"Dear Ada Quill, {body}", body]
    redacted_df = detect_pii(documents(spark, enumerate(texts)), tagger, redact=True)
    with_greeting, without_greeting = redacted_df.orderBy("doc_id").collect()
    names = [texts[0][span.start : span.end] for span in with_greeting.spans]
    assert names == ["Ada Quill", "Quill", "Quill"]
    assert (
        with_greeting.text.startswith("Dear [NAME], ")
        and "Quill" not in with_greeting.text
    )
    assert (without_greeting.spans, without_greeting.text) == ([], texts[1])


def test_skip_edges_improve_name_recall_over_linear_chain(spark, medium_dir, tagger):
    rng = random.Random(3)
    texts = [row["text"][-300:] for row in read_sample_rows(medium_dir, "documents")]
    eval_examples = [
        inject_synthetic_pii(text, rng)
        for text in texts
        if not re.search("[0-9@]", text)
    ]
    true_spans = {
        (doc_id, *s)
        for doc_id, (_, spans) in enumerate(eval_examples)
        for s in spans
        if s.kind == "name"
    }
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(eval_examples)]
    )

    def detect_names(weights: crf.Weights) -> set:
        rows = detect_pii(docs_df, tagger._replace(weights=weights)).collect()
        return {
            (row.doc_id, *s[:3]) for row in rows for s in row.spans if s.kind == "name"
        }

    chain_only = tagger.weights.of_edges * np.float32([[[1]], [[0]]])
    predicted, baseline = map(
        detect_names, (tagger.weights, tagger.weights._replace(of_edges=chain_only))
    )
    assert len(predicted & true_spans) >= 0.85 * len(predicted)
    assert len(predicted & true_spans) >= max(
        0.75 * len(true_spans), 1.5 * len(baseline & true_spans)
    )


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, tagger):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "1" * 70_000, "Quill " * 99]),
        *[(None, "🎁 mail a@b.cd")] * 2,
    ]
    docs_df = documents(spark, rows, clashing="spans turn excerpt")
    for model in (tagger, train_tagger(docs_df, max_examples=300)):
        results = detect_pii(docs_df, model).collect()
        assert len(results) == len(rows)
        assert [row for row in results if row.spans] == [
            (None, [("email", 7, 13, True)])
        ] * 2


def test_report_includes_all_pattern_spans_with_few_false_positives(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_dir, "documents")
    }
    rows = queries.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    false_positives = 0
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans) and not re.search(
            "[0-9@]", texts[row.doc_id]
        )
    assert false_positives <= 0.005 * len(rows)
