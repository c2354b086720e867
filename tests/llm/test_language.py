"""Tests for the GRU network and the language identification built on it."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from salesmart.literals import literal_table
from salesmart.llm import gru, queries
from salesmart.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows

# Two synthetic languages that share half of their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijké"}


def make_labelled_df(spark, rows):
    return literal_table(spark, rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 40, alphabet))
        for lang, alphabet in [*ALPHABETS.items()] * 40
    ]
    return make_labelled_df(
        spark, [*rows, (None, "abc"), ("cc", None), ("cc", "123"), rows[0]]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, steps=80)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = gru.init_network(classes=3, units=4, random=rng)
    network = gru.Network(
        *(rng.normal(0, 0.7, weights.shape) for weights in initial_network)
    )
    windows = gru.as_windows(b"abcabcbca" + gru.PADDING * 3, 6)
    classes = np.array([2, 0])

    def compute_loss() -> float:
        target_probs = gru.byte_probabilities(network, windows)[
            classes, :, np.arange(2)
        ].T
        return -np.log(target_probs[windows != ord(gru.PADDING)]).mean()

    for weights, gradient in zip(
        network, gru.loss_gradients(network, windows, classes)
    ):
        delta = rng.normal(0, 1e-6, weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir, "documents")
    }
    rows = queries.language_id(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert 0.15 < len(is_correct) / len(rows) < 0.25 and np.mean(is_correct) >= 0.95


def test_learns_rare_language_and_rejects_unknown_script(spark):
    rng = random.Random(3)
    alphabets = ["abcde", "fghij", "klmno", "pqrst"]
    languages = alphabets[1:] * 300 + alphabets[:1] * 5
    rows = [(alphabet, generate_text(rng, 20, alphabet)) for alphabet in languages]
    model = train_language_model(
        make_labelled_df(spark, rows), max_examples=100, steps=60
    )
    docs_df = documents(
        spark, [(1, generate_text(rng, 30, alphabets[0])), (2, "漢字かな" * 50)]
    )
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, model, min_score=0.6).collect()
    ] == [1]


def test_training_is_independent_of_partitioning(examples, model):
    retrained = train_language_model(examples.repartition(5), steps=80)
    assert retrained.languages == model.languages == ("aa", "bb")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_labels_every_byte_and_pools_over_full_text(spark, model):
    rng = random.Random(2)
    prefix = generate_text(rng, 2000, ALPHABETS["aa"])
    suffix = generate_text(rng, 6000, ALPHABETS["bb"])
    row = identify_languages(
        documents(spark, [(1, prefix + suffix)]), model, label_bytes=True
    ).first()
    labels = np.frombuffer(row.byte_labels, np.uint8)
    assert len(labels) == len((prefix + suffix).encode())
    assert labels[: len(prefix)].mean() < 0.05 and labels[len(prefix) :].mean() > 0.95
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.05))
    assert sum(row.probabilities.values()) == pytest.approx(1, abs=0.02)


def test_rejects_unknown_scripts_even_with_few_languages(spark, model):
    known_text = generate_text(random.Random(4), 30, ALPHABETS["aa"])
    unknown_texts = [
        "слова на другом языке",
        "λέξεις σε άλλη γλώσσα",
        "كلمات بلغة أخرى",
        "別の言語の言葉",
    ]
    docs_df = documents(
        spark,
        enumerate([known_text, f"{known_text} {unknown_texts[0]}", *unknown_texts]),
    )
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert all(
        row.lang_pred in ALPHABETS and row.score < 0.1 for row in predictions[2:]
    )
    assert sorted(
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ) == [0, 1]


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "abcd abcd"), (None, "abcd abcd")]
    docs_df = documents(spark, rows, clashing="score lang_pred probabilities document")
    predictions = identify_languages(docs_df, model).collect()
    undetermined = {
        (row.text, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert len(predictions) == len(rows)
    assert undetermined == {(text, 0) for text in (*EDGE_CASE_TEXTS[:3], "12 34")}
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.exceptAll(docs_df).isEmpty()
    )
    # The filter drops undetermined texts and those whose characters are in neither language.
    assert sorted(row.text for row in filtered_df.collect()) == [
        "a" * 70_000,
        "abcd abcd",
        "abcd abcd",
    ]


def test_predicts_undetermined_without_training_examples(spark):
    model = train_language_model(make_labelled_df(spark, []))
    docs_df = documents(spark, [(1, "abc")])
    assert identify_languages(docs_df, model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert identify_languages(docs_df.filter(lit(False)), model).isEmpty()
