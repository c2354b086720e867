"""Tests for local alignment and benchmark contamination detection. All items are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.literals import literal_table
from salesmart.llm import arrays, decontamination, queries, seeds
from salesmart.llm.alignment import GAP, MATCH, MISMATCH, align
from salesmart.llm.decontamination import drop_contaminated, flag_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    read_sample_rows,
)

INSTRUCTION = "choose the one best answer"


def best_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@given(*[st.lists(st.integers(0, 3), max_size=15)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


@given(*[st.lists(st.sampled_from("abcdef"), max_size=15)] * 2)
def test_alignment_score_is_bounded_by_shared_word_pairs(item, passage):
    hashes = (
        arrays.hash_strings(pa.array(words, pa.string())) for words in (item, passage)
    )
    item_pairs, passage_pairs = (
        Counter(np.concatenate(seeds.word_pairs(word_hashes))) for word_hashes in hashes
    )
    assert (
        best_alignment_score(item, passage)
        <= MATCH + (item_pairs & passage_pairs).total()
    )


@pytest.mark.parametrize("at_once", [1, 1000])
def test_cluster_requires_enough_nearby_hits_for_same_item(monkeypatch, at_once):
    monkeypatch.setattr(seeds, "_HITS_AT_ONCE", at_once)
    rows = [(1, 7, 2, 10), (2, 7, 2, 10), (2, 9, 3, 20), (3, 9, 3, 20)]
    columns = dict(zip(("seed", "item", "min_hits", "reach"), np.array(rows).T))
    hits, pairs = np.array(
        [(0, 1), (9, 2), (50, 1), (51, 3), (90, 3), (95, 2), (109, 3)]
    ).T
    assert list(hits[seeds.in_clusters(hits, pairs, columns)]) == [0, 9, 90, 95, 109]


def benchmark(spark, texts):
    return literal_table(spark, enumerate(texts), "item_id LONG, text STRING")


@pytest.fixture(scope="module")
def items() -> list[list[str]]:
    rng = random.Random(1)
    return [INSTRUCTION.split() + generate_words(rng, 25) for _ in range(20)]


def test_flags_edited_copies_but_not_hard_negatives(spark, items, as_if_large):
    rng = random.Random(2)
    copies = {
        0: items[0],
        1: [f"{word.upper()}," for word in items[1]],
        2: ["other" if i % 4 == 3 else word for i, word in enumerate(items[2])],
        3: [word for i, word in enumerate(items[3]) if i % 5],
        4: [f"{word} well" if i % 3 == 0 else word for i, word in enumerate(items[4])],
        5: items[5][15:] + items[5][:15],
    }
    hard_negatives = [
        items[6][:9],
        rng.sample(items[7], 30),
        items[8][::-1],
        INSTRUCTION.split() * 9,
    ]
    passages = [" ".join(words) for words in (*copies.values(), *hard_negatives)]
    texts = [
        f"{generate_text(rng, 100)} {passage} {generate_text(rng, 100)}"
        for passage in passages
    ]
    texts.append(
        f"{' '.join(items[9])} {generate_text(rng, 50_000)} {' '.join(items[10])}"
    )
    flags_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, map(" ".join, items))
    )
    flagged = {row.doc_id: row for row in flags_df.collect() if row.contaminated}
    assert {doc_id: row.item_id for doc_id, row in flagged.items()} == {
        doc_id: doc_id for doc_id in copies
    } | {10: 9}
    assert (
        flagged[0][2:] == (1, 0, 1, 100, 130)
        and flagged[1].score == 1 > flagged[2].score
    )
    assert flagged[10].n_items == 2


def test_handles_edge_case_rows_and_widespread_contamination(spark, items):
    rng, item = random.Random(3), " ".join(items[0])
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(rng, 30)),
        (50, "clean too"),
        (50, "clean too"),
    ]
    contaminated = [
        (100 + i, f"{generate_text(rng, 5)} {item}") for i in range(300)
    ] + [(None, item), (50, item)]
    docs_df = documents(
        spark, clean + contaminated, clashing="item_id score text_hash own listed seed"
    )
    benchmark_df = benchmark(spark, [None, "", "x", item, item])
    flags = (
        flag_contamination(docs_df, benchmark_df)
        .select("doc_id", "n_items", "item_id")
        .collect()
    )
    assert_same_rows(
        flags,
        [(doc_id, 0, None) for doc_id, _ in clean]
        + [(doc_id, 1, 3) for doc_id, _ in contaminated],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), clean)


def test_shared_passage_matches_every_item_containing_it(spark, as_if_large):
    rng = random.Random(4)
    shared_passages = {n_items: generate_text(rng, 20) for n_items in (11, 60)}
    item_texts = [
        f"{text} {generate_text(rng, 15)}"
        for n_items, text in shared_passages.items()
        for _ in range(n_items)
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 50)} {text} {generate_text(rng, 50)}")
        for doc_id, text in shared_passages.items()
    ]
    docs_df = documents(spark, [*rows, (0, generate_text(rng, 50_000))])
    flags_df = flag_contamination(docs_df, benchmark(spark, item_texts))
    assert_same_rows(
        flags_df.select("doc_id", "n_items").collect(), [(0, 0), (11, 11), (60, 60)]
    )


def test_drops_edited_and_partial_copies_of_widely_leaked_item(spark):
    rng = random.Random(5)
    item = generate_words(rng, 56)
    edited = [
        [word if i % step else "other" for i, word in enumerate(item)]
        for step in (2, 3)
    ]
    excerpts = [item[start : start + 13] for start in range(len(item) - 12)]
    copies = [
        *edited,
        [f"{word} well" for word in item],
        item[::2],
        *excerpts,
        *[item] * 200,
    ]
    texts = [
        f"{generate_text(rng, 10)} {' '.join(words)} {generate_text(rng, 10)}"
        for words in copies
    ]
    docs_df = documents(spark, [*enumerate(texts), (-1, " ".join(item[:12]))])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [" ".join(item)]))
    assert [row.doc_id for row in clean_df.collect()] == [-1]


@pytest.mark.parametrize("many_seeds", [False, True])
def test_seeded_search_matches_all_pairs_alignment(
    spark, monkeypatch, request, many_seeds
):
    if many_seeds:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "_BROADCAST_SEEDS", 0)
    rng = random.Random(6)
    vocabulary = generate_words(rng, 200)
    weights = [1 / rank for rank in range(1, 201)]

    def sample_words(count: int) -> list[str]:
        return rng.choices(vocabulary, weights, k=count)

    benchmark_items = [sample_words(length) for length in (3, 4, 7, 12, 19, 26, 40, 60)]
    rows, expected = [], []
    for doc_id in range(300):
        edit_rate = rng.uniform(0, 0.7)
        parts = [
            sample_words(rng.randrange(3)) if rng.random() < edit_rate else [w]
            for w in benchmark_items[doc_id % 8]
        ]
        words = sum(parts, sample_words(rng.randrange(20))) + sample_words(
            rng.randrange(20)
        )
        scores = [
            (align(np.array(item), np.array(words)).score, len(item))
            for item in benchmark_items
        ]
        match_scores = [
            s / (MATCH * k)
            for s, k in scores
            if s >= MATCH * min(max(0.4 * k, 7), 13, k)
        ]
        rows.append((doc_id, " ".join(words)))
        expected.append((doc_id, len(match_scores), max(match_scores, default=0.0)))
    flags_df = flag_contamination(
        documents(spark, rows), benchmark(spark, map(" ".join, benchmark_items))
    )
    assert_same_rows(flags_df.select("doc_id", "n_items", "score").collect(), expected)


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c")]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_flags_all_exact_matches_in_sample_data(spark, medium_dir):
    item_texts = [item["text"] for item in read_sample_rows(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_dir, "documents")
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    }
    flags = queries.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in flags if row.contaminated}
    assert len(flags) == len(texts) and exact_match_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.5 * len(exact_match_ids)
