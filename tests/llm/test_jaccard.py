"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from salesmart.llm import queries, set_join
from salesmart.llm.jaccard import drop_near_duplicates, group_near_duplicates
from salesmart.llm.set_relations import SetBlock
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    read_sample_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_groups(texts: dict, width: int, threshold_pct: int) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in its connected component, degree) per document."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for doc_id, doc_shingles in sets.items():
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        union_sizes = {
            other: len(doc_shingles) + len(sets[other]) - overlaps[other]
            for other in overlaps
        }
        neighbors[doc_id] = {
            other
            for other in overlaps
            if 100 * overlaps[other] >= threshold_pct * union_sizes[other]
        }
    groups = brute_force.components(sets, neighbors.__getitem__)
    return [
        (doc_id, len(sets[doc_id]), min(group), len(neighbors[doc_id]))
        for group in groups
        for doc_id in group
    ]


def generate_near_duplicate_groups(
    rng: random.Random, num_texts: int
) -> list[list[str]]:
    """Derive texts from each other by small edits, so that many pairs lie near any threshold."""
    texts = [generate_words(rng, rng.choice([4, 30, 60, 120])) for _ in range(6)]
    while len(texts) < num_texts:
        words = list(rng.choice([texts[1], rng.choice(texts)]))
        pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(3))
        texts.append(words or ["gone"])
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_pruning_and_derived_results_match_brute_force(threshold):
    sets = [
        set(map(hash, words))
        for words in generate_near_duplicate_groups(random.Random(1), 400)
    ]
    elements = np.array([e for hashes in sets for e in hashes])
    sizes = np.array([*map(len, sets)])
    matches = SetBlock(elements, sizes, threshold).answers(np.ones(len(sets), bool))
    assert sorted((set_id, sorted(similar_ids)) for set_id, similar_ids in matches) == [
        (
            i,
            [
                j
                for j, right in enumerate(sets)
                if len(left & right) >= threshold * len(left | right)
            ],
        )
        for i, left in enumerate(sets)
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_large_groups_and_link_counts_match_reference(
    spark, as_if_large, monkeypatch, width, percent
):
    monkeypatch.setattr(set_join, "_CHUNK_SHINGLES", 3000)
    rng = random.Random(2)
    texts = [" ".join(words) for words in generate_near_duplicate_groups(rng, 400)]
    footer = generate_text(rng, 60)
    texts += [texts[0]] * 150 + [
        f"{generate_text(rng, rng.randrange(40))} {footer}" for _ in range(100)
    ]
    docs_df = documents(spark, enumerate(texts))
    settings = {"shingle_words": width, "similarity": percent / 100}
    expected = reference_groups(dict(enumerate(texts)), width, percent)
    assert_same_rows(group_near_duplicates(docs_df, **settings).collect(), expected)
    deduped_rows = drop_near_duplicates(docs_df, **settings).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {group_id for _, _, group_id, _ in expected}
    )


def generate_edited_copies(
    rng: random.Random, num_copies: int, edits: int
) -> list[str]:
    """Return a 300-word text followed by copies that each have ``edits`` words replaced."""
    original = generate_words(rng, 300)
    copies = [original]
    for _ in range(num_copies):
        copies.append(list(original))
        for pos in rng.sample(range(len(original)), edits):
            copies[-1][pos] = rng.choice(original)
    return [" ".join(words) for words in copies]


@pytest.fixture
def block_rows(monkeypatch) -> list[int]:
    """Record how many rows each join assigns to blocks, using blocks of about 20 sets."""
    counts, original_blocks = [], set_join._blocks

    def spy_blocks(families, circles):
        blocks_df = original_blocks(families, circles)
        counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(set_join, "_CHUNK_SHINGLES", 3000)
    monkeypatch.setattr(set_join, "_blocks", spy_blocks)
    return counts


def test_counts_links_among_close_copies_without_pairwise_comparison(spark, block_rows):
    texts = generate_edited_copies(random.Random(5), 400, edits=2)
    # Only this text is outside the cluster of close copies, and it matches just some of them.
    texts.append(" ".join(texts[0].split()[20:]))
    docs_df = documents(spark, enumerate(texts))
    groups_df = group_near_duplicates(docs_df, shingle_words=3, similarity=0.9)
    expected = reference_groups(dict(enumerate(texts)), 3, 90)
    assert_same_rows(groups_df.collect(), expected)
    assert len({degree for *_, degree in expected}) == 3 and block_rows[0] < 3 * len(
        texts
    )


def test_skips_comparing_copies_linked_only_through_original(spark, block_rows):
    texts = generate_edited_copies(random.Random(6), 400, edits=6)
    deduped_df = drop_near_duplicates(documents(spark, enumerate(texts[::-1])))
    assert [row.doc_id for row in deduped_df.collect()] == [0] and block_rows == [0]


def test_templated_documents_are_joined_once_per_template(spark, monkeypatch):
    rng = random.Random(4)
    input_counts = []
    original_blocks = set_join._blocks

    def spy_blocks(families, circles):
        input_counts.append(families.count())
        return original_blocks(families, circles)

    monkeypatch.setattr(set_join, "_blocks", spy_blocks)
    # Variants of the first template match each other, those of the second match only the
    # template, and those of the third match nothing but their exact duplicates.
    clique_template, star_template, omitted_template = (
        generate_text(rng, 100) for _ in range(3)
    )
    texts = [clique_template, star_template]
    for template, extra_words in (
        (clique_template, 2),
        (star_template, 8),
        (omitted_template, 8),
    ):
        texts += [
            f"{template} {i} {generate_text(rng, extra_words)}" for i in range(60)
        ] * 2
    docs_df = documents(spark, enumerate(texts))
    groups_df = group_near_duplicates(docs_df, shingle_words=3, similarity=0.9)
    assert_same_rows(
        groups_df.collect(), reference_groups(dict(enumerate(texts)), 3, 90)
    )
    assert input_counts == [2 + 3]


def test_sample_data_groups_match_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_dir, "documents")
    }
    groups_df = queries.near_duplicate_groups(spark, medium_dir)
    assert_same_rows(groups_df.collect(), reference_groups(texts, 3, 90))


def test_keeps_one_row_per_group_with_edge_case_and_duplicate_rows(spark):
    long_text = generate_text(random.Random(3), 40_000)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, None)] * 2,
        (11, long_text),
        (12, "twice"),
        (None, "é"),
    ]
    duplicates = [
        (20, "X\n"),
        (21, f"{long_text} and more"),
        (12, "twice"),
        (None, "12  34"),
    ]
    docs_df = documents(
        spark, expected + duplicates, clashing="size digest row text_hash keeper count"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        group_near_duplicates(documents(spark, []), similarity=0)
