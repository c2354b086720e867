"""Tests for batch tokenization and histogram-based best-fit sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import queries
from salesmart.llm.packing import (
    build_sequences,
    tokenize_and_split,
    place_pieces,
    plan_best_fit,
)
from salesmart.llm.tokens import BatchEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary())
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append(
                (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            )
    return chunks


def reference_best_fit(lengths, capacity: int) -> list[int]:
    """Return sorted sequence lengths from best-fit decreasing, placing one chunk at a time."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def fill_levels(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence ID, offset, length) chunk placements.

    Also assert that the chunks leave no gaps and do not overlap.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_best_fit(Counter(lengths), 20)
        for i in range(run.pieces)
    ]
    assert fill_levels(placements) == reference_best_fit(lengths, 20)


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**10) for length in range(1, 4097)}
    plan = plan_best_fit(histogram, 4096)
    assert (
        sum(run.pieces for run in plan) == sum(histogram.values())
        and len(plan) < 20_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    rng = random.Random(2)
    parts = [
        *"aAsStTéÉßİΣσ19.,!#$'-<|>🎁漢 \t\n\x0b\x1c\xa0\u0301\u2028",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)
    ] + EDGE_CASE_TEXTS
    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoder = BatchEncoder(Path(vocabulary(name)).read_text(encoding="utf-8"))
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_documents_round_trip_through_packed_sequences(spark, as_if_large):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "a " * 31, "a " * 32, *["the same"] * 200]
    texts += [generate_text(rng, rng.randrange(20)) for _ in range(100)]
    rows = [*enumerate(texts), (None, "no id"), (3, "x"), (3, "another")]
    docs_df = documents(spark, rows, clashing="length piece ids offset sequence_id")
    placed_df = place_pieces(
        tokenize_and_split(docs_df, vocabulary(), capacity=32, end_id=1), capacity=32
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(placed_df).collect()
    }
    chunks = placed_df.collect()
    expected = reference_chunks(rows, 32)
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in chunks
    ]
    assert_same_rows(unpacked, expected)
    sequence_lengths = fill_levels(
        (row.sequence_id, row.offset, row.length) for row in chunks
    )
    assert sequence_lengths == reference_best_fit((chunk[3] for chunk in expected), 32)


def test_sample_data_packing_matches_reference_best_fit(spark, medium_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(medium_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(texts, 4096)
    ]
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = fill_levels(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_best_fit((row.length for row in rows), 4096)
