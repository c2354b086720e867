"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so the plan only needs the count per length. Plan size
depends on the sequence length, not the corpus size. Each piece is then assigned a slot based on
its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from salesmart.literals import literal_table
from salesmart.llm.arrays import concat_ranges, slices_by_bytes
from salesmart.llm.documents import valid_text
from salesmart.llm.numbering import number_within
from salesmart.llm.tokens import BatchEncoder
from salesmart.scratch import materialize

# Larger slices have a lower proportion of distinct words to tokenize.
_SLICE_BYTES = 12 * 2**20
_OUTPUT_BYTES = 2**21
_ID_TYPE = np.dtype("<u4")


class PackingRun(NamedTuple):
    """A run of ``pieces`` equal-length pieces in consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a best-fit decreasing plan for ``histogram[length]`` pieces of each length.

    Sequences with the same layout are handled as one group. Each length creates or splits at most
    two groups, so there are at most ``2 * capacity`` groups.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    groups: list[tuple[int, int, int]] = (
        []
    )  # free space, first sequence, number of sequences
    runs, num_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit = bisect_left(groups, (length,))
            is_new = best_fit == len(groups)
            space, first, available = (
                (capacity, num_sequences, remaining) if is_new else groups.pop(best_fit)
            )
            # A sequence that receives a piece stays the best fit, so add as many as will fit.
            per_sequence = min(space // length, remaining)
            used = min(remaining // per_sequence, available)
            runs.append(
                PackingRun(
                    length,
                    count - remaining,
                    used * per_sequence,
                    first,
                    per_sequence,
                    capacity - space,
                )
            )
            remaining -= used * per_sequence
            insort(groups, (space - per_sequence * length, first, used))
            if is_new:
                num_sequences += used
            elif used < available:
                insort(groups, (space, first + used, available - used))
    return runs


def _as_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        _ID_TYPE, copy=False
    )
    offsets += np.arange(len(offsets))
    counts = -(-np.diff(offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(ids)), counts)
    piece_idx = concat_ranges(0 * counts, counts)
    bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(tokens))
    buffers = [None, pa.py_buffer(bounds * _ID_TYPE.itemsize), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(bounds),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only ``end_id``. Duplicate rows and
    rows with a null id are treated as regular documents. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            for rows in slices_by_bytes(batch["text"], _SLICE_BYTES):
                ids = encoder.encode(batch["text"][rows])
                pieces = _as_pieces(batch["doc_id"][rows], ids, capacity, end_id)
                yield from (
                    pieces[part]
                    for part in slices_by_bytes(pieces["ids"], _OUTPUT_BYTES)
                )

    return documents.select(col("doc_id").cast("long"), valid_text()).mapInArrow(
        tokenize_batches, "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    )


def place_pieces(pieces: DataFrame, *, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by a
    hash of ``doc_id`` and ``piece``. All other columns are passed through, so drop ``ids`` first
    if only the layout is needed. Empty input produces no sequences.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    schema = ", ".join(f"_{field} LONG" for field in PackingRun._fields)
    plan = literal_table(
        pieces.sparkSession, plan_best_fit(histogram, capacity), schema
    )
    ranked = number_within(materialized, "length", ["doc_id", "piece"], "_rank")
    in_run = expr("length = _length AND _rank - _first_rank BETWEEN 0 AND _pieces - 1")
    return ranked.join(broadcast(plan), in_run).select(
        *materialized.columns,
        expr(
            "_first_sequence + (_rank - _first_rank) div _per_sequence AS sequence_id"
        ),
        expr(
            "_first_offset + (_rank - _first_rank) % _per_sequence * length AS offset"
        ),
    )


def build_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return the unpadded ``ids`` and piece ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (earlier, piece) -> concat(earlier, piece)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
