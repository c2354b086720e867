"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment ``score`` and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and the query and passage prefix lengths that first reach it."""
    gap_penalties = GAP * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        from_diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        from_previous_row = np.maximum(np.maximum(from_diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, all horizontal gaps reduce to a single cumulative maximum.
        row[1:] = (
            np.maximum.accumulate(from_previous_row - gap_penalties) + gap_penalties
        )
        if row[end := row.argmax()] > best[0]:
            best = (int(row[end]), query_end, int(end))
    return best


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, using memory linear in the passage length."""
    score, query_end, end = _best_cell(query, passage)
    _, _, length = _best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)
