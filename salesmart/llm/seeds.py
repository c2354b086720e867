"""Word-pair seeds that every high-scoring alignment must contain.

After an alignment's first match, each match adds 2 points if it directly follows the previous one
in both sequences, 1 if the gap is at most one word in each, and nothing otherwise. Each additional
point therefore requires one of the ``word_pairs`` shared by both sequences.
"""

import numpy as np

from salesmart.llm import arrays

# Distance between the two words for each array returned by ``word_pairs``.
PAIR_DISTANCES = (1, 2, 1)
_HITS_AT_ONCE = 2**18


def word_pairs(words: np.ndarray) -> list[np.ndarray]:
    """Return bigram, skip-bigram and inverted bigram hashes (for a bigram's second point)."""
    bigrams = arrays.hash_ngrams(words, 2)
    return [bigrams, arrays.combine_hashes([words[:-2], words[2:]]), ~bigrams]


def in_clusters(
    hits: np.ndarray, pairs: np.ndarray, seeds: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a mask of the ``pairs``, at ascending positions ``hits``, that may be part of a copy.

    A hit qualifies if it is in a cluster of ``min_hits`` hits for one ``item`` within that item's
    ``reach``. These and ``seed`` are the columns of ``seeds``, which is sorted by item. Items are
    processed in batches so that shared seeds do not exhaust memory.
    """
    order = np.argsort(pairs)
    starts, stops = (
        pairs[order].searchsorted(seeds["seed"], side) for side in ("left", "right")
    )
    counts = stops - starts
    first_rows = np.searchsorted(seeds["item"], seeds["item"])
    batch_ids = arrays.lengths_to_offsets(counts)[first_rows] // _HITS_AT_ONCE
    clustered = np.zeros(len(hits), bool)
    for rows in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        items = np.repeat(first_rows[rows], counts[rows])
        hit_idx = order[arrays.concat_ranges(starts[rows], stops[rows])]
        items, hit_idx = np.divmod(np.sort(items * len(hits) + hit_idx), len(hits))
        ends = np.arange(len(items)) + seeds["min_hits"][items]
        last = np.minimum(ends, len(items)) - 1
        in_range = hits[hit_idx[last]] - hits[hit_idx] < seeds["reach"][items]
        is_start = (ends <= len(items)) & (items[last] == items) & in_range
        clustered[
            hit_idx[np.maximum.accumulate(ends * is_start) > np.arange(len(items))]
        ] = True
    return clustered
