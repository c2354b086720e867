"""Exact Jaccard self-join of one bounded block of sets, using set relations to prune work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Posting lists are partitioned by set size and sorted by position, so a probe can skip whole
partitions and stop early in the rest. A set with many candidates becomes a pivot, and nearby sets
(followers) derive their matches from the pivot's instead of probing the index.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from salesmart.llm.arrays import concat_ranges, lengths_to_offsets

# Up to this many candidates, direct verification is cheaper than setting up a pivot.
_FEW_CANDIDATES = 8

# Maximum Jaccard distance from a follower to its pivot, as a fraction of the threshold.
_FOLLOWER_DISTANCE = Fraction(2, 5)


class Postings:
    """Inverted index from each key to the sets that contain it."""

    def __init__(self, keys: np.ndarray, holders: np.ndarray, num_sets: int):
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._holders = holders[order]
        self._sets = num_sets

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Count how many of ``keys`` each set contains."""
        starts, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return np.bincount(
            self._holders[concat_ranges(starts, stops)], minlength=self._sets
        )


def min_overlap(combined_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of the given combined size to meet ``threshold``."""
    return -(
        -combined_sizes
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class SetBlock:
    """Prefix index over non-empty sets, given as concatenated ``elements`` and their ``sizes``."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        self._follower_threshold = 1 - threshold * _FOLLOWER_DISTANCE
        # By the triangle inequality, a follower's matches are at least this similar to its pivot.
        self._pivot_threshold = threshold * (1 - _FOLLOWER_DISTANCE)
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)

        _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
        frequency_ranks = np.argsort(np.argsort(counts, kind="stable"))
        shift = np.repeat(np.arange(len(sizes)) * len(counts), sizes)
        self._tokens = np.sort(frequency_ranks[codes] + shift) - shift
        self._marked = np.zeros(len(counts), bool)
        self._index_prefixes()

    def _prefix_length(self, sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
        return (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )

    def _index_prefixes(self) -> None:
        """Build the prefix index, partitioned by token and set size and sorted by position."""
        lengths = self._prefix_length(self._sizes, self._pivot_threshold)
        set_indices = np.repeat(np.arange(len(lengths)), lengths)
        positions = concat_ranges(0 * lengths, lengths)
        self._stride = int(self._sizes.max()) + 1
        tokens = self._tokens[self._offsets[set_indices] + positions]
        keys = tokens * self._stride + self._sizes[set_indices]
        self._divisions, partition_ids = np.unique(keys, return_inverse=True)
        entries = partition_ids * self._stride + positions
        order = np.argsort(entries)
        self._entries, self._holders = entries[order], set_indices[order]

    def _tokens_of(self, set_indices: np.ndarray) -> np.ndarray:
        return self._tokens[
            concat_ranges(self._offsets[set_indices], self._offsets[set_indices + 1])
        ]

    def _own_tokens(self, set_index: int) -> np.ndarray:
        return self._tokens[self._offsets[set_index] : self._offsets[set_index + 1]]

    def candidates(self, probe: int, threshold: Fraction) -> np.ndarray:
        """Return the sets that pass the prefix, length and position filters for ``probe``."""
        num = threshold.numerator
        denom = threshold.denominator
        size = self._sizes[probe]
        prefix = self._own_tokens(probe)[: self._prefix_length(size, threshold)]
        # The maximum size of a match decreases with the token's position in the probe.
        remaining = size - np.arange(len(prefix))
        max_sizes = np.minimum(
            remaining * (num + denom) // num - size, self._stride - 1
        )
        first = np.searchsorted(
            self._divisions, prefix * self._stride - (-size * num // denom)
        )
        last = np.searchsorted(
            self._divisions, prefix * self._stride + max_sizes, side="right"
        )
        partition_ids = concat_ranges(first, np.maximum(first, last))

        sizes = self._divisions[partition_ids] % self._stride
        max_positions = sizes - min_overlap(size + sizes, threshold)
        starts = np.searchsorted(self._entries, partition_ids * self._stride)
        stops = np.searchsorted(
            self._entries, partition_ids * self._stride + max_positions, side="right"
        )
        return np.flatnonzero(np.bincount(self._holders[concat_ranges(starts, stops)]))

    def _similar(
        self, probe: int, candidates: np.ndarray, threshold: Fraction
    ) -> tuple:
        """Return the candidates that meet ``threshold`` and their overlaps with ``probe``."""
        sizes = self._sizes[candidates]
        self._marked[self._own_tokens(probe)] = True
        is_shared = self._marked[self._tokens_of(candidates)]
        self._marked[self._own_tokens(probe)] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        is_match = overlaps >= min_overlap(self._sizes[probe] + sizes, threshold)
        return candidates[is_match], overlaps[is_match]

    def _derive(
        self, pivot: int, pending: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the matches of the pivot and of every pending set close to it.

        The symmetric difference of two sets equals that of their deltas from the pivot, so only
        these small deltas need to be compared.
        """
        candidates = self.candidates(pivot, self._pivot_threshold)
        neighbors, overlaps = self._similar(pivot, candidates, self._pivot_threshold)
        sizes = self._sizes[neighbors]
        pivot_tokens = self._own_tokens(pivot)
        deltas = [
            np.setxor1d(pivot_tokens, self._own_tokens(neighbor), assume_unique=True)
            for neighbor in neighbors
        ]
        delta_sizes = len(pivot_tokens) + sizes - 2 * overlaps
        neighbor_indices = np.repeat(np.arange(len(neighbors)), delta_sizes)
        index = Postings(np.concatenate(deltas), neighbor_indices, len(neighbors))
        is_follower = overlaps >= min_overlap(
            len(pivot_tokens) + sizes, self._follower_threshold
        )
        for i in np.flatnonzero(is_follower & pending[neighbors]):
            diff_sizes = delta_sizes[i] + delta_sizes - 2 * index.count(deltas[i])
            combined_sizes = sizes[i] + sizes
            yield neighbors[i], neighbors[
                (combined_sizes - diff_sizes) // 2
                >= min_overlap(combined_sizes, self._threshold)
            ]

    def answers(self, query_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set selected by ``query_mask`` with all its matches, including itself."""
        pending = query_mask.copy()
        for probe in np.flatnonzero(query_mask):
            if not pending[probe]:
                continue
            candidates = self.candidates(probe, self._threshold)
            if len(candidates) <= _FEW_CANDIDATES:
                results = [
                    (probe, self._similar(probe, candidates, self._threshold)[0])
                ]
            else:
                results = self._derive(probe, pending)
            for set_index, matches in results:
                pending[set_index] = False
                yield set_index, matches
