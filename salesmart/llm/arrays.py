"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, stop)``. Each pair must satisfy ``start <= stop``."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def slices_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of up to ``max_bytes`` to bound memory use. A larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = max(int(stop_within_limit), start + 1)
        yield slice(start, stop)
        start = stop


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.values.dictionary_encode()
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy()
    blanks_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets - blanks_before
    )


def expand_words(
    texts: pa.Array, expand_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand_fn`` over each text's words, expanding each distinct word only once."""
    words = split_words(texts)
    expanded = expand_fn(words.vocabulary).take(words.codes)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(words.offsets), expanded.values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64).view(np.int64)


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    combined = hash_arrays[0].copy()
    for hashes in hash_arrays[1:]:
        combined *= _HASH_MULTIPLIER
        combined += hashes
    return combined


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of each word n-gram."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    return combine_hashes(
        [word_hashes[shift : shift + num_ngrams] for shift in range(n)]
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, with one row per class."""
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs
