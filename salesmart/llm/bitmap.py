"""A set of hashes in a bounded number of bits, for thinning out a scan ahead of an exact join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

# 16 MB. More hashes than fit only let more rows through to the join.
_MAX_WORDS = 2**21


def _word_count(rows: DataFrame, bits_per_row: int) -> int:
    return min(2 ** (rows.count() * bits_per_row // 64).bit_length(), _MAX_WORDS)


def _word_and_bit(hashes: Column, words: int) -> tuple[Column, Column]:
    bit = call_function(
        "shiftleft", lit(1).cast("long"), hashes.bitwiseAND(63).cast("int")
    )
    return shiftright(hashes, 6).bitwiseAND(words - 1), bit


def _build_bitmap_words(rows: DataFrame, hashes: Column, words: int) -> DataFrame:
    word, bit = _word_and_bit(hashes, words)
    return rows.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))


def prefilter_by_bitmap(
    rows: DataFrame, wanted: DataFrame, hashes: Column, bits_per_row: int
) -> DataFrame:
    """The ``rows`` whose hash may be one of the ``wanted`` rows', found without moving them.

    This is ``broadcast_bitmap`` and ``may_contain`` in built-in functions.
    """
    words = _word_count(wanted, bits_per_row)
    word, bit = _word_and_bit(hashes, words)
    is_set = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return rows.join(
        broadcast(_build_bitmap_words(wanted, hashes, words)), is_set, "left_semi"
    )


def broadcast_bitmap(rows: DataFrame, hashes: Column, bits_per_row: int) -> Broadcast:
    """A bitmap of the 64-bit ``hashes`` of ``rows``, which should be a stored table.

    About one other hash in ``bits_per_row`` passes for one of them.
    """
    words = _word_count(rows, bits_per_row)
    filled = _build_bitmap_words(rows, hashes, words).toArrow()
    bitmap = np.zeros(words, np.int64)
    bitmap[filled["_word"].to_numpy()] = filled["_bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that went into the bitmap, and for a few others."""
    return ((bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1).astype(
        bool
    )
