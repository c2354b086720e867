"""Helpers for keying, sampling and filtering DataFrames with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from salesmart.operators.joins import broadcast_if_small
from salesmart.scratch import materialize

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def valid_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD so that Python can decode it."""
    return make_valid_utf8("text").alias("text")


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns and ``text``."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def _join_on_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = broadcast_if_small(
        materialize(keys.select(*DOCUMENT_KEY).distinct(), "listed")
    )
    join_condition = expr(
        "own.doc_id <=> listed.doc_id AND xxhash64(own.text) = listed.text_hash"
    )
    return documents.alias("own").join(
        distinct_keys.alias("listed"), join_condition, how
    )


def drop_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``DOCUMENT_KEY`` is in ``keys``, preserving all columns."""
    return _join_on_key(documents, keys, "left_anti")


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep only documents whose ``DOCUMENT_KEY`` is in ``keys``, preserving all columns."""
    return _join_on_key(documents, keys, "left_semi")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def random_excerpt(text_col: str, max_chars: int) -> Column:
    """Extract up to ``max_chars`` characters of ``text_col`` at a deterministic, hashed offset."""
    n_positions = greatest(length(text_col) - max_chars + 1, lit(1))
    start = pmod(F.hash(text_col), n_positions) + 1
    return substring(text_col, start, max_chars)
