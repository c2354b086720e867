"""Build deduplicated word shingle sets and select candidates for the similarity join.

Documents with identical shingles are deduplicated into one set. A set with too many shingles that
occur in no other document cannot match anything. Counting shingles in a fixed range of the hash
space is enough to prune most sets, so only the remaining ones are materialized in full.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from salesmart.llm import arrays
from salesmart.llm.bitmap import broadcast_bitmap, may_contain
from salesmart.llm.documents import DOCUMENT_KEY, select_key_and_text
from salesmart.scratch import materialize

_SLICE_BYTES = 4 * 2**20

# The sampled fraction of the hash space is the fraction a match may lack, plus this margin.
_SLICE_MARGIN = 0.12


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = arrays.hash_strings(words.vocabulary)[words.codes]
    shingles = arrays.hash_ngrams(hashes, width)
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start <= width:
            yield arrays.hash_ngrams(hashes[start:stop], max(stop - start, 1))
        else:
            ordered = np.sort(shingles[start : stop - width + 1])
            yield ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _with_shingles(
    batch: pa.RecordBatch, width: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's ``size``, ``digest`` and sampled ``shingles``.

    Only shingles in the lowest ``share`` of the hash space are included in the sample.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for row_slice in arrays.slices_by_bytes(batch["text"], _SLICE_BYTES):
        sets = list(_shingle_sets(batch["text"][row_slice], width))
        yield (
            batch[row_slice]
            .drop_columns("text")
            .append_column("size", pa.array([len(hashes) for hashes in sets]))
            .append_column(
                "digest", pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets])
            )
            .append_column(
                "shingles", pa.array([hashes[hashes <= max_hash] for hashes in sets])
            )
        )


def profile_documents(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's key, ``row`` id, set size, digest and sampled shingles."""
    sample_fraction = 1 - threshold + _SLICE_MARGIN

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with_shingles(batch, width, sample_fraction)

    profiles = select_key_and_text(documents).mapInArrow(
        profile_batches,
        "doc_id LONG, text_hash LONG, size LONG, digest BINARY, shingles ARRAY<LONG>",
    )
    return materialize(
        profiles.withColumn("row", monotonically_increasing_id()), "profiles"
    )


def max_missing_shingles(threshold: Fraction) -> Column:
    """Return how many of a set's ``size`` shingles a matching set may lack."""
    max_distance = 1 - threshold
    return expr(f"size * {max_distance.numerator} div {max_distance.denominator}")


def distinct_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``first`` document for each duplicated or candidate set."""
    unique_counts = (
        profiles.select("row", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("row").alias("row"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("unique"))
    )
    with_counts = (
        profiles.filter("size > 0").drop("shingles").join(unique_counts, "row", "left")
    )
    sets = (
        with_counts.filter(zeroifnull("unique") <= max_missing_shingles(threshold))
        .groupBy("digest")
        .agg(
            F.min("row").alias("set_id"),
            count("*").alias("copies"),
            F.min(struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)).alias(
                "first"
            ),
        )
    )
    return materialize(sets, "sets")


def load_full_shingle_sets(
    documents: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Recompute ``size`` and the full ``shingles`` for each of ``sets`` from the source texts."""
    bitmap = broadcast_bitmap(sets, xxhash64("first.doc_id"), bits_per_row=256)

    def shingle_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.select(["text"]).filter(
                may_contain(bitmap.value, batch[0].to_numpy())
            )
            yield from _with_shingles(texts, width, share=1)

    shingled = (
        select_key_and_text(documents)
        .select(xxhash64("doc_id").alias("hash"), "text")
        .mapInArrow(
            shingle_candidates, "size LONG, digest BINARY, shingles ARRAY<LONG>"
        )
    )
    full_sets = shingled.dropDuplicates(["digest"]).join(sets, "digest")
    return materialize(
        full_sets.select("set_id", "copies", "size", "shingles"), "shingles"
    )
