"""Detect benchmark contamination in training documents, including reworded or edited items.

The rarer word pairs of each item are used as seeds, with enough selected that every match contains
several. Passages around seed hits are joined to the items with those seeds, and only these
candidate pairs are aligned. This finds the same documents as all-pairs alignment. Words are runs of
letters, marks and digits, compared case-insensitively. Neither the corpus nor the benchmark has to
fit on one machine.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lead,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from salesmart.llm import arrays
from salesmart.llm.alignment import MATCH, align
from salesmart.llm.bitmap import broadcast_bitmap, may_contain
from salesmart.llm.documents import (
    DOCUMENT_KEY,
    drop_by_keys,
    select_key_and_text,
    valid_text,
)
from salesmart.llm.seeds import PAIR_DISTANCES, in_clusters, word_pairs
from salesmart.operators.joins import join_salted
from salesmart.scratch import materialize

_MIN_ITEM_WORDS = 3
_SLICE_BYTES = 4 * 2**20
# Gap penalties cancel out an alignment's score before it spans this multiple of the item length.
_MAX_SPAN_RATIO = 3
# 16 MB. Above this limit, spurious hits are filtered after the join instead of during the scan.
_BROADCAST_SEEDS = 2**19


class MatchThresholds(NamedTuple):
    """Thresholds for treating an alignment as a match.

    An alignment matches if it scores at least as high as a contiguous run of ``share`` of the
    item's words. A run of ``enough_words`` always matches, and a run shorter than ``min_words``
    matches only if it covers the whole item.
    """

    share: float = 0.4
    min_words: int = 7
    enough_words: int = 13


def _min_match_score(length: Column, thresholds: MatchThresholds) -> Column:
    required_words = least(
        greatest(length * thresholds.share, lit(thresholds.min_words)),
        lit(thresholds.enough_words),
        length,
    )
    return ceil(MATCH * required_words)


def _word_hashes(texts: pa.Array) -> pa.ListArray:
    def normalize_and_hash(words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\pL\pM\pN]+", " "
        )
        tokens = arrays.split_words(normalized)
        hashes = arrays.hash_strings(tokens.vocabulary)[tokens.codes]
        return pa.ListArray.from_arrays(tokens.offsets, hashes)

    return arrays.expand_words(texts, normalize_and_hash)


def _with_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in batches:
        for row_slice in arrays.slices_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch[row_slice].drop_columns("text"), _word_hashes(
                batch["text"][row_slice]
            )


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by ``words``, with ``ngrams``, lowest ``item_id`` and new key ``item``."""

    def add_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, words in _with_words(batches):
            ngrams = [word_pairs(item.values.to_numpy()) for item in words]
            ngrams = pa.array(ngrams, pa.list_(pa.list_(pa.int64())))
            yield items.append_column("words", words).append_column("ngrams", ngrams)

    items = benchmark.select(col("item_id").cast("long"), valid_text()).mapInArrow(
        add_ngrams, "item_id LONG, words ARRAY<LONG>, ngrams ARRAY<ARRAY<LONG>>"
    )
    grouped = items.filter(size("words") >= _MIN_ITEM_WORDS).groupBy("words", "ngrams")
    deduplicated = grouped.agg(F.min("item_id").alias("item_id"))
    return materialize(
        deduplicated.withColumn("item", monotonically_increasing_id()), "items"
    )


def _word_surprisal(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) of each ``vocabulary`` word from its corpus frequency."""
    vocabulary_bitmap = broadcast_bitmap(vocabulary, col("word"), bits_per_row=256)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _with_words(batches):
            hashes = words.values.to_numpy()
            # Count out-of-vocabulary words together under a null key.
            masked = pa.array(
                hashes, mask=~may_contain(vocabulary_bitmap.value, hashes)
            )
            yield pa.RecordBatch.from_arrays(
                pc.value_counts(masked).flatten(), ["word", "seen"]
            )

    partial_counts = documents.select(valid_text()).mapInArrow(
        count_words, "word LONG, seen LONG"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("seen").alias("seen")), "words"
    )
    # Add-one smoothing keeps the surprisal of unseen vocabulary words finite.
    total_words = counts.agg(zeroifnull(F.sum("seen"))).scalar() + vocabulary.count()
    bits = log2(total_words / (zeroifnull("seen") + 1)).alias("bits")
    return materialize(
        vocabulary.join(counts, "word", "left").select("word", bits), "surprise"
    )


def _select_rare_seeds(
    documents: DataFrame, items: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Select seeds per ``item`` so that any match has ``min_hits`` of them within ``reach`` words.

    An item's most frequent pairs are pruned only while they could contribute at most half of the
    pair score a match requires. Word frequencies therefore affect the cost but never the result.
    """
    words = items.selectExpr("item", "posexplode(words) AS (place, word)")
    surprisal = _word_surprisal(
        documents, materialize(words.select("word").distinct(), "vocabulary")
    )
    position_window = Window.partitionBy("item").orderBy("place")
    pair_bits = [
        col("bits") + lead("bits", n).over(position_window) for n in PAIR_DISTANCES
    ]
    pair_surprisal = join_salted(
        words, surprisal, ["word"], row_id="item, place"
    ).select("item", "place", array(*pair_bits).alias("bits"))
    ngrams = (
        items.selectExpr(
            "item", "size(words) AS length", "posexplode(ngrams) AS (kind, seeds)"
        )
        .selectExpr("item", "length", "kind", "posexplode(seeds) AS (place, seed)")
        .join(pair_surprisal, ["item", "place"])
        .groupBy("seed", "item", "length")
        .agg(expr("max(bits[kind]) AS bits"), count("*").alias("points"))
    )
    surprisal_window = Window.partitionBy("item").orderBy("bits", "seed")
    required_points = greatest(
        _min_match_score(col("length"), thresholds) - MATCH, lit(1)
    )
    ranked = ngrams.withColumn("so_far", F.sum("points").over(surprisal_window))
    pruned_points = F.min(col("so_far") - col("points")).over(
        Window.partitionBy("item")
    )
    seeds = ranked.filter(col("so_far") > required_points / 2).select(
        "seed",
        "item",
        (required_points - pruned_points).alias("min_hits"),
        (_MAX_SPAN_RATIO * col("length")).alias("reach"),
    )
    return materialize(seeds, "seeds")


def _extract_passages(
    keys: pa.RecordBatch,
    words: pa.ListArray,
    bitmap: np.ndarray,
    seed_columns: dict[str, np.ndarray] | None,
    reach: int,
) -> pa.RecordBatch:
    """Extract the passages within ``reach`` words of a candidate seed hit."""
    hashes = words.values.to_numpy()
    offsets = words.offsets.to_numpy()
    ngrams = word_pairs(hashes)
    hits_by_distance = [np.flatnonzero(may_contain(bitmap, pairs)) for pairs in ngrams]
    order = np.argsort(np.concatenate(hits_by_distance))
    hits = np.concatenate(hits_by_distance)[order]
    seeds = np.concatenate(
        [pairs[indices] for pairs, indices in zip(ngrams, hits_by_distance)]
    )[order]
    if seed_columns:
        clustered = in_clusters(hits, seeds, seed_columns)
        hits, seeds = hits[clustered], seeds[clustered]

    doc_indices = np.searchsorted(offsets, hits, side="right") - 1
    is_new_passage = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(hits, prepend=0) > 2 * reach
    )
    hit_offsets = np.append(np.flatnonzero(is_new_passage), len(hits))
    doc_indices = doc_indices[is_new_passage]
    starts = np.maximum(hits[is_new_passage] - reach, offsets[doc_indices])
    stops = np.minimum(hits[hit_offsets[1:] - 1] + reach, offsets[doc_indices + 1])
    passages = hashes[arrays.concat_ranges(starts, stops)]
    columns = {
        "first_word": starts - offsets[doc_indices],
        "passage": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(stops - starts), passages
        ),
        "seed": pa.ListArray.from_arrays(hit_offsets, seeds),
        "hit": pa.ListArray.from_arrays(
            hit_offsets, hits - np.repeat(starts, np.diff(hit_offsets))
        ),
    }
    return pa.record_batch(
        {name: keys[name].take(doc_indices) for name in DOCUMENT_KEY} | columns
    )


def _find_seeded_passages(
    documents: DataFrame, seeds: DataFrame, reach: int
) -> DataFrame:
    bitmap = broadcast_bitmap(seeds, col("seed"), bits_per_row=2**14)
    seed_columns = None
    if seeds.count() <= _BROADCAST_SEEDS:
        sorted_seeds = seeds.toArrow().sort_by("item")
        seed_columns = {name: sorted_seeds[name].to_numpy() for name in seeds.columns}
    broadcast_seeds = seeds.sparkSession.sparkContext.broadcast(seed_columns)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, words in _with_words(batches):
            yield _extract_passages(
                keys, words, bitmap.value, broadcast_seeds.value, reach
            )

    passages = (
        select_key_and_text(documents)
        .withColumn("text", valid_text())
        .mapInArrow(
            extract_from_batches,
            "doc_id LONG, text_hash LONG, first_word LONG,"
            " passage ARRAY<LONG>, seed ARRAY<LONG>, hit ARRAY<LONG>",
        )
    )
    return materialize(
        passages.withColumn("number", monotonically_increasing_id()), "passages"
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair each passage with every ``item`` that has enough seed hits in it.

    Passages are trimmed to the words around those hits, so a document containing an entire
    benchmark is not shuffled in full for every item. The pairs are repartitioned to avoid skew:
    a passage shared by many items would otherwise be aligned by a single task.
    """
    hits = passages.selectExpr("number", "inline(arrays_zip(seed, hit))")
    item_hits = join_salted(hits, seeds, ["seed"], row_id="number")
    pairs = item_hits.groupBy("number", "item").agg(
        expr("greatest(min(hit - reach), 0) AS skipped"),
        expr("max(hit + reach) AS stop"),
        expr("count(*) >= min(min_hits) AS has_enough"),
    )
    candidates = (
        pairs.filter("has_enough")
        .join(passages, "number")
        .selectExpr(
            *DOCUMENT_KEY,
            "number",
            "item",
            "first_word + skipped AS first_word",
            "slice(passage, skipped + 1, stop - skipped) AS passage",
        )
    )
    return candidates.repartition("number", "item")


def _align_pairs(items: pa.Array, passages: pa.Array) -> pa.Array:
    alignments = [
        align(item.values.to_numpy(), passage.values.to_numpy())
        for item, passage in zip(items, passages)
    ]
    fields = [(name, pa.int64()) for name in ("score", "start", "end")]
    return pa.array(alignments, pa.struct(fields))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per matching pair of document passage and ``benchmark`` item.

    Each row has the ``DOCUMENT_KEY``, ``item_id``, the match's ``start_word`` and ``end_word``
    (exclusive) in the document, and a ``score`` that is 1 for a verbatim match of the whole item.
    Items with identical words are deduplicated under their lowest id and uniquely identified by
    ``item``. Items with fewer than three words never match, nor do null or empty texts on either
    side.
    """
    items = _distinct_items(benchmark)
    seeds = _select_rare_seeds(documents, items, thresholds)
    max_item_words = items.agg(F.max(size("words"))).first()[0] or 0
    passages = _find_seeded_passages(
        documents, seeds, reach=_MAX_SPAN_RATIO * max_item_words
    )
    pairs = join_salted(
        _find_candidate_pairs(passages, seeds), items, ["item"], row_id="number"
    )

    length = size("words")
    # Marked as nondeterministic so that the filter below does not align every pair twice.
    align_udf = arrow_udf(
        _align_pairs, "score LONG, start LONG, end LONG"
    ).asNondeterministic()
    aligned = pairs.withColumn("best", align_udf("words", "passage"))
    return aligned.filter(
        col("best.score") >= _min_match_score(length, thresholds)
    ).select(
        *DOCUMENT_KEY,
        "item",
        "item_id",
        (col("first_word") + col("best.start")).alias("start_word"),
        (col("first_word") + col("best.end")).alias("end_word"),
        (col("best.score") / (MATCH * length)).alias("score"),
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count ``n_items`` and best match.

    The best match's ``item_id``, ``score``, ``start_word`` and ``end_word`` are as defined in
    ``find_benchmark_matches``, with ties broken by lowest id and then earliest position. Clean
    documents have score 0 and null match columns; with an empty benchmark, all documents are clean.
    Duplicate rows and rows with null ids each produce their own output row. Empty input returns no
    rows, and extra columns are ignored.
    """
    best_match_sql = "min_by(struct(item_id, score, start_word, end_word), (-score, item_id, start_word))"
    matches_by_doc = find_benchmark_matches(documents, benchmark, thresholds).groupBy(
        *DOCUMENT_KEY
    )
    contaminated = matches_by_doc.agg(
        count_distinct("item").alias("n_items"), expr(best_match_sql).alias("best")
    )
    contaminated = materialize(contaminated, "contaminated")
    doc_keys = select_key_and_text(documents).drop("text")
    return join_salted(
        doc_keys, contaminated, DOCUMENT_KEY, row_id="doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "best.item_id",
        "ifnull(best.score, 0D) AS score",
        "best.start_word",
        "best.end_word",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop documents that match a benchmark item, leaving the rest unchanged."""
    return drop_by_keys(
        documents, find_benchmark_matches(documents, benchmark, thresholds)
    )
