"""Null-safe joins, broadcast joins for small lookups and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, isnull, try_divide

from salesmart.operators.partitions import estimate_size_bytes
from salesmart.scratch import materialize
from salesmart.session import get_shuffle_partitions

# Maximum on-disk size of a table that can be broadcast.
BROADCAST_BYTES = 8 * 2**20


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` fits the threshold; larger tables use a shuffle join."""
    return (
        broadcast(lookup) if estimate_size_bytes(lookup) <= BROADCAST_BYTES else lookup
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_new_or_updated_rows(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Column | None = None,
) -> DataFrame:
    """Return the ``batch`` rows that have a new key or sort before the existing row by ``order``.

    ``batch`` should be cached. If its keys fit the broadcast threshold, ``existing`` is first
    filtered with a broadcast semi join, so only its matching rows are shuffled.
    """
    candidates = existing
    if estimate_size_bytes(batch_keys := batch.select(*keys)) <= BROADCAST_BYTES:
        candidates = join_null_safe(existing, broadcast(batch_keys), keys, "left_semi")
    if order is None:
        return join_null_safe(batch, candidates.select(*keys), keys, "left_anti")
    joined = join_null_safe(
        batch, candidates.select(*keys, order.alias("_rival")), keys, "left"
    )
    return joined.filter(isnull("_rival") | (order < col("_rival"))).drop("_rival")


def _find_skewed_keys(
    key_counts: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Return keys larger than an average shuffle partition, with salt bucket counts (``_pieces``).

    Fewer than ``num_partitions`` keys can each hold more than ``1 / num_partitions`` of the rows,
    so the result is safe to broadcast.
    """
    num_partitions = get_shuffle_partitions(key_counts.sparkSession)
    num_buckets = ceil(
        try_divide(size, key_counts.agg(F.sum(size)).scalar()) * num_partitions
    )
    return materialize(
        key_counts.select(*keys, num_buckets.alias("_pieces")).filter("_pieces > 1"),
        "large",
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    size: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting skewed keys to balance the load across tasks.

    ``lookup`` should be materialized. If it is small, it is broadcast to avoid a shuffle.
    Otherwise, each key larger than an average shuffle partition of ``rows`` is salted with a hash
    of ``row_id``, even if it has no match in the lookup. The key's lookup rows are replicated for
    each salt bucket.

    Skew detection counts ``rows`` per key. To skip that pass, set ``size`` to the lookup's row
    count column. The lookup must then be aggregated from ``rows`` and include every skewed key.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    key_counts = lookup if size else rows.groupBy(*keys).agg(count("*").alias("_rows"))
    skewed_keys = broadcast(_find_skewed_keys(key_counts, keys, size or "_rows"))
    salted = join_null_safe(rows, skewed_keys, keys, "left").withColumn(
        "_piece", expr(f"pmod(xxhash64({row_id}), coalesce(_pieces, 1))")
    )
    replicated_lookup = join_null_safe(lookup, skewed_keys, keys, "left").withColumn(
        "_piece", expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    )
    joined = join_null_safe(
        salted.drop("_pieces"), replicated_lookup, [*keys, "_piece"], how
    )
    return joined.drop("_piece", "_pieces")
