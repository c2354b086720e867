"""Distributed row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, xxhash64

from salesmart.session import get_shuffle_partitions


def number_within(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number per group, ordered by a hash of ``key_cols``.

    Each group is split into hash ranges, so only its per-range counts pass through a single task.
    The input is shuffled once but scanned twice, so it should be materialized. Row numbers are
    independent of partitioning. ``group_col`` must not contain nulls.
    """
    range_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    key_hash = xxhash64(*key_cols)
    bucketed = df.withColumn("_range", shiftright(key_hash, 64 - range_bits))
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range"))
    range_counts = bucketed.groupBy(group_col, "_range").count()
    range_offsets = range_counts.select(
        group_col, "_range", (running_count - col("count")).alias("_first")
    )
    index_in_range = (
        row_number().over(
            Window.partitionBy(group_col, "_range").orderBy(key_hash, *key_cols)
        )
        - 1
    )
    with_offsets = bucketed.join(
        range_offsets.hint("shuffle_hash"), [group_col, "_range"]
    )
    return with_offsets.withColumn(output_col, col("_first") + index_in_range).drop(
        "_range", "_first"
    )
