"""Helpers for DataFrame size estimation and partitioning."""

from pyspark.sql import DataFrame

# Below these per-core thresholds, the input may have too few row groups to use all cores.
_SMALL_BYTES_PER_CORE = 16 * 2**20
_FEW_ROWS_PER_CORE = 250_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive parsing.

    Large and streaming inputs are not shuffled. Spark's size estimate ignores filters, so pass
    ``row_count`` when it is known.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if row_count is None:
        is_small = estimate_size_bytes(rows) < num_cores * _SMALL_BYTES_PER_CORE
    else:
        is_small = row_count < num_cores * _FEW_ROWS_PER_CORE
    return rows.repartition(num_cores) if is_small else rows


def has_at_most_rows(rows: DataFrame, max_rows: int) -> bool:
    """Check whether the row count is at most ``max_rows``, reading only as many rows as needed."""
    return rows.select().offset(max_rows).isEmpty()


def collect_distinct_periods(
    rows: DataFrame, period_col: str = "data_particao"
) -> list:
    """Collect the distinct days, months or years in a non-null column, oldest first.

    The result size is bounded by the date range rather than the row count.
    """
    return sorted(row[0] for row in rows.select(period_col).distinct().collect())
