"""Scalable running totals, ranks, tiers, shares and medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    rank,
    spark_partition_id,
    when,
    zeroifnull,
)

from salesmart.functions.numbers import percentage
from salesmart.functions.sums import exact_sum
from salesmart.operators.joins import join_salted
from salesmart.operators.partitions import has_at_most_rows
from salesmart.scratch import materialize

# Performance tiers, from the lowest third of the revenue range to the highest.
TIERS = ("Baixa", "Média", "Alta")

_SHORT_LIST_ROWS = 10_000


def add_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and group total (``<name>_overall``) per measure.

    Running totals include the current row. A plain window would sort each group in a single task,
    so the rows are range-partitioned and only the partition subtotals are combined in one task.
    Range boundaries are sampled, so the partitioned rows are materialized before being read
    twice. ``order`` must be unique within a group, and group keys must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*groups, *order).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    subtotals = partitioned.groupBy(*groups, "_range").agg(
        *(F.sum(measure).alias(f"_{name}") for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *groups,
        "_range",
        *(
            F.sum(f"_{name}").over(preceding_window).alias(f"{name}_so_far")
            for name in measures
        ),
        *(
            F.sum(f"_{name}").over(group_window).alias(f"{name}_overall")
            for name in measures
        ),
    )
    partition_window = Window.partitionBy(*groups, "_range").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.join(offsets, [*groups, "_range"])
        .withColumns(
            {
                f"{name}_so_far": zeroifnull(f"{name}_so_far")
                + F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .drop("_range")
    )


def add_average_rank(
    rows: DataFrame, value_col: str, *, name: str, row_id: str
) -> DataFrame:
    """Rank by descending ``value_col``, assigning ties their average rank (1, 2.5, 2.5, 4).

    Only distinct values are sorted. ``rows`` is read twice and should be cached or materialized.
    """
    value_counts = rows.groupBy(value_col).agg(count("*").alias("_ties"))
    cumulative_counts = add_running_totals(
        value_counts, [desc(value_col)], {"rows": col("_ties")}
    )
    ranks = cumulative_counts.selectExpr(
        value_col, "_ties", f"rows_so_far - (_ties - 1) / 2 AS {name}"
    )
    ranked = join_salted(
        rows, materialize(ranks, "ranks"), [value_col], size="_ties", row_id=row_id
    )
    return ranked.drop("_ties")


def add_average_rank_single_partition(
    rows: DataFrame, value_col: str, *, name: str, row_id: str
) -> DataFrame:
    """Add average ranks in one partition, falling back to ``add_average_rank`` for large inputs."""
    if not has_at_most_rows(rows, _SHORT_LIST_ROWS):
        return add_average_rank(rows, value_col, name=name, row_id=row_id)
    rank_window = Window.orderBy(desc(value_col))
    min_rank = rank().over(rank_window)
    max_rank = count("*").over(rank_window)
    return rows.withColumn(name, (min_rank + max_rank) / 2)


def performance_tier(rows: DataFrame, value_col: str) -> Column:
    """Bin ``value_col`` into three equal-width tiers; boundary values go to the lower tier.

    If all values are equal, all rows are in the middle tier.
    """
    bounds = rows.selectExpr(
        f"struct(min({value_col}) AS least, max({value_col}) AS most)"
    ).scalar()
    bin_width = (bounds["most"] - bounds["least"]) / len(TIERS)
    low, middle, high = TIERS
    return (
        when(bin_width == 0, middle)
        .when(col(value_col) <= bounds["least"] + bin_width, low)
        .when(col(value_col) <= bounds["least"] + 2 * bin_width, middle)
        .otherwise(high)
    )


def share_of_total(rows: DataFrame, value_col: str) -> Column:
    """Return ``value_col`` as a percentage of its total in ``rows``, or null if the total is 0."""
    return percentage(col(value_col), rows.agg(exact_sum(value_col)).scalar())


def compute_exact_medians(rows: DataFrame, group: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` and number of ``observations`` per group.

    Neither input column may contain nulls. This avoids Spark's built-in ``median``, which holds
    all distinct values of a group in the memory of a single task.
    """
    value_counts = rows.groupBy(group, value_col).agg(count("*").alias("_repeats"))
    cumulative_counts = add_running_totals(
        value_counts, [value_col], {"rows": col("_repeats")}, [group]
    )
    middle_values = cumulative_counts.filter(
        "rows_overall / 2 BETWEEN rows_so_far - _repeats AND rows_so_far"
    )
    return middle_values.groupBy(group).agg(
        avg(value_col).alias("median"), F.max("rows_overall").alias("observations")
    )


def top_name_by_score(name: str, score: str) -> Column:
    """Build an aggregate that returns the non-null ``name`` with the highest ``score``.

    Ties are broken by ascending name.
    """
    return expr(
        f"min_by({name}, struct(-{score}, {name})) FILTER (WHERE {name} IS NOT NULL)"
    )
