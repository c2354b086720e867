"""Compare the daily snapshots in the bronze table.

Each snapshot covers a rolling window, and sales can be added, changed or removed between load days.
A day's sales are its rows without malformed dates, cleaned and deduplicated within that day.
"Previous" and "next" refer to the adjacent load days in the table, even across a calendar gap.

After deduplication a sale has at most one row per load day, which bounds the size of the window
partitions no matter how many duplicates the feed contains.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from salesmart.functions.dates import month_label
from salesmart.functions.numbers import round_half_even
from salesmart.functions.sums import total
from salesmart.literals import literal_table
from salesmart.operators.cleaning import (
    deduplicate_daily_sales,
    keep_first,
    get_valid_sales,
)
from salesmart.operators.partitions import collect_distinct_periods
from salesmart.schemas import SALE_DETAILS, SALE_KEY
from salesmart.scratch import materialize

_KEY_AND_PRICE = (*SALE_KEY, "preco")
_COMPLETENESS_SCHEMA = (
    "data_particao DATE, comparado_com DATE, esperadas BIGINT, faltantes BIGINT, "
    "percentual_faltante DOUBLE, incompleto BOOLEAN"
)


def _with_adjacent_load_days(df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add ``previous_day`` and ``next_day`` from a calendar with one row per load day."""
    days = collect_distinct_periods(bronze)
    calendar = literal_table(
        bronze.sparkSession,
        zip(days, [None, *days], [*days[1:], None]),
        "data_particao DATE, previous_day DATE, next_day DATE",
    )
    return df.join(broadcast(calendar), "data_particao")


def _build_sale_timelines(bronze: DataFrame) -> DataFrame:
    """Return each day's sales with columns comparing them to the adjacent load days."""
    sale_window = Window.partitionBy(*SALE_KEY).orderBy("data_particao")
    details = struct(*SALE_DETAILS)

    def null_to_false(condition: Column) -> Column:
        return coalesce(condition, lit(False))

    in_previous = null_to_false(
        lag("data_particao").over(sale_window) == col("previous_day")
    )
    in_next = null_to_false(lead("data_particao").over(sale_window) == col("next_day"))
    return _with_adjacent_load_days(
        deduplicate_daily_sales(bronze), bronze
    ).withColumns(
        {
            "was_there": in_previous,
            "was_the_same": in_previous
            & lag(details).over(sale_window).eqNullSafe(details),
            "price_before": when(in_previous, lag("preco").over(sale_window)),
            "vanishes": col("next_day").isNotNull() & ~in_next,
        }
    )


def list_changes(bronze: DataFrame) -> DataFrame:
    """Return the sales ``added``, ``removed`` or ``changed`` since the previous load day."""
    upsert_expr = """CASE WHEN previous_day IS NOT NULL AND NOT was_the_same THEN
        struct(data_particao, if(was_there, 'changed', 'added') AS mudanca,
               price_before AS preco_antes, preco AS preco_depois) END"""
    delete_expr = """CASE WHEN vanishes THEN
        struct(next_day AS data_particao, 'removed' AS mudanca,
               preco AS preco_antes, NULL AS preco_depois) END"""
    return (
        _build_sale_timelines(bronze)
        .selectExpr(*SALE_KEY, f"inline(array({upsert_expr}, {delete_expr}))")
        .filter("mudanca IS NOT NULL")
        .select("data_particao", *SALE_KEY, "mudanca", "preco_antes", "preco_depois")
    )


def list_versions(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sale, including all its fields.

    Each row covers consecutive load days on which the sale was unchanged, from ``valido_de``
    (inclusive) to ``valido_ate`` (exclusive, or null if the version is still current).
    """
    sale_window = Window.partitionBy(*SALE_KEY).orderBy("data_particao")
    version = count_if(~col("was_the_same")).over(sale_window).cast("int")
    return (
        _build_sale_timelines(bronze)
        .withColumn("versao", version)
        .groupBy(*SALE_KEY, "versao")
        .agg(
            F.min("data_particao").alias("valido_de"),
            max_by("next_day", "data_particao").alias("valido_ate"),
            min_by(struct("bronze_id", *SALE_DETAILS), "data_particao").alias("first"),
        )
        .select(*SALE_KEY, "versao", "valido_de", "valido_ate", "first.*")
    )


def arrival_delays(bronze: DataFrame) -> DataFrame:
    """Aggregate the count and revenue of new sales by load day and days since purchase.

    Sales in the earliest snapshot are excluded because their arrival date is unknown.
    """
    dated_sales = get_valid_sales(bronze, _KEY_AND_PRICE).filter(
        "data_compra IS NOT NULL"
    )
    first_seen = keep_first(dated_sales, SALE_KEY, struct("data_particao", "bronze_id"))
    return (
        first_seen.filter(
            col("data_particao") > bronze.agg(F.min("data_particao")).scalar()
        )
        .groupBy(
            "data_particao",
            datediff("data_particao", "data_compra").alias("atraso_dias"),
        )
        .agg(count("*").alias("total_pedidos"), total("preco").alias("total_vendas"))
    )


def restated_revenue(bronze: DataFrame) -> DataFrame:
    """Return monthly revenue per snapshot and its change from the previous snapshot."""
    monthly_revenue = (
        deduplicate_daily_sales(bronze, _KEY_AND_PRICE)
        .groupBy("data_particao", month_label("data_compra").alias("ano_mes"))
        .agg(
            round_half_even(total("preco"), 2).alias("total_vendas"),
            count("preco").alias("qtd_vendas"),
        )
    )
    month_window = Window.partitionBy("ano_mes").orderBy("data_particao")
    in_previous = lag("data_particao").over(month_window) == col("previous_day")
    previous_revenue = when(in_previous, lag("total_vendas").over(month_window)).when(
        col("previous_day").isNotNull(), 0
    )
    delta = round_half_even(col("total_vendas") - previous_revenue, 2).alias("variacao")
    return _with_adjacent_load_days(monthly_revenue, bronze).select(
        *monthly_revenue.columns, delta
    )


def _window_starts(sale_load_days: DataFrame) -> dict[date, date]:
    """Return the 1st percentile purchase date per load day, as an outlier-robust window start."""
    by_day = sale_load_days.withColumn("day", explode("days")).groupBy("day")
    start = expr("percentile_disc(0.01) WITHIN GROUP (ORDER BY unix_date(data_compra))")
    return dict(by_day.agg(date_from_unix_date(start.cast("int"))).collect())


def _count_missing(
    sale_load_days: DataFrame, comparisons: Sequence[tuple]
) -> dict[date, Row]:
    """Return the expected and missing sale counts for each ``(day, baseline, since)`` comparison.

    A sale is expected if it is in the baseline snapshot and was purchased on or after ``since``.
    """
    comparisons_df = literal_table(
        sale_load_days.sparkSession, comparisons, "day DATE, baseline DATE, since DATE"
    )
    counts = (
        sale_load_days.withColumn("baseline", explode("days"))
        .join(broadcast(comparisons_df), "baseline")
        .filter("data_compra >= since")
        .groupBy("day")
        .agg(struct(count("*"), count_if(~array_contains("days", col("day")))))
    )
    return dict(counts.collect())


def check_completeness(bronze: DataFrame, max_missing_percent: float = 10) -> DataFrame:
    """Count the expected sales missing from each load day, relative to the last complete snapshot.

    A partial snapshot passes validation, and the daily run would rebuild gold from it. The feed's
    window advances one day per day, so a sale is expected again (``esperadas``) unless it has no
    date or has aged out. A day missing more than ``max_missing_percent`` of the expected sales is
    flagged ``incompleto`` and is not used as a baseline: later days are compared with the same
    earlier snapshot (``comparado_com``). The first day has no expected sales.
    """
    days = collect_distinct_periods(bronze)
    dated_sales = get_valid_sales(bronze, SALE_KEY).filter("data_compra IS NOT NULL")
    per_sale = dated_sales.groupBy(*SALE_KEY).agg(
        collect_set("data_particao").alias("days")
    )
    sale_load_days = materialize(per_sale.select("data_compra", "days"), "sightings")
    window_starts = _window_starts(sale_load_days)

    # A day's baseline depends on which earlier days are complete. Each pass assumes that pending
    # days are complete and counts them all, so every incomplete day costs an extra pass.
    counts: dict[tuple[date, date], tuple[int, int]] = {}
    while True:
        rows, pending, baseline = [], [], None
        for day in days:
            if baseline in window_starts and (day, baseline) not in counts:
                pending.append(
                    (day, baseline, window_starts[baseline] + (day - baseline))
                )
            expected, missing = counts.get((day, baseline), (0, 0))
            is_incomplete = 100 * missing > max_missing_percent * expected
            missing_percent = missing / expected * 100 if expected else None
            rows.append(
                (day, baseline, expected, missing, missing_percent, is_incomplete)
            )
            baseline = baseline if is_incomplete else day
        if not pending:
            return literal_table(bronze.sparkSession, rows, _COMPLETENESS_SCHEMA)
        new_counts = _count_missing(sale_load_days, pending)
        counts |= {
            (day, baseline): new_counts.get(day, (0, 0)) for day, baseline, _ in pending
        }
