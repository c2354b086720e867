"""Streaming aggregations, persisted in Spark's state store across micro-batches and restarts.

The state holds exact sums and counts, so results do not depend on batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc, window, year, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import utc_now
from salesmart.functions.sums import exact_mean, total
from salesmart.operators.payloads import check_files
from salesmart.plans.gold import CATEGORY_SALES_MART, write_gold_table
from salesmart.session import cached
from salesmart.sources.warehouse import Table, Warehouse
from salesmart.streaming.streams import (
    FEW_STATE_PARTITIONS,
    UNTIL_CAUGHT_UP,
    Trigger,
    start_job,
)

WEEKLY_SALES_TABLE = Table("gold", "vendas_semanais", partition_by=("ano",))
FEED_HEALTH_TABLE = Table("gold", "saude_do_feed", partition_by=("dia",))

LATE_ARRIVAL_THRESHOLD = "INTERVAL 5 MINUTES"


def _make_upsert_writer(
    warehouse: Warehouse, table: Table, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            warehouse.upsert(table, updates_df, keys)

    return upsert_batch


def keep_category_mart(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain the category mart so it matches a batch build over all sales streamed so far."""

    def write_batch(mart_df: DataFrame, _batch_id: int) -> None:
        write_gold_table(warehouse, CATEGORY_SALES_MART.table, mart_df, utc_now())

    return start_job(
        warehouse,
        CATEGORY_SALES_MART.name,
        CATEGORY_SALES_MART.build(sales),
        write_batch,
        trigger,
        output_mode="complete",
        state_partitions=FEW_STATE_PARTITIONS,
    )


def keep_weekly_sales(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain sales aggregates by state and purchase week.

    Weeks start on Monday. A late-arriving sale updates the week of its purchase date.
    """
    weekly_sales_df = (
        sales.filter("estado IS NOT NULL AND data_compra IS NOT NULL")
        .groupBy("estado", trunc("data_compra", "week").alias("semana"))
        .agg(
            count("*").alias("total_pedidos"),
            total("preco").alias("total_vendas"),
            exact_mean("frete").alias("frete_medio"),
        )
        .withColumn("ano", year("semana"))
    )
    return start_job(
        warehouse,
        WEEKLY_SALES_TABLE.name,
        weekly_sales_df,
        _make_upsert_writer(warehouse, WEEKLY_SALES_TABLE, ["estado", "semana"]),
        trigger,
        output_mode="update",
        state_partitions=FEW_STATE_PARTITIONS,
    )


def watch_feed_health(
    warehouse: Warehouse, files: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain counts of files, invalid files, records and late files per landing hour.

    Bodies are validated and dropped first, so the deduplication state holds only file IDs.
    The number of state partitions equals the number of cores when the job first starts.
    """
    hourly_metrics_df = (
        check_files(files)
        .select("payload_id", "fetched_at", "landed_at", "registros")
        .dropDuplicates(["payload_id"])
        .groupBy(window("landed_at", "1 hour")["start"].alias("hora"))
        .agg(
            count("*").alias("arquivos"),
            expr("count_if(registros IS NULL) AS arquivos_invalidos"),
            zeroifnull(F.sum("registros")).alias("registros"),
            expr(
                f"count_if(landed_at > fetched_at + {LATE_ARRIVAL_THRESHOLD}) AS arquivos_atrasados"
            ),
        )
        .withColumn("dia", col("hora").cast("date"))
    )
    return start_job(
        warehouse,
        FEED_HEALTH_TABLE.name,
        hourly_metrics_df,
        _make_upsert_writer(warehouse, FEED_HEALTH_TABLE, ["hora"]),
        trigger,
        output_mode="update",
        state_partitions=warehouse.spark.sparkContext.defaultParallelism,
    )
