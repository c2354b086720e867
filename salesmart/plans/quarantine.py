"""Permissive silver load: quarantine invalid and duplicate records instead of rejecting the day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from salesmart.functions.dates import to_timestamp_ntz
from salesmart.operators.cleaning import DAILY_SALE_KEY, clean_sales
from salesmart.operators.joins import join_salted
from salesmart.operators.partitions import collect_distinct_periods
from salesmart.schemas import SALE_DETAILS, SALE_FIELDS
from salesmart.scratch import materialize
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import Table, Warehouse

ACCEPTED_TABLE = Table("silver", "produtos_aceitos", partition_by=("data_particao",))
QUARANTINE_TABLE = Table(
    "silver", "produtos_quarentena", partition_by=("data_particao",)
)


def split_accepted_and_quarantined(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into cleaned sales and quarantined records, with each row in exactly one.

    Quarantined records keep their raw document and get a rejection reason (``destino``).
    Duplicates also reference the retained row (``id_mantido``). Documents are parsed once, and
    only quarantined ones are fetched again from bronze.
    """
    cleaned = materialize(
        clean_sales(bronze).selectExpr(
            "data_particao",
            "bronze_id",
            *SALE_FIELDS,
            """CASE WHEN NOT is_object THEN 'not_object'
                    WHEN malformed_date THEN 'malformed_date' END AS destino""",
        ),
        "cleaned",
    )
    valid = cleaned.filter("destino IS NULL")
    first_record = min_by(struct("bronze_id", *SALE_DETAILS), "bronze_id").alias(
        "first"
    )
    grouped = valid.groupBy(*DAILY_SALE_KEY).agg(
        first_record, count("*").alias("copies")
    )
    deduplicated = materialize(
        grouped.select(*DAILY_SALE_KEY, "first.*", "copies"), "kept"
    )

    duplicate_keys = deduplicated.filter("copies > 1").selectExpr(
        *DAILY_SALE_KEY, "bronze_id AS id_mantido", "copies"
    )
    duplicates = (
        join_salted(
            valid, duplicate_keys, DAILY_SALE_KEY, size="copies", row_id="bronze_id"
        )
        .filter("bronze_id != id_mantido")
        .withColumn("destino", lit("duplicate"))
    )
    rejection_reasons = (
        cleaned.filter("destino IS NOT NULL")
        .unionByName(duplicates, allowMissingColumns=True)
        .selectExpr("data_particao", "bronze_id AS id", "destino", "id_mantido")
    )
    quarantined = bronze.join(
        materialize(rejection_reasons, "reasons"), ["data_particao", "id"]
    )
    return deduplicated.select("data_particao", "bronze_id", *SALE_FIELDS), quarantined


def quarantine_bronze(
    warehouse: Warehouse, bronze: DataFrame, run_time: datetime
) -> None:
    """Overwrite the accepted and quarantine table partitions for the load dates in ``bronze``."""
    processed_at = to_timestamp_ntz(run_time)
    load_dates = collect_distinct_periods(bronze)

    def write_partitions(output: tuple[Table, DataFrame]) -> None:
        table, df = output
        table_existed = warehouse.exists(table)
        warehouse.replace_partitions(
            table, df.withColumn("processed_at", processed_at), list(zip(load_dates))
        )
        if table_existed:
            # Clear stale rows from partitions that received no rows in this run.
            in_load_dates = col("data_particao").isin(load_dates)
            stale_rows = warehouse.read(table).filter(
                in_load_dates & (col("processed_at") != processed_at)
            )
            warehouse.empty_partitions(table, collect_distinct_periods(stale_rows))

    run_concurrently(
        warehouse.spark,
        write_partitions,
        zip((ACCEPTED_TABLE, QUARANTINE_TABLE), split_accepted_and_quarantined(bronze)),
    )
