"""Silver layer: cleaned sales, one row per sale key.

The table is partitioned by purchase month, so that a merge rewrites only the affected partitions.
"""

import logging
from collections import defaultdict
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import StructType

from salesmart import schemas
from salesmart.functions.dates import month_label, month_start, to_timestamp_ntz
from salesmart.operators.cleaning import (
    check_purchase_dates,
    clean_sales,
    deduplicate_daily_sales,
    daily_sales_and_documents,
    keep_first,
)
from salesmart.operators.documents import add_extra_columns, get_extra_fields
from salesmart.operators.geography import add_geography
from salesmart.operators.joins import filter_new_or_updated_rows
from salesmart.operators.partitions import (
    collect_distinct_periods,
    estimate_size_bytes,
    repartition_if_small,
)
from salesmart.scratch import materialize
from salesmart.session import cached
from salesmart.sources.files import SharedPath
from salesmart.sources.states import write_states
from salesmart.sources.warehouse import Table, Warehouse, repartition_for_write

logger = logging.getLogger(__name__)

SILVER_TABLE = Table("silver", "produtos_clean", partition_by=("ano_mes",))
SILVER_HISTORY_TABLE = Table(
    "silver", "produtos_clean_historico", partition_by=("data_particao",)
)

# Sentinel month for rows that cause their load day to be rejected. Never committed to silver.
_MALFORMED = "malformed"
_MALFORMED_DATES_MESSAGE = (
    "load day {} has {} malformed purchase date(s), the first in bronze row {}"
)


class MalformedDates(Exception):
    """Raised when a load day has unparseable purchase dates and must be rejected entirely."""


class CleanedDays(NamedTuple):
    """Cleaned ``sales`` of accepted load days, and the ``documents`` that may have extra fields.

    ``months`` maps accepted days to purchase months; ``refusals`` maps rejected days to errors.
    """

    sales: DataFrame
    documents: DataFrame
    months: dict[date, list[str]]
    refusals: dict[date, str]


def filter_by_load_day(df: DataFrame, load_day: date | None) -> DataFrame:
    """Return the rows of one load day. The filter is pushed down for partition pruning."""
    return df.filter(col("data_particao") == lit(load_day))


def get_latest_load_day(df: DataFrame) -> date | None:
    """Return the latest load day, or None if ``df`` is empty."""
    return df.agg(F.max("data_particao")).first()[0]


def _summarize_date_validation(
    bronze: DataFrame,
) -> tuple[dict[date, dict[str, int]], dict[date, str]]:
    """Return row counts per purchase month for accepted load days, and errors for rejected ones."""
    month = when(col("malformed_date"), _MALFORMED).otherwise(month_label("month"))
    counts_df = (
        clean_sales(bronze, ["data_compra"])
        .groupBy(
            "data_particao", "malformed_date", month_start("data_compra").alias("month")
        )
        .agg(count("*").alias("records"), F.min("bronze_id").alias("first_id"))
        .select("data_particao", month, "records", "first_id")
    )
    counts, errors = defaultdict(dict), {}
    for load_day, label, record_count, first_id in counts_df.collect():
        counts[load_day][label] = record_count
        if label == _MALFORMED:
            errors[load_day] = _MALFORMED_DATES_MESSAGE.format(
                load_day, record_count, first_id
            )
    return {day: counts[day] for day in counts if day not in errors}, errors


def _validate_dates(day_df: DataFrame) -> int:
    """Return one load day's row count, or raise ``MalformedDates`` on any malformed date."""
    result = check_purchase_dates(day_df).first()
    if result and not result.aprovado:
        raise MalformedDates(
            _MALFORMED_DATES_MESSAGE.format(
                result.data_particao, result.malformadas, result.primeiro_id_malformado
            )
        )
    return result.validas + result.ausentes if result else 0


def get_validated_sales(bronze: DataFrame, load_day: date | None) -> DataFrame | None:
    """Return one load day's cleaned and deduplicated sales, or None if the day has no rows.

    Raises ``MalformedDates`` if a quick scan of just the date field finds a malformed value.
    """
    day_df = filter_by_load_day(bronze, load_day)
    if not (record_count := _validate_dates(day_df)):
        logger.warning("load day %s has no bronze rows", load_day)
        return None
    return deduplicate_daily_sales(repartition_if_small(day_df, record_count)).drop(
        "data_particao"
    )


def _clean_days(bronze: DataFrame, for_extras: bool) -> CleanedDays:
    counts, errors = _summarize_date_validation(bronze)
    accepted_df = bronze.filter(col("data_particao").isin(list(counts)))
    records_df = repartition_if_small(
        accepted_df, sum(sum(month_counts.values()) for month_counts in counts.values())
    )
    dfs = (
        daily_sales_and_documents(records_df)
        if for_extras
        else (deduplicate_daily_sales(records_df), records_df)
    )
    return CleanedDays(*dfs, {day: sorted(counts[day]) for day in counts}, errors)


def clean_days(bronze: DataFrame) -> CleanedDays:
    """Validate and clean all load days once, for reuse across backfills and merges.

    The output is materialized and partitioned by day, so a single-day job reads one partition.
    """
    cleaned_days = _clean_days(bronze, for_extras=True)
    return cleaned_days._replace(
        sales=materialize(cleaned_days.sales, "sales", "data_particao").select(
            cleaned_days.sales.columns
        ),
        documents=materialize(cleaned_days.documents, "documents", "data_particao"),
    )


def add_silver_metadata(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Add the processing timestamp and month partition column to cleaned sales."""
    return sales.withColumns(
        {
            "processed_at": to_timestamp_ntz(run_time),
            "ano_mes": month_label("data_compra"),
        }
    )


def _build_unvalidated_silver_rows(
    records: DataFrame, run_time: datetime, states: DataFrame | None
) -> DataFrame:
    """Build silver rows in one pass, assigning malformed dates to the ``_MALFORMED`` partition."""
    cleaned_df = clean_sales(records).select(
        "bronze_id", *schemas.SALE_FIELDS, "malformed_date"
    )
    deduped_df = keep_first(
        cleaned_df, (*schemas.SALE_KEY, "malformed_date"), "bronze_id"
    )
    silver_df = add_silver_metadata(
        deduped_df if states is None else add_geography(deduped_df, states), run_time
    )
    month = when(col("malformed_date"), _MALFORMED).otherwise(col("ano_mes"))
    return silver_df.withColumn("ano_mes", month).drop("malformed_date")


def build_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    load_day: date | None,
    run_time: datetime,
    *,
    states: DataFrame | None = None,
    keep_extras: bool = False,
) -> int:
    """Overwrite silver with one load day's sales and return the number of rows written.

    If ``states`` is given, geography columns are added. With ``keep_extras``, undeclared JSON keys
    become columns. An empty day returns 0 and a day with a malformed date raises
    ``MalformedDates``. Both leave the existing table unchanged: dates are validated during
    cleaning, and the new rows are committed only if all of them pass.
    """
    day_df = filter_by_load_day(bronze, load_day)
    if not (record_count := day_df.count()):
        logger.warning("load day %s has no bronze rows", load_day)
        return 0

    def raise_if_malformed(path: str) -> None:
        if SharedPath(warehouse.spark, f"{path}/ano_mes={_MALFORMED}").exists():
            _validate_dates(day_df)

    silver_df = _build_unvalidated_silver_rows(
        repartition_if_small(day_df, record_count), run_time, states
    )
    if keep_extras:
        silver_df = add_extra_columns(silver_df, day_df)
    warehouse.replace(SILVER_TABLE, silver_df, raise_if_malformed)
    if states is not None:
        write_states(warehouse, states)
    rows_written = warehouse.read(SILVER_TABLE).count()
    logger.info("wrote %d silver rows from load day %s", rows_written, load_day)
    return rows_written


def extend_silver(warehouse: Warehouse, records: DataFrame, run_time: datetime) -> None:
    """Upsert additional bronze ``records`` from the snapshot that basic silver was built from.

    Only the new records are cleaned. The lowest ``bronze_id`` per sale key is kept, as in a full
    rebuild. A malformed date raises ``MalformedDates`` before anything is written.
    """
    with cached(_build_unvalidated_silver_rows(records, run_time, None)) as incoming_df:
        months = collect_distinct_periods(incoming_df, "ano_mes")
        if _MALFORMED in months:
            _validate_dates(records)
        existing_df = warehouse.read(SILVER_TABLE).filter(col("ano_mes").isin(months))
        with cached(
            filter_new_or_updated_rows(
                incoming_df, existing_df, schemas.SALE_KEY, col("bronze_id")
            )
        ) as upserts_df:
            warehouse.upsert(SILVER_TABLE, upserts_df, schemas.SALE_KEY)


def should_keep_extras(warehouse: Warehouse, table: Table, keep_extras: bool) -> bool:
    """Return True if ``keep_extras`` is set or the table has columns for undeclared keys."""
    version = warehouse.version_of(table)
    return keep_extras or bool(version and get_extra_fields(version.schema))


def ensure_cleaned_days(
    warehouse: Warehouse,
    table: Table,
    bronze: DataFrame | CleanedDays,
    keep_extras: bool,
) -> CleanedDays:
    """Validate and clean ``bronze`` for a single job, or return it as is if already cleaned."""
    if isinstance(bronze, CleanedDays):
        return bronze
    return _clean_days(bronze, should_keep_extras(warehouse, table, keep_extras))


def evolve_schema_for_extras(
    warehouse: Warehouse,
    table: Table,
    sales: DataFrame,
    bronze: DataFrame,
    keep_extras: bool,
) -> DataFrame:
    """Evolve the schemas of ``sales`` and the target table to preserve undeclared JSON keys.

    The table gains a column for each new key in ``bronze``. This applies when ``keep_extras`` is
    set or the table already has extra columns.
    """
    version = warehouse.version_of(table)
    target_schema = version.schema if version else sales.schema
    if not keep_extras and not get_extra_fields(target_schema):
        return sales
    evolved_df = add_extra_columns(sales, bronze, target_schema)
    warehouse.widen(
        table, StructType(list(get_extra_fields(evolved_df.schema).values()))
    )
    return evolved_df


def import_silver(warehouse: Warehouse, silver: DataFrame) -> None:
    """Overwrite silver with externally cleaned rows, leaving their values unchanged."""
    with_month_df = silver.withColumn("ano_mes", month_label("data_compra"))
    warehouse.replace(
        SILVER_TABLE,
        repartition_for_write(SILVER_TABLE, with_month_df, estimate_size_bytes(silver)),
    )


def upgrade_silver_to_geo(warehouse: Warehouse, states: DataFrame) -> None:
    """Add geography columns to the existing silver table in place.

    The schema is evolved first, then partitions with rows missing geography are rewritten. The
    table stays readable throughout. The upgrade is idempotent, and a rerun completes an interrupted
    one. Rows merged in the meantime keep their existing geography values.
    """
    geo_schema = StructType.fromDDL(schemas.GEOGRAPHY_SCHEMA)
    warehouse.widen(SILVER_TABLE, geo_schema)
    existing_df = warehouse.read(SILVER_TABLE)
    is_pending = isnull("regiao")
    if months := collect_distinct_periods(existing_df.filter(is_pending), "ano_mes"):
        affected_df = existing_df.filter(col("ano_mes").isin(months))
        enriched_df = add_geography(
            affected_df.filter(is_pending).drop(*geo_schema.names), states
        )
        replacement_df = enriched_df.to(existing_df.schema).union(
            affected_df.filter(~is_pending)
        )
        write_states(warehouse, states)
        warehouse.replace_partitions(SILVER_TABLE, replacement_df, list(zip(months)))


def backfill_silver(
    warehouse: Warehouse,
    bronze: DataFrame | CleanedDays,
    states: DataFrame,
    run_time: datetime,
    *,
    keep_extras: bool = False,
) -> list[date]:
    """Write a silver snapshot for each load day in ``bronze`` and return the rejected days.

    Days are cleaned independently in a single job. Reprocessing a day overwrites its partition, or
    empties it if the day is now rejected. For ``keep_extras``, see ``evolve_schema_for_extras``.
    """
    cleaned_days = ensure_cleaned_days(
        warehouse, SILVER_HISTORY_TABLE, bronze, keep_extras
    )
    rejected_days = sorted(cleaned_days.refusals)
    for load_day in rejected_days:
        logger.warning("load day %s: refused for malformed purchase dates", load_day)
    enriched_df = add_geography(cleaned_days.sales, states).withColumn(
        "processed_at", to_timestamp_ntz(run_time)
    )
    history_df = evolve_schema_for_extras(
        warehouse,
        SILVER_HISTORY_TABLE,
        enriched_df,
        cleaned_days.documents,
        keep_extras,
    )
    warehouse.replace_partitions(
        SILVER_HISTORY_TABLE, history_df, list(zip(cleaned_days.months))
    )
    warehouse.empty_partitions(SILVER_HISTORY_TABLE, rejected_days)
    return rejected_days
