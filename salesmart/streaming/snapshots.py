"""Maintain the bronze, silver and gold layers from a stream of landed files.

Snapshots are not append-only: one may span micro-batches, be superseded by a newer one, or be
invalidated by a late bad file. Each batch's new files are therefore validated once and added to an
inbox table, and per-snapshot statistics determine which snapshot each load day should hold. While
that snapshot only gains files, just the new ones are parsed and cleaned. When a different snapshot
is selected, the day is reloaded from the inbox.
"""

import json
import logging
from collections.abc import Callable
from datetime import date
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import utc_now, to_timestamp_ntz
from salesmart.operators import payloads
from salesmart.operators.joins import filter_new_or_updated_rows
from salesmart.operators.marts import compute_monthly_subtotals
from salesmart.operators.partitions import collect_distinct_periods
from salesmart.plans.bronze import (
    BRONZE,
    create_layers,
    pick_snapshots,
    report_refusals,
    store_snapshots,
)
from salesmart.plans.gold import SALES_MARTS, build_gold
from salesmart.plans.silver import (
    SILVER_TABLE,
    MalformedDates,
    build_silver,
    extend_silver,
    filter_by_load_day,
)
from salesmart.session import cached, run_concurrently
from salesmart.sources.files import SharedPath
from salesmart.sources.landing import LandingStream
from salesmart.sources.warehouse import Table, Warehouse
from salesmart.streaming.streams import UNTIL_CAUGHT_UP, Trigger, start_job

logger = logging.getLogger(__name__)

INBOX_TABLE = Table(
    "bronze", "arquivos_recebidos", partition_by=("data_particao", "lote")
)
SNAPSHOT_STATS_TABLE = Table(
    "bronze", "snapshots_por_lote", partition_by=("data_particao", "lote")
)


class _Changes(NamedTuple):
    """The load days that a batch overwrote or truncated (``reloaded``) or appended to (``grown``).

    ``earlier_files`` holds the bronze file paths of the ``grown`` days before the append.
    """

    batch_id: int
    is_replay: bool
    reloaded: list[date]
    grown: list[date]
    earlier_files: set[str]


def _write_new_files_to_inbox(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Write files not seen in earlier batches to the inbox and return their load days."""

    def validate_and_write(new_files_df: DataFrame) -> list[date]:
        checked_df = payloads.check_files(new_files_df).withColumn(
            "lote", lit(batch_id)
        )
        return sorted(
            day for day, _ in warehouse.replace_partitions(INBOX_TABLE, checked_df)
        )

    if not warehouse.exists(INBOX_TABLE):
        return validate_and_write(batch_df)
    with cached(batch_df):
        in_prior_batches = col("data_particao").isin(
            collect_distinct_periods(batch_df)
        ) & (col("lote") < batch_id)
        dedup_keys = (*payloads.SNAPSHOT_KEY, "payload_id")
        return validate_and_write(
            filter_new_or_updated_rows(
                batch_df,
                warehouse.read(INBOX_TABLE).filter(in_prior_batches),
                dedup_keys,
            )
        )


def _has_snapshot_changed(previous: Row | None, current: Row) -> bool:
    return previous is None or (previous.fetched_at, previous.files) != (
        current.fetched_at,
        current.files,
    )


def _is_append_only(previous: Row | None, current: Row) -> bool:
    return (
        previous is not None
        and previous.fetched_at == current.fetched_at
        and current.fixed_ids
    )


def _append_new_records(
    warehouse: Warehouse, changes: _Changes, new_records_df: DataFrame
) -> None:
    """Append new snapshot records to bronze, deduplicating against stored files only on replay."""
    records_df = new_records_df.withColumn(
        "ingestion_time", to_timestamp_ntz(utc_now())
    )
    if changes.is_replay:
        existing_df = warehouse.read(BRONZE).filter(
            col("data_particao").isin(changes.grown)
        )
        records_df = records_df.join(
            existing_df.filter("posicao = 0"), payloads.FILE_KEY, "left_anti"
        )
    warehouse.append(BRONZE, records_df, list(zip(changes.grown)))


def _read_appended_records(
    warehouse: Warehouse, changes: _Changes, day: date
) -> DataFrame:
    """Read the records that a batch appended to a load day, opening only the files it wrote."""
    records_df = filter_by_load_day(warehouse.read(BRONZE), day)
    new_paths = sorted(set(records_df.inputFiles()) - changes.earlier_files)
    return records_df.filter(
        col("_metadata.file_name").isin([basename(path) for path in new_paths])
    )


def _load_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> _Changes:
    """Apply one micro-batch of files to bronze and return the changes.

    Changes are derived from the snapshot statistics alone. A batch replayed after it may have
    modified bronze reuses the files from its first attempt, so it produces the same result.
    """
    in_current_batch = col("lote") == batch_id
    is_replay = (
        not warehouse.read(SNAPSHOT_STATS_TABLE, if_absent="lote INT")
        .filter(in_current_batch)
        .isEmpty()
    )
    if is_replay:
        load_days = collect_distinct_periods(
            warehouse.read(INBOX_TABLE).filter(in_current_batch)
        )
    else:
        load_days = _write_new_files_to_inbox(warehouse, batch_df, batch_id)
    in_load_days = col("data_particao").isin(load_days)
    inbox_df = warehouse.read(INBOX_TABLE).filter(in_load_days)
    new_files_df = payloads.list_files(inbox_df.filter(in_current_batch))
    batch_stats_df = payloads.summarize_snapshots(new_files_df).withColumn(
        "lote", lit(batch_id)
    )
    warehouse.replace_partitions(
        SNAPSHOT_STATS_TABLE, batch_stats_df, [(day, batch_id) for day in load_days]
    )

    # With one row per snapshot and batch, a single shuffle by day serves both aggregations
    # in snapshot selection.
    stats_df = (
        warehouse.read(SNAPSHOT_STATS_TABLE)
        .filter(in_load_days)
        .repartition("data_particao")
    )
    summaries = map(
        payloads.combine_summaries, [stats_df.filter(~in_current_batch), stats_df]
    )
    (previous, _), (current, rejected) = run_concurrently(
        warehouse.spark, pick_snapshots, summaries
    )
    report_refusals(rejected)
    changed_days = [
        day for day in current if _has_snapshot_changed(previous.get(day), current[day])
    ]
    to_append = {
        day: current[day]
        for day in changed_days
        if _is_append_only(previous.get(day), current[day])
    }
    to_overwrite = {day: current[day] for day in changed_days if day not in to_append}
    to_truncate = [day for day in previous if day not in current]

    new_records_df = payloads.snapshot_records(
        inbox_df.filter(in_current_batch), new_files_df, list(to_append.values())
    )
    existing_paths = (
        warehouse.read(BRONZE)
        .filter(col("data_particao").isin(*to_append))
        .inputFiles()
    )
    changes = _Changes(
        batch_id,
        is_replay,
        [*to_overwrite, *to_truncate],
        [*to_append],
        set(existing_paths),
    )
    _append_new_records(warehouse, changes, new_records_df)
    store_snapshots(
        warehouse,
        inbox_df,
        payloads.list_files(inbox_df),
        [*to_overwrite.values()],
        utc_now(),
    )
    warehouse.empty_partitions(BRONZE, to_truncate)
    return changes


class _GoldRefresher:
    """Refreshes silver and the sales marts from the latest load day that passes date validation.

    A checkpoint records the day loaded in silver and the newer days that failed validation. Silver
    is rebuilt unless the checkpoint matches both the previous batch and the current silver version.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._memory = SharedPath(
            warehouse.spark, f"{warehouse.root}/_followed_day.json"
        )

    def _moment(self, batch_id: int) -> list:
        silver_version = self._warehouse.version_of(SILVER_TABLE)
        return [batch_id, silver_version and silver_version.number]

    def follow(self, changes: _Changes) -> None:
        checkpoint = self._memory.read_json() or {}
        if changes.is_replay or checkpoint.get("moment") != self._moment(
            changes.batch_id - 1
        ):
            checkpoint = {"held": None, "failed": []}
        reloaded_days = set(map(str, changes.reloaded))
        failed_days = set(checkpoint["failed"]) - reloaded_days
        silver_day = self._update(
            changes,
            None if checkpoint["held"] in reloaded_days else checkpoint["held"],
            failed_days,
        )
        new_checkpoint = {
            "moment": self._moment(changes.batch_id),
            "held": silver_day,
            "failed": sorted(failed_days),
        }
        self._memory.write_text(json.dumps(new_checkpoint))

    def _update(
        self, changes: _Changes, silver_day: str | None, failed_days: set[str]
    ) -> str | None:
        """Refresh silver and the marts as needed, and return the day now loaded in silver.

        Days that fail date validation are added to ``failed_days`` in place.
        """
        warehouse, run_time = self._warehouse, utc_now()
        for partition in sorted(
            set(warehouse.partition_values(BRONZE)) - failed_days, reverse=True
        ):
            day = date.fromisoformat(partition)
            if partition == silver_day and day not in changes.grown:
                return partition
            try:
                if partition == silver_day:
                    extend_silver(
                        warehouse,
                        _read_appended_records(warehouse, changes, day),
                        run_time,
                    )
                elif not build_silver(warehouse, warehouse.read(BRONZE), day, run_time):
                    continue
            except MalformedDates as error:
                logger.warning("falling back to an earlier day: %s", error)
                failed_days.add(partition)
                continue
            silver_df = warehouse.read(SILVER_TABLE)
            with cached(compute_monthly_subtotals(silver_df)) as subtotals_df:
                build_gold(
                    warehouse, silver_df, SALES_MARTS, run_time, subtotals=subtotals_df
                )
            return partition
        if changes.reloaded or changes.grown:
            for table in (SILVER_TABLE, *(mart.table for mart in SALES_MARTS)):
                warehouse.empty(table)
        return None


def _start_snapshot_stream(
    warehouse: Warehouse,
    source: DataFrame | LandingStream,
    trigger: Trigger,
    on_batch_loaded: Callable[[_Changes], None] | None = None,
) -> StreamingQuery:
    create_layers(warehouse)
    is_landing = isinstance(source, LandingStream)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.union(source.empty_files()) if is_landing else batch_df
        changes = _load_batch(warehouse, files_df, batch_id)
        if on_batch_loaded:
            on_batch_loaded(changes)

    return start_job(
        warehouse,
        INBOX_TABLE.name,
        source.files if is_landing else source,
        process_batch,
        trigger,
    )


def keep_bronze_loaded(
    warehouse: Warehouse,
    files: DataFrame | LandingStream,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a stream that syncs each bronze load day with its latest accepted snapshot.

    ``files`` is a streaming DataFrame with one row per file delivery, or a ``LandingStream``.
    """
    return _start_snapshot_stream(warehouse, files, trigger)


def keep_gold_fresh(
    warehouse: Warehouse,
    files: DataFrame | LandingStream,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Load bronze like ``keep_bronze_loaded``, and also refresh silver and the four sales marts.

    They reflect the latest valid load day, so late files for older days do not roll gold back.
    If the only valid snapshot is invalidated, silver and the marts are truncated.
    """
    return _start_snapshot_stream(
        warehouse, files, trigger, _GoldRefresher(warehouse).follow
    )
