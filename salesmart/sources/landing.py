"""Read and write the landing folder, which holds one JSON file per feed response.

Files are stored at ``<folder>/<load day>/<fetch start time>/<payload id>.json``, for example
``2024-03-07/20240307T094752.000000/17.json``. A file must be fully written before it gets that name.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    ifnull,
    lit,
    raise_error,
    struct,
    to_csv,
    when,
)

from salesmart.literals import literal_table
from salesmart.operators.payloads import (
    SNAPSHOT_KEY,
    check_files,
    split_arrays,
    was_served,
)
from salesmart.scratch import materialize
from salesmart.session import clone_session, register_module_by_value
from salesmart.sources.files import SharedPath

register_module_by_value(__name__)

_FETCH_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_LANDING_PATH_PATTERN = r"/\d{4}-\d\d-\d\d/\d{8}T\d{6}\.\d{1,6}/-?\d+\.json$"
_INVALID_PATH_MESSAGE = (
    "a landing folder holds only <day>/<fetch>/<number>.json, but there is "
)
_JSON_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Spark runs tasks to list every file in a batch again and return its status and block locations.
# On a mounted disk, listing on the driver costs less than that, and data locality does not apply.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def land_payloads(
    payloads: DataFrame, folder: str, *, mark_failures: bool = False
) -> int:
    """Write one file per successful payload, deduplicated by ID, and return the file count.

    With ``mark_failures``, each failed payload writes an empty file so its snapshot is rejected.

    Spark's built-in writers choose the file names and append a newline to each row, so tasks
    write the files directly. Each file is renamed into place only once complete, and a retried
    task writes the same bytes to the same path.
    """
    landing_path = SharedPath(payloads.sparkSession, folder)
    landing_path.make_folder()
    landing_uri = str(landing_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(landing_uri)
        for batch in batches:
            for snapshot in batch["snapshot"].unique().to_pylist():
                filesystem.create_dir(f"{root}/{snapshot}")
            for snapshot, payload_id, body in zip(*batch.columns):
                temp_path = f"{root}/{snapshot}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{snapshot}/{payload_id}.json")
            yield batch.select(["payload_id"])

    fetch_timestamp = to_csv(
        struct("fetched_at"), {"timestampNTZFormat": _FETCH_TIMESTAMP_FORMAT}
    )
    content = ifnull(
        when(was_served(), col("body")), lit("" if mark_failures else None)
    )
    return (
        payloads.withColumn("body", content)
        .filter("body IS NOT NULL")
        .dropDuplicates(["payload_id"])
        .select(
            concat_ws("/", "data_particao", fetch_timestamp).alias("snapshot"),
            "payload_id",
            "body",
        )
        .mapInArrow(write_files, "payload_id BIGINT")
        .count()
    )


def _list_skipped_files(
    folder_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.string(), "in_place": pa.bool_()})
    for day_uri in (
        uri for batch in folder_batches for uri in batch["folder"].to_pylist()
    ):
        filesystem, day_path = _resolve_filesystem(day_uri)
        entries = [filesystem.get_file_info(day_path)]
        skipped_files = []
        if not entries[0].is_file:
            entries = filesystem.get_file_info(
                fs.FileSelector(day_path, recursive=True)
            )
        for entry in entries:
            rel_path = entry.path.removeprefix(day_path.rpartition("/")[0])
            is_valid_path = bool(re.match(_LANDING_PATH_PATTERN, rel_path))
            is_hidden = re.search("/[._]", rel_path)
            if entry.is_file and not is_hidden and not (is_valid_path and entry.size):
                skipped_files.append({"path": entry.path, "in_place": is_valid_path})
        yield pa.RecordBatch.from_pylist(skipped_files, schema)


def _find_skipped_files(spark: SparkSession, day_folders: Sequence[str]) -> DataFrame:
    """Find files Spark's file source skips: empty files and invalid paths (``in_place`` false)."""
    folders_df = literal_table(spark, zip(day_folders), "folder STRING")
    return folders_df.mapInArrow(
        _list_skipped_files, "path STRING, in_place BOOLEAN"
    ).withColumn("content", lit(b""))


def _list_day_folders(
    spark: SparkSession, folder: str, load_day: date | None = None
) -> list[str]:
    landing_path = SharedPath(spark, folder)
    if not landing_path.exists():
        raise FileNotFoundError(f"there is no landing folder at {landing_path}")
    return [
        str(day)
        for day in landing_path.entries()
        if load_day is None or day.name == str(load_day)
    ]


def _files_to_payloads(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "CAST(replace(split_part(path, '/', -1), '.json') AS BIGINT) AS payload_id",
        "CAST(split_part(path, '/', -3) AS DATE) AS data_particao",
        f'to_timestamp_ntz(split_part(path, "/", -2), "{_FETCH_TIMESTAMP_FORMAT}") AS fetched_at',
        "200 AS http_status",
        "CAST(content AS STRING) AS body",
    )


def _create_small_files_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session with settings tuned for many small files.

    With Spark's defaults, each read task gets only 32 files and each listing task only one.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    return clone_session(spark, {**settings, **(overrides or {})})


def read_landing_folder(
    spark: SparkSession, folder: str, load_day: date | None = None
) -> DataFrame:
    """Read the landed files for one load day, or all days, as payloads for the bronze load."""
    day_folders = _list_day_folders(spark, folder, load_day)
    non_empty_df = spark.read.load(day_folders, "binaryFile", **_JSON_READ_OPTIONS)
    return _files_to_payloads(non_empty_df).union(
        _files_to_payloads(_find_skipped_files(spark, day_folders).filter("in_place"))
    )


def read_landed_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records of valid files, and the invalid files with their validation status.

    Covers all snapshots. Opening many small files dominates the cost, so both share one scan.
    """
    checked_df = materialize(
        check_files(read_landing_folder(_create_small_files_session(spark), folder)),
        "landed",
    )
    lineage_columns = (*SNAPSHOT_KEY, "payload_id")
    records_df = split_arrays(
        checked_df.filter("veredito = 'ok'").select(*lineage_columns, "body")
    )
    return records_df, checked_df.filter("veredito != 'ok'").select(
        *lineage_columns, "veredito"
    )


class LandingStream:
    """Streaming source for the ``files`` in a landing folder, regardless of modification time.

    An empty file triggers a micro-batch but produces no row, so jobs union ``empty_files`` into
    each batch. Like Spark's file source, this lists the whole folder, so archive old days. A file
    with an unexpected type or path raises ``ValueError`` on construction, or fails the next batch.

    On remote storage, tasks send the status of each file in a batch to the driver;
    ``files_per_batch`` limits that overhead.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 1000):
        self._folder = folder
        if (
            unexpected_file := _find_skipped_files(
                spark, _list_day_folders(spark, folder)
            )
            .filter("NOT in_place")
            .first()
        ):
            raise ValueError(_INVALID_PATH_MESSAGE + unexpected_file.path)
        is_mounted = str(SharedPath(spark, folder)).startswith("file:")
        session = _create_small_files_session(
            spark, _DRIVER_LISTING_SETTINGS if is_mounted else None
        )
        reader = session.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
            **_JSON_READ_OPTIONS,
        }
        matching_files_df = reader.load(folder, **options).filter(
            col("path").rlike(_LANDING_PATH_PATTERN)
        )
        self.files = _files_to_payloads(matching_files_df)

    def empty_files(self) -> DataFrame:
        """Return all zero-byte files landed so far, with the same schema as ``files``."""
        spark = self.files.sparkSession
        invalid_path_error = raise_error(concat(lit(_INVALID_PATH_MESSAGE), "path"))
        skipped_df = _find_skipped_files(spark, _list_day_folders(spark, self._folder))
        return _files_to_payloads(
            skipped_df.filter(when(col("in_place"), True).otherwise(invalid_path_error))
        )
