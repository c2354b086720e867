"""Atomic table replacement with a single write.

Each table alternates between two subfolders. New rows are written to the inactive one, and a
numbered commit file, written last, makes it current. A table therefore never uses more than twice
its size in storage, and the previous version stays readable if a write fails.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from salesmart.sources.files import SharedPath


class Version(NamedTuple):
    """The location, schema and partition columns of a table version's Parquet files."""

    number: int
    path: str
    schema: StructType
    partition_by: Sequence[str]


class TableFolder:
    """Versioned storage for one table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._subfolders = (f"{path}/a", f"{path}/b")

    def current(self) -> Version | None:
        """Return the latest fully committed version, or None if the table does not exist."""
        commit_files = {
            (int(commit_file.name), path): commit_file
            for path in self._subfolders
            for commit_file in SharedPath(self._spark, f"{path}/_versions").entries()
        }
        for number, path in sorted(commit_files, reverse=True):
            if metadata := commit_files[number, path].read_json():
                schema = StructType.fromJson(metadata["schema"])
                return Version(number, path, schema, metadata["partition_by"])
        return None

    def idle_path(self, current: Version | None) -> str:
        """Return the inactive subfolder, which is safe to overwrite."""
        return next(
            path for path in self._subfolders if not current or path != current.path
        )

    def publish(
        self,
        current: Version | None,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> Version:
        """Commit the files in the subfolder ``path`` as the next version after ``current``."""
        data_fields = [field for field in schema if field.name not in partition_by]
        stored_schema = StructType(
            [*data_fields, *(schema[name] for name in partition_by)]
        ).toNullable()
        version = Version(
            current.number + 1 if current else 1, path, stored_schema, partition_by
        )
        metadata = {"schema": stored_schema.jsonValue(), "partition_by": partition_by}
        SharedPath(self._spark, f"{path}/_versions/{version.number}").write_text(
            json.dumps(metadata)
        )
        return version
