"""Bronze, silver and gold tables, stored as Parquet and registered in the Spark catalog."""

import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from salesmart.functions.names import column_named
from salesmart.literals import literal_table
from salesmart.operators.joins import broadcast_if_small, join_null_safe
from salesmart.operators.partitions import collect_distinct_periods, estimate_size_bytes
from salesmart.scratch import new_scratch_path
from salesmart.sources.files import SharedPath
from salesmart.sources.versions import TableFolder, Version

LAYERS = ("bronze", "silver", "gold")

# A collection of table partitions, each identified by its partition column values.
Partitions = Collection[Sequence[object]]

_COMPACTED_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Table:
    """A warehouse table, optionally partitioned by day, month, year or micro-batch."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()


def repartition_for_write(table: Table, df: DataFrame, size_bytes: int) -> DataFrame:
    """Rebalance by the partition columns when ``size_bytes`` is low, to avoid small files.

    Larger inputs already produce well-sized files, so they are not shuffled.
    """
    return (
        df.hint("rebalance", *table.partition_by)
        if size_bytes < _COMPACTED_BYTES
        else df
    )


class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>`` and registered as ``<prefix><layer>.<name>``.

    Storage is the source of truth. A table is re-registered on use if its catalog entry is stale
    or missing, as happens between applications with an in-memory catalog.
    Warehouses that share a catalog need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = str(SharedPath(spark, root))
        self.prefix = prefix
        self._registering = threading.RLock()
        for layer in LAYERS:
            if spark.catalog.databaseExists(prefix + layer):
                location = spark.catalog.getDatabase(prefix + layer).locationUri
                if location != f"{self.root}/{layer}":
                    raise ValueError(
                        f"{prefix}{layer} lies at {location}; choose another prefix"
                    )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in the shared scratch folder."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def name_of(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}.{table.name}"

    def _folder(self, table: Table) -> TableFolder:
        return TableFolder(self.spark, f"{self.root}/{table.layer}/{table.name}")

    def create_namespace(self, layer: str) -> str:
        """Create a layer's namespace if it does not exist, and return its name."""
        name = f"{self.prefix}{layer}"
        if not self.spark.catalog.databaseExists(name):
            sql_args = {"location": f"{self.root}/{layer}"}
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION :location", sql_args
            )
        return name

    def _register(self, table: Table, version: Version) -> None:
        """Register a version in the catalog under a staging name, then rename it once complete."""
        name = self.name_of(table)
        partition_columns = ", ".join(version.partition_by)
        staging_name = f"{name}_{uuid.uuid4().hex[:12]}"
        self.create_namespace(table.layer)
        self.spark.sql(
            f"CREATE TABLE {staging_name} ({version.schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + f"COMMENT 'version {version.number}' LOCATION :location",
            args={"location": version.path},
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(staging_name)
        with self._registering:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")

    def version_of(self, table: Table) -> Version | None:
        """Return the current version, registering it if needed, or None if the table is missing."""
        catalog = self.spark.catalog
        name = self.name_of(table)
        with self._registering:
            if version := self._folder(table).current():
                registered_version = (
                    catalog.tableExists(name) and catalog.getTable(name).description
                )
                if registered_version != f"version {version.number}":
                    self._register(table, version)
        return version

    def exists(self, table: Table) -> bool:
        """Return whether the table was declared or written by this or an earlier application."""
        return self._folder(table).current() is not None

    def register_all(self) -> None:
        """Register every stored table in the catalog."""
        for layer in LAYERS:
            for folder in SharedPath(self.spark, f"{self.root}/{layer}").entries():
                self.version_of(Table(layer, folder.name))

    def declare(self, table: Table, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.version_of(table):
            folder = self._folder(table)
            parsed_schema = StructType.fromDDL(schema)
            initial_version = folder.publish(
                None, folder.idle_path(None), parsed_schema, table.partition_by
            )
            self._register(table, initial_version)

    def widen(self, table: Table, schema: StructType) -> None:
        """Evolve the table's schema to accept the columns of ``schema``, if the table exists.

        Adding columns is metadata-only: existing rows read them as null. Only a type change
        rewrites the data.
        """
        if not (version := self.version_of(table)):
            return
        incoming_fields = {field.name: field for field in schema}
        fields = [incoming_fields.pop(field.name, field) for field in version.schema]
        if any(
            new.dataType != old.dataType for new, old in zip(fields, version.schema)
        ):
            cast_columns = [
                column_named(field.name).cast(field.dataType).alias(field.name)
                for field in fields
            ]
            merged_schema = StructType(
                [*fields, *incoming_fields.values()]
            ).toNullable()
            self.replace(
                table, self.read(table).select(*cast_columns).to(merged_schema)
            )
        elif incoming_fields:
            merged_schema = StructType([*version.schema, *incoming_fields.values()])
            new_version = self._folder(table).publish(
                version, version.path, merged_schema, table.partition_by
            )
            self._register(table, new_version)

    def read(self, table: Table, if_absent: str | None = None) -> DataFrame:
        """Read the table. If ``if_absent`` provides a schema, a missing table reads as empty."""
        with self._registering:
            version = self.version_of(table)
            if not version and if_absent is not None:
                return literal_table(self.spark, [], if_absent)
            df = self.spark.table(self.name_of(table))
        # Column metadata cannot be registered in the catalog through SQL, so reapply it on read.
        has_metadata = version and any(field.metadata for field in version.schema)
        return df.to(version.schema) if has_metadata else df

    def partition_values(self, table: Table) -> list[str]:
        """Return the sorted values of the single partition column without reading data files."""
        self.version_of(table)
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name_of(table)}"
        ).collect()
        return sorted(row.partition.split("=")[1] for row in partition_rows)

    def replace(
        self, table: Table, df: DataFrame, validate: Callable[[str], None] | None = None
    ) -> None:
        """Replace the table's data and schema, writing each row once.

        The previous version stays readable and survives any failure, so ``df`` may derive from it.
        ``validate`` receives the path of the new files and can raise to abort the commit.
        """
        folder = self._folder(table)
        current = self.version_of(table)
        path = folder.idle_path(current)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.partitionBy(*table.partition_by).parquet(path, mode="overwrite")
        if validate:
            validate(path)
        self._register(
            table, folder.publish(current, path, df.schema, table.partition_by)
        )

    def _write_into(self, table: Table, df: DataFrame, mode: str) -> None:
        version = self.version_of(table)
        writer = df.to(version.schema).write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*table.partition_by).parquet(version.path, mode=mode)

    def _register_partitions(self, table: Table, partitions: Partitions) -> None:
        """Register only the given partitions, avoiding full partition discovery."""
        specs = (
            map("{} = '{}'".format, table.partition_by, values) for values in partitions
        )
        partition_clauses = " ".join(f"PARTITION ({', '.join(spec)})" for spec in specs)
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partition_clauses}"
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Partitions | None = None
    ) -> Partitions:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Spark commits partitions only after the whole write succeeds, so ``df`` may derive from
        the table itself and a failed write changes nothing. Rows are aligned to the table's
        schema: missing columns become null and extra columns are dropped. Returns ``partitions``
        if provided, otherwise the partitions observed during the write.
        """
        if partitions is None:
            return self._replace_unnamed_partitions(table, df)
        if not self.exists(table):
            self.replace(table, df)
        elif partitions:
            self._write_into(table, df, "overwrite")
            self._register_partitions(table, partitions)
        return partitions

    def _replace_unnamed_partitions(self, table: Table, df: DataFrame) -> Partitions:
        """Overwrite partitions, observing their values on write so ``df`` is computed only once."""
        observation = Observation()
        df = df.observe(
            observation, collect_set(struct(*table.partition_by)).alias("into")
        )
        if not self.exists(table):
            self.replace(table, df)
            return observation.get["into"]
        self._write_into(table, df, "overwrite")
        if partitions := observation.get["into"]:
            self._register_partitions(table, partitions)
        return partitions

    def append(self, table: Table, df: DataFrame, partitions: Partitions) -> None:
        """Append rows to the given partitions of an existing table, aligning them to its schema."""
        if partitions:
            self._write_into(table, df, "append")
            self._register_partitions(table, partitions)

    def empty(self, table: Table) -> None:
        """Truncate the table if it exists, preserving its schema."""
        if self.exists(table):
            self.replace(table, self.read(table).limit(0))

    def empty_partitions(self, table: Table, values: Iterable[object]) -> None:
        """Truncate the given partitions, which ``replace_partitions`` cannot do."""
        (column,) = table.partition_by
        for value in values:
            empty_df = self.read(table).drop(column).limit(0)
            empty_df.write.parquet(
                f"{self.version_of(table).path}/{column}={value}", "overwrite"
            )
            self.spark.catalog.refreshTable(self.name_of(table))

    def upsert(self, table: Table, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates`` on ``keys``, rewriting only the affected partitions.

        The keys must determine the partition. ``updates`` is read up to three times, so it should
        be cached or materialized. If it is small enough to broadcast, the join does not shuffle
        the existing rows.
        """

        def merge_updates(target_df: DataFrame) -> DataFrame:
            # With variant columns present, Spark badly underestimates the size of a keys-only
            # projection, so check the size before selecting the keys.
            update_keys_df = broadcast_if_small(updates).select(*keys)
            unmatched_df = join_null_safe(target_df, update_keys_df, keys, "left_anti")
            merged_df = unmatched_df.union(updates.to(target_df.schema))
            return repartition_for_write(
                table, merged_df, estimate_size_bytes(target_df)
            )

        if not self.exists(table):
            self.replace(table, updates.hint("rebalance", *table.partition_by))
        elif not table.partition_by:
            self.replace(table, merge_updates(self.read(table)))
        elif affected_partitions := collect_distinct_periods(
            updates, table.partition_by[0]
        ):
            target_df = self.read(table).filter(
                col(table.partition_by[0]).isin(affected_partitions)
            )
            self.replace_partitions(
                table, merge_updates(target_df), list(zip(affected_partitions))
            )
