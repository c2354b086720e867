"""JDBC access to the relational database that serves the dashboards."""

import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from salesmart.scratch import new_scratch_path
from salesmart.session import is_local_mode
from salesmart.sources.files import SharedPath

logger = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.salesmart.jdbc."
_BATCH_SIZE = 1000
_MAX_WRITE_ATTEMPTS = 3
_STAGING_SUFFIX = "_staging"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    At most ``connections`` tasks access the database concurrently, regardless of cluster size.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.salesmart.jdbc.*``, or None without a URL."""
        options = {
            name.removeprefix(_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        schema = options.pop("schema", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, schema, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for trying out the jobs in local mode."""
        if not is_local_mode(spark):
            raise ValueError(
                f"set {_SETTINGS_PREFIX}url to a database that executors can reach"
            )
        folder = SharedPath(spark, new_scratch_path(spark, "database"))
        scheme, _, local_path, *_ = urlparse(str(folder))
        if scheme != "file":
            raise ValueError(
                f"set {_SETTINGS_PREFIX}url; no database can be embedded at {folder}"
            )
        folder.make_folder()
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{local_path}/derby.log")
        return cls(f"jdbc:derby:{local_path}/sales;create=true")

    @classmethod
    def named_or_embedded(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to an embedded one."""
        return cls.from_session(spark) or cls.embedded(spark)

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"fetchsize": _BATCH_SIZE, "preferTimestampNTZ": True}
        return spark.read.format("jdbc").options(
            **{**defaults, **self.options}, url=self.url
        )

    def _ask(self, spark: SparkSession, select_list: str, table: str) -> Row:
        query = f"SELECT {select_list} FROM {self._qualified(table)}"
        return self._reader(spark).option("query", query).load().first()

    def summarize(
        self, spark: SparkSession, table: str, key: str, aggregates: Sequence[str]
    ) -> DataFrame:
        """Compute SQL ``aggregates`` grouped by ``key``, pushing the query down to the database."""
        columns = ", ".join(
            f"{expr} AS figure_{i}" for i, expr in enumerate(aggregates)
        )
        query = (
            f'SELECT "{key}", {columns} FROM {self._qualified(table)} GROUP BY "{key}"'
        )
        return self._reader(spark).option("query", query).load()

    def fill(self, table: str, df: DataFrame) -> int:
        """Overwrite a table that has no concurrent readers and return the row count.

        Each task commits independently, so retrying one that already committed writes duplicates.
        The stored row count is checked after each write, and a mismatch triggers a rewrite.
        """
        expected_count = df.count()
        options = {
            "batchsize": _BATCH_SIZE,
            **self.options,
            "numPartitions": self.connections,
        }
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer = df.write.format("jdbc").mode("overwrite")
            writer.options(
                **options, url=self.url, dbtable=self._qualified(table)
            ).save()
            (stored_count,) = self._ask(df.sparkSession, "COUNT(*) AS stored", table)
            if stored_count == expected_count:
                return expected_count
            logger.warning(
                "%s holds %d rows instead of %d", table, stored_count, expected_count
            )
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were written to it"
        )

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _holds(self, statement: JavaObject, table: str) -> bool:
        try:
            statement.executeQuery(
                f"SELECT 1 FROM {self._qualified(table)} WHERE 1 = 0"
            ).close()
        except Py4JJavaError:
            return False
        return True

    def _swap_in(self, spark: SparkSession, tables: Collection[str]) -> None:
        """Replace each of ``tables`` with its staging table, all in a single transaction."""
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with closing(self._connect(spark)) as connection:
            statement = connection.createStatement()
            existing_tables = [
                table for table in tables if self._holds(statement, table)
            ]
            connection.setAutoCommit(False)
            try:
                for table in existing_tables:
                    statement.execute(f"DROP TABLE {self._qualified(table)}")
                for table in tables:
                    statement.execute(
                        rename_sql.format(
                            self._qualified(table + _STAGING_SUFFIX), table
                        )
                    )
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def replace_all(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        """Replace the data and schemas of ``tables`` together and return their row counts.

        All data is written to staging tables first. With transactional DDL, as in PostgreSQL, the
        swap is atomic: readers see either all old tables or all new ones, even after a failure.
        """
        counts = {
            table: self.fill(table + _STAGING_SUFFIX, df)
            for table, df in tables.items()
        }
        if counts:
            self._swap_in(spark, counts)
        return counts

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace a single table using ``replace_all`` and return its row count."""
        return self.replace_all(df.sparkSession, {table: df})[table]

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_on: str | None = None,
        where: str = "1 = 1",
    ) -> DataFrame:
        """Read the rows that match the SQL predicate ``where``.

        Set ``split_on`` to an integer column to read range partitions in parallel.
        """
        filtered_table = f"{table} WHERE {where}"
        subquery = f"(SELECT * FROM {self._qualified(filtered_table)}) selected"
        reader = self._reader(spark).option("dbtable", subquery)
        if split_on:
            bounds = f'MIN("{split_on}") AS low, MAX("{split_on}") AS high'
            low, high = self._ask(spark, bounds, filtered_table)
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_on, numPartitions=self.connections
                )
                reader = reader.options(lowerBound=low, upperBound=high)
        return reader.load()
