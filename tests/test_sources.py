"""Tests for the warehouse, scratch storage and the database connection."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from salesmart.literals import literal_table
from salesmart.scratch import materialize, new_scratch_path
from salesmart.session import clone_session, using_settings
from salesmart.sources.database import Database
from salesmart.sources.files import SharedPath
from salesmart.sources.warehouse import Table, Warehouse

YEARLY_TABLE = Table("gold", "by_year", partition_by=("year",))


def make_yearly_df(spark, *rows):
    return literal_table(spark, rows, "name STRING, amount INT, year INT")


def test_upsert_matches_null_keys_and_preserves_unmatched_rows(spark, warehouse):
    for table in (YEARLY_TABLE, Table("gold", "whole")):
        warehouse.upsert(
            table,
            make_yearly_df(spark, (None, 1, 2023), ("a", 1, 2023), ("b", 1, 2024)),
            ["name"],
        )
        warehouse.upsert(
            table, make_yearly_df(spark, (None, 2, 2023), ("c", 2, 2025)), ["name"]
        )
        stored = warehouse.read(table).orderBy("name").drop("year").collect()
        assert stored == [(None, 2), ("a", 1), ("b", 1), ("c", 2)]


@pytest.mark.parametrize("write", [Warehouse.replace_partitions, Warehouse.replace])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace(YEARLY_TABLE, make_yearly_df(spark, ("a", 1, 2023)))
    failing_df = spark.range(2).selectExpr(
        "if(id = 1, raise_error('lost'), 'b') AS name", "2 AS amount", "2023 AS year"
    )
    with pytest.raises(PySparkException, match="lost"):
        write(warehouse, YEARLY_TABLE, failing_df)
    assert warehouse.read(YEARLY_TABLE).collect() == [("a", 1, 2023)]


def test_repeated_replace_writes_rows_once_and_retains_two_versions(spark, warehouse):
    scratch_dir = Path(urlparse(warehouse.root).path).parent
    files_before = set(scratch_dir.rglob("*.parquet"))
    warehouse.replace(YEARLY_TABLE, make_yearly_df(spark, ("a", 0, 2023)))
    for _ in range(10):
        incremented_df = warehouse.read(YEARLY_TABLE).selectExpr(
            "amount + 1 AS amount", "year"
        )
        warehouse.replace(YEARLY_TABLE, incremented_df)
    assert warehouse.read(YEARLY_TABLE).collect() == [(10, 2023)]
    assert len(set(scratch_dir.rglob("*.parquet")) - files_before) == 2


def test_replace_is_atomic_when_commit_is_interrupted(spark, warehouse, monkeypatch):
    def fail_after_partial_write(file, text):
        monkeypatch.undo()
        file.write_text(text[:20])
        raise OSError("lost")

    def fail_catalog_registration(*_):
        monkeypatch.undo()
        raise OSError("lost")

    warehouse.replace(YEARLY_TABLE, make_yearly_df(spark, ("old", 1, 2023)))
    for fault, expected_name in (
        ((SharedPath, "write_text", fail_after_partial_write), "old"),
        ((Warehouse, "_register", fail_catalog_registration), "new"),
    ):
        monkeypatch.setattr(*fault)
        with pytest.raises(OSError, match="lost"):
            warehouse.replace(YEARLY_TABLE, make_yearly_df(spark, ("new", 1, 2024)))
        assert [row.name for row in warehouse.read(YEARLY_TABLE).collect()] == [
            expected_name
        ]


def test_write_registers_only_affected_partitions(spark, warehouse, monkeypatch):
    warehouse.replace(YEARLY_TABLE, make_yearly_df(spark, ("a", 1, 2023)))
    monkeypatch.delattr(type(spark.catalog), "recoverPartitions")
    warehouse.replace_partitions(YEARLY_TABLE, make_yearly_df(spark, ("b", 1, 2024)))
    warehouse.append(
        YEARLY_TABLE,
        make_yearly_df(spark, ("c", 1, 2024), ("d", 1, 2025)),
        [(2024,), (2025,)],
    )
    assert sorted(row.name for row in warehouse.read(YEARLY_TABLE).collect()) == list(
        "abcd"
    )


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "a warehouse's folder")
    Warehouse(spark, root, "first_").replace(
        YEARLY_TABLE, make_yearly_df(spark, ("a", 1, 2023))
    )
    reopened_warehouse = Warehouse(spark, root, "second_")
    assert reopened_warehouse.read(YEARLY_TABLE).collect() == [("a", 1, 2023)]
    assert not reopened_warehouse.exists(Table("gold", "never_written"))
    Warehouse(spark, root, "third_").register_all()
    assert spark.sql("SELECT year FROM third_gold.by_year").collect() == [(2023,)]


def test_warehouse_rejects_duplicate_prefix(spark, warehouse, tmp_path):
    warehouse.replace(YEARLY_TABLE, make_yearly_df(spark, ("a", 1, 2023)))
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")
    with pytest.raises(ValueError, match="spark.salesmart.jdbc.url"):
        Database.embedded(cluster_session)


def test_database_reads_session_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy values for this test.
    settings = {
        "url": "jdbc:postgresql://example.invalid/bi",
        "password": "made-up",
        "schema": "gold",
    }
    assert Database.from_session(spark) is None
    with using_settings(
        spark, {f"spark.salesmart.jdbc.{k}": v for k, v in settings.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database(settings["url"], {"password": "made-up"}, "gold")
    assert "made-up" not in repr(database)


def test_database_replace_overwrites_data_and_schema(spark):
    database = Database.embedded(spark)
    database.replace("numbers", make_yearly_df(spark, ("a", 1, 2023)))
    assert database.replace("numbers", spark.range(100)) == 100
    numbers = database.read(spark, "numbers", split_on="id")
    assert sorted(numbers.collect()) == [(number,) for number in range(100)]
    assert (
        numbers.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )


def test_database_replace_reloads_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = Database.embedded(spark)
    df = spark.range(5)
    original_query = Database._ask

    def query_after_duplicate_write(*args):
        monkeypatch.undo()
        df.write.jdbc(database.url, args[-1], mode="append")
        return original_query(*args)

    monkeypatch.setattr(Database, "_ask", query_after_duplicate_write)
    database.replace("numbers", df)
    assert database.read(spark, "numbers").count() == 5


def test_database_replace_all_is_atomic(spark):
    database = Database.embedded(spark)
    database.replace_all(
        spark, {"first_one": spark.range(1), "second_one": spark.range(2)}
    )
    failing_df = spark.range(3000).selectExpr(
        "if(id = 2999, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException, match="lost"):
        database.replace_all(
            spark, {"first_one": spark.range(9), "second_one": failing_df}
        )
    with pytest.raises(Py4JJavaError, match="NEVER_FILLED"):
        database._swap_in(spark, ["first_one", "never_filled"])
    assert [
        database.read(spark, name).count() for name in ("first_one", "second_one")
    ] == [1, 2]


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    with using_settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(clone_session(session), "rows").startswith(f"{tmp_path}/")
