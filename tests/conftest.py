"""Fixtures: a shared Spark session, the sample tables and a fresh warehouse per test."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from salesmart.operators import joins, partitions, ranking
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "salesmart-tests",
        {
            # Four cores, and two attempts per task so that tests can make the first one fail.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_edge_case_data_dir(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_data_dir(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.in_scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths on small inputs: no broadcasts, many partitions."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ranking, "_SHORT_LIST_ROWS", 0)
    monkeypatch.setattr(partitions, "_SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(partitions, "_FEW_ROWS_PER_CORE", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
