"""Test streaming jobs with late, split, duplicate and replayed input, restarting per delivery."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from salesmart.plans.silver import SILVER_TABLE
from salesmart.sources.landing import LandingStream, land_payloads
from salesmart.streaming import snapshots
from tests.tables import (
    make_payload,
    make_payloads_df,
)


def simulate_crash_before_commit(warehouse) -> int:
    """Simulate a crash by deleting the latest checkpoint commit, and return its batch ID."""
    (commits_dir,) = Path(urlparse(warehouse.root).path).glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for commit_file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        commit_file.unlink(missing_ok=True)
    return last_batch_id


@pytest.mark.parametrize("stray", ["part-0.parquet", "2024-03-01/1.json"])
def test_unexpected_file_in_landing_directory_raises(spark, warehouse, tmp_path, stray):
    land_payloads(make_payloads_df(spark, [make_payload(1, [1])]), str(tmp_path))
    existing_stream = LandingStream(spark, str(tmp_path))
    (tmp_path / stray).write_text("[1]")
    with pytest.raises(ValueError, match=stray):
        LandingStream(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException, match=f"holds only .*{stray}"):
        snapshots.keep_bronze_loaded(warehouse, existing_stream).awaitTermination()
