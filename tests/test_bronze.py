"""Tests for landing file validation, snapshot selection and loading. All payloads are synthetic."""

import json

import pytest
from salesmart.plans import queries
from salesmart.sources.landing import land_payloads, read_landing_folder
from tests.tables import (
    DAY_2,
    make_payload,
    make_payloads_df,
)


def test_landed_files_contain_exact_body_and_round_trip(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    successful = [
        make_payload(-1, '[\r\n"ação 🎁"\r\n]'),
        make_payload(2, ""),
        make_payload(3, "[1]", DAY_2),
    ]
    failed = [make_payload(4, "[1]", status=500), make_payload(5, None)]
    assert (
        land_payloads(
            make_payloads_df(spark, successful * 2 + failed), str(landing_dir)
        )
        == 3
    )
    file_contents = {
        path.name: path.read_bytes().decode()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }
    assert file_contents == {
        f"{payload['payload_id']}.json": payload["body"] for payload in successful
    }

    rows = read_landing_folder(spark, str(landing_dir)).orderBy("payload_id").collect()
    assert [
        payload | row.asDict() for payload, row in zip(successful, rows, strict=True)
    ] == successful
    partition_df = read_landing_folder(spark, str(landing_dir), DAY_2)
    assert [row.payload_id for row in partition_df.collect()] == [3]


def test_missing_landing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing_folder(spark, str(tmp_path / "mistyped"))
