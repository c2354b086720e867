"""Tests for k-d tree sharding."""

import itertools
import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import lit

from salesmart.literals import literal_table
from salesmart.llm import queries
from salesmart.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf, read_sample_rows


def table(spark, rows):
    return literal_table(
        spark, rows, "doc_id LONG, text STRING, source STRING, year INT"
    )


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_sample_is_split_into_balanced_shards(spark, large_dir):
    result = queries.document_shards(spark, large_dir)
    rows = result.collect()
    encoded = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(large_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected) and not uses_python_udf(
        result
    )
    sizes = {
        n: sum(row.size for row in shard_rows)
        for n, shard_rows in group_by_shard(rows).items()
    }
    mean_shard_size = sum(sizes.values()) / 24
    max_row_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(24))
    assert all(abs(size - mean_shard_size) <= max_row_size for size in sizes.values())


def test_splits_widest_dimension_at_byte_weighted_median(spark):
    rows = [
        (n, "x" * (292 if n < 100 else 92), "the only one", 2000 + n)
        for n in range(400)
    ]
    assigned_df = assign_shards(
        table(spark, rows), ["source", "year"], target_bytes=15_000
    )
    shards = group_by_shard(assigned_df.collect())
    shard_doc_ids = [
        sorted(row.doc_id for row in shards[n]) for n in range(len(shards))
    ]
    assert shard_doc_ids == [
        list(range(*bounds)) for bounds in itertools.pairwise([0, 50, 100, 250, 400])
    ]


def test_skewed_source_shards_evenly_regardless_of_order_and_partitioning(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [(n, "the same", "hot", 2000) for n in range(1200)]
    rows += [
        (-n, "x" * rng.randrange(30), rng.choice(["a", "z", None]), n)
        for n in range(1, 800)
    ]
    assigned = assign_shards(table(spark, rows), ["source", "year"], shards=5).collect()
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(assigned).values()
    ]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 2 * 38
    shuffled_df = assign_shards(
        table(spark, rows[::-1]).repartition(7), ["source", "year"], shards=5
    )
    assert sorted(shuffled_df.collect()) == sorted(assigned)


def test_write_shards_preserves_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", "b", 1)
    ] * 3
    conflicting_cols = {
        name: lit("in the way") for name in ("size", "id", "shard", "node", "row")
    }
    path = str(tmp_path / "shards")
    write_shards(
        table(spark, rows).withColumns(conflicting_cols), path, ["year"], shards=3
    )
    written_df = spark.read.parquet(path)
    assert_same_rows([row[:4] for row in written_df.collect()], rows)
    assert len(group_by_shard(written_df.collect())) == len(written_df.inputFiles())
