"""Test corpus queries against DuckDB (where expressible in SQL) and on empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesmart.llm import queries
from salesmart.session import run_concurrently
from salesmart.sqltext import load_sql
from tests.compare import as_tuples, assert_same_rows

TABLES = ("documents", "pages", "benchmark")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_filter, "url_rule_matches"),
        (queries.quality_verdicts, "quality_counts"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_sql(statement)))
    actual = query(spark, small_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def test_queries_return_no_rows_for_empty_tables(spark, small_dir, tmp_path):
    for table in TABLES:
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    all_queries = [
        queries.language_id,
        queries.url_filter,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.document_shards,
        queries.quality_verdicts,
        queries.personal_data,
        queries.packed_pieces,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ]
    results = run_concurrently(
        spark, lambda query: query(spark, str(tmp_path)).collect(), all_queries
    )
    assert results == [[]] * len(all_queries)
