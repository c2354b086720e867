"""Test that operators return the same results when tasks fail partway and are retried."""

import pytest

from salesmart.llm import queries
from salesmart.llm.decontamination import flag_contamination
from salesmart.llm.jaccard import group_near_duplicates
from salesmart.llm.packing import place_pieces
from salesmart.llm.secret_scan import BlobLedger
from salesmart.scratch import new_scratch_path
from salesmart.session import run_concurrently
from tests.compare import assert_same_rows
from tests.test_recovery import inject_task_failures


def contamination(documents):
    suffixes_df = documents.selectExpr("doc_id AS item_id", "right(text, 200) AS text")
    return flag_contamination(documents, suffixes_df.filter("item_id < 5"))


def secrets(documents):
    spark = documents.sparkSession
    return BlobLedger(spark, new_scratch_path(spark, "ledger")).scan(
        documents, ["doc_id"]
    )


def packing(documents):
    return place_pieces(
        queries.tokenized_pieces(documents), capacity=queries.SEQUENCE_TOKENS
    )


@pytest.mark.parametrize(
    "operator", [group_near_duplicates, contamination, secrets, packing]
)
def test_operators_with_intermediate_tables_recover_from_task_failures(
    spark, small_dir, operator
):
    documents = queries.read_table(spark, small_dir, "documents")
    inputs = [documents, inject_task_failures(documents.repartition(2))]
    assert_same_rows(
        *run_concurrently(spark, lambda df: operator(df).collect(), inputs)
    )
