"""Tests for the five-stage pipeline. Injected copies, passwords and malformed text are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

import corpus_pipeline
from salesmart.llm.queries import read_table
from salesmart.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows


def test_each_stage_drops_its_injected_document_and_keeps_the_rest(
    spark, small_dir, tmp_path
):
    rows, items = read_sample_rows(small_dir, "documents"), read_sample_rows(
        small_dir, "benchmark"
    )
    words = max(
        (row["text"] for row in rows), key=lambda text: len(set(text.split()))
    ).split()
    original, second_text, third_text = (
        " ".join(words[start::-3][:150]) for start in (-1, -2, -3)
    )
    injected = {
        9000: original,
        9001: "1234 5678 ...",
        9002: f"{original} the end",
        9003: f"{second_text} {items[0]['text']}",
        9004: f"{third_text} password = made-up-for-a-test",
    }
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    for name, records in (("documents", rows), ("benchmark", items)):
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    docs_df = input_df = read_table(spark, str(tmp_path), "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for dropped_id, (name, stage) in enumerate(filters, 9001):
        count_before = docs_df.count()
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        assert remaining_ids & set(injected) == {9000, *range(dropped_id + 1, 9005)}
        assert (
            docs_df.dtypes == input_df.dtypes
            and len(remaining_ids) > 0.8 * count_before
        )
    assert docs_df.exceptAll(input_df).isEmpty()
    assert {
        row.doc_id for row in pack(spark, docs_df, str(tmp_path)).collect()
    } == remaining_ids


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.identify_language, [0, 1, 2, 4]),
        (corpus_pipeline.remove_near_duplicates, [8]),
        (corpus_pipeline.decontaminate, []),
        # The long run of a single letter is detected as a hexadecimal key.
        (corpus_pipeline.remove_secrets, [6]),
        (corpus_pipeline.pack, []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, small_dir, stage, dropped
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, ""),
        *[(8, "twice")] * 2,
        (None, generate_text(random.Random(1), 9)),
    ]
    input_df = documents(
        spark, rows, clashing="score text_hash spans length first"
    ).withColumns(
        {
            "text": expr("if(doc_id = 7, string(X'6e6f20ff55544638'), text)"),
            "lang": when(col("doc_id") > 2, "xx"),
        }
    )
    result_df = stage(spark, input_df, small_dir)
    if stage is corpus_pipeline.pack:
        input_df, result_df = input_df.select("doc_id"), result_df.filter(
            "piece = 0"
        ).select("doc_id")
    assert (
        sorted(row.doc_id for row in input_df.exceptAll(result_df).collect()) == dropped
    )
    assert result_df.count() == len(rows) - len(dropped)
