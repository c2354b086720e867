"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
are filters that preserve the input columns, regardless of their names. Texts may be any length,
rows with a null id are processed like any other, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.jaccard import drop_near_duplicates
from salesmart.llm.language import filter_by_language_score, train_language_model
from salesmart.llm.packing import build_sequences, place_pieces
from salesmart.llm.queries import SEQUENCE_TOKENS, read_table, tokenized_pieces
from salesmart.llm.secret_scan import BlobLedger, drop_with_secrets
from salesmart.operators.partitions import repartition_if_small
from salesmart.scratch import materialize, new_scratch_path
from salesmart.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The model is trained on rows with a ``lang`` label. If there are none, all rows are dropped.
    """
    return filter_by_language_score(
        repartition_if_small(docs), train_language_model(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping each group's lowest id.

    Duplicate rows are reduced to one. Texts without words are never grouped, so all are kept.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=5, similarity=0.8
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that copy an item from the ``benchmark`` table in ``data_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, data_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a secret.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped. If
    ``spark.salesmart.llm.ledger`` points to a persistent directory, later runs scan only new texts.
    """
    path = spark.conf.get("spark.salesmart.llm.ledger", None) or new_scratch_path(
        spark, "ledger"
    )
    return drop_with_secrets(docs, BlobLedger(spark, path))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, checksum and sequence placement.

    A null or empty text yields only the end-of-document id. Duplicate rows are each packed.
    """
    chunks = tokenized_pieces(repartition_if_small(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return place_pieces(chunks, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the sequences"
    )
    args = parser.parse_args()
    with build_session("corpus") as spark:
        build_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
