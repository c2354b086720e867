"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``pages`` and ``benchmark``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, arrays_overlap, col, crc32, lit

from salesmart.llm import packing, pii, quality, secret_scan, urls
from salesmart.llm.decontamination import flag_contamination
from salesmart.llm.jaccard import group_near_duplicates
from salesmart.llm.language import identify_languages, train_language_model
from salesmart.llm.pii_patterns import PATTERN_KINDS
from salesmart.llm.sharding import assign_shards
from salesmart.llm.spans import span_report
from salesmart.operators.partitions import repartition_if_small
from salesmart.scratch import new_scratch_path

URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def tokenized_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and split with the production vocabulary, by default from ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return packing.tokenize_and_split(
        documents, path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_held_out())
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that copy a benchmark item and report the matching item."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger. Counts cover only the base rules."""
    ledger = secret_scan.BlobLedger(spark, new_scratch_path(spark, "ledger"))
    scanned = ledger.scan(read_table(spark, data_dir, "documents"), ["doc_id"])
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return scanned.select("doc_id", *span_report(col("spans"), base_spans, kinds))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by size in bytes, so adding one requires a full reshard.
    """
    documents = read_table(spark, data_dir, "documents")
    shards = assign_shards(documents, SHARD_DIMENSIONS, shards=SHARDS)
    strategy = "'bytes' AS law"
    grown_shard = "int(NULL) AS grown_shard"
    return shards.selectExpr(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, failed thresholds and ``kept`` flag."""
    base_metrics = array(
        *(lit(threshold.measure) for threshold in quality.BASE_THRESHOLDS)
    )
    return quality.apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Counts cover only regex matches."""
    tagger = pii.train_tagger(read_table(spark, data_dir, "documents"))
    detections = pii.detect_pii(_read_documents(spark, data_dir), tagger)
    regex_spans = F.filter("spans", lambda span: span.by_pattern)
    return detections.select(
        "doc_id", *span_report(col("spans"), regex_spans, PATTERN_KINDS)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = tokenized_pieces(_read_documents(spark, data_dir))
    layout = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.place_pieces(layout, capacity=SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, similarity=0.9
    )
