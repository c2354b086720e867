"""Incremental secret scanning across all versions of all files.

Each text is a blob, content-addressed by SHA-256. A ledger records the rule versions run on each
blob and their findings, so a run only processes new blobs and new or changed rules.
The ledger stores offsets, never the secrets themselves. Only Spark built-in functions are used.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    ifnull,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from salesmart.llm.bitmap import prefilter_by_bitmap
from salesmart.llm.documents import DOCUMENT_KEY, drop_by_keys, select_key_and_text
from salesmart.operators.joins import join_salted
from salesmart.scratch import materialize
from salesmart.sources.files import SharedPath

_LEDGER_SCHEMA = """
    blob_id BINARY, rule_versions ARRAY<STRING>,
    findings ARRAY<STRUCT<rule_version STRING, start LONG, end LONG>>
"""


class Rule(NamedTuple):
    """A rule that finds the leftmost non-overlapping matches of a Java regex ``pattern``.

    Matches must be non-empty. A match is reported if its capture ``group`` has at least
    ``min_length`` characters. The reported span covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return (
            f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus PEM private keys, JSON web tokens, HTTP bearer tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*+"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def _blob_id() -> Column:
    return unhex(sha2(ifnull("text", lit("")), 256)).alias("blob_id")


def _matches(rule: Rule) -> Column:
    """Return the rule's matches in ``text`` if its version is listed in ``due``.

    ``advance`` is the distance from the end of the previous match to the end of this one.
    """
    up_to_match = regexp_extract_all("text", lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    matches = arrays_zip(
        up_to_match.alias("stretch"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("secret"),
    )
    match_metadata = transform(
        matches,
        lambda match, i: struct(
            lit(rule.version).alias("rule_version"),
            i.alias("number"),
            length(match.stretch).alias("advance"),
            length(match.whole).alias("length"),
            (length(match.secret) >= rule.min_length).alias("counts"),
        ),
    )
    is_pending = array_contains("due", rule.version)
    return when(is_pending & col("text").rlike(rule.pattern), match_metadata)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``findings`` per blob, omitting blobs with none."""
    all_matches = flatten(array_compact(array(*map(_matches, rules))))
    # A plain `inline` would make Spark infer a filter that runs all the patterns a second time.
    matches = blobs.select("blob_id", inline_outer(all_matches)).filter(
        "number IS NOT NULL"
    )
    window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    spans = matches.distinct().withColumn("end", F.sum("advance").over(window))
    finding = expr("struct(rule_version, end - length AS start, end)")
    return (
        spans.filter("counts")
        .groupBy("blob_id")
        .agg(collect_list(finding).alias("findings"))
    )


def _get_unscanned_texts(
    texts: DataFrame, pending: DataFrame, *, are_few: bool
) -> DataFrame:
    """Join ``pending`` blobs to their ``text``. If ``are_few``, prefilter to reduce the shuffle."""
    if are_few:
        texts = prefilter_by_bitmap(texts, pending, col("holder"), bits_per_row=64)
    # Including `holder` in the join key avoids skew by spreading a blob's duplicates across tasks.
    return texts.select(_blob_id(), "*").join(pending, ["blob_id", "holder"])


class BlobLedger:
    """An append-only Parquet table of scans at ``path``.

    Each row stores a blob's findings together with the rule versions that were run, so an
    interrupted run leaves the ledger consistent and the next run scans whatever is missing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        SharedPath(spark, path).make_folder()

    def scans(self) -> DataFrame:
        """Read the ledger, which has one row per blob per run that scanned it."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)

    def _unseen(self, catalogue: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs with pending rule versions (``due``) and one source row id (``holder``)."""
        completed = (
            self.scans()
            .groupBy("blob_id")
            .agg(flatten(collect_list("rule_versions")).alias("done"))
        )
        required = array(*(lit(rule.version) for rule in rules))
        missing = ifnull(array_except(required, "done"), required).alias("due")
        blobs = catalogue.groupBy("blob_id").agg(F.min("holder").alias("holder"))
        joined = blobs.join(completed, "blob_id", "left").select(
            "blob_id", "holder", missing
        )
        return materialize(joined.filter("size(due) > 0"), "unseen")

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``spans`` of each blob that has findings for the given rule versions."""
        versions = array(*(lit(rule.version) for rule in rules))
        kinds = array(*(lit(rule.kind) for rule in rules))
        findings = self.scans().select("blob_id", inline("findings"))
        ranked = findings.withColumn(
            "rank", array_position(versions, col("rule_version"))
        )
        spans = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda span: struct(
                kinds[span.rank - 1].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        current_spans = (
            ranked.filter("rank > 0").groupBy("blob_id").agg(spans.alias("spans"))
        )
        return materialize(current_spans, "spans")

    def scan(
        self,
        file_versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Update the ledger and return the ``keys``, ``blob_id`` and ``spans`` of each input row.

        ``file_versions`` has a ``text`` of any length per row, and ``keys`` names the identifying
        columns, such as path and revision. Spans are sorted by start, then by rule. Null text is
        treated as empty. Rows with null keys and duplicate rows are preserved, empty input gives
        empty output, and other columns are ignored.
        """
        key_hash = xxhash64(*keys).alias("holder")
        catalogue = file_versions.select(
            struct(*keys).alias("place"), key_hash, _blob_id()
        )
        catalogue = materialize(catalogue, "catalogue")
        pending = self._unseen(catalogue, rules)
        if num_pending := pending.count():
            all_texts = file_versions.select(key_hash, "text")
            texts = _get_unscanned_texts(
                all_texts, pending, are_few=2 * num_pending < catalogue.count()
            )
            scans = pending.join(_scan(texts, rules), "blob_id", "left")
            entries = scans.selectExpr("blob_id", "due AS rule_versions", "findings")
            entries.write.mode("append").parquet(self._path)
        joined = join_salted(
            catalogue, self._spans(rules), ["blob_id"], row_id="holder", how="left"
        )
        return joined.selectExpr(
            "place.*", "blob_id", "ifnull(spans, array()) AS spans"
        )


def drop_with_secrets(
    documents: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Drop documents with detected secrets and return the rest unchanged."""
    scanned = ledger.scan(select_key_and_text(documents), DOCUMENT_KEY, rules)
    return drop_by_keys(documents, scanned.filter("size(spans) > 0"))
