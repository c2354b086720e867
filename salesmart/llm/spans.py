"""Helpers for arrays of text spans (``kind``, ``start``, ``end``), in zero-based code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform


def spans_as_text(spans: Column) -> Column:
    """Serialize spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def span_report(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return ``n_<kind>`` and ``base_sha256`` for ``base_spans``, plus all ``spans`` as text."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans_as_text(base_spans), 256).alias("base_sha256"),
        spans_as_text(spans).alias("spans"),
    ]
