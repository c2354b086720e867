"""PII detection using regexes for fixed formats and a skip-chain CRF for everything else.

The CRF labels words. Skip edges let a name introduced with a cue ("Dear Ada Quill") be detected
without one ("Quill wrote") anywhere else in the document. Words with no uppercase letter, digit
or ``@`` are never treated as PII, so they provide context but do not need a graph node.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from salesmart.llm import arrays, crf
from salesmart.llm.documents import random_excerpt, uniform_hash, valid_text
from salesmart.llm.pii_examples import inject_synthetic_pii
from salesmart.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans

KINDS = (*PATTERN_KINDS, "name")

# Label 0 marks non-PII words.
_LABELS = (None, *KINDS)
_SLICE_BYTES = 4 * 2**20
_EXCERPT_CHARS = 400
_MIN_TEXTS_PER_FEATURE = 3
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIMMED_WORD = re.compile(r"(?:[+(](?=[0-9]))?[^\W_](?:.*[^\W_])?", re.DOTALL)
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

# Applied in order, these turn "Quill," into "Aa," and "555-0199" into "999-9999".
_WORD_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9"))


class Tagger(NamedTuple):
    """Sorted hashes of known features, and CRF weights with an extra slot for unknown features."""

    features: np.ndarray
    weights: crf.Weights


class _TextGraph:
    """CRF nodes and edges for the words in a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._words = words = arrays.split_words(texts)
        is_candidate = pc.match_substring_regex(words.vocabulary, r"[\p{Lu}0-9@]")
        self._nodes = np.flatnonzero(
            is_candidate.to_numpy(zero_copy_only=False)[words.codes]
        )
        self.owners = np.searchsorted(words.offsets, self._nodes, side="right") - 1
        self.places = self._nodes - words.offsets[self.owners]

    @cached_property
    def _spellings(self) -> np.ndarray:
        """Vocabulary hashes, normalized to ignore case and punctuation."""
        stripped = pc.replace_substring_regex(
            self._words.vocabulary, r"['’]s\b|[^\pL\pN]+", ""
        )
        return arrays.hash_strings(pc.utf8_lower(stripped))

    def _nearby(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value of the word at offset ``shift`` from each node; 0 outside its text."""
        words, indices = self._words, self._nodes + shift
        in_bounds = (self.places + shift >= 0) & (
            indices < words.offsets[self.owners + 1]
        )
        return np.where(in_bounds, values[words.codes.take(indices, mode="clip")], 0)

    def features(self) -> np.ndarray:
        """Return a feature hash for each template and node."""
        shapes = self._words.vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = shapes.dictionary_encode()
        trimmed = pc.replace_substring_regex(
            shapes.dictionary, r"^[^aA9+(]+|[^aA9)]+$", ""
        )
        collapsed = pc.replace_substring_regex(trimmed, "[aA9]*9[aA9]*", "9")
        suffixes = pc.utf8_slice_codeunits(shapes.dictionary, -1)
        hashed = map(arrays.hash_strings, (trimmed, collapsed, suffixes))
        shape, coarse_shape, suffix = (
            hashes[shapes.indices.to_numpy()] for hashes in hashed
        )
        word, at = self._spellings, self._nearby
        templates = [
            (np.zeros_like(self._nodes),),
            (at(shape, 0),),
            (at(coarse_shape, 0),),
            (at(word, 0),),
            (at(word, -1),),
            ((at(word, -1) == at(word, 0)) + 1, at(coarse_shape, 0)),
            (at(word, -2), at(word, -1)),
            (at(word, -2), at(shape, -1), at(suffix, -1)),
            (at(shape, -1), at(suffix, -1), at(shape, 0)),
            (at(shape, 0), at(suffix, 0), at(shape, 1)),
        ]
        return np.stack(
            [arrays.combine_hashes(parts) + i for i, parts in enumerate(templates)]
        )

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return chain edges (adjacent words) and skip edges (next mention, if not adjacent)."""
        sources = np.flatnonzero(
            (np.diff(self._nodes) == 1) & (np.diff(self.owners) == 0)
        )
        word_hashes = self._nearby(self._spellings, 0)
        order = np.argsort(word_hashes, kind="stable")
        is_skip = (np.diff(word_hashes[order]) == 0) & (
            np.diff(self.owners[order]) == 0
        )
        is_skip &= np.diff(self._nodes[order]) > 1
        return np.stack([sources, sources + 1]), np.stack(
            [order[:-1][is_skip], order[1:][is_skip]]
        )


def _feature_indices(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    indices = pc.index_in(hashes.ravel(), pa.array(known_hashes)).fill_null(
        len(known_hashes)
    )
    return indices.to_numpy().reshape(hashes.shape)


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], *, steps: int = 60
) -> Tagger:
    """Fit the CRF on ``(text, spans)`` examples. Span kinds must be in ``KINDS``."""
    text_graph = _TextGraph(pa.array([text for text, _ in examples], pa.string()))
    bounds = [[word.span() for word in _WORD.finditer(text)] for text, _ in examples]
    labels = np.zeros(len(text_graph.owners), int)
    for node, (text_idx, position) in enumerate(
        zip(text_graph.owners, text_graph.places)
    ):
        start, end = bounds[text_idx][position]
        kinds = (
            span.kind
            for span in examples[text_idx][1]
            if span.start < end and start < span.end
        )
        labels[node] = _LABELS.index(next(kinds, None))

    hashes = text_graph.features()
    occurrences = pa.table(
        {"hash": hashes.ravel(), "text": np.tile(text_graph.owners, len(hashes))}
    )
    doc_freq = occurrences.group_by("hash").aggregate([("text", "count_distinct")])
    frequent = doc_freq.filter(
        pc.field("text_count_distinct") >= _MIN_TEXTS_PER_FEATURE
    )
    known_hashes = np.sort(frequent["hash"].to_numpy())
    graph = crf.Graph(_feature_indices(hashes, known_hashes), text_graph.edges())
    shape = (len(_LABELS), len(known_hashes) + 1)
    return Tagger(known_hashes, crf.train_crf(graph, labels, shape=shape, steps=steps))


def train_tagger(documents: DataFrame, *, max_examples: int = 1500) -> Tagger:
    """Train a tagger without annotations by injecting synthetic PII into excerpts of ``text``.

    Samples at most ``max_examples`` excerpts and discards those with a digit or an ``@``, as they
    may contain real PII. If none remain, trains on the synthetic data alone.
    """
    # Without this filter, every task would send its top ``max_examples`` rows to the final sort.
    sampled = documents.filter(uniform_hash("text") * documents.count() < max_examples)
    excerpts = sampled.select(
        random_excerpt("text", _EXCERPT_CHARS).alias("excerpt")
    ).dropna()
    rows = (
        excerpts.distinct().orderBy(xxhash64("excerpt")).limit(max_examples).collect()
    )
    usable = [row.excerpt for row in rows if not re.search("[0-9@]", row.excerpt)] or [
        ""
    ]
    rng = Random(0)
    return fit_tagger(
        [
            inject_synthetic_pii(usable[i % len(usable)], rng)
            for i in range(max_examples)
        ]
    )


def _tagged_spans(
    text: str, positions: np.ndarray, labels: np.ndarray
) -> Iterator[Span]:
    """Yield a span for each run of adjacent words with the same label."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    runs = groupby(
        enumerate(positions), lambda node: (node[1] - node[0], labels[node[0]])
    )
    for (_, label), run in runs:
        bounds = [word_spans[position] for _, position in run]
        if trimmed := _TRIMMED_WORD.search(text, bounds[0][0], bounds[-1][1]):
            yield Span(_LABELS[label], *trimmed.span())


def _merge_spans(text: str, positions: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Return all regex spans, plus any CRF spans they do not fully cover."""
    spans = [(*span, True) for span in pattern_spans(text)]
    if len(positions):
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            covered[start:end] = True
        tagged = _tagged_spans(text, positions, labels)
        spans += [
            (*span, False)
            for span in tagged
            if not covered[span.start : span.end].all()
        ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _redact(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _detect_spans(
    texts: pa.Array, tagger: Tagger, min_probability: float
) -> list[list[tuple]]:
    text_graph = _TextGraph(texts)
    graph = crf.Graph(
        _feature_indices(text_graph.features(), tagger.features), text_graph.edges()
    )
    probabilities = crf.marginals(graph, tagger.weights)
    pii_nodes = np.flatnonzero(1 - probabilities[0] >= min_probability)
    positions = text_graph.places[pii_nodes]
    labels = probabilities[1:, pii_nodes].argmax(axis=0) + 1
    bounds = np.searchsorted(text_graph.owners[pii_nodes], np.arange(len(texts) + 1))
    return [
        _merge_spans(text, positions[start:stop], labels[start:stop])
        for text, start, stop in zip(texts.to_pylist(), bounds, bounds[1:])
    ]


def detect_pii(
    documents: DataFrame,
    tagger: Tagger,
    *,
    min_probability: float = 0.7,
    redact: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full ``text``.

    A span has a ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive) and a
    ``by_pattern`` flag. Regex matches are always kept; the CRF adds words whose PII probability is
    at least ``min_probability``. Spans are sorted by start, then ``KINDS`` order, and may overlap.
    If ``redact`` is set, also returns ``text`` with the spans replaced by ``[KIND]``.

    Null text is treated as empty. Rows are processed independently with no shuffle, so duplicates,
    null ids and empty input need no special handling. Other columns are ignored.
    """

    def detect_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slices_by_bytes(batch["text"], _SLICE_BYTES):
                texts = batch["text"][rows].fill_null("")
                spans = _detect_spans(texts, tagger, min_probability)
                cols = {
                    "doc_id": batch["doc_id"][rows],
                    "spans": pa.array(spans, pa.list_(_SPAN)),
                }
                if redact:
                    cols["text"] = pa.array(
                        map(_redact, texts.to_pylist(), spans), pa.string()
                    )
                yield pa.record_batch(cols)

    span_type = "STRUCT<kind STRING, start LONG, end LONG, by_pattern BOOLEAN>"
    schema = f"doc_id LONG, spans ARRAY<{span_type}>" + (
        ", text STRING" if redact else ""
    )
    return documents.select(col("doc_id").cast("long"), valid_text()).mapInArrow(
        detect_in_batches, schema
    )
