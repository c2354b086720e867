"""Language identification using a byte-level GRU, with predictions mean-pooled over each text."""

from collections.abc import Iterable
from itertools import groupby
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    create_map,
    get,
    lit,
    map_from_arrays,
    struct,
    when,
)

from salesmart.llm import gru
from salesmart.llm.arrays import lengths_to_offsets, slices_by_bytes
from salesmart.llm.documents import random_excerpt, uniform_hash, valid_text

UNDETERMINED = "und"

# Each label is stored in one byte, and one value is reserved for foreign scripts.
_MAX_LANGUAGES = 255
_EXCERPT_CHARS = 200
# A script is foreign if its lead bytes each make up less than this share of every language's bytes.
_FOREIGN_SHARE = 0.0002
_WINDOW_LETTERS_PER_SCRIPT = 1000
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1024
_SLICE_BYTES = 4 * 2**20
_HAS_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A trained network with one class per language and a final class for foreign scripts."""

    languages: tuple[str, ...]
    network: gru.Network


def _encode_text(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _per_language_quota(counts: list[int], budget: int) -> float:
    """Compute the per-language row quota, redistributing unused quota from smaller languages."""
    for index, count in enumerate(sorted(counts)):
        quota = budget / (len(counts) - index)
        budget -= min(count, quota)
    return quota


def _training_excerpts(
    labelled: DataFrame, max_examples: int
) -> dict[str, list[bytes]]:
    """Sample up to ``max_examples`` excerpts, balanced as evenly as possible across languages."""
    labelled = labelled.filter("lang IS NOT NULL").select("lang", "text")
    counts = labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not counts:
        return {}
    count_by_lang = create_map(*(lit(value) for row in counts for value in row))
    quota = _per_language_quota([row["count"] for row in counts], max_examples)
    sample = (
        labelled.withColumn("turn", uniform_hash("text") * count_by_lang[col("lang")])
        .filter((col("turn") < quota) & col("text").rlike(_HAS_LETTER))
        .select("turn", "lang", random_excerpt("text", _EXCERPT_CHARS).alias("excerpt"))
        .distinct()
    )
    excerpts: dict[str, list[bytes]] = {}
    for row in sample.orderBy(*sample.columns).limit(max_examples).collect():
        excerpts.setdefault(row.lang, []).append(_encode_text(row.excerpt))
    return dict(sorted(excerpts.items()))


def _foreign_excerpts(language_excerpts: Iterable[list[bytes]]) -> list[bytes]:
    """Generate random letter sequences for each script that no training language uses.

    A script is approximated as either the ASCII letters or all letters sharing a UTF-8 lead byte.
    Without these negative examples, the network would assign all probability to known languages.
    """
    corpora = (
        np.frombuffer(b"".join(excerpts), np.uint8) for excerpts in language_excerpts
    )
    byte_freqs = np.max(
        [np.bincount(corpus, minlength=256) / len(corpus) for corpus in corpora], axis=0
    )
    letters = [_encode_text(chr(code)) for code in range(2**16) if chr(code).isalpha()]
    scripts = (
        list(script)
        for _, script in groupby(letters, lambda letter: max(letter[0], 127))
    )
    foreign = (
        script
        for script in scripts
        if max(byte_freqs[letter[0]] for letter in script) < _FOREIGN_SHARE
    )
    return [
        b"".join(Random(0).choices(script, k=_WINDOW_LETTERS_PER_SCRIPT))
        for script in foreign
    ] or [b""]


def train_language_model(
    labelled: DataFrame, *, max_examples: int = 12_000, units: int = 8, steps: int = 200
) -> LanguageModel:
    """Train a ``lang`` classifier on one ``text`` excerpt from each of up to ``max_examples`` rows.

    Rows with a null language or no letters are ignored. If no rows remain, the model labels every
    text as undetermined. Training is deterministic for the same input rows. The default ``units``
    and ``steps`` suit a handful of languages; increase both for more.
    """
    excerpts = _training_excerpts(labelled, max_examples)
    if not excerpts:
        return LanguageModel(
            (UNDETERMINED,), gru.train_network([[], []], units=units, steps=0)
        )
    class_examples = [*excerpts.values(), _foreign_excerpts(excerpts.values())]
    return LanguageModel(
        tuple(excerpts), gru.train_network(class_examples, units=units, steps=steps)
    )


def _classify_texts(
    network: gru.Network, texts: list[bytes], label_bytes: bool
) -> pa.StructArray:
    """Return each text's mean language probabilities and, optionally, its per-byte predictions."""
    lengths = np.array([len(text) for text in texts])
    widths = np.maximum(-(-lengths // _WINDOW_BYTES), 1) * _WINDOW_BYTES
    padded = b"".join(
        text.ljust(width, gru.PADDING) for text, width in zip(texts, widths)
    )
    windows = gru.as_windows(padded, _WINDOW_BYTES)
    window_sums, labels = [], bytearray()
    for batch_start in range(0, windows.shape[1], _WINDOWS_PER_BATCH):
        batch = windows[:, batch_start : batch_start + _WINDOWS_PER_BATCH].astype(
            np.intp, order="C"
        )
        probabilities = gru.byte_probabilities(network, batch)
        window_sums.append((probabilities * (batch != ord(gru.PADDING))).sum(axis=1).T)
        if label_bytes:
            labels += probabilities.argmax(axis=0).T.astype(np.uint8).tobytes()
    starts = lengths_to_offsets(widths)[:-1]
    pooled = np.add.reduceat(
        np.concatenate(window_sums), starts // _WINDOW_BYTES, dtype=np.float64
    )
    pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
    labels_per_text = [
        bytes(labels[start : start + n]) for start, n in zip(starts, lengths)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(pooled[:, :-1].tolist()), pa.array(labels_per_text)],
        ["probabilities", "labels"],
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, label_bytes: bool = False
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and a ``probabilities`` map, predicted from ``text`` alone.

    Texts of any length are processed in consecutive 128-byte windows, with A-Z lowercased.
    Probabilities are averaged over all bytes and sum to 1 minus the share of the text in a foreign
    script. With ``label_bytes``, a ``byte_labels`` column holds each UTF-8 byte's index in
    ``model.languages``, or ``len(model.languages)`` for a foreign script. This shows where a
    multilingual text switches language.

    Texts that are null or have no letters get ``und``, score 0 and null probabilities. Ties go to
    the first language. Rows are classified independently without a shuffle, so duplicates, null
    ids and empty input need no special handling. Existing columns are preserved unless an output
    column has the same name.
    """

    @arrow_udf("probabilities ARRAY<DOUBLE>, labels BINARY")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in slices_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                _classify_texts(
                    model.network, list(map(_encode_text, chunk)), label_bytes
                )
                for chunk in chunks
            ]
        )

    languages = array(*map(lit, model.languages))
    is_classifiable = col("text").rlike(_HAS_LETTER) & lit(
        model.languages != (UNDETERMINED,)
    )
    # Marked as nondeterministic so that a later filter does not run the network a second time.
    predictions = documents.withColumn(
        "score", predict.asNondeterministic()(valid_text())
    )
    probabilities = col("score.probabilities")
    labels = col("score.labels")
    max_probability = array_max(probabilities)
    language = get(
        languages, array_position(probabilities, max_probability).cast("int") - 1
    )
    output_columns = {
        "lang_pred": when(is_classifiable, language).otherwise(UNDETERMINED),
        "score": when(is_classifiable, max_probability).otherwise(0.0),
        "probabilities": when(
            is_classifiable, map_from_arrays(languages, probabilities)
        ),
    }
    return predictions.withColumns(
        output_columns | ({"byte_labels": labels} if label_bytes else {})
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, *, min_score: float = 0.35
) -> DataFrame:
    """Return documents scoring at least ``min_score`` for one of the model's languages, unchanged.

    The default threshold accepts text split evenly between two languages.
    """
    predictions = identify_languages(
        documents.select("text", struct("*").alias("document")), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select("document.*")
