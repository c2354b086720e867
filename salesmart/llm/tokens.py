"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmart.llm.arrays import expand_words, slices_by_bytes

_IDS = pa.list_(pa.uint32())
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = "[.,;:!?#$%&*]"

# Limit the batch size: the library uses about 100 bytes of memory per input byte.
_BYTES_PER_BATCH = 2**16
_WORDS_PER_BATCH = 200

_PROBE_TEXTS = [
    "The  CAT's\tÉté, 12.5%\n\nof it... (e.g. Straße!) ",
    " a\r\nB? naïve İ. 漢字",
]


class BatchEncoder:
    """Batch encoder that returns exactly the tokenizer's ids, without adding special tokens.

    If the tokenizer has an end-of-word suffix and ignores case and whitespace, each distinct word
    in a batch is encoded only once, which is several times faster. Otherwise the full texts are
    encoded.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._by_words = False
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            probe = pa.array(_PROBE_TEXTS)
            per_word_ids = expand_words(
                probe, lambda words: self._whole(self._simplified(words))
            )
            self._by_words = per_word_ids.equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if not self._by_words:
            return self._whole(texts.fill_null(""))
        return expand_words(
            texts, lambda words: expand_words(self._simplified(words), self._words)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for row_slice in slices_by_bytes(texts, _BYTES_PER_BATCH):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    @staticmethod
    def _simplified(words: pa.Array) -> pa.Array:
        """Normalize ``Word,`` to ``word ,`` to reduce the number of distinct words."""
        separated = pc.replace_substring_regex(words, f"({_PUNCTUATION}+)$", r" \1")
        is_plain = pc.match_substring_regex(words, f"^{_LETTERS}{_PUNCTUATION}*$")
        return pc.if_else(is_plain, pc.ascii_lower(separated), words)

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining alphabetic ones into lines and splitting at end-of-word tokens."""
        is_alpha = pc.match_substring_regex(words, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        alpha_words = words.filter(is_alpha).cast(pa.string())
        offsets = np.append(
            np.arange(0, len(alpha_words), _WORDS_PER_BATCH), len(alpha_words)
        )
        ids = self._whole(
            pc.binary_join(pa.ListArray.from_arrays(offsets, alpha_words), " ")
        ).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(alpha_words):
            return self._whole(words)
        alpha_ids = pa.ListArray.from_arrays(np.append(0, word_ends), ids)
        combined_ids = pa.concat_arrays(
            [alpha_ids, self._whole(words.filter(~is_alpha))]
        )
        return combined_ids.take(np.argsort(np.argsort(~is_alpha, kind="stable")))
