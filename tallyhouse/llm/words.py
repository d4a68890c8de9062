"""Tokenise batches of text into dictionary-encoded words, lower-casing ASCII letters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import flatten_utf8, counts_to_offsets

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of a batch of texts, flattened in input order."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each word
    counts: np.ndarray  # number of words in each text
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray
    text_starts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenisedTexts:
    """Split texts into words on runs of ``separators``, which must include the space character."""
    data, offsets = flatten_utf8(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = data.tobytes().translate(translation_table)

    in_word = np.frombuffer(b" " + normalised + b" ", np.uint8) != ord(" ")
    word_before = in_word[:-1]
    word_after = in_word[1:]
    is_boundary = word_before != word_after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)

    buffers = [counts_to_offsets(ends - starts), normalised.translate(None, b" ")]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return TokenisedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), counts, starts, ends, offsets
    )
