"""Identify a document's language with a byte-level bidirectional GRU.

Texts are split into non-overlapping windows that are processed in batches, so the number of time
steps does not depend on text length. Each byte gets a probability per language, and these are
mean-pooled over the document. A mixed-language document therefore gets its dominant language with
a lower score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    when,
)

from tallyhouse.llm import gru
from tallyhouse.llm.arrays import (
    flatten_utf8,
    build_list_array,
    counts_to_parent_indices,
    concat_ranges,
    make_text_udf,
)
from tallyhouse.llm.sampling import sample_texts_by_label

UNDETERMINED = "und"
WINDOW_BYTES = 64
EXCERPT_CHARS = 2048
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a byte window at each start offset, padding positions past the end of its text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PAD)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Trained GRU weights and their language labels, about 100 kB in total."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def _label(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and per-byte probabilities (zero at padding) for each window batch."""
        data, offsets = flatten_utf8(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = counts_to_parent_indices(window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            symbols = _extract_padded_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            yield text_indices[batch], gru.predict_position_probabilities(
                self.weights, symbols
            ) * (symbols != gru.PAD)

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each UTF-8 byte of ``text``."""
        label_batches = (
            probs.argmax(axis=0).T.ravel() for _, probs in self._label(pa.array([text]))
        )
        return [self.languages[label] for batch in label_batches for label in batch][
            : len(text.encode())
        ]

    def pooled(self, texts: pa.Array) -> pa.Array:
        """Return each text's language probabilities, averaged over all its bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probs in self._label(texts):
            np.add.at(sums, text_indices, probs.sum(axis=1).T)
        sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        return build_list_array(np.full(len(texts), len(self.languages)), sums.ravel())


def _training_batches(
    texts_by_label: Sequence[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random text windows and their labels, sampling languages uniformly."""
    counts = np.array([len(texts) for texts in texts_by_label])
    data, offsets = flatten_utf8(
        pa.array([text for texts in texts_by_label for text in texts])
    )
    while True:
        labels = rng.integers(len(counts), size=_TRAINING_BATCH_SIZE)
        text_indices = (counts.cumsum() - counts)[labels] + rng.integers(counts[labels])
        starts = offsets[text_indices]
        ends = offsets[text_indices + 1]
        starts = rng.integers(
            starts, np.maximum(ends - WINDOW_BYTES, starts), endpoint=True
        )
        # Truncate some windows to mimic the final window of a text.
        ends = np.minimum(ends, starts + rng.integers(8, 4 * WINDOW_BYTES, len(starts)))
        yield _extract_padded_windows(data, starts, ends), labels


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    texts_per_language: int = 1000,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``label_col`` of ``examples`` with backpropagation through time.

    Uses at most ``texts_per_language`` distinct texts per language and ``EXCERPT_CHARS`` characters
    per text. Rows with no label or no letters are skipped. The same rows produce the same model
    regardless of partitioning.
    """
    samples = sample_texts_by_label(
        examples.filter(_has_letter()), label_col, texts_per_language, EXCERPT_CHARS
    )
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(len(samples), hidden_size, rng)
    if samples:
        batches = _training_batches([sample.texts for sample in samples.values()], rng)
        gru.train(weights, batches, rates=np.linspace(0.04, 0.002, steps).tolist())
    return LanguageModel(tuple(samples), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the ``lang_probabilities`` of all languages.

    Predictions depend only on the full text, so duplicate rows get the same result. Ties go to the
    language that sorts first. Texts that are null or have no letters get ``und`` with a score of 0,
    as do all texts if the model had no training data. Existing output columns are overwritten.
    """
    if not model.languages:
        null_map = lit(None).cast("map<string,double>")
        return docs.withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "lang_probabilities": null_map,
            }
        )
    languages = lit(list(model.languages))
    probs = when(_has_letter(), make_text_udf(model.pooled, "array<double>")("text"))
    prediction = get(
        languages, (array_position(probs, array_max(probs)) - 1).cast("int")
    )
    return docs.withColumns(
        {
            "lang_pred": coalesce(prediction, lit(UNDETERMINED)),
            "score": coalesce(array_max(probs), lit(0.0)),
            "lang_probabilities": map_from_arrays(languages, probs),
        }
    )
