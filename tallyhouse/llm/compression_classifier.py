"""Score text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. Texts are compressed in short chunks, because
on long input the compressor would learn more from the text itself than from either dictionary.
The bytes that the good dictionary saves over the bad one, per byte of text, are converted to a
probability by logistic calibration (Platt, 1999) on held-out labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhouse.llm.arrays import make_text_udf
from tallyhouse.llm.sampling import ClassSample, sample_texts_by_label, uniform
from tallyhouse.operators.joins import stack
from tallyhouse.scratch import Workspace

ACCEPT_THRESHOLD = 0.3
TEXTS_PER_CLASS = 2000
EXCERPT_CHARS = 4096
CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Text length at which a text's own content and the short-text prior have equal weight.
_PRIOR_BYTES = 200


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _iter_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use the raw chunks as the dictionary.
        return b"".join(chunks)[:size]


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(chunk)) for chunk in _iter_chunks(text)) for text in texts]
    )


def _extract_features(
    good_dict: bytes, bad_dict: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's normalised size difference in percent, prior weight and intercept term."""
    bytes_saved = _compressed_sizes(bad_dict, texts) - _compressed_sizes(
        good_dict, texts
    )
    smoothed_len = np.array([len(text) for text in texts]) + _PRIOR_BYTES
    return np.column_stack(
        (
            100 * bytes_saved / smoothed_len,
            _PRIOR_BYTES / smoothed_len,
            np.ones(len(texts)),
        )
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _smoothed_share(n_good: int, n_bad: int) -> float:
    return (n_good + 1) / (n_good + n_bad + 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by damped Newton steps. A small L2 penalty prevents divergence on separable classes."""
    ridge = np.array([1, 1e-4, 1e-4])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits) + ridge @ coefs**2 / 2
        )

    coefs = np.zeros(len(ridge))
    for _ in range(50):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefs
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 4**damping for damping in range(5)), key=loss)
    return coefs


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier made of two fixed-size dictionaries and calibration coefficients."""

    good: bytes
    bad: bytes
    slopes: np.ndarray

    def _scores(self, texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        probs = _logistic(
            _extract_features(self.good, self.bad, encoded_texts) @ self.slopes
        )
        return pa.array(probs * [bool(text) for text in encoded_texts])

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or empty."""
        return make_text_udf(self._scores, "double")(text)


def fit_compression_classifier(
    examples: DataFrame,
    label_col: str = "quality",
    texts_per_class: int = TEXTS_PER_CLASS,
    dictionary_bytes: int = 110_000,
    good_share: float | None = None,
) -> CompressionClassifier:
    """Fit a classifier on the ``text`` of rows whose ``label_col`` is 1 (good) or 0 (bad).

    Samples up to ``texts_per_class`` distinct texts per class, each limited to ``EXCERPT_CHARS``
    characters. Half of the texts train the class's dictionary and half are held out for
    calibration, which weights the classes by their frequency in ``examples``, or by ``good_share``
    if given. Rows with any other label or no text are ignored. If either class has fewer than two
    texts, the classifier predicts that class prior.
    """
    labelled = examples.filter(col(label_col).isin(0, 1))
    samples = sample_texts_by_label(labelled, label_col, texts_per_class, EXCERPT_CHARS)
    bad, good = (samples.get(label, ClassSample([], 0)) for label in (0, 1))
    good_share = good_share or _smoothed_share(good.population, bad.population)
    if min(len(good.texts), len(bad.texts)) < 2:
        odds = good_share / (1 - good_share)
        return CompressionClassifier(b"", b"", np.array([0, 0, np.log(odds)]))

    dictionaries = [
        _build_dictionary(sample.texts[::2], dictionary_bytes) for sample in (good, bad)
    ]
    holdout_good = good.texts[1::2]
    holdout_bad = bad.texts[1::2]
    counts = np.array([len(holdout_good), len(holdout_bad)])
    weights = np.repeat(np.array([good_share, 1 - good_share]) / counts, counts)
    features = _extract_features(*dictionaries, holdout_good + holdout_bad)
    coefs = _fit_logistic_regression(
        features, np.repeat([1, 0], counts), weights / weights.mean()
    )
    return CompressionClassifier(*dictionaries, coefs)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS
) -> CompressionClassifier:
    """Run :func:`fit_compression_classifier` with a separate ``doc_id, quality`` label table.

    Up to ``texts_per_class`` ids per class are sampled first and broadcast, so the join does not
    shuffle any text.
    """
    matched = labels.select("doc_id", "quality").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    with Workspace(docs.sparkSession) as workspace:
        matched = workspace.write(matched.distinct())
        good, bad = (matched.filter(col("quality") == label) for label in (1, 0))
        sampled = stack(
            ids.orderBy(uniform("doc_id")).limit(texts_per_class) for ids in (good, bad)
        )
        examples = workspace.write(
            docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
        )
        good_share = _smoothed_share(good.count(), bad.count())
        return fit_compression_classifier(
            examples, "quality", texts_per_class, good_share=good_share
        )


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add or replace ``score``. It depends only on the text, so duplicates get the same score."""
    return docs.withColumn("score", classifier.score("text"))
