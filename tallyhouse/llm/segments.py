"""Split texts into overlapping segments using content-defined chunking.

An anchor is a position whose 8-byte hash is the strict minimum within ``radius``. A segment spans
two consecutive anchors, plus the context on both sides that determined them. The same bytes
therefore form a segment wherever they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_GRAM_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index, start and end, in order. ``offsets`` delimits the texts.

    Segments start every ``2 * radius + 1`` bytes on average. Periodic data may have no anchors.
    """
    window_bytes = 2 * radius + _GRAM_BYTES
    starts = np.zeros(0, np.int64)
    if len(data) >= window_bytes:
        grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)
        hashes = (grams * _GOLDEN_RATIO >> np.uint64(32)).astype(np.uint32)
        window_minima = _sliding_minimum(hashes, radius)
        neighbour_minima = np.minimum(
            window_minima[: -radius - 1], window_minima[radius + 1 :]
        )
        starts = np.flatnonzero(hashes[radius:-radius] < neighbour_minima)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = starts[1:] + window_bytes
    in_bounds = ends <= offsets[text_indices[:-1] + 1]
    return text_indices[:-1][in_bounds], starts[:-1][in_bounds], ends[in_bounds]


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Return an iterator over the byte slices ``data[start:end]``."""
    raw = data.tobytes()
    return (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def compute_fingerprints(strings: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64).view(np.int64)
