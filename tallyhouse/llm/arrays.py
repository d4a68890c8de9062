"""NumPy and Arrow helpers for vectorised text processing, and wrappers to call it from Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline_outer

SLICE_BYTES = 1 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def without_spans(texts: pa.Array, spans: pa.ListArray) -> pa.BinaryArray:
    """Remove each text's sorted ``start, end`` byte spans. Texts with no spans yield null."""
    cleaned: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths().fill_null(0)):
        text, row_spans = texts[row].as_buffer().to_pybytes(), spans[row].values
        starts = [0, *row_spans.field("end").to_pylist()]
        ends = [*row_spans.field("start").to_pylist(), len(text)]
        cleaned[row] = b"".join(text[start:end] for start, end in zip(starts, ends))
    return pa.array(cleaned, pa.binary())


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into balanced slices of at most ``max_bytes``, excluding each slice's last row."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    n_slices = -(-offsets[-1] // max_bytes)
    bounds = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    ).tolist()
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a text array and optional extra arrays.

    ``func`` receives about ``max_bytes`` of text per call, regardless of Spark's batch size.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_row_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each field of an expensive struct expression.

    A generator evaluates the struct once. With a projection, filter pushdown would duplicate it.
    """
    fields = inline_outer(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*(f"`{name}`" for name in other_cols), fields)
