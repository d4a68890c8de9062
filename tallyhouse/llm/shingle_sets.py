"""Build each document's set of word shingles, pruned to those shared with other documents.

Most shingles occur in only one document and cannot contribute to any overlap. To identify them, the
corpus is hash-partitioned into blocks. Each block sends its distinct shingles and their counts to
the buckets they hash to, which respond with the shared shingles and their document frequencies.
Messages are packed arrays of about five bytes per shingle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_128_hexdigest

from tallyhouse.llm.arrays import (
    flatten_utf8,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    iter_row_slices,
    run_start_mask,
)
from tallyhouse.llm.words import split_words

BLOCK_BYTES = 6 << 20

_MESSAGES_DDL = "receiver int, sender int, cells binary, numbers binary"
_SETS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "set_id": pa.string(),
        "shared": pa.list_(pa.int64()),
        "n_rarest": pa.int32(),
        "signature": pa.int64(),
    }
)
_SETS_DDL = (
    "doc_id long, text_hash long, size long, set_id string, shared array<long>, n_rarest int, "
    "signature long"
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes (concatenated) and their counts.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    words = split_words(texts)
    # Zero-pad each text so that short texts still fill a complete shingle.
    offsets = counts_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.vocabulary_hashes()[
        words.ids
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        hashes += padded[i : i + len(hashes)]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[concat_ranges(offsets[:-1], counts)]
    text_indices = counts_to_parent_indices(counts)
    for text_shingles in np.split(hashes, counts.cumsum()):
        text_shingles.sort()
    is_distinct = run_start_mask(hashes) | run_start_mask(text_indices)
    return hashes[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _pack_messages(
    sender: int, receivers: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack the entries into one message per run of equal values in ``receivers``."""
    run_starts = np.flatnonzero(run_start_mask(receivers))

    def pack_runs(values: np.ndarray) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values, run_starts)[1:]], pa.binary()
        )

    return pa.table(
        {
            "receiver": receivers[run_starts].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "cells": pack_runs(cells.astype("<u4")),
            "numbers": pack_runs(np.minimum(counts, 255).astype(np.uint8)),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders, cells and counts (log2 in responses)."""
    cells, _ = flatten_utf8(messages["cells"].combine_chunks())
    counts, offsets = flatten_utf8(messages["numbers"].combine_chunks())
    return (
        np.repeat(messages["sender"].to_numpy(), np.diff(offsets)),
        cells.view("<u4"),
        counts,
    )


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Build a response for each block listing its shared shingles and their log2 frequencies."""
    block_ids, cells, counts = _unpack_messages(bucket)
    order = np.sort(
        cells.astype(np.uint64) << 32 | np.arange(len(cells), dtype=np.uint64)
    )
    run_starts = np.flatnonzero(run_start_mask(order >> 32))
    order = order.astype(np.uint32)
    doc_freqs = np.empty(len(cells), np.int64)
    cell_totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    doc_freqs[order] = np.repeat(cell_totals, np.diff(run_starts, append=len(cells)))
    is_shared = doc_freqs > 1
    bucket_id = bucket["receiver"][0].as_py()
    return _pack_messages(
        bucket_id, block_ids[is_shared], cells[is_shared], np.log2(doc_freqs[is_shared])
    )


@dataclass(frozen=True)
class _ShingleBlockProcessor:
    """Build a block's shingle frequency requests, then its shingle sets from the responses."""

    width: int
    percent: int
    n_buckets: int

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = block["text"].combine_chunks()
        parts = [
            compute_shingle_hashes(texts[row_slice], self.width)
            for row_slice in iter_row_slices(texts)
        ]
        hashes, sizes = map(np.concatenate, zip(*parts))
        return hashes, sizes

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to cells (bucket ID plus 32-bit key). Collisions only inflate frequencies."""
        return (
            (hashes >> 32) * np.uint64(self.n_buckets)
        ) >> 32 << 32 | hashes & 0xFFFFFFFF

    def ask(self, block: pa.Table) -> pa.Table:
        cells, counts = np.unique(
            self._cells(self._shingles(block)[0]), return_counts=True
        )
        return _pack_messages(block["block"][0].as_py(), cells >> 32, cells, counts)

    def describe(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, sizes = self._shingles(block)
        bucket_ids, cells, log_freqs = _unpack_messages(responses)
        shared_cells = pa.array(bucket_ids.astype(np.uint64) << 32 | cells)
        match_indices = (
            pc.index_in(self._cells(hashes), shared_cells).fill_null(-1).to_numpy()
        )
        log_freqs = np.append(log_freqs, np.uint8(0))[match_indices]

        offsets = counts_to_offsets(sizes)
        n_shared = np.diff(counts_to_offsets(log_freqs > 0)[offsets])
        min_overlap = -(-sizes * self.percent // 100)
        rows = (
            block.select(["doc_id", "text_hash"])
            .append_column("size", [sizes])
            .to_pylist()
        )
        for i in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
            doc_slice = slice(offsets[i], offsets[i + 1])
            freq_order = np.argsort(log_freqs[doc_slice], kind="stable")[-n_shared[i] :]
            shared = hashes[doc_slice][freq_order].view(np.int64)
            shared_log_freqs = log_freqs[doc_slice][freq_order]
            prefix_len = n_shared[i] - min_overlap[i] + 1
            rows[i] |= {
                "set_id": xxh3_128_hexdigest(np.append(shared, sizes[i]).tobytes()),
                "shared": shared,
                "n_rarest": prefix_len,
                "signature": shared[
                    np.searchsorted(shared_log_freqs, shared_log_freqs[prefix_len - 1])
                ],
            }
        return pa.Table.from_pylist(rows, _SETS_ARROW_SCHEMA)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold_pct: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id, text_hash, size`` for each row, plus prefix-filter columns for candidates.

    A set is a candidate if at least ``threshold_pct`` percent of its shingles are shared; no other
    set can reach that similarity. Its ``shared`` shingles follow a corpus-wide order, rarest first,
    so two sets that meet the threshold must overlap within their first ``n_rarest`` shingles.
    ``signature`` is a min-hash over the shingles in the same frequency band as the last one in that
    prefix, so it ignores a near-duplicate's own edits and is the same for most of a cluster. Sets
    with the same size and shared shingles are equally similar to any other set and get the same
    ``set_id``, e.g. exact duplicates or forms that differ only in a serial number.
    """
    text_bytes = (
        docs.agg(F.sum(octet_length(concat_ws("", "text")) + 64)).first()[0] or 0
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(text_bytes // block_bytes + 1, shuffle_partitions)
    processor = _ShingleBlockProcessor(width, threshold_pct, n_blocks)

    def repartition_and_group(df: DataFrame, column: str) -> GroupedData:
        return df.repartitionById(n_blocks, column).groupBy(column)

    def group_by_block() -> GroupedData:
        block_id = pmod(F.hash("doc_id", "text"), lit(n_blocks))
        df = docs.select(col("doc_id").cast("long"), xxhash64("text"), "text", block_id)
        return repartition_and_group(
            df.toDF("doc_id", "text_hash", "text", "block"), "block"
        )

    requests_df = group_by_block().applyInArrow(
        lambda block: processor.ask(block), _MESSAGES_DDL
    )
    responses_df = repartition_and_group(requests_df, "receiver").applyInArrow(
        _find_shared_shingles, _MESSAGES_DDL
    )
    return (
        group_by_block()
        .cogroup(repartition_and_group(responses_df, "receiver"))
        .applyInArrow(
            lambda block, responses: processor.describe(block, responses), _SETS_DDL
        )
    )
