"""Remove every substring that occurs more than once in a corpus, using distributed prefix doubling.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by increasingly long prefixes. Each
iteration pairs a position's rank with the rank at an offset, sorts and reranks the pairs, and
doubles the offset. A position is pruned once its rank is unique or its prefix reaches the threshold.

One row per byte would shuffle a hundred times the corpus size, so the alphabet consists of
content-defined :mod:`~tallyhouse.llm.segments` instead, giving a sparse suffix array with about one
position per 40 bytes. This confirms the interior of every repeat and rules out nearly all other
text. Only the few windows at the edges of repeats, and those containing no complete segment, remain
unresolved. These are verified individually, so the result is exact to the byte.
Segments and individual windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    flatten_utf8,
    counts_to_parent_indices,
    concat_ranges,
    iter_row_slices,
    run_start_mask,
    make_text_udf,
    without_spans,
)
from tallyhouse.llm.segments import split_into_segments, compute_fingerprints, pieces
from tallyhouse.operators.joins import lookup_join, stack
from tallyhouse.scratch import Workspace, materialise

MIN_LENGTH = 200
BUCKET_ROWS = 400_000

_KEY_COLUMNS = ["doc", "version"]
_RANGE_DDL = (
    "doc long, version int, start int, end int, fingerprint long, known boolean"
)
_PACKED_TYPES = {"long": "<i8", "int": "<i4", "boolean": "?"}

_BatchMapper = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _radius(length: int) -> int:
    return max(length // 10, 1)


def _row_key() -> list[Column]:
    """Return key columns that distinguish rows even if their ids are null or duplicated."""
    return [coalesce(col("doc_id").cast("long"), xxhash64("text")), F.hash("text")]


def _document_window(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*_KEY_COLUMNS).orderBy(*order_by)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"])
    )


def _build_range_batch(
    docs: pa.RecordBatch, doc_indices: np.ndarray, known: bool, **fields
) -> pa.RecordBatch:
    """Build ``_RANGE_DDL`` rows, plus extra position columns, for documents at ``doc_indices``."""
    fingerprints = fields.pop("fingerprint", pa.nulls(len(doc_indices), pa.int64()))
    position_cols = {name: values.astype(np.int32) for name, values in fields.items()}
    key_cols = {name: docs[name].take(doc_indices) for name in _KEY_COLUMNS}
    span_cols = {"start": position_cols.pop("start"), "end": position_cols.pop("end")}
    match_cols = {
        "fingerprint": fingerprints,
        "known": np.full(len(doc_indices), known),
    }
    return pa.record_batch(key_cols | span_cols | match_cols | position_cols)


def _mark_local_duplicates(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one representative per fingerprint, and all duplicated fingerprints."""
    order = np.argsort(fingerprints)
    is_first = run_start_mask(fingerprints[order])
    is_representative = np.empty_like(is_first)
    is_duplicate = np.empty_like(is_first)
    is_representative[order], is_duplicate[order] = is_first, ~(
        is_first & np.roll(is_first, -1)
    )
    return is_representative, is_duplicate


def _pack_by_bucket(
    batch: pa.RecordBatch, dtype: np.dtype, n_buckets: int
) -> pa.RecordBatch:
    """Serialise the rows into one binary array of records per non-empty bucket."""
    records = np.empty(len(batch), dtype)
    for name in dtype.names:
        records[name] = (
            batch[name].fill_null(0) if batch[name].null_count else batch[name]
        )
    keys = np.where(
        records["known"], records["doc"] + records["start"], records["fingerprint"]
    )
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    parts = [part.tobytes() for part in np.split(records.take(order), starts)[1:]]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "records": pa.array(parts, pa.binary()),
        }
    )


def _filter_known_or_duplicate_records(
    packed_batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield a bucket's ``known`` and duplicate records, buffering only one per fingerprint."""
    buffered = np.empty(0, dtype)
    for batch in packed_batches:
        records = flatten_utf8(batch["records"])[0].view(dtype)
        yield records.compress(records["known"])
        buffered = np.concatenate((buffered, records.compress(~records["known"])))
        is_representative, is_duplicate = _mark_local_duplicates(
            buffered["fingerprint"].copy()
        )
        buffered["known"] |= is_duplicate
        yield buffered.compress(~is_representative)
        buffered = buffered.compress(is_representative)
    yield buffered.compress(buffered["known"])


def _find_duplicate_rows(
    texts: DataFrame, build_rows: _BatchMapper, schema: str, n_rows: int
) -> DataFrame:
    """Filter about ``n_rows`` generated rows to those flagged ``known`` or sharing a fingerprint.

    Each task sends one row per fingerprint per batch for comparison and flags local duplicates as
    ``known``. These are bucketed by position, so a frequent passage cannot skew one bucket. Most
    rows are unique, so they are shuffled in packed form and only the results become Spark rows.
    """
    fields = map(str.split, schema.split(","))
    dtype = np.dtype([(name, _PACKED_TYPES[sql_type]) for name, sql_type in fields])
    n_buckets = max(
        n_rows // BUCKET_ROWS + 1, texts.sparkSession.sparkContext.defaultParallelism
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_bucket(rows, dtype, n_buckets)
            for rows in build_rows(batches)
            if len(rows)
        )

    def filter_bucket(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in filter(
            len, _filter_known_or_duplicate_records(packed_batches, dtype)
        ):
            yield pa.record_batch({name: records[name].copy() for name in dtype.names})

    return (
        texts.mapInArrow(pack_batches, "bucket int, records binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_bucket, schema)
        .withColumn("fingerprint", nullifzero("fingerprint"))
        .drop("known")
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _build_segment_rows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment with the distances to its neighbours' bounds, plus rows for long gaps.

    A gap has no fingerprint. None of its windows contains a complete segment.
    """
    for docs in _slice_batches(batches):
        data, offsets = flatten_utf8(docs["text"])
        doc_indices, starts, ends = split_into_segments(data, offsets, _radius(length))
        fingerprints = compute_fingerprints(pieces(data, starts, ends))
        starts = starts - offsets[doc_indices]
        ends = ends - offsets[doc_indices]

        # Gaps with no complete segment lie between adjacent segments and at both ends of a text.
        counts = np.bincount(doc_indices, minlength=len(docs))
        gap_starts = np.insert(starts + 1, counts.cumsum() - counts, 0)
        gap_ends = np.insert(ends - 1, counts.cumsum(), np.diff(offsets))
        prev_gap = np.arange(len(doc_indices)) + doc_indices
        fields = {
            "start": starts,
            "end": ends,
            "fingerprint": fingerprints,
            "position": concat_ranges(np.zeros_like(counts), counts),
            "room_before": starts - gap_starts[prev_gap],
            "room_after": gap_ends[prev_gap + 1] - ends,
        }
        for mask, known in zip(_mark_local_duplicates(fingerprints), (False, True)):
            selected_fields = {name: values[mask] for name, values in fields.items()}
            yield _build_range_batch(docs, doc_indices[mask], known, **selected_fields)

        # Gaps overlap inside a long segment. Assign windows in the overlap to the later gap.
        gap_ends[prev_gap] = np.minimum(gap_ends[prev_gap], starts + length)
        long_gaps = np.flatnonzero(gap_ends - gap_starts >= length)
        defaults = dict.fromkeys(
            ("position", "room_before", "room_after"), np.zeros(len(long_gaps))
        )
        doc_indices = counts_to_parent_indices(counts + 1)[long_gaps]
        yield _build_range_batch(
            docs,
            doc_indices,
            True,
            start=gap_starts[long_gaps],
            end=gap_ends[long_gaps],
            **defaults,
        )


def _with_rank_pairs(ranked: DataFrame, offset: int) -> DataFrame:
    """Add the rank and end of the prefix ``offset`` positions ahead, or null if it was pruned."""
    offset_window = _document_window("position").rangeBetween(offset, offset)
    return ranked.withColumns(
        {
            "next_rank": F.max("rank").over(offset_window),
            "next_end": F.max("end").over(offset_window),
        }
    )


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Rerank positions by their rank pair, and drop those whose pair is unique.

    Pairs are aggregated before the sort, so even a heavily skewed pair contributes only one row.
    """
    pair_cols = ["rank", "next_rank"]
    ranks = (
        pairs.groupBy(*pair_cols)
        .count()
        .filter(col("count") > 1)
        .repartitionByRange(*pair_cols)
        .sortWithinPartitions(*pair_cols)
        .select(*pair_cols, monotonically_increasing_id().alias("new_rank"))
    )
    return lookup_join(pairs, ranks, pair_cols).select(
        *_KEY_COLUMNS,
        "position",
        "start",
        col("next_end").alias("end"),
        col("new_rank").alias("rank"),
    )


def _find_confirmed_spans(
    workspace: Workspace, initial_level: DataFrame, length: int
) -> DataFrame:
    """Run prefix doubling to completion and return the merged spans that reached ``length``."""
    is_long = col("end") - col("start") >= length
    levels, offset = [initial_level], 1
    while not (
        pairs := levels[-1].filter(~is_long & col("next_rank").isNotNull())
    ).isEmpty():
        offset *= 2
        levels.append(workspace.write(_with_rank_pairs(_rerank_pairs(pairs), offset)))
    spans = workspace.write(_merge_document_spans(stack(levels).filter(is_long)))
    workspace.free(*levels[1:])
    return spans


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` spans within each document."""
    running_window = _document_window("start", "end").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_max_end = F.max("end").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            *_KEY_COLUMNS,
            "start",
            "end",
            (col("start") > prev_max_end).alias("after_gap"),
        )
        .withColumn("run", count_if("after_gap").over(running_window))
        .groupBy(*_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_windows(
    segments: DataFrame, confirmed: DataFrame, length: int
) -> DataFrame:
    """For each repeated segment, find windows where it is the first segment and none is unique.

    Window starts range from ``first`` to ``last``, relative to the segment's start. Those from
    ``first_open`` onwards are not contained in a confirmed span.
    """
    min_start = col("start") - col("room_before")
    rows = stack(
        [
            segments.withColumn("at", min_start),
            confirmed.toDF(*_KEY_COLUMNS, "at", "proven_end"),
        ]
    )
    chain_boundary = when(col("next_rank").isNull(), col("end") + col("room_after"))
    chain_end = F.min(chain_boundary).over(_document_window(desc("at")))
    confirmed_end = F.max("proven_end").over(_document_window("at"))
    first = greatest(min_start, col("end") - length)
    return rows.select(
        *_KEY_COLUMNS,
        "start",
        "fingerprint",
        (first - col("start")).alias("first"),
        (greatest(first, confirmed_end - length + 1) - col("start")).alias(
            "first_open"
        ),
        (least("start", chain_end - length) - col("start")).alias("last"),
    ).filter(col("first") <= col("last"))


def _find_unresolved_spans(windows: DataFrame, length: int) -> DataFrame:
    """Return spans covering the unresolved windows and every window that could match one.

    Identical windows have the same first segment at the same relative offset.
    """
    unresolved_ranges = (
        windows.filter(col("first_open") <= col("last"))
        .groupBy("fingerprint")
        .agg(
            F.min("first_open").alias("asked_first"), F.max("last").alias("asked_last")
        )
    )
    first = greatest("first", "asked_first")
    last = least("last", "asked_last")
    start = col("start") + first
    end = col("start") + last + length
    matches = lookup_join(windows, unresolved_ranges, ["fingerprint"]).filter(
        first <= last
    )
    return matches.select(*_KEY_COLUMNS, start.alias("start"), end.alias("end"))


def _build_excerpt_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per entry in each document's ``spans``, with its bytes as ``text``."""
    for docs in _slice_batches(batches):
        data, offsets = flatten_utf8(docs["text"])
        doc_indices = counts_to_parent_indices(docs["spans"].value_lengths().to_numpy())
        starts, ends = (field.to_numpy() for field in docs["spans"].flatten().flatten())
        excerpts = list(
            pieces(data, offsets[doc_indices] + starts, offsets[doc_indices] + ends)
        )
        fingerprints = compute_fingerprints(excerpts)
        rows = _build_range_batch(
            docs, doc_indices, False, start=starts, end=ends, fingerprint=fingerprints
        )
        yield rows.append_column("text", pa.array(excerpts, pa.binary()))


def _build_window_rows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts' sliding windows, merging each run of known duplicates into one row."""
    for excerpts in _slice_batches(batches):
        data, offsets = flatten_utf8(excerpts["text"])
        counts = np.diff(offsets) - length + 1
        excerpt_indices = counts_to_parent_indices(counts)
        positions = concat_ranges(offsets[:-1], counts)
        starts = concat_ranges(excerpts["start"].to_numpy(), counts)
        fingerprints = compute_fingerprints(pieces(data, positions, positions + length))

        is_representative, is_duplicate = _mark_local_duplicates(fingerprints)
        fields = {
            "start": starts[is_representative],
            "end": starts[is_representative] + length,
            "fingerprint": fingerprints[is_representative],
        }
        yield _build_range_batch(
            excerpts, excerpt_indices[is_representative], False, **fields
        )
        excerpt_indices = excerpt_indices[is_duplicate]
        starts = starts[is_duplicate]
        is_run_start = run_start_mask(excerpt_indices) | run_start_mask(
            starts - np.arange(len(starts))
        )
        is_run_end = np.roll(is_run_start, -1)
        yield _build_range_batch(
            excerpts,
            excerpt_indices[is_run_start],
            True,
            start=starts[is_run_start],
            end=starts[is_run_end] + length,
        )


def _verify_candidate_spans(
    workspace: Workspace, candidate_docs: DataFrame, length: int
) -> DataFrame:
    """Find duplicate windows within the documents' ``spans``. No two spans may share a window.

    Copies of a passage produce identical excerpts, which are marked as duplicates in full. Only one
    copy is split into windows, to detect partial matches with other excerpts.
    """
    excerpts = workspace.write(
        candidate_docs.mapInArrow(_build_excerpt_rows, f"{_RANGE_DDL}, text binary")
    )
    distinct_excerpts = workspace.write(
        excerpts.groupBy("fingerprint")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*_KEY_COLUMNS, "start", "text")).alias("one"),
        )
        .select("fingerprint", "copies", "one.*")
    )
    duplicate_keys = distinct_excerpts.filter(col("copies") > 1).select("fingerprint")
    full_matches = workspace.write(
        lookup_join(excerpts.drop("text"), duplicate_keys, ["fingerprint"])
    )
    workspace.free(excerpts)
    n_windows = _sum_column(distinct_excerpts, F.length("text") - length + 1)
    windows = _find_duplicate_rows(
        distinct_excerpts, partial(_build_window_rows, length), _RANGE_DDL, n_windows
    )
    return stack([full_matches, workspace.write(windows.drop("fingerprint"))])


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy(*_KEY_COLUMNS).agg(sorted_spans.alias("spans"))


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the sorted ``spans`` of repeated text for each document that has any."""
    with Workspace(texts.sparkSession) as workspace:
        schema = f"{_RANGE_DDL}, position int, room_before int, room_after int"
        n_segments = _sum_column(texts, octet_length("text")) // (
            2 * _radius(length) + 1
        )
        ranges = workspace.write(
            _find_duplicate_rows(
                texts, partial(_build_segment_rows, length), schema, n_segments
            )
        )
        is_gap = col("fingerprint").isNull()
        distinct_segments = ranges.filter(~is_gap).repartition(*_KEY_COLUMNS).distinct()
        segments = workspace.write(
            _with_rank_pairs(
                distinct_segments.withColumn("rank", col("fingerprint")), 1
            )
        )
        confirmed = _find_confirmed_spans(workspace, segments, length)

        windows = workspace.write(_find_candidate_windows(segments, confirmed, length))
        candidates = stack(
            [_find_unresolved_spans(windows, length), ranges.filter(is_gap).distinct()]
        )
        candidates = workspace.write(_group_spans_by_document(candidates))
        workspace.free(ranges, segments, windows)
        verified = _verify_candidate_spans(
            workspace, texts.join(candidates, _KEY_COLUMNS), length
        )
        return materialise(
            _group_spans_by_document(
                _merge_document_spans(stack([confirmed, verified]))
            )
        )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs at another position.

    Adds or replaces ``removed``, the maximal ``start, end`` ranges of removed UTF-8 bytes, and
    ``kept_bytes``, which may begin or end mid-character. All occurrences are removed, even if they
    overlap or share a document. Matches never cross documents. Null text is treated as empty. Each
    row is a separate document regardless of ``doc_id``, so duplicate rows count as repeats.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(*_row_key(), "text").toDF(*_KEY_COLUMNS, "text")
    spans = _find_repeated_spans(texts, min_length)
    docs = docs.drop("removed")
    join_condition = [
        key_col == spans[name] for key_col, name in zip(_row_key(), _KEY_COLUMNS)
    ]
    removed = coalesce(spans["spans"], array()).alias("removed")
    remaining_bytes = make_text_udf(without_spans, "binary")(
        when(size("removed") > 0, col("text")), "removed"
    )
    return (
        docs.alias("docs")
        .join(spans, join_condition, "left")
        .select("docs.*", removed)
        .withColumn(
            "kept_bytes",
            coalesce(remaining_bytes, col("text").cast("binary"), lit(b"")),
        )
    )
