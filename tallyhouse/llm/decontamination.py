"""Find and remove the passages that training documents share with benchmark items.

Each task builds a word-level FM-index for every shard (a few megabytes of documents) that it reads.
Benchmark n-grams are located by backward search in that index, and overlapping or adjacent matches
are merged into spans. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    build_list_array,
    merge_spans,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    build_struct_array,
    make_text_udf,
    with_struct_fields,
    without_spans,
)
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.words import ASCII_NON_ALPHANUMERICS, split_words
from tallyhouse.scratch import Workspace, materialise

WINDOW_WORDS = 10
SHARD_BYTES = 3 << 20
BLOCK_BYTES = 4 << 20

_SPANS_DDL = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_MATCHES_DDL = f"struct<n_words: long, spans: {_SPANS_DDL}, items: array<string>, clean_text: binary>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index of the distinct n-grams in one block of benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray  # One row of vocabulary indices per n-gram, padded with -1
    item_ids: pa.Array
    items: (
        np.ndarray
    )  # Indices into item_ids of the items containing each n-gram, in n-gram order
    item_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _NgramIndex:
        words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
        offsets = counts_to_offsets(words.counts)
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_idx = counts_to_parent_indices(ngram_counts)
        word_idx = concat_ranges(offsets[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        ngrams = np.append(words.ids, -1)[
            np.where(word_idx < offsets[item_idx + 1, None], word_idx, -1)
        ]
        unique_ngrams, ngram_ids = np.unique(
            ngrams.astype(np.int32), axis=0, return_inverse=True
        )
        return cls(
            words.vocabulary,
            unique_ngrams,
            items["item_id"].combine_chunks(),
            item_idx[np.argsort(ngram_ids)],
            counts_to_offsets(np.bincount(ngram_ids)),
        )

    def spelled_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams as shard symbols (negative if out of vocabulary) and their lengths."""
        symbols = pc.add(
            pc.index_in(self.vocabulary, vocabulary), _FIRST_WORD
        ).fill_null(-1)
        return symbols.to_numpy().astype(np.int32)[self.words], (self.words >= 0).sum(
            axis=1
        )

    def items_by_text(
        self, texts: np.ndarray, ngram_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the ids of the items containing any of its matched n-grams."""
        texts, ngram_ids = _distinct_pairs(texts, ngram_ids)
        counts = self.item_offsets[ngram_ids + 1] - self.item_offsets[ngram_ids]
        item_idx = self.items[concat_ranges(self.item_offsets[ngram_ids], counts)]
        texts, item_idx = _distinct_pairs(np.repeat(texts, counts), item_idx)
        return build_list_array(
            np.bincount(texts, minlength=n_texts), self.item_ids.take(item_idx)
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) + right), 1 << 32)


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier_spans: pa.ListArray
) -> pa.Array:
    ngrams: _NgramIndex = block.value
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    # A sentinel after each text prevents matches and merged spans from crossing text boundaries.
    offsets = counts_to_offsets(words.counts + 1)
    fm_index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.counts.cumsum(), _END_OF_TEXT)
    )
    symbols, lengths = ngrams.spelled_in(words.vocabulary)
    ngram_ids, starts = fm_index.find(symbols, lengths)
    item_ids = ngrams.items_by_text(
        np.searchsorted(offsets, starts, "right") - 1, ngram_ids, len(texts)
    )

    prev_spans = earlier_spans.flatten()
    prev_starts = np.repeat(offsets[:-1], earlier_spans.value_lengths())
    prev_starts += prev_spans.field("first_word").to_numpy()
    starts = np.concatenate((starts, prev_starts))
    span_lengths = np.concatenate(
        (lengths[ngram_ids], prev_spans.field("n_words").to_numpy())
    )
    starts, ends = merge_spans(starts, starts + span_lengths)

    text_idx = np.searchsorted(offsets, starts, "right") - 1
    spans = build_list_array(
        np.bincount(text_idx, minlength=len(texts)),
        build_struct_array(
            first_word=starts - offsets[text_idx],
            n_words=ends - starts,
            start=words.starts[starts - text_idx] - words.text_starts[text_idx],
            end=words.ends[ends - 1 - text_idx] - words.text_starts[text_idx],
        ),
    )
    cleaned = without_spans(texts, spans)
    return build_struct_array(
        n_words=words.counts, spans=spans, items=item_ids, clean_text=cleaned
    )


def _search_block(
    docs: DataFrame, items: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Search for one block of items and merge the results into each document's existing matches."""
    block = docs.sparkSession.sparkContext.broadcast(
        _NgramIndex.of(items.toArrow(), window)
    )
    matches = make_text_udf(partial(_search_shard, block), _MATCHES_DDL, shard_bytes)(
        "text", "spans"
    )
    item_ids = sort_array(array_compact(array_union("item_ids", matches["items"])))
    merged_matches = matches.withField("item_ids", item_ids).dropFields("items")
    return with_struct_fields(docs, merged_matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the full text of each document for all benchmark n-grams of ``window`` words.

    Adds or replaces ``n_words``; ``spans``, the maximal runs of matched words, each with its word
    range and UTF-8 byte range; ``n_hit``, the matched word count; ``item_ids``, as sorted strings;
    and ``clean_text``, the text with the spans removed. A null text has no words and stays null.
    Duplicate documents are searched independently.

    ``benchmark`` has ``item_id, text``. An item shorter than the window is a single n-gram, and one
    with no words matches nothing. Rows with the same id count as one item. Matches for an item with
    a null id are removed from documents but not listed in ``item_ids``. Items are broadcast in
    blocks of about ``block_bytes``, each of which requires one pass over the corpus.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    block_number = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    def search(df: DataFrame, block: int) -> DataFrame:
        return _search_block(
            df, items.filter(block_number == block), window, shard_bytes
        )

    empty_matches = {
        "spans": array().cast(_SPANS_DDL),
        "item_ids": array().cast("array<string>"),
    }
    result_df = search(docs.withColumns(empty_matches), 0)
    with Workspace(docs.sparkSession) as workspace:
        stale_checkpoints: list[DataFrame] = []
        for block in range(1, n_blocks):
            checkpoint_df = (
                materialise(result_df)
                if block == n_blocks - 1
                else workspace.write(result_df)
            )
            workspace.free(*stale_checkpoints)
            stale_checkpoints, result_df = [checkpoint_df], search(checkpoint_df, block)
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )
    clean_text = coalesce(col("clean_text").cast("string"), "text")
    return result_df.withColumns({"n_hit": n_hit, "clean_text": clean_text})
