"""Compute the exact distribution of document token counts and the effect of context limits.

Each text is tokenised once and only a count per length is shuffled. Since ``n`` distinct lengths
require about ``n^2 / 2`` tokens, the histogram stays small. Quantiles and truncation totals are
derived from its suffix sums without rescanning the corpus.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    sqrt,
    when,
)

from tallyhouse.llm.arrays import make_text_udf
from tallyhouse.scratch import materialise

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern that splits text before a rank file's BPE merges are applied.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# One pre-token of that pattern: a very long whitespace run, excluding the character before a word.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!{_SPACE})({_SPACE}{{10000,}})(?={_SPACE}|\Z)")

TokenCounter = Callable[[str], int]


def _build_tiktoken_counter(content: bytes) -> TokenCounter:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @lru_cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding("ranks", **options).encode_ordinary

    def count(text: str) -> int:
        # Very long whitespace runs overflow the encoder's regex stack, so split them out first.
        parts = _LONG_WHITESPACE_RUN.split(text) if len(text) > 100_000 else [text]
        return sum(
            len(get_encoder("(?s).+" if index % 2 else RANK_FILE_PATTERN)(part))
            for index, part in enumerate(parts)
        )

    return count


def _build_huggingface_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _build_tiktoken_counter,
    ".json": _build_huggingface_counter,
    ".model": _build_sentencepiece_counter,
}


@lru_cache(maxsize=1)
def _get_token_counter(suffix: str, content: bytes) -> TokenCounter:
    return _COUNTER_FACTORIES[suffix](content)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text (0 if null or empty).

    ``vocabulary`` is a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file, by default
    ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``. The file is broadcast to the executors.
    No special tokens are added, and any that appear in the input are encoded as ordinary text.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(f"{path} is not one of {', '.join(_COUNTER_FACTORIES)}")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (path.suffix, path.read_bytes())
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        count = _get_token_counter(*broadcast_vocab.value)
        return pa.array(
            [count(text) if text else 0 for text in texts.to_pylist()], pa.int64()
        )

    return docs.withColumn(
        "n_tokens", make_text_udf(count_batch_tokens, "long")("text")
    )


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, or no rows for empty input.

    ``n_docs`` counts the documents of that length, including duplicates. ``docs_at_least`` and
    ``tokens_at_least`` are suffix sums over that length and all greater ones. For a context limit
    of ``n_tokens``, ``share_fitting`` is the fraction of documents that fit and ``truncated_tokens``
    is the total left after truncation. Every row includes ``total_docs`` and ``total_tokens``.
    """
    lengths = materialise(
        count_tokens(docs.select("text"), vocabulary)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("band", floor(sqrt("n_tokens")))
    ).withColumn("tokens", col("n_tokens") * col("n_docs"))

    # A text has under 2^31 tokens, so this unpartitioned window sees fewer than 50,000 bands.
    longest_first = Window.orderBy(desc("band"))
    longer_bands = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = lengths.groupBy("band").agg(
        coalesce(F.sum(F.sum("n_docs")).over(longer_bands), lit(0)).alias("docs_above"),
        coalesce(F.sum(F.sum("tokens")).over(longer_bands), lit(0)).alias(
            "tokens_above"
        ),
        F.sum(F.sum("n_docs")).over(all_bands).alias("total_docs"),
        F.sum(F.sum("tokens")).over(all_bands).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    docs_at_least = col("docs_above") + F.sum("n_docs").over(band_window)
    tokens_at_least = col("tokens_above") + F.sum("tokens").over(band_window)
    excess_tokens = tokens_at_least - col("n_tokens") * docs_at_least
    docs_within_limit = col("total_docs") - docs_at_least + col("n_docs")
    return lengths.join(broadcast(bands), "band").select(
        "n_tokens",
        "n_docs",
        docs_at_least.alias("docs_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (docs_within_limit / col("total_docs")).alias("share_fitting"),
        (col("total_tokens") - excess_tokens).alias("truncated_tokens"),
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``share, n_tokens``: the smallest length covering at least that share of documents."""
    return (
        histogram.withColumn(
            "share", explode(lit(list(probabilities)).cast("array<double>"))
        )
        .filter(col("share_fitting") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``context_limit, docs_cut, tokens_kept, tokens_lost`` for each limit."""
    limit = col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(when(col("n_tokens") > limit, col(suffix_sum_col)).otherwise(0))

    tokens_lost = total_above_limit("tokens_at_least") - limit * total_above_limit(
        "docs_at_least"
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            total_above_limit("docs_at_least").alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )
