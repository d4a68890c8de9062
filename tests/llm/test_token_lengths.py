"""Test the token length histogram and its suffix sums against per-document token counts."""

import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import token_lengths
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_rows

TEXTS = [
    *(prose(Random(n), n % 37) for n in range(150)),
    *EDGE_CASE_TEXTS,
    "<|endoftext|> <s>",
    "x",
]


@pytest.fixture(scope="module")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def length_of(vocabularies):
    """Return a reference token counter for the default vocabulary, using an independent library."""
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_histogram_quantiles_and_truncated_totals(spark, length_of):
    lengths = sorted(map(length_of, TEXTS))
    docs = create_documents_df(
        spark, [(None, text) for text in TEXTS], "n_tokens", "band"
    )
    histogram = token_lengths.length_histogram(docs)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(limit):
        tail_lengths = [length for length in lengths if length >= limit]
        cdf = sum(length <= limit for length in lengths) / len(lengths)
        return (
            limit,
            lengths.count(limit),
            len(tail_lengths),
            sum(tail_lengths),
            cdf,
            count_retained_tokens(limit),
        )

    assert_rows(
        histogram,
        [
            (*build_expected_row(limit), len(lengths), sum(lengths))
            for limit in set(lengths)
        ],
    )
    assert_rows(
        token_lengths.length_quantiles(histogram, [0, 0.5, 1]),
        [(0.0, 0), (0.5, lengths[len(lengths) // 2]), (1.0, lengths[-1])],
    )
    limits = range(0, lengths[-1] + 9, 4)
    truncated_counts = {
        limit: sum(length > limit for length in lengths) for limit in limits
    }
    assert_rows(
        token_lengths.truncated_totals(histogram, limits),
        [
            (
                n,
                truncated_counts[n],
                count_retained_tokens(n),
                sum(lengths) - count_retained_tokens(n),
            )
            for n in limits
        ],
    )


def test_counts_tokens_in_long_texts_and_whitespace_runs(spark, length_of):
    texts = [prose(Random(1), 30_000), "a" + "\n" * 1_100_000 + " b" + " \n" * 6000]
    token_counts = token_lengths.count_tokens(
        create_documents_df(spark, enumerate(texts))
    )
    assert_rows(
        token_counts.select("doc_id", "n_tokens"), enumerate(map(length_of, texts))
    )


def test_supports_huggingface_and_sentencepiece_formats(spark, vocabularies, length_of):
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    )
    for filename, reference_count in [
        ("byte_bpe_50k.json", length_of),
        ("piece_bpe_32k.model", lambda text: len(sp_tokenizer.encode(text or ""))),
    ]:
        docs = create_documents_df(spark, enumerate(TEXTS))
        token_counts = token_lengths.count_tokens(docs, str(vocabularies / filename))
        assert_rows(
            token_counts.select("doc_id", "n_tokens"),
            enumerate(map(reference_count, TEXTS)),
        )


def test_handles_empty_input(spark):
    assert_rows(token_lengths.length_histogram(create_documents_df(spark, [])), [])
