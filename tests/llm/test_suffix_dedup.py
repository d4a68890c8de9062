"""Test duplicate span removal against a brute-force count of all sliding windows."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import flatten_utf8
from tallyhouse.llm.segments import split_into_segments
from tallyhouse.llm.suffix_dedup import (
    _pack_by_bucket,
    _filter_known_or_duplicate_records,
    remove_repeats,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, mutate_text, prose
from tests.support.compare import assert_rows


def reference_suffix_dedup(rows, length):
    """Yield ``(doc_id, text bytes, removed spans, kept bytes)`` for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
                spans.append((start, offset + length))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield doc_id, text, spans, b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def generate_overlapping_corpus(length):
    rng = Random(length)
    base_text = prose(rng, 2000)
    duplicate_text = prose(rng, 150)
    long_text = prose(rng, 40_000)

    def sample_excerpt():
        start = rng.randrange(len(base_text))
        return base_text[start : start + rng.randint(length // 2, 3 * length)]

    def repeat_random_token():
        return f"{rng.choice('mno')}t " * rng.randint(5, 90)

    def generate_shared_passage_texts(size):
        passage = rng.randbytes(size).hex()[:size]
        return [f"{prose(rng, 30)}<{passage}>{prose(rng, 30)}", f"({passage})", passage]

    texts = [
        base_text,
        base_text,
        long_text + long_text[5000:9000],
        *(mutate_text(rng, base_text[:3000], n_edits) for n_edits in range(1, 30, 3)),
        *("".join(sample_excerpt() for _ in range(4)) for _ in range(40)),
        *(
            text
            for size in range(length - 2, length + 3)
            for text in generate_shared_passage_texts(size)
        ),
        *(
            "z" * length,
            "y" * (length + 1),
            "ab" * length,
            "q" + "ab" * (length // 2) + "r",
        ),
        *(
            repeat_random_token() + repeat_random_token() + repeat_random_token()
            for _ in range(4)
        ),
        *("".join(rng.choices("01", [30, 1], k=4 * length)) for _ in range(6)),
        *EDGE_CASE_TEXTS,
    ]
    id_edge_cases = [(-1, duplicate_text), (-1, duplicate_text), (-1, sample_excerpt())]
    id_edge_cases += [(None, sample_excerpt()), (None, prose(rng, 99))]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize("length", [200, 50])
def test_spans_match_brute_force(spark, length):
    rows = generate_overlapping_corpus(length)
    docs = create_documents_df(
        spark, rows, "doc", "version", "spans", "removed", "start"
    )
    result = remove_repeats(docs, length).select(
        "doc_id", "removed", "kept_bytes", "spans"
    )
    expected = [
        (doc_id, spans, kept_bytes, "clash")
        for doc_id, _, spans, kept_bytes in reference_suffix_dedup(rows, length)
    ]
    assert_rows(result, expected)


def test_repeated_passages_query_matches_brute_force(spark, samples):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_suffix_dedup(
            list(zip(table["doc_id"], table["text"])), 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, str(samples / "sf0.001")), expected)


def test_detects_duplicates_across_batches_within_a_bucket():
    record_dtype = np.dtype(
        [("doc", "<i8"), ("start", "<i4"), ("fingerprint", "<i8"), ("known", "?")]
    )

    def build_batch(doc, fingerprints):
        fields = {"doc": [doc] * 3, "start": [0, 1, 2], "fingerprint": fingerprints}
        return _pack_by_bucket(
            pa.record_batch(fields | {"known": [False, False, doc == 2]}),
            record_dtype,
            1,
        )

    batches = map(build_batch, range(3), [[7, -8, 1], [2, 7, 3], [7, -8, 4]])
    matched_records = np.concatenate(
        list(_filter_known_or_duplicate_records(batches, record_dtype))
    )
    positions = sorted(matched_records[["doc", "start"]].tolist())
    assert positions == [(0, 0), (0, 1), (1, 1), (2, 0), (2, 1), (2, 2)]


def test_handles_empty_input(spark):
    assert_rows(remove_repeats(create_documents_df(spark, [])), [])


def test_segmentation_is_idempotent():
    data, bounds = flatten_utf8(pa.array([prose(Random(1), 500)]))
    segments = [
        data[start:end].tobytes()
        for _, start, end in zip(*split_into_segments(data, bounds, 20))
    ]
    data, bounds = flatten_utf8(pa.array(segments))
    _, starts, ends = split_into_segments(data, bounds, 20)
    assert (
        len(segments) > 50
        and (starts == bounds[:-1]).all()
        and (ends == bounds[1:]).all()
    )
