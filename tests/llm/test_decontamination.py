"""Test the FM-index and span removal against a brute-force sliding-window search."""

import re
from collections import defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.fm_index import FMIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_corpus_sql,
    create_documents_df,
    mutate_text,
    prose,
)
from tests.support.compare import assert_rows

ITEMS = "item_id long, text string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@settings(deadline=None, database=None)
@given(
    symbols=st.lists(st.integers(1, 3), max_size=150),
    phrase=st.lists(st.integers(1, 4), min_size=1, max_size=5),
)
def test_fm_index_finds_all_occurrences(symbols, phrase):
    symbols = [4, *symbols]
    index = FMIndex(np.array(symbols), sample_every=7)
    _, starts = index.find(np.array([[*phrase, -1]]), np.array([len(phrase)]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(starts) == expected


def reference_decontaminate(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = WORD.findall((text or "").encode().lower())
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        text_bytes = bytearray((text or "").encode())
        matches = list(WORD.finditer(bytes(text_bytes).lower()))
        tokens, hit_positions, item_ids = [match[0] for match in matches], set(), set()
        for start, ngram in (
            (i, tuple(tokens[i : i + n])) for n in sizes for i in range(len(tokens))
        ):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= item_ids_by_ngram[ngram] - {None}
        for is_hit, run in groupby(
            reversed(range(len(tokens))), hit_positions.__contains__
        ):
            if is_hit and (run := list(run)):
                del text_bytes[matches[run[-1]].start() : matches[run[0]].end()]
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, item_ids)
        ), text and text_bytes.decode()


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 5000, "block_bytes": 1000}])
def test_find_contamination_matches_brute_force(spark, sizes):
    rng = Random(3)
    passages = [prose(rng, 25) for _ in range(12)]
    items = [
        *enumerate(passages),
        (2, passages[2]),
        (3, "Short ÉCOLE"),
        (100, passages[9]),
    ]
    items += [(20, None), (21, "?!"), (None, "no id at all"), (22, "zözö")]
    head = " ".join(passages[0].split()[:9])
    tail = " ".join(passages[0].split()[9:18])
    texts = [
        *(
            f"{prose(rng, 20)} {mutate_text(rng, text, n)}"
            for text in passages
            for n in range(3)
        ),
        *(
            head,
            tail,
            f"{passages[1]}; {passages[2]}",
            passages[4].title().replace(" ", "_"),
        ),
        *(
            "short, ÉCOLE",
            "short école",
            "No id at all!",
            f"{prose(rng, 30_000)} {passages[5]}",
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, passages[9])]
    docs = create_documents_df(spark, rows, "spans", "item_ids", "n_words", "item_id")
    contamination = find_contamination(
        docs, spark.createDataFrame(items, ITEMS), **sizes
    )
    result = contamination.select(
        "doc_id", "n_words", "n_hit", "item_ids", "clean_text"
    )
    assert_rows(result, reference_decontaminate(rows, items))


def test_handles_empty_corpus_or_benchmark(spark):
    items = spark.createDataFrame([(1, "word")], ITEMS)
    assert_rows(find_contamination(create_documents_df(spark, []), items), [])
    result = find_contamination(
        create_documents_df(spark, [(1, "a word"), (2, None)]), items.limit(0)
    )
    assert_rows(
        result.select("n_words", "n_hit", "clean_text"),
        [(2, 0, "a word"), (0, 0, None)],
    )


def test_benchmark_overlap_query_matches_sql(spark, samples):
    result = queries.benchmark_overlap(spark, str(samples / "sf0.001"))
    assert_corpus_sql(result, queries_sql.BENCHMARK_OVERLAP, samples / "sf0.001")
    assert result.filter("contaminated").count() > 0
