"""Test Jaccard links and connected components against a brute-force all-pairs comparison."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jaccard_join, queries
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyhouse.llm.shingle_sets import build_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_text,
    prose,
    words,
)
from tests.support.compare import assert_rows


def reference_jaccard_join(rows, percent=80):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbours = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[i] for i in frontier)) - visited
        min_id = min({rows[i][0] for i in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[row_index]), min_id, len(
            neighbours[row_index] - {row_index}
        )


def generate_overlapping_corpus():
    rng = Random(7)
    base_text = prose(rng, 150)
    passage = prose(rng, 60)
    long_text = prose(rng, 20_000)
    chain_words = words(rng, 400)
    numbered_words = [f"w{n}" for n in range(105)]
    templates = [
        [" ".join(words(rng, size)) for _ in range(2)] for size in (18, 23, 40)
    ]
    texts = [
        *(mutate_text(rng, base_text, rng.randint(0, 6)) for _ in range(80)),
        *(f"{passage} {prose(rng, rng.randint(1, 40))}" for _ in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            f"{prefix} no{len(prefix)}-{n} {suffix}"
            for prefix, suffix in templates
            for n in range(9)
        ),
        " ".join(templates[1]),
        *(" ".join(numbered_words[:size]) for size in (84, 104, 105)),
        *(
            long_text,
            mutate_text(rng, long_text, 100),
            base_text.replace(" ", "\t\n").replace("the", "THE"),
        ),
        *(
            "a b c",
            "A  B\nC",
            "a b",
            "a b c d",
            "é",
            "É",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
        (None, base_text),
        (None, "no id"),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize("percent, group_members", [(80, 256), (80, 5), (50, 20)])
def test_components_and_links_match_brute_force(spark, percent, group_members):
    rows = generate_overlapping_corpus()
    docs = create_documents_df(
        spark, rows, "block", "size", "component_id", "text_hash"
    )
    result = jaccard_components(docs, percent=percent, group_members=group_members)
    assert_rows(result, reference_jaccard_join(rows, percent))


@pytest.mark.parametrize("percent, group_members", [(80, 3), (50, 8)])
def test_deduplication_keeps_min_doc_id_per_component(spark, percent, group_members):
    rows = list(enumerate(text for _, text in generate_overlapping_corpus()))
    docs = create_documents_df(spark, rows, "family", "first")
    result = drop_near_duplicates(docs, percent=percent, group_members=group_members)
    assert_rows(
        result.select("doc_id"),
        {(min_id,) for _, _, min_id, _ in reference_jaccard_join(rows, percent)},
    )


def test_deduplication_avoids_all_pairs_group_comparison(spark, monkeypatch):
    rng = Random(9)
    original_link_sets = jaccard_join._link_sets
    pair_counts = []

    def link_sets_spy(matrix, group_pairs, percent):
        pair_counts.append(group_pairs.count())
        return original_link_sets(matrix, group_pairs, percent)

    monkeypatch.setattr(jaccard_join, "_link_sets", link_sets_spy)
    base_text = prose(rng, 400)
    docs = create_documents_df(
        spark, [(n, mutate_text(rng, base_text, 2)) for n in range(1500)]
    )
    assert_rows(drop_near_duplicates(docs, group_members=10).select("doc_id"), [(0,)])
    # Comparing all 150 groups with each other would produce over 11,000 pairs.
    assert 100 < sum(pair_counts) < 1000


def test_near_duplicate_components_query_matches_brute_force(spark, samples):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = list(reference_jaccard_join(list(zip(table["doc_id"], table["text"]))))
    assert any(n_links for *_, n_links in expected)
    assert_rows(
        queries.near_duplicate_components(spark, str(samples / "sf0.001")), expected
    )


def test_documents_differing_only_by_serial_number_share_a_shingle_set(spark):
    template = prose(Random(8), 100)
    docs = create_documents_df(
        spark, [(n, f"{template} invoice-{n} {template[::-1]}") for n in range(2000)]
    )
    assert build_shingle_sets(docs, 5, 80).select("set_id").distinct().count() == 1


def test_handles_empty_input(spark):
    assert_rows(jaccard_components(create_documents_df(spark, [])), [])
