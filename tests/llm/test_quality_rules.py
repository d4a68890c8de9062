"""Test compiled quality rules against a Python reference and labelled data, and check the query plan."""

import re
from collections import Counter
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import Rule, apply_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, words
from tests.support.compare import assert_rows

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "b\t", "A ", "é|\n", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 60_000) * 2]),
        (None, "a"),
        (None, "a"),
    ]
    result = apply_rules(create_documents_df(spark, rows, "n_words", "kept", "at"))
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_rows(result.select("doc_id", *BASE_COUNTS), expected)


def test_each_rule_flags_its_violation(spark):
    rng = Random(2)
    clean_text = prose(rng, 200)
    lines = clean_text.split("\n")
    text_by_rule = {
        None: clean_text,
        "too_short": "the end",
        "repeated_phrases": " ".join(clean_text.split() * 2),
        "word_length": " the ".join(word * 12 for word in words(rng, 60)),
        "symbols": clean_text.replace(". ", " ### ").replace(" of ", "|"),
        "few_stop_words": " ".join(words(rng, 100)),
        "shouting": clean_text.upper().replace(" THE ", " the "),
        "repeated_lines": " ".join(lines) + "\nHome\nHome\nHome\nHome",
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "..\n".join(lines),
    }
    result = apply_rules(create_documents_df(spark, enumerate(text_by_rule.values())))
    expected = [
        (doc_id, [rule] if rule else [], not rule)
        for doc_id, rule in enumerate(text_by_rule)
    ]
    assert_rows(result.select("doc_id", "broken_rules", "kept"), expected)


def test_value_equal_to_threshold_passes(spark):
    def build_text(n_unique_words):
        return " ".join(["a b c d e"] * 2 + [f"w{n}" for n in range(n_unique_words)])

    rules = [Rule("repeats", "n_repeat_words", per="n_words", high=0.2)]
    result = apply_rules(
        create_documents_df(
            spark, [(1, build_text(40)), (2, build_text(39)), (3, None)]
        ),
        rules,
    )
    assert_rows(result.select("doc_id", "kept"), [(1, True), (2, False), (3, True)])


def test_handles_empty_input_and_rejects_unknown_metrics(spark):
    assert_rows(apply_rules(create_documents_df(spark, [])), [])
    with pytest.raises(ValueError, match="n_emoji"):
        apply_rules(create_documents_df(spark, []), [Rule("emoji", "n_emoji")])


def test_quality_verdicts_query_matches_labels_without_python_udfs_or_shuffle(
    spark, samples
):
    result = queries.quality_verdicts(spark, str(samples / "sf0.01"))
    plan = result.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("split(") == 1

    labelled = result.join(
        spark.read.parquet(f"{samples}/sf0.01/labels.parquet"), "doc_id"
    )
    rows = labelled.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows) > 0
