"""Test held-out accuracy and calibration, and behaviour with too little training data."""

from random import Random

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import queries
from tallyhouse.llm.compression_classifier import (
    fit_compression_classifier,
    score_quality,
)
from tallyhouse.llm.sampling import held_out, sample_texts_by_label
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, table, words
from tests.support.compare import assert_rows

EXAMPLES = "text string, quality int"


def junk(random, count):
    """Generate deliberately corrupted text for low-quality examples."""
    return " ".join(
        word.upper() + random.choice(["!!", "###"]) for word in words(random, count)
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    scores_df = queries.quality_scores(spark, str(samples / "sf0.1"))
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.98 * len(rows) > 0
    assert sum((row.score - row.quality) ** 2 for row in rows) < 0.02 * len(rows)


def test_model_is_independent_of_held_out_labels_and_row_order(spark, samples):
    docs_df, labels_df = (
        table(spark, samples / "sf0.01", name) for name in ("documents", "labels")
    )
    flipped_quality = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    baseline = queries.fit_quality_classifier(docs_df, labels_df)
    labels_df = labels_df.withColumn("quality", flipped_quality)
    refitted = queries.fit_quality_classifier(docs_df.repartition(5), labels_df)
    assert (baseline.good, baseline.bad, list(baseline.slopes)) == (
        refitted.good,
        refitted.bad,
        list(refitted.slopes),
    )


def test_scores_full_text_and_handles_edge_cases(spark):
    random = Random(1)
    examples = [
        (generate(random, 200), int(generate is prose))
        for generate in (prose, junk) * 40
    ]
    examples += [
        (None, 1),
        ("", 0),
        ("unlabelled", None),
        ("strange", 7),
        *examples[:3],
    ]
    classifier = fit_compression_classifier(spark.createDataFrame(examples, EXAMPLES))
    texts = [
        prose(random, 100_000),
        prose(random, 2000) + junk(random, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x")], "score"
    )
    scores = [row.score for row in score_quality(docs_df, classifier).collect()]
    assert (
        scores[0] > 0.9 > 0.1 > scores[1]
        and scores[2:4] == [0, 0]
        and scores[-2] == scores[0]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert_rows(score_quality(create_documents_df(spark, []), classifier), [])


@pytest.mark.parametrize(
    "examples, score",
    [
        ([], 0.5),
        ([("a", 1), ("b", 1), ("c", 1)], 0.8),
        ([("a", 1), ("b", 1), ("c", 0), ("d", 0)], 0.5),
    ],
)
def test_score_falls_back_to_class_prior_with_few_examples(spark, examples, score):
    classifier = fit_compression_classifier(spark.createDataFrame(examples, EXAMPLES))
    [row] = score_quality(
        create_documents_df(spark, [(1, "some text")]), classifier
    ).collect()
    assert row.score == pytest.approx(score, abs=0.01)


def test_training_sample_is_bounded(spark):
    rows = [(f"{n} " * 50, 1) for n in range(500)] + [("same", 0)] * 500
    sample = sample_texts_by_label(
        spark.createDataFrame(rows, EXAMPLES), "quality", 20, 30
    )
    assert sample[0] == ([b"same"], 500)
    assert [len(text) for text in sample[1].texts] == [30] * 20
