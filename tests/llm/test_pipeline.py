"""Test that each pipeline stage drops or modifies the targeted rows and leaves the rest unchanged."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallyhouse.llm import stages
from tallyhouse.llm.decontamination import find_contamination
from tests.llm.corpus import create_documents_df, mutate_text, prose, table
from tests.support.compare import assert_rows

CLASHING_COLUMNS = [
    "row",
    "first",
    "score",
    "spans",
    "secrets",
    "clean_text",
    "quality",
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = prose(Random(0), 100_000)


def add_metadata(rows):
    return [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in rows
    ]


def assert_stage(spark, stage, data_dir, rows, expected):
    docs = spark.createDataFrame(add_metadata(rows), COLUMNS)
    docs = docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})
    result = stage(spark, docs, str(data_dir))
    assert result.dtypes == docs.dtypes
    assert_rows(result, [(*row, *CLASHING_COLUMNS) for row in add_metadata(expected)])


def test_drops_low_quality_documents(spark, tmp_path):
    rng = Random(1)
    clean_rows = [(n, prose(rng, 200)) for n in [*range(60), None]] + [(300, LONG_TEXT)]
    # The text is intentionally corrupted for this test.
    corrupted_rows = [
        (n, prose(rng, 200).upper().replace(" ", "$$$ ")) for n in range(60, 120)
    ]
    labels = [(n, int(n < 60)) for n in range(10, 110)] + [
        (10, 1),
        (11, None),
        (None, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [*clean_rows, clean_rows[0], *corrupted_rows, (200, None), (201, "")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_stage(
        spark, stages.drop_low_quality, tmp_path, rows, [*clean_rows, clean_rows[0]]
    )


def test_keeps_one_document_per_near_duplicate_cluster(spark, tmp_path):
    rng = Random(2)
    text = prose(rng, 300)
    expected = [(1, mutate_text(rng, text, 1)), (5, "same"), (5, "unlike"), (6, "")]
    expected += [(7, ""), (None, None), (8, LONG_TEXT)]
    duplicates = [
        (2, text),
        (3, text),
        (None, text),
        (5, "same"),
        (9, LONG_TEXT + " more"),
    ]
    assert_stage(
        spark, stages.drop_near_duplicates, tmp_path, expected + duplicates, expected
    )


def test_removes_benchmark_passages(spark, tmp_path):
    item = "which of these ten words is the answer to this question"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_rows = [
        (2, "which of these"),
        (2, "which of these"),
        (3, None),
        (None, ""),
        (5, LONG_TEXT),
    ]
    rows = [(1, f"Quiz: {item.title()}? Go."), *clean_rows]
    expected = [(1, "Quiz: ? Go."), *clean_rows]
    assert_stage(
        spark,
        stages.cut_benchmark_passages,
        tmp_path,
        [*rows, (4, f"{item}?")],
        expected,
    )


def test_redacts_secrets(spark, tmp_path):
    clean_rows = [(2, "a token of thanks"), (3, None), (None, ""), (4, LONG_TEXT)]
    # The password is a dummy value for this test.
    rows = [(1, "password: made-up-pw"), *clean_rows]
    expected = [(1, "password: [REDACTED]"), *clean_rows]
    assert_stage(spark, stages.redact_secrets, tmp_path, rows * 2, expected * 2)


def test_mix_sources_handles_edge_cases(spark, tmp_path):
    rows = [
        *((n, "ten " * 10) for n in range(400)),
        (1, "ten " * 10),
        (None, None),
        (400, LONG_TEXT),
    ]
    docs = spark.createDataFrame(add_metadata(rows), COLUMNS).withColumn(
        "probability", lit("clash")
    )
    sampled_rows = stages.mix_sources(spark, docs, str(tmp_path)).collect()
    assert sampled_rows and {row[:5] for row in sampled_rows} <= set(add_metadata(rows))
    assert sum(row.doc_id == 1 for row in sampled_rows) in (0, 2)
    assert all(0 < row.probability <= 1 for row in sampled_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, samples, stage):
    assert_rows(
        stage(spark, spark.createDataFrame([], COLUMNS), str(samples / "sf0.001")), []
    )


def test_pipeline_end_to_end(spark, samples):
    data_dir = samples / "sf0.01"
    result = corpus_pipeline.run(spark, str(data_dir))
    labels, benchmark = (
        table(spark, data_dir, name) for name in ("labels", "benchmark")
    )
    rows = result.join(labels, "doc_id", "left").collect()
    assert 300 < len(rows) == len({row.text for row in rows}) < 500
    assert sum(row.quality == 0 for row in rows) <= 2
    assert all(row.n_chars == len(row.text) for row in rows)
    assert result.filter(col("text").rlike("[0-9a-f]{24}")).isEmpty()
    assert find_contamination(result, benchmark).filter("n_hit > 0").isEmpty()
