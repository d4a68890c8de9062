"""Pipeline stages from raw documents to a training mix, each taking ``(spark, docs, data_dir)``.

Every stage processes all input rows and preserves their columns, regardless of name. Empty input
produces empty output. Stages that modify a text also update ``n_chars``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tallyhouse.llm import jaccard_join, mixing
from tallyhouse.llm.compression_classifier import ACCEPT_THRESHOLD
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.queries import fit_quality_classifier
from tallyhouse.llm.secret_scan import scan_secrets
from tallyhouse.scratch import Workspace, materialise
from tallyhouse.sources.inputs import read_with_inferred_schema

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _transform_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], output_col: str
) -> DataFrame:
    """Replace ``text`` with the operator's ``output_col``, dropping any other columns it adds."""
    row = col("row").withField("text", col(output_col))
    if "n_chars" in docs.columns:
        n_chars = length(output_col).cast(docs.schema["n_chars"].dataType)
        is_changed = col(output_col) != col("text")
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    wrapped_df = docs.select(
        "text", struct("*").withField("text", lit("")).alias("row")
    )
    return operator(wrapped_df).select(row.alias("row")).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a classifier fitted on ``documents`` and ``labels`` in ``data_dir``.

    Null and empty texts are dropped. If there are no labels, all other documents are kept.
    """
    examples, labels = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(examples, labels)
    return docs.filter(classifier.score("text") >= ACCEPT_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Identical rows are collapsed into one. Texts with no words never match another document.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Decontaminate texts by removing passages found in the ``benchmark`` table in ``data_dir``.

    Fully contaminated documents are dropped. Texts with no words are left unchanged.
    """
    benchmark = read_with_inferred_schema(spark, data_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark).filter("n_hit = 0 OR n_hit < n_words")

    return _transform_text(docs, decontaminate, "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null texts remain null."""
    return _transform_text(docs, scan_secrets, "redacted_text")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half the corpus by word count, flattening source, language and topic distributions.

    Adds ``n_tokens``, ``topic`` and ``probability`` to the sampled rows, overwriting existing
    columns with those names. A null source or language is treated as its own category.
    """
    profiled_df = mixing.with_word_profile(docs)
    return (
        mixing.sample_mix(profiled_df, mixing.fit_mix(profiled_df))
        .filter("sampled")
        .drop("sampled")
    )


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages in sequence on ``documents``, materialising each output for the next stage."""
    *intermediate_stages, final_stage = stages
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.write(stage(spark, docs, data_dir))
            workspace.free(*previous_outputs)
            previous_outputs = [docs]
        return materialise(final_stage(spark, docs, data_dir))
