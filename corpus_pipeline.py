"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_classifier", stages.drop_low_quality),
    ("jaccard_join", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.cut_benchmark_passages),
    ("secret_scan", stages.redact_secrets),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    return stages.run_stages(spark, [stage for _, stage in STAGES], sf_dir)
