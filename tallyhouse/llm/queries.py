"""Queries that run each operator on a full input table, with the signature ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Queries return summary
reports: any texts or spans an operator produces are reported as sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import mixing, quality_rules, warc
from tallyhouse.llm.compression_classifier import (
    ACCEPT_THRESHOLD,
    CompressionClassifier,
    fit_from_labels,
    score_quality,
)
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.sampling import held_out
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.token_lengths import length_histogram
from tallyhouse.scratch import Workspace, scratch_folder
from tallyhouse.sources.inputs import read_with_inferred_schema


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read each record via the index."""
    archive_dir = scratch_folder(spark, "archives")
    with Workspace(spark):
        records = warc.build_page_records(
            read_with_inferred_schema(spark, data_dir, "pages")
        )
        monolithic = warc.write_monolithic(records, f"{archive_dir}/monolithic")
    warc.normalise_archives(monolithic, f"{archive_dir}/seekable")
    return warc.summarise_archived_pages(
        warc.read_records(warc.read_index(spark, f"{archive_dir}/seekable"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it fails a base rule or passes all rules."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte passages and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit the quality classifier on labelled documents, excluding the held-out set."""
    return fit_from_labels(docs, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compression classifier's quality probability and prediction for each document."""
    docs = _read_documents(spark, data_dir)
    classifier = fit_quality_classifier(
        docs, read_with_inferred_schema(spark, data_dir, "labels")
    )
    predicted = (col("score") >= ACCEPT_THRESHOLD).cast("int")
    return score_quality(docs, classifier).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and outcomes for a half-size mix with flatter marginals."""
    docs = mixing.with_word_profile(_read_documents(spark, data_dir))
    return mixing.sample_mix(docs, mixing.fit_mix(docs)).select(
        "doc_id", *mixing.DIMENSIONS, "n_tokens", "probability", "sampled"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length and report retention with each length as the context limit."""
    return length_histogram(_read_documents(spark, data_dir), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    benchmark = read_with_inferred_schema(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(parts, ",")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.8."""
    return jaccard_components(_read_documents(spark, data_dir))
