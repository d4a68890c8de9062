"""Audit the event log: ingestion status, duplicate files and JSON field profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.json_values import json_type
from tallyhouse.operators.events import folder_date, has_content, parse_lines
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialise


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files whose non-blank lines match an earlier file's in content and line number.

    Each file is fingerprinted by summing its line hashes. The sums are order-independent, so no
    task needs to read a whole file and no pairwise comparison is required.
    """
    hashes = [xxhash64(lit(seed), "line_no", "line") for seed in (1, 2)]
    digest = array(*(F.sum(line_hash.cast("decimal(20,0)")) for line_hash in hashes))
    files = materialise(
        lines.filter(has_content())
        .groupBy("file_key")
        .agg(count("*").alias("line_count"), digest.alias("digest"))
    )
    originals = files.groupBy("digest").agg(F.min("file_key").alias("original_file"))
    return (
        lookup_join(files, originals, ["digest"])
        .filter(col("file_key") != col("original_file"))
        .select("file_key", "original_file", "line_count")
    )


def folder_status(files: DataFrame, last_loaded_date: date | None) -> DataFrame:
    """Return each date folder's file count and state: ``loaded``, ``pending`` or ``held``.

    The latest folder is always held because it may still be receiving files.
    """
    partition_date = col("partition_date")
    # The unpartitioned window contains only one row per date folder.
    state = (
        when(partition_date == F.max(partition_date).over(Window.partitionBy()), "held")
        .when(partition_date <= lit(last_loaded_date), "loaded")
        .otherwise("pending")
    )
    return (
        files.groupBy(folder_date().alias("partition_date"))
        .agg(count("*").alias("file_count"))
        .withColumn("folder_state", state)
    )


def reconcile_objects(
    files: DataFrame,
    summaries: DataFrame,
    requests: DataFrame,
    last_loaded_date: date | None,
) -> DataFrame:
    """Reconcile the listed files against the ingestion summaries and the request table.

    The ``outcome`` is ``held`` for files in the latest folder, and otherwise ``loaded`` or
    ``rejected`` for files with a summary. Any other file is ``earlier`` if its folder was processed
    before summaries began, ``missed`` if it arrived after its folder was loaded, and ``pending`` if
    it is awaiting ingestion.
    """
    partition_date = col("partition_date")
    has_summary = col("bad_lines").isNotNull()
    latest_date = files.agg(F.max(folder_date())).scalar()
    first_summary_date = summaries.agg(F.min("partition_date")).scalar()
    outcome = (
        when(partition_date == latest_date, "held")
        .when(col("bad_lines") > 0, "rejected")
        .when(has_summary, "loaded")
        .when(
            partition_date.between(first_summary_date, lit(last_loaded_date)), "missed"
        )
        .when(partition_date <= lit(last_loaded_date), "earlier")
        .otherwise("pending")
    )
    return (
        files.withColumn("partition_date", folder_date())
        .join(
            summaries.select("file_key", "line_count", "bad_lines"), "file_key", "left"
        )
        .join(requests.groupBy("file_key").count(), "file_key", "left")
        .select(
            col("file_key").alias("object_key"),
            partition_date,
            outcome.alias("outcome"),
            "line_count",
            zeroifnull("count").alias("request_count"),
        )
    )


def json_field_counts(lines: DataFrame) -> DataFrame:
    """Count lines per folder, top-level field and JSON type.

    Each JSON object also adds 1 to ``documents`` in the row for its first field, or in a row with
    a null field name if it is empty, so the same pass yields each folder's total.
    """
    fields = try_variant_get("doc", "$", "map<string,variant>")
    is_document_start = col("is_object") & (zeroifnull("place") == 0)
    return (
        parse_lines(lines)
        .select(folder_date().alias("partition_date"), fields.alias("members"))
        .select(
            "partition_date",
            col("members").isNotNull().alias("is_object"),
            posexplode_outer("members").alias("place", "member_name", "value"),
        )
        .groupBy(
            "partition_date", "member_name", json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_document_start).alias("documents"),
        )
    )


def profile_json_fields(field_counts: DataFrame) -> DataFrame:
    """Add each field's per-folder frequency and first-seen date to :func:`json_field_counts`."""
    totals = field_counts.groupBy("partition_date").agg(
        F.sum("documents").alias("total")
    )
    first_date = F.min("partition_date").over(
        Window.partitionBy("member_name", "json_type")
    )
    return (
        field_counts.filter(col("member_name").isNotNull())
        .join(totals, "partition_date")
        .select(
            "partition_date",
            "member_name",
            "json_type",
            "line_count",
            (col("line_count") / col("total")).alias("line_share"),
            first_date.alias("first_date"),
        )
    )
