"""Parse raw event lines, validate their source files, and flatten them into requests.

A line is a timestamp, an event kind and a JSON document, separated by tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.json_spelling import normalize_json_edge_cases
from tallyhouse.functions.json_values import with_parsed_json
from tallyhouse.operators.joins import lookup_join

BROKER_API_FILTER = "brokerapi"

# The JSON fields of a request event, in the column order of the request table.
REQUEST_FIELDS = (
    "path",
    "owner_id",
    "acc_id",
    "elapsed",
    "method",
    "query",
    "key_id",
    "correspondent",
    "body",
    "env",
)

# Matches a field and its trailing tab. A field quoted with U+0010 may contain tabs and is
# captured without the quote characters.
_FIELD = r"\x10?((?<=\x10)[^\x10]*+|[^\t]*+)\x10?\t"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d"
    rf"(?:\z|[T ]{_CLOCK}:[0-5]\d(?:\.\d{{1,6}})?(?=(?:Z|[+-]{_CLOCK})?\z))"
)


def folder_date() -> Column:
    """Parse the partition date from the ``yyyy/MM/dd`` folder in ``file_key``."""
    folder = substring(substring_index("file_key", "/", -4), 1, 10)
    return replace(folder, lit("/"), lit("-")).try_cast("date")


def has_content() -> Column:
    """Return whether ``line`` contains a non-whitespace character."""
    return col("line").rlike(r"\S")


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split non-blank lines into ``fields`` and add the first three as columns (null if empty)."""
    unquoted = regexp_extract_all(concat("line", lit("\t")), lit(_FIELD))
    fields = when(col("line").contains("\x10"), unquoted).otherwise(split("line", "\t"))
    named_fields = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(["ts_text", "kind", "doc_text"])
    }
    return lines.withColumn("fields", when(has_content(), fields)).withColumns(
        named_fields
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line``, adding ``ts``, ``kind``, the variant ``doc`` and ``error``.

    For a malformed line, ``error`` is ``field_count``, ``bad_timestamp`` or ``bad_json``, and the
    other three are null. Empty fields parse as valid nulls, blank lines are not errors, and time
    zone offsets are ignored. If a variant cannot represent a document exactly, its normalised JSON
    text is also stored in ``spelling``.
    """
    error = (
        when(array_size("fields") != 3, "field_count")
        .when(col("ts_text").isNotNull() & col("ts").isNull(), "bad_timestamp")
        .when(col("doc_text").isNotNull() & col("doc").isNull(), "bad_json")
    )
    is_valid = col("error").isNull()
    return (
        with_parsed_json(_split_fields(lines), "doc", "doc_text")
        .withColumn(
            "ts", regexp_extract("ts_text", _TIMESTAMP, 0).try_cast("timestamp_ntz")
        )
        .withColumn("error", error)
        .select(
            *lines.columns,
            *(when(is_valid, col(name)).alias(name) for name in ("ts", "kind", "doc")),
            "error",
            normalize_json_edge_cases(when(is_valid, col("doc_text"))).alias(
                "spelling"
            ),
        )
    )


def typed_events(lines: DataFrame) -> DataFrame:
    """Return ``file_key, line_no, ts, kind, doc, error`` for each non-blank line.

    ``doc`` is serialised as compact JSON.
    """
    compact_json = coalesce("spelling.json", to_json("doc"))
    return parse_lines(lines.filter(has_content())).select(
        "file_key", "line_no", "ts", "kind", compact_json.alias("doc"), "error"
    )


def _extract_request(path_filter: str | None) -> Column:
    """Extract request fields from ``doc`` as a struct of strings; null if filtered out by path."""
    normalised_fields = col("spelling.members")
    fields = {
        name: coalesce(
            normalised_fields[name]["text"],
            try_variant_get("doc", f"$.{name}", "string"),
        )
        for name in REQUEST_FIELDS
    }
    # Keep the body as JSON, including quotes, because API keys are later extracted from that text.
    body = to_json(try_variant_get("doc", "$.body", "variant"))
    fields["body"] = coalesce(normalised_fields["body"]["json"], body)
    request = struct(*(value.alias(name) for name, value in fields.items()))
    if path_filter is None:
        return request
    return when(fields["path"].contains(path_filter), request)


def parse_for_staging(
    lines: DataFrame, path_filter: str | None = BROKER_API_FILTER
) -> DataFrame:
    """Parse each line once and select only what ingestion needs, to keep staging cheap.

    ``request`` is set only for valid lines whose path contains ``path_filter`` (all valid lines if
    that is ``None``), and ``line`` only for lines with an ``error``.
    """
    is_valid = col("error").isNull()
    return parse_lines(lines).select(
        *(name for name in lines.columns if name != "line"),
        has_content().alias("has_content"),
        "ts",
        "error",
        when(~is_valid, col("line")).alias("line"),
        when(has_content() & is_valid, _extract_request(path_filter)).alias("request"),
    )


def flatten_requests(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten each non-null ``request``, keeping ``extra_cols``. An empty body becomes null."""
    return (
        parsed_df.filter(col("request").isNotNull())
        .select(*extra_cols, folder_date().alias("partition_date"), "ts", "request.*")
        .withColumn("body", nullif("body", lit('""')))
    )


def filter_valid_files(
    parsed_df: DataFrame, summaries: DataFrame | None = None
) -> DataFrame:
    """Return lines from files with no ``error``. Pass :func:`file_summaries` to save a scan."""
    if summaries is None:
        invalid_files = (
            parsed_df.filter(col("error").isNotNull()).select("file_key").distinct()
        )
    else:
        invalid_files = rejected_files(summaries).select("file_key")
    return lookup_join(parsed_df, invalid_files, ["file_key"], "left_anti")


def file_summaries(parsed_df: DataFrame) -> DataFrame:
    """Return each file's non-blank and invalid line counts, first error and latest event time."""
    error_line_no = when(col("error").isNotNull(), col("line_no"))
    return parsed_df.groupBy("file_key").agg(
        folder_date().alias("partition_date"),
        count_if("has_content").alias("line_count"),
        count("error").alias("bad_lines"),
        F.min(error_line_no).alias("first_bad_line"),
        min_by("error", error_line_no).alias("first_error"),
        F.max("ts").alias("latest_ts"),
    )


def rejected_files(summaries: DataFrame) -> DataFrame:
    """Return the summaries of files rejected for containing at least one invalid line."""
    return summaries.filter(col("bad_lines") > 0)
