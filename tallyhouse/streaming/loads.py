"""Streaming loads for the base tables: event files, categorised and unique requests, and bars."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.rules import EXTENDED_PREFIX_RULES, Rule
from tallyhouse.jobs import tables
from tallyhouse.jobs.bars import load_responses
from tallyhouse.jobs.categorise import open_categorised_for_job, with_date_partition
from tallyhouse.jobs.ingest import load_lines
from tallyhouse.operators.categorise import categorise, drop_anonymous_requests
from tallyhouse.operators.events import BROKER_API_FILTER
from tallyhouse.operators.traffic import request_fingerprint
from tallyhouse.scratch import staged
from tallyhouse.sources.event_files import EventFiles
from tallyhouse.sources.filesystem import create_directory
from tallyhouse.sources.warehouse import Partition, Table, Warehouse
from tallyhouse.streaming.runner import read_parquet_stream, run_stream

EVENT_FILES_PER_BATCH = 100_000
# Tasks should be large enough to avoid small files and small enough to sort in memory.
MIN_TASK_BYTES = 8 * 1024**2
MAX_TASK_BYTES = 128 * 1024**2
# Sort memory per request, excluding string data: eight bytes per column, padding and fingerprint.
_ESTIMATED_ROW_BYTES = 200


def _write_manifests(
    files: EventFiles, manifest_dir: str, files_per_manifest: int, late_days: int | None
) -> None:
    """Write new manifests with the keys of event files that are not yet in any manifest."""
    manifest_df = files.spark.read.schema("file_key string").parquet(
        manifest_dir, recursiveFileLookup=True
    )
    cutoff_date = None
    if late_days is not None and (days := files.folders()):
        cutoff_date = days[-1] - timedelta(days=late_days + 1)
        manifest_df = manifest_df.filter(
            col("file_key") > files.folder_key(cutoff_date)
        )
    with staged(
        files.files(cutoff_date).join(manifest_df, "file_key", "left_anti")
    ) as new_files_df:
        if n_files := new_files_df.count():
            n_manifests = -(-n_files // files_per_manifest)
            new_files_df.repartition(n_manifests).write.parquet(
                f"{manifest_dir}/{uuid.uuid4().hex}"
            )


def ingest_event_files(
    warehouse: Warehouse,
    log_root: str,
    path_filter: str | None = BROKER_API_FILTER,
    files_per_batch: int | None = None,
    late_days: int | None = None,
) -> None:
    """Ingest each event file once on arrival, whether in the latest directory or an older one.

    Spark's file source skips some file names, so the job writes manifests of new files and streams
    those instead. ``late_days`` limits the lookback window, measured from the latest directory.
    """
    warehouse.keep(tables.HTTP_LOG, "stream")
    files = EventFiles(warehouse.spark, log_root)
    manifest_dir = f"{warehouse.root}/_streams/event_files"
    create_directory(warehouse.spark, manifest_dir)
    file_keys_df = read_parquet_stream(
        warehouse.spark, manifest_dir, {"file_key": "string"}, files_per_batch=1
    )
    run_stream(
        warehouse,
        "ingest",
        files.lines_of(file_keys_df),
        lambda lines_df, label: load_lines(warehouse, lines_df, label, path_filter),
        feed=lambda: _write_manifests(
            files, manifest_dir, files_per_batch or EVENT_FILES_PER_BATCH, late_days
        ),
    )


def categorise_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Sequence[Rule] = EXTENDED_PREFIX_RULES,
) -> None:
    """Append all non-anonymous requests, even late or undated ones, to the categorised table."""
    categorised_df = with_date_partition(
        drop_anonymous_requests(categorise(requests, rules))
    )
    run_stream(
        warehouse,
        "categorise",
        categorised_df,
        open_categorised_for_job(warehouse, "stream").append,
    )


def _estimate_bytes_by_day(rows: DataFrame) -> Counter[Partition]:
    """Estimate the in-memory size of each day's rows. Only one row per day is collected."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_columns)) + _ESTIMATED_ROW_BYTES
    return Counter(dict(rows.groupBy("dt").agg(F.sum(row_bytes)).collect()))


def _repartition_by_day_range(
    rows: DataFrame, bytes_by_day: Counter[Partition], key: Column
) -> DataFrame:
    """Repartition rows into date ranges of equal byte size, adding the partition ID as ``task``.

    Days are ordered with null dates first, and a day that spans a task boundary is split by a hash
    of ``key``. This avoids the extra scan that ``repartitionByRange`` needs to find boundaries.
    """
    total_bytes = bytes_by_day.total()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        total_bytes // MAX_TASK_BYTES + 1,
        min(parallelism, total_bytes // MIN_TASK_BYTES),
    )

    def get_task_id(offset: Column) -> Column:
        return (offset / (total_bytes // n_tasks + 1)).cast("int")

    days = sorted(bytes_by_day.keys() - {None})
    offsets = lit([0, *accumulate(bytes_by_day[day] for day in (None, *days))])
    day_index = array_position(
        lit([str(day) for day in days]).cast("array<date>"), col("dt")
    )
    start = offsets[col("day_no")]
    end = offsets[col("day_no") + 1]
    spans_tasks = get_task_id(start) < get_task_id(end - 1)
    offset_in_day = when(spans_tasks, pmod(xxhash64(key), end - start)).otherwise(0)
    return (
        rows.withColumn("day_no", zeroifnull(day_index))
        .withColumn("task", get_task_id(start + offset_in_day))
        .drop("day_no")
        .repartitionById(n_tasks, "task")
    )


def _deduplicate_new_requests(batch: DataFrame, table: Table) -> DataFrame:
    """Return the first occurrence of each request not in ``table``, range-partitioned by date.

    A single shuffle co-locates duplicates with the stored fingerprints and balances the rows for
    writing. Large days are split by a hash of the fingerprint. Fingerprints do not compress, so for
    new requests they are recomputed after the shuffle instead of being shuffled.
    """
    new_df = with_date_partition(batch)
    bytes_by_day = _estimate_bytes_by_day(new_df)
    existing_df = table.read_partitions(bytes_by_day.keys()).select(
        "dt", "ts", "request_id"
    )
    combined_df = new_df.unionByName(existing_df, allowMissingColumns=True)

    request_id = coalesce("request_id", request_fingerprint(batch))
    # Duplicates share a timestamp, which is cheaper to sort by than the fingerprint.
    dedup_window = Window.partitionBy("dt", "ts", "task", "request_id")
    row_number = F.row_number().over(
        dedup_window.orderBy("is_new", asc_nulls_last("log_date"))
    )
    return (
        _repartition_by_day_range(
            combined_df, bytes_by_day + _estimate_bytes_by_day(existing_df), request_id
        )
        .withColumn("is_new", col("request_id").isNull())
        .withColumn("request_id", request_id)
        .withColumn("copy_no", row_number)
        .filter((col("copy_no") == 1) & col("is_new"))
        .select(*table.spec.columns)
    )


def dedupe_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Append the first occurrence of each request to ``unique_requests``.

    Duplicates can arrive arbitrarily late, which would require unbounded streaming state. Batches
    are deduplicated against the table instead: duplicates share a timestamp, so only fingerprints
    for the dates in the batch are read. Input must arrive in ``log_date`` order.
    """
    table = warehouse.open(tables.UNIQUE_REQUESTS)

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(_deduplicate_new_requests(batch, table), label, rebalance=False)

    run_stream(warehouse, "dedupe", requests, write_batch)


def insert_bars(warehouse: Warehouse, responses: DataFrame) -> None:
    """Load incoming responses in ``response_id`` order, keeping the first version of each bar."""

    def write_batch(batch: DataFrame, _label: str) -> None:
        load_responses(
            warehouse, batch.hint("rebalance", "response_id"), order=("response_id",)
        )

    run_stream(warehouse, "bars", responses, write_batch)
