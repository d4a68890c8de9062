"""Helpers for building small test DataFrames and files, and injecting failures into jobs."""

from __future__ import annotations

import gzip
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import ACCESS_LOG, Columns, to_ddl
from tallyhouse.sources.warehouse import Table
from tests.support.awkward import create_arrow_table
from tests.support.by_hand import group_by


def create_df(
    spark: SparkSession, columns: Columns, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def create_requests_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create an access log DataFrame, filling unspecified columns with null."""
    return create_df(
        spark, ACCESS_LOG, [tuple(map(row.get, ACCESS_LOG)) for row in rows]
    )


def land_parquet(landing_dir: Path, columns: Columns, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to ``landing_dir`` with a later mtime than previous files."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    staging_path = landing_dir.with_suffix(".draft")
    pq.write_table(create_arrow_table(columns, rows), staging_path)
    os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
    staging_path.rename(landing_dir / f"delivery-{file_index}.parquet")


def land_gzip(bucket: Path, lines: Iterable[tuple[str, int, str]]) -> str:
    """Write ``file_key, line_no, line`` rows as gzip files, and return the log root."""
    for file_key, rows in group_by(sorted(lines), itemgetter(0)).items():
        file = bucket / file_key
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(gzip.compress("".join(f"{row[2]}\n" for row in rows).encode()))
    return str(bucket / "event_logs")


def list_data_files(directory: str) -> set[str]:
    """List the Parquet files under a directory. Spark never reuses a file name."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("*.parquet")
    }


@contextmanager
def scans() -> Iterator[dict[str, set[str]]]:
    """Record the names of the directories scanned within the block, keyed by table."""
    scanned_dirs = defaultdict(set)
    original_scan = Table._scan

    def record_scan(table: Table, partitions: object) -> DataFrame:
        df = original_scan(table, partitions)
        scanned_dirs[table.spec.name].update(
            file.split("/")[-2] for file in df.inputFiles()
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_scan", record_scan)
        yield scanned_dirs


def track_row_reads(df: DataFrame) -> tuple[DataFrame, Accumulator[int]]:
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def stop_at(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure before (or ``after``) a call to ``owner.name``; expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
