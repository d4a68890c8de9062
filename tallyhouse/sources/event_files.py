"""List and read event logs stored as gzipped text files under ``<root>/yyyy/MM/dd/``.

Each file is identified by its ``file_key``, its path relative to the root's parent, such as
``event_logs/2022/05/12/a.gz``. Files must be immutable once visible.

Every object in a date folder is read regardless of its name. Spark's built-in readers skip names
starting with ``_`` or ``.``, fail on colons and only decompress gzip files ending in ``.gz``, so
executors list and decompress the files through Arrow's file systems instead.
"""

from __future__ import annotations

import gzip
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, split

from tallyhouse.session import configure
from tallyhouse.sources import filesystem
from tallyhouse.sources.schemas import LOG_LINES, create_empty_df

DAY_FOLDERS = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
# The default large-file threshold is the input size per core, clamped to this range.
MIN_LARGE_FILE_THRESHOLD_BYTES = 256 * 1024
MAX_LARGE_FILE_THRESHOLD_BYTES = 512 * 1024 * 1024
_BYTES_PER_TASK = 64 * 1024 * 1024
_CHUNK_BYTES = 4 * 1024 * 1024


def _list_folder(bucket: str, folder_key: str) -> dict[str, int]:
    """Return a date folder's file sizes by file key, excluding Hadoop checksum files."""
    fs, path = filesystem.locate_in_task(f"{bucket}/{folder_key}")
    entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    sizes = {entry.base_name: entry.size for entry in entries if entry.is_file}
    crc_files = {f".{name}.crc" for name in sizes}
    return {
        f"{folder_key}/{name}": size
        for name, size in sizes.items()
        if name not in crc_files
    }


def _list_folders(
    bucket: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder_key in (key for batch in batches for key in batch[0].to_pylist()):
        yield pa.record_batch(
            {"file_key": pa.array(_list_folder(bucket, folder_key), pa.string())}
        )


def _read_gzip_chunks(path: str) -> Iterator[list[bytes]]:
    """Decompress a gzip file and yield its lines in chunks of a few megabytes."""
    fs, file_path = filesystem.locate_in_task(path)
    with fs.open_input_stream(file_path, compression=None) as raw, gzip.open(
        raw
    ) as stream:
        chunk = stream.read(_CHUNK_BYTES).removeprefix(BOM_UTF8)
        while chunk:
            yield (chunk + stream.readline()).splitlines()
            chunk = stream.read(_CHUNK_BYTES)


def _build_line_batch(
    file_key: str, start_line_no: int, lines: Sequence[bytes | None]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_key": pa.repeat(file_key, len(lines)),
            "line_no": np.arange(start_line_no, start_line_no + len(lines)),
            "line": pa.array(lines, pa.binary()),
        }
    )


def _read_files(
    bucket: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_key in (key for batch in batches for key in batch["file_key"].to_pylist()):
        lines_read = 0
        try:
            for lines in _read_gzip_chunks(f"{bucket}/{file_key}"):
                yield _build_line_batch(file_key, lines_read + 1, lines)
                lines_read += len(lines)
        except (EOFError, OSError, zlib.error) as error:
            # Fail the task: skipping a corrupt file would leave it partially ingested.
            raise OSError(f"cannot read {file_key}: {error}") from error
        if not lines_read:
            yield _build_line_batch(file_key, 0, [None])


class EventFiles:
    """Lists and reads the files under one log root."""

    def __init__(
        self, spark: SparkSession, root: str, large_file_bytes: int | None = None
    ):
        self.spark = configure(spark)
        self.root = filesystem.qualify_path(spark, root)
        self.large_file_bytes = large_file_bytes
        self._bucket, _, self._name = self.root.rpartition("/")

    def folder_key(self, day: date) -> str:
        """Return the file key prefix for the given day."""
        return f"{self._name}/{day.isoformat().replace('-', '/')}"

    def folders(self, after: date | None = None) -> list[date]:
        """Return the sorted folder dates later than ``after``, including empty folders."""
        folders = filesystem.glob(self.spark, f"{self.root}/{DAY_FOLDERS}")
        days = [
            date.fromisoformat("-".join(folder.split("/")[-3:])) for folder in folders
        ]
        return [day for day in days if after is None or day > after]

    def sizes(self, day: date) -> dict[str, int]:
        """Return the compressed file sizes for the given day, by file key."""
        return _list_folder(self._bucket, self.folder_key(day))

    def days(self, after: date | None = None) -> list[date]:
        """Return the dates from :meth:`folders` that contain files."""
        return list(filter(self.sizes, self.folders(after)))

    def closed_days(self, after: date | None = None) -> list[date]:
        """Return :meth:`days` excluding the latest date, which may still be receiving files."""
        return self.days(after)[:-1]

    def files(self, after: date | None = None) -> DataFrame:
        """Return the ``file_key`` of every file in :meth:`folders`, listed on the executors."""
        keys = [self.folder_key(day) for day in self.folders(after)]
        folders_df = self._dealt_out(keys, self.spark.sparkContext.defaultParallelism)
        return folders_df.mapInArrow(
            partial(_list_folders, self._bucket), "file_key string"
        )

    def lines(self, days: Iterable[date]) -> DataFrame:
        """Read all files for the given days as ``file_key, line_no, line`` rows.

        An empty file produces one row with a null ``line``. A corrupt file fails the job.
        """
        sizes = {key: size for day in days for key, size in self.sizes(day).items()}
        cores = self.spark.sparkContext.defaultParallelism
        total_bytes = sum(sizes.values())
        threshold = self.large_file_bytes
        if threshold is None:
            threshold = min(
                max(total_bytes // cores, MIN_LARGE_FILE_THRESHOLD_BYTES),
                MAX_LARGE_FILE_THRESHOLD_BYTES,
            )

        def read_lines(keys: Sequence[str]) -> DataFrame:
            if not keys:
                return create_empty_df(self.spark, LOG_LINES)
            return self._read(
                self._dealt_out(keys, max(cores, total_bytes // _BYTES_PER_TASK))
            )

        # Gzip is not splittable, so rebalance large files to parallelise the much slower parsing.
        large_df = read_lines([key for key in sizes if sizes[key] > threshold]).hint(
            "rebalance", "line_no"
        )
        return read_lines(
            [key for key in sizes if sizes[key] <= threshold]
        ).unionByName(large_df)

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Like :meth:`lines`, for a batch or streaming DataFrame of distinct ``file_key`` rows."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        lines_df = self._read(files_df.select("file_key").repartition(num_partitions))
        return lines_df.repartition(num_partitions, "file_key", "line_no")

    def _dealt_out(self, keys: Sequence[str], max_partitions: int) -> DataFrame:
        """Distribute the keys as rows across up to ``max_partitions``, without a shuffle."""
        key_col = get(split(lit("\0".join(keys)), "\0"), col("id").cast("int"))
        index_df = self.spark.range(
            len(keys), numPartitions=max(min(max_partitions, len(keys)), 1)
        )
        return index_df.select(key_col.alias("file_key"))

    def _read(self, files_df: DataFrame) -> DataFrame:
        lines_df = files_df.mapInArrow(
            partial(_read_files, self._bucket),
            "file_key string, line_no bigint, line binary",
        )
        return lines_df.withColumn("line", col("line").cast("string"))
