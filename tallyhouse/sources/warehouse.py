"""A namespace of compressed, date-partitioned Parquet tables with idempotent writes.

Plain Parquet has no transactions, so each write operation is made safe to retry after a failure:

* ``replace`` and ``overwrite_partitions`` produce the same output when rerun.
* ``extend`` records its start date and restarts from that date.
* ``append`` tags its rows with a batch label, and readers skip batches not yet marked complete.
* ``update``, ``delete`` and ``compact`` stage the new rows before modifying the table, and
  the next writer to open the table completes any interrupted operation.

A table must have only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit, struct

from tallyhouse.scratch import scratch_folder, staged
from tallyhouse.session import configure
from tallyhouse.sources import catalog, filesystem
from tallyhouse.sources.filesystem import MarkerFile
from tallyhouse.sources.schemas import Columns, to_ddl, create_empty_df, require_columns

COMPLETE_MARKER = "_COMPLETE"
PARTITIONS_PER_CHUNK = 180
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A value of a table's first partition column: a date or a bucket number.
Partition = date | int | None


class TableOwnershipError(RuntimeError):
    """Raised when a job tries to write to a table owned by an incompatible job."""


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    A ``batched`` table is loaded by appending batches. If ``max_pieces`` is set, an append compacts
    any partition that it leaves with more than that many file groups (one group per write).
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    batched: bool = False
    max_pieces: int | None = None
    compression: str = "zstd"


def get_partition_values(df: DataFrame, column: str) -> list[Partition]:
    """Collect the distinct partition values. The result is bounded by the day or bucket count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def build_date_filter(column: str, days: Sequence[date | None]) -> Column:
    """Build a partition-pruning predicate for ``days``, which may include ``None``."""
    date_literals = [f"DATE '{day}'" for day in days if day is not None]
    predicate = (
        expr(f"{column} IN ({', '.join(date_literals)})")
        if date_literals
        else lit(False)
    )
    return predicate | col(column).isNull() if None in days else predicate


def _validate_label(label: str | None) -> str:
    label = label or uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(f"{label!r} must consist of letters, digits, '_', '.' and '-'")
    return label


def _format_partition_value(partition: Partition) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _parse_partition_value(path: str) -> Partition:
    value = path.rpartition("=")[2]
    if value == _NULL_PARTITION:
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)


class Table:
    """A table that is overwritten in full or by partition."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._updates = f"{root}/_updates/{spec.name}"
        self._stored_columns = dict(spec.columns)
        self._folders = spec.partition_by

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._visible(None).select(*self.spec.columns)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        return self._visible(partitions).select(*self.spec.columns)

    def read_days(self, days: Sequence[date | None]) -> DataFrame:
        """Read the given days, adding a date predicate that Spark can propagate through joins."""
        return self.read_partitions(days).filter(
            build_date_filter(self._folders[0], days)
        )

    def read_from(self, start_date: date | None) -> DataFrame:
        """Read the date partitions on or after ``start_date``, or all rows if it is ``None``."""
        if start_date is None:
            return self.read()
        return self.read_days(
            [day for day in self._partitions() if day and day >= start_date]
        )

    def last_day(self) -> date | None:
        """Return the latest non-empty date partition, if any, using only file listings."""
        dates_desc = sorted(self._partitions().keys() - {None}, reverse=True)
        return next(filter(self._has_rows, dates_desc), None)

    def row_count(self) -> int:
        """Return the number of rows in the table."""
        return self.read().count()

    def note(self, name: str) -> MarkerFile:
        """Return a named marker file that persists until the table is replaced."""
        return MarkerFile(self.spark, f"{self.path}/_notes/{name}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        self._write(self._arranged(df), self.path, "overwrite")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""
        self._write(self._arranged(df), self.path, "overwrite", partitions="dynamic")

    def extend(self, build_increment: Callable[[date | None], DataFrame]) -> None:
        """Load incrementally from other tables, overwriting from the latest stored date onward."""
        start_marker = self.note("extending")
        start_date_str = start_marker.read() or str(self.last_day() or date.min)
        start_marker.write(start_date_str)
        start_date = date.fromisoformat(start_date_str)
        self.overwrite_partitions(
            build_increment(None if start_date == date.min else start_date)
        )
        start_marker.write("")

    def update(
        self,
        df: DataFrame,
        label: str | None = None,
        emptied: Collection[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        The rows are staged first because they cannot be recomputed from a partially updated table.
        Partitions listed in ``emptied`` are truncated. An update with a ``label`` is applied only
        once, even if it is retried.
        """
        label = _validate_label(label)
        if self._is_applied(label):
            return
        staging_dir = f"{self._updates}/pending/{label}+{uuid.uuid4().hex}"
        self._conformed(df).write.parquet(staging_dir)
        for partition in emptied:
            filesystem.touch(
                self.spark,
                f"{staging_dir}/_emptied/at={_format_partition_value(partition)}",
            )
        filesystem.touch(self.spark, f"{staging_dir}/{COMPLETE_MARKER}")
        self._apply(staging_dir, label)
        file_system, path = filesystem.locate(self.spark, staging_dir)
        file_system.delete(path, True)

    def rewrite(
        self,
        partitions: Iterable[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite partitions using ``transform``, which must not move rows between partitions."""
        self.update(transform(self._visible(list(partitions))))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on non-null ``keys``."""
        if df.isEmpty():
            return
        existing_df = self._visible(
            get_partition_values(df, self._folders[0]) if self._folders else None
        )
        self.update(existing_df.join(df, list(keys), "left_anti").unionByName(df))

    def delete(
        self, flag_rows: Callable[[DataFrame], DataFrame]
    ) -> dict[Partition, int]:
        """Delete rows from a partitioned table where ``flag_rows`` sets ``is_unwanted`` to true.

        Only affected partitions are rewritten. Returns the number of rows deleted from each.
        """
        aggregations = count_if("is_unwanted").alias("unwanted"), F.count("*").alias(
            "rows"
        )
        counts_df = (
            flag_rows(self._scan(None)).groupBy(self._folders[0]).agg(*aggregations)
        )
        affected = counts_df.filter(col("unwanted") > 0).collect()
        for chunk in batched(affected, PARTITIONS_PER_CHUNK):
            flagged_df = flag_rows(self._scan([partition for partition, _, _ in chunk]))
            emptied = [
                partition
                for partition, n_deleted, n_rows in chunk
                if n_deleted == n_rows
            ]
            self.update(
                flagged_df.filter(~col("is_unwanted").eqNullSafe(True)), emptied=emptied
            )
        return {partition: n_deleted for partition, n_deleted, _ in affected}

    def publish(self, namespace: str) -> None:
        """Register the table and its current partitions in the catalog."""
        self._enter_in_catalog(f"{namespace}.{self.spec.name}")

    def finish_interrupted_update(self) -> None:
        """Apply any update that an earlier run staged but did not complete."""
        for marker in filesystem.glob(
            self.spark, f"{self._updates}/pending/*/{COMPLETE_MARKER}"
        ):
            staging_dir = marker.rpartition("/")[0]
            label = staging_dir.rpartition("/")[2].partition("+")[0]
            if not self._is_applied(label):
                self._apply(staging_dir, label)

    def _enter_in_catalog(self, name: str) -> None:
        catalog.create_table(
            self.spark, name, self.path, self._stored_columns, self._folders
        )

    def _partitions(self) -> dict[Partition, str]:
        paths = filesystem.glob(self.spark, f"{self.path}/{self._folders[0]}=*")
        return {_parse_partition_value(path): path for path in paths}

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self._folders[0]}={_format_partition_value(partition)}"

    def _has_rows(self, partition: Partition) -> bool:
        return filesystem.path_exists(self.spark, f"{self._folder(partition)}/[a-z]*")

    def _is_applied(self, label: str) -> bool:
        return filesystem.exists(self.spark, f"{self._updates}/applied/{label}")

    def _apply(self, staging_dir: str, label: str) -> None:
        self.overwrite_partitions(
            self.spark.read.schema(to_ddl(self._stored_columns)).parquet(staging_dir)
        )
        for marker in filesystem.glob(self.spark, f"{staging_dir}/_emptied/*"):
            empty_df = create_empty_df(self.spark, self._stored_columns)
            self._write(
                empty_df, self._folder(_parse_partition_value(marker)), "overwrite"
            )
        filesystem.touch(self.spark, f"{self._updates}/applied/{label}")

    def _conformed(self, df: DataFrame) -> DataFrame:
        require_columns(df, self._stored_columns, self.spec.name)
        return df.select(*self._stored_columns)

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Read all stored rows in ``partitions``, or in the whole table if it is ``None``."""
        if partitions is None:
            paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        else:
            requested = set(partitions)
            paths = [
                path for value, path in self._partitions().items() if value in requested
            ]
        if not paths:
            return create_empty_df(self.spark, self._stored_columns)
        reader = self.spark.read.schema(to_ddl(self._stored_columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths)

    def _visible(self, partitions: Collection[Partition] | None) -> DataFrame:
        return self._scan(partitions)

    def _arranged(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        df = self._conformed(df)
        if rebalance and self.spec.partition_by:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", *self._folders)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self._folders, *self.spec.sort_by)
        return df

    def _write(
        self, df: DataFrame, path: str, mode: str, partitions: str = "static"
    ) -> None:
        # A unique attempt ID prevents this write from committing output left by a killed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        writer = df.write.mode(mode).options(
            partitionOverwriteMode=partitions, **attempt_options
        )
        writer.parquet(
            path, partitionBy=list(self._folders), compression=self.spec.compression
        )


class BatchedTable(Table):
    """A table loaded by appending batches. Each row stores its ``batch`` label and ``batch_no``.

    An append adds files directly to the date partitions, so appends and single-day reads do not
    slow down as batches accumulate. A "piece" is the group of files one write adds to a partition.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(spark, root, spec)
        self._stored_columns |= {"batch": "string", "batch_no": "bigint"}
        if not spec.partition_by:
            # Use a single dummy partition so that rewriting the data preserves the marker files.
            self._stored_columns["part"] = "int"
            self._folders = ("part",)
        self._latest_label = self.note("latest")
        self._known_rows = self.note("rows")

    def read_batch(
        self, label: str, days: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the rows added by a batch, optionally restricted to the given days."""
        return (
            self._visible(days).filter(col("batch") == label).select(*self.spec.columns)
        )

    def row_count(self) -> int:
        """Return the row count. It is computed once, then cached and updated by appends."""
        count = int(self._known_rows.read() or super().row_count())
        self._known_rows.write(count)
        return count

    def append(
        self, df: DataFrame, label: str | None = None, rebalance: bool = True
    ) -> str:
        """Append ``df`` as one batch unless ``label`` is already committed. Returns the label.

        ``rebalance`` can be disabled if ``df`` is evenly range-partitioned on the partition column.
        """
        label = _validate_label(label)
        if self._is_complete(label):
            return label
        require_columns(df, self.spec.columns, self.spec.name)
        if self._unfinished():
            # Stage the input first: it may read files that rolling back the last batch replaces.
            with staged(df.select(*self.spec.columns)) as staged_df:
                self._undo_unfinished()
                return self.append(staged_df, label)
        previous_count = self._known_rows.read()
        self._known_rows.write("")
        self._latest_label.write(label)

        df = self._labelled(df, label, self._latest_label.version())
        metrics = Observation()
        affected = collect_set(struct(self._folders[0])).alias("touched")
        df = self._arranged(df, rebalance).observe(
            metrics, F.count("*").alias("rows"), affected
        )
        self._write(df, self.path, "append")
        self._mark_complete(label)
        if previous_count:
            self._known_rows.write(int(previous_count) + metrics.get["rows"])
        if self.spec.max_pieces:
            group_counts = self.pieces([row[0] for row in metrics.get["touched"]])
            self._merge(
                partition
                for partition, count in group_counts.items()
                if count > self.spec.max_pieces
            )
        return label

    def pieces(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Count file groups per partition (all by default), using the write IDs in file names."""
        pattern = (
            "*"
            if partitions is None
            else f"{{{','.join(map(_format_partition_value, partitions))}}}"
        )
        write_ids = defaultdict(set)
        for path in filesystem.glob(
            self.spark, f"{self.path}/{self._folders[0]}={pattern}/part-*"
        ):
            directory, _, name = path.rpartition("/")
            write_ids[_parse_partition_value(directory)].add(
                re.match(r"part-\d+-(.{36})", name)[1]
            )
        return {partition: len(ids) for partition, ids in write_ids.items()}

    def compact(self, today: date) -> None:
        """Compact partitions with multiple file groups, skipping dates on or after ``today``."""
        self._undo_unfinished()
        fragmented = (
            partition for partition, count in self.pieces().items() if count > 1
        )
        self._merge(
            partition
            for partition in fragmented
            if not isinstance(partition, date) or partition < today
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as a single batch, discarding all earlier labels."""
        super().replace(self._labelled(df, uuid.uuid4().hex, 0))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must include the batch columns."""
        self._known_rows.write("")
        super().overwrite_partitions(df)

    def delete(
        self, flag_rows: Callable[[DataFrame], DataFrame]
    ) -> dict[Partition, int]:
        """Like :meth:`Table.delete`. No unfinished batch keeps a copy of a deleted row."""
        self._undo_unfinished()
        return super().delete(flag_rows)

    def publish(self, namespace: str) -> None:
        """Register the table in the catalog behind a view of the batches committed so far."""
        if self._unfinished():
            raise RuntimeError(
                f"{self.spec.name} has an unfinished batch; run its job again first"
            )
        view = f"{namespace}.{self.spec.name}"
        self._enter_in_catalog(f"{view}_files")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(self.spec.columns)}"
            f" FROM {view}_files WHERE batch_no <= {self._latest_label.version()}"
        )

    def _labelled(self, df: DataFrame, label: str, batch_no: int) -> DataFrame:
        batch_columns = {
            "batch": lit(label),
            "batch_no": lit(batch_no).cast("bigint"),
            "part": lit(0),
        }
        return df.withColumns(batch_columns)

    def _merge(self, partitions: Iterable[Partition]) -> None:
        for chunk in batched(partitions, PARTITIONS_PER_CHUNK):
            cached_count = self._known_rows.read()
            self.rewrite(chunk, lambda df: df)
            self._known_rows.write(cached_count)

    def _unfinished(self) -> str | None:
        label = self._latest_label.read()
        return label if label and not self._is_complete(label) else None

    def _undo_unfinished(self) -> None:
        if label := self._unfinished():
            super().delete(
                lambda df: df.withColumn("is_unwanted", col("batch") == label)
            )
            self._latest_label.write("")

    def _visible(self, partitions: Collection[Partition] | None) -> DataFrame:
        # A batch may start or commit while the files are being listed, so check before and after.
        pending_before = self._unfinished()
        df = self._scan(partitions)
        pending_after = self._unfinished()
        pending_labels = {pending_before, pending_after} - {None}
        return df.filter(~col("batch").isin(pending_labels)) if pending_labels else df

    def _has_rows(self, partition: Partition) -> bool:
        if self._unfinished():
            return not self._visible([partition]).isEmpty()
        return super()._has_rows(partition)

    def _is_complete(self, label: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/_batches/{label}")

    def _mark_complete(self, label: str) -> None:
        filesystem.touch(self.spark, f"{self.path}/_batches/{label}")


class Warehouse:
    """A collection of tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/") if root else scratch_folder(spark, "warehouse")
        self.name = re.sub(r"[^A-Za-z0-9]", "_", self.root.rpartition("/")[2])

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""
        return self._table(spec).read()

    def open(self, spec: TableSpec) -> Table | BatchedTable:
        """Open a table for writing, creating it if needed and completing any interrupted update.

        Raises ``FileExistsError`` rather than overwrite files that this warehouse did not write.
        """
        table = self._table(spec)
        marker_path = f"{self.root}/_tables/{spec.name}"
        if not filesystem.exists(self.spark, marker_path):
            if filesystem.path_exists(self.spark, f"{table.path}/*"):
                raise FileExistsError(
                    f"{table.path} holds files that this warehouse did not write"
                )
            filesystem.touch(self.spark, marker_path)
        filesystem.create_directory(self.spark, table.path)
        table.finish_interrupted_update()
        return table

    def keep(
        self, spec: TableSpec, job: str, predecessors: Collection[str] = ()
    ) -> Table | BatchedTable:
        """Open a table and record ``job`` as its owner, to guard against incompatible writers.

        The job may take over ownership only from jobs listed in ``predecessors``.
        """
        owner_marker = MarkerFile(self.spark, f"{self.root}/_keepers/{spec.name}")
        if (previous_owner := owner_marker.read()) not in ("", job, *predecessors):
            raise TableOwnershipError(
                f"'{job}' cannot continue {spec.name} after '{previous_owner}'"
            )
        table = self.open(spec)
        owner_marker.write(job)
        return table

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        table = self.open(spec)
        table.replace(df)
        return table.read()

    def publish(self, specs: Iterable[TableSpec], namespace: str | None = None) -> str:
        """Make the current state of the tables queryable in SQL as ``<namespace>.<table>``.

        The namespace and its tables are created if needed. Returns the namespace name, which
        defaults to the name of the warehouse directory.
        """
        namespace = namespace or self.name
        catalog.create_namespace(self.spark, namespace, self.root)
        for spec in specs:
            self.open(spec).publish(namespace)
        return namespace

    def _table(self, spec: TableSpec) -> Table | BatchedTable:
        return (BatchedTable if spec.batched else Table)(self.spark, self.root, spec)
