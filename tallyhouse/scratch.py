"""Materialise intermediate results in the cluster's shared checkpoint directory.

A materialised table survives executor loss, truncates lineage and gives the optimiser its actual
size. Each scratch directory is created with a random name and is deleted by the application that
created it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import locate

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = locate(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back to avoid recomputation on reuse."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the staging table when the context exits."""
    folder = scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        _delete_folder(rows.sparkSession, folder)


class Workspace:
    """Context manager that tracks a multi-step job's intermediate tables and deletes them on exit.

    Unless the session disables shuffle cleanup, each step's shuffle files are deleted once its
    table is written. Peak disk usage then depends on the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}
        self._frees_shuffles = False

    def __enter__(self) -> Workspace:
        self._frees_shuffles = (
            self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if self._frees_shuffles:
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._frees_shuffles:
            self._spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        self.free(*self._folders)

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as an intermediate table and return it."""
        folder = scratch_folder(self._spark, "step")
        table = _write_and_reload(rows, folder)
        self._folders[table] = folder
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`write`. Later steps must not read them."""
        for table in tables:
            _delete_folder(self._spark, self._folders.pop(table))
