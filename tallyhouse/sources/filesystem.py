"""File operations not covered by the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def locate_in_task(path: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualify_path` result to an Arrow file system and path, for executor code."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths that match ``pattern``."""
    fs, hadoop_path = locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Join the paths into one string in the JVM to avoid three Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    path_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths)
    return sorted(path_seq.mkString("\0").split("\0"))


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``, without fetching the paths from the JVM."""
    fs, hadoop_path = locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


class MarkerFile:
    """Persists a value across job runs, encoded in a file name to prevent partial writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def read(self) -> str:
        """Return the stored value, or an empty string if unset."""
        return self._file_name().partition("+")[2]

    def version(self) -> int:
        """Return the number of times the value has changed."""
        return int(self._file_name().partition("+")[0] or 0)

    def write(self, value: object) -> None:
        """Store ``value`` and increment the version, unless the value is unchanged."""
        old_name = self._file_name()
        version, _, current_value = old_name.partition("+")
        new_path = f"{self._folder}/{int(version or 0) + 1:012d}+{value}"
        if current_value == str(value):
            return
        if not old_name:
            touch(self._spark, new_path)
            return
        fs, old_path = locate(self._spark, f"{self._folder}/{old_name}")
        if not fs.rename(old_path, locate(self._spark, new_path)[1]):
            raise OSError(f"could not write {new_path}")

    def _file_name(self) -> str:
        return max(glob(self._spark, f"{self._folder}/[0-9]*"), default="").rpartition(
            "/"
        )[2]
