"""Readers for input tables, stored as Parquet files or folders at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure
from tallyhouse.sources.schemas import INPUT_TABLES, to_ddl


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding inference from Parquet footers."""
    reader = configure(spark).read.schema(to_ddl(INPUT_TABLES[table_name]))
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read any table in ``data_dir``, inferring the schema from its files."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing, unless partitions outnumber cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df
