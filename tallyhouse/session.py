"""Spark session settings that the library relies on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_CHANGELOG = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
INTERVAL_SETTING = "spark.tallyhouse.streams.interval"

PREFERRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key. Spark only supports this at session level.
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the Arrow batch size when sending large strings to Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state grows with the number of keys and owners, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    # Counting state rows for progress metrics costs a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every run opens a state store per partition, and each would preallocate megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    # Jobs repeat the same few hundred stages, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _local_mode_settings(cores: int) -> dict[str, str]:
    return {
        # Running more shuffle or file-listing tasks than there are cores only adds overhead.
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Even a small load opens one file per day, so it benefits from running in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings without overriding any already set on the session."""
    settings = dict(PREFERRED_SETTINGS)
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        settings |= _local_mode_settings(sc.defaultParallelism)
    if spark.conf.get(INTERVAL_SETTING, None):
        # Changelog checkpointing only helps while state stays loaded: restarts replay every row.
        settings[STATE_CHANGELOG] = "true"
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=STARTUP_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    if master is not None and master.startswith("local"):
        # Every sort and aggregation first zeroes a memory page, which dominates small tasks.
        builder = builder.config("spark.buffer.pageSize", "2m")
    return configure(builder.config(map=dict(settings or {})).getOrCreate())
