"""Create file streams and run them against a warehouse.

By default a run processes all available data and stops, which suits scheduled jobs. Setting
``spark.tallyhouse.streams.interval`` (for example, to ``1 minute``) makes it poll for new files
instead. Checkpoints are stored in the warehouse, so a run resumes where the last ended or failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import INTERVAL_SETTING
from tallyhouse.sources.schemas import Columns, to_ddl
from tallyhouse.sources.warehouse import Warehouse

# Spark stops tracking, and then ignores, files that are this much older than the latest file.
FILE_AGE_SETTING = "spark.tallyhouse.streams.maxFileAge"
ANY_FILE_AGE = "36500d"
# Process a backlog in micro-batches of this size to limit the work lost on failure.
BYTES_PER_BATCH = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, oldest first."""
    # Use recursive lookup: with a wildcard, Spark would reread files if a name contains "[".
    reader = spark.readStream.options(
        maxFileAge=spark.conf.get(FILE_AGE_SETTING, ANY_FILE_AGE),
        recursiveFileLookup=True,
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.schema(to_ddl(columns)).parquet(path)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    feed: Callable[[], object] = lambda: None,
) -> None:
    """Call ``write_batch(df, label)`` for each uncommitted micro-batch of the stream ``name``.

    After a failure, the last batch is replayed with the same rows and label, so ``write_batch``
    must be idempotent. ``feed`` is called before the stream starts and once per interval.
    """
    feed()
    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(df, f"{name}-{batch_id:06d}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        if interval:
            [[poll_interval]] = stream.sparkSession.sql(
                f"SELECT INTERVAL '{interval}'"
            ).collect()
            while not query.awaitTermination(max(poll_interval.total_seconds(), 1)):
                feed()
        query.awaitTermination()
    finally:
        query.stop()
