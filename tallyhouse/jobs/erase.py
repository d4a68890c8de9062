"""Propagate source deletions to the warehouse by erasing the data of removed owners."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate, trim

from tallyhouse.concurrency import run_concurrently
from tallyhouse.jobs import tables
from tallyhouse.scratch import staged
from tallyhouse.sources.warehouse import Partition, TableSpec, Warehouse

# Include the request counts, or the next merge would restore an erased owner's activity.
ERASED_TABLES = (
    tables.CATEGORISED,
    tables.KEY_MAPPING,
    tables.ACTIVITY,
    tables.REQUEST_COUNTS,
)


def _normalize_owner_id() -> Column:
    """Trim spaces from ``owner_id`` and lowercase its ASCII letters."""
    return translate(trim("owner_id"), ascii_uppercase, ascii_lowercase)


def find_removed_owners(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the normalized owner IDs found only in the old snapshot, as column ``departed``."""
    old_owners, new_owners = (
        snapshot.select(_normalize_owner_id().alias("departed"))
        .filter("departed != ''")
        .distinct()
        for snapshot in (old_snapshot, new_snapshot)
    )
    return old_owners.join(new_owners, "departed", "left_anti")


def erase_owners(
    warehouse: Warehouse,
    removed_owners: DataFrame,
    specs: Sequence[TableSpec] = ERASED_TABLES,
) -> dict[str, dict[Partition, int]]:
    """Delete all rows for the owners returned by :func:`find_removed_owners`.

    Returns deleted row counts per table and partition. Nothing is recomputed, and partitions with
    no matching rows are left untouched. If the job is interrupted, rerun it.
    """
    with staged(removed_owners) as owners:

        def flag_for_deletion(df: DataFrame) -> DataFrame:
            joined = df.join(
                owners, _normalize_owner_id() == owners["departed"], "left"
            )
            return joined.withColumn("is_unwanted", col("departed").isNotNull())

        steps = {
            spec.name: partial(warehouse.open(spec).delete, flag_for_deletion)
            for spec in specs
        }
        return run_concurrently(warehouse.spark, steps)
