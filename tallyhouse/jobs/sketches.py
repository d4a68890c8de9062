"""Maintain the sketches that let dashboards estimate user counts without owner-level data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.jobs import tables
from tallyhouse.operators.sketches import daily_owner_sketches, weekly_owner_sketches
from tallyhouse.sources.warehouse import Table, Warehouse


def _get_latest_period(sketches: DataFrame) -> date | None:
    return sketches.agg(F.max("dt")).first()[0]


def _filter_from_period(df: DataFrame, start_date: date | None) -> DataFrame:
    return df if start_date is None else df.filter(col("dt") >= start_date)


def _write_sketches(table: Table, sketches: DataFrame, start_date: date | None) -> None:
    table.update(table.read().filter(col("dt") < lit(start_date)).unionByName(sketches))


def extend_daily_sketches(
    warehouse: Warehouse, activity: DataFrame, today: date
) -> None:
    """Update the API user sketches for closed days, recomputing from the latest stored day."""
    table = warehouse.open(tables.DAILY_OWNER_SKETCHES)
    start_date = _get_latest_period(table.read())
    _write_sketches(
        table,
        daily_owner_sketches(_filter_from_period(activity, start_date), today),
        start_date,
    )


def extend_weekly_sketches(
    warehouse: Warehouse, activity: DataFrame, funded_weeks: DataFrame, today: date
) -> None:
    """Update active and funded owner sketches, recomputing from the latest stored closed week."""
    table = warehouse.open(tables.WEEKLY_OWNER_SKETCHES)
    # Balances can be future-dated, so only the active side determines which weeks are closed.
    start_date = _get_latest_period(table.read().filter(col("side") == "active"))
    inputs = _filter_from_period(activity, start_date), _filter_from_period(
        funded_weeks, start_date
    )
    _write_sketches(table, weekly_owner_sketches(*inputs, today), start_date)
