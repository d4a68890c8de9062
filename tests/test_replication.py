"""Test that snapshots and database loads are lossless and atomic.

The tests use a Derby database embedded in the Spark session's JVM.
"""

import threading
import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import spark_partition_id
from tallyhouse.sources.database import SETTINGS_PREFIX, Database
from tallyhouse.sources.schemas import BARS, INPUT_TABLES
from tests.support.by_hand import get_inserted_bars, read_responses, read_table_rows
from tests.support.compare import assert_rows
from tests.support.frames import create_df

MAX_WIDTH_DECIMAL = Decimal("9" * 21 + ".5")
BAR = (
    date(2022, 3, 13),
    "aa ",
    Decimal("1e-10"),
    MAX_WIDTH_DECIMAL,
    None,
    None,
    Decimal(-1),
)


@pytest.fixture
def database(spark):
    return Database(
        spark, f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true", connections=3
    )


def count_tables(database) -> int:
    with database.transaction() as transaction:
        query = "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
        return int(transaction.first_row(query)[0])


def test_arbitrary_string_ids_are_read_in_balanced_range_partitions(spark, database):
    ids = [(f"it's {n}{'xyz'[n % 3]}",) for n in range(300)] + [(None,)]
    database.create_table("names", create_df(spark, {"id": "string"}, ids))
    session = spark.newSession()
    for name, value in {"url": database.url, "connections": "20"}.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    df = Database.configured(session).read("names")
    assert_rows(df, ids)
    assert_rows(df.dropna().groupBy(spark_partition_id()).count(), enumerate([15] * 20))
