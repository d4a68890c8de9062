"""Test that every query with a SQL equivalent returns the same schema and rows as DuckDB."""

from functools import partial

import pytest

from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans import (
    accounts,
    accounts_sql,
    engagement,
    engagement_sql,
    event_logs,
    event_logs_sql,
    keys,
    keys_sql,
    market_data,
    market_data_sql,
    operations,
    operations_sql,
    usage_tables,
    usage_tables_sql,
)
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql

GROUPS = [
    (usage_tables, usage_tables_sql),
    (engagement, engagement_sql),
    (operations, operations_sql),
    (keys, keys_sql),
    (event_logs, event_logs_sql),
    (market_data, market_data_sql),
    (accounts, accounts_sql),
]
CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in GROUPS
    for name, sql in vars(sql_module).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
]


@pytest.fixture(scope="module")
def folders(samples, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, folders, query, sql):
    def compare(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    run_concurrently(
        spark, {name: partial(compare, folder) for name, folder in folders.items()}
    )
