"""Test that approximate aggregates stay within their documented error bounds."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, length, lit, sqrt, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators import sketches
from tallyhouse.plans import engagement, engagement_sql, keys, operations
from tallyhouse.plans.operations_sql import USABLE_ELAPSED
from tallyhouse.plans.usage_tables_sql import PATTERN_KIND
from tests.support.compare import assert_rows, connect_duckdb


def index_by_key(rows, num_key_columns: int = 1) -> dict[tuple, tuple]:
    by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_near(estimate: int, exact: int, scale: int) -> None:
    assert estimate >= 0 and abs(estimate - exact) <= max(0.05 * scale, 2)


def assert_heavy_hitters(actual_df, exact: dict[tuple, tuple]) -> None:
    estimates = index_by_key(actual_df.collect(), 2)
    assert {
        key for key, (count, total) in exact.items() if count * 1000 >= total
    } <= set(estimates)
    for key, (estimate, month_requests) in estimates.items():
        count, total = exact[key]
        assert month_requests == total
        assert count * 2000 >= total >= abs(estimate - count) * 2000


def test_rolling_active_users(spark, data_dir):
    exact = index_by_key(
        connect_duckdb(data_dir).sql(engagement_sql.ROLLING_ACTIVE_USERS).fetchall()
    )
    estimates = index_by_key(
        engagement.approx_rolling_active_users(spark, data_dir).collect()
    )
    assert estimates.keys() == exact.keys()
    for day, (user_count,) in exact.items():
        assert_near(estimates[day][0], user_count, user_count)


def test_active_vs_funded(spark, data_dir):
    exact = index_by_key(
        connect_duckdb(data_dir).sql(engagement_sql.WEEKLY_ACTIVE_VS_FUNDED).fetchall()
    )
    estimates = index_by_key(
        engagement.approx_active_vs_funded(spark, data_dir).collect()
    )
    assert estimates.keys() == exact.keys()
    for week, (active_count, funded_count, union_count) in exact.items():
        for estimate, owner_count in zip(estimates[week], exact[week]):
            assert_near(estimate, owner_count, owner_count)
            assert owner_count or not estimate
        assert_near(
            estimates[week][3], active_count + funded_count - union_count, union_count
        )


@pytest.mark.parametrize(
    "query",
    [engagement.approx_rolling_active_users, engagement.approx_active_vs_funded],
)
def test_incremental_sketches_match_full_rebuild(spark, awkward_dir, warehouse, query):
    query(spark, awkward_dir, warehouse.root, today=date(2022, 4, 6))
    assert_rows(
        query(spark, awkward_dir, warehouse.root), query(spark, awkward_dir).collect()
    )


def test_high_cardinality_sketch_has_bounded_size_and_error(spark):
    activity_df = spark.range(600_000).select(
        date_add(lit(date(2022, 5, 1)), (col("id") / 300_000).cast("int")).alias("dt"),
        (col("id") % 400_000).cast("string").alias("owner_id"),
        lit("data").alias("access_kind"),
    )
    sketches_df = sketches.daily_owner_sketches(activity_df, date(2022, 5, 3))
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 33 * 1024
    first_day, second_day = sorted(
        sketches.estimate_rolling_users(sketches_df, date(2022, 5, 3)).collect()
    )
    assert_near(first_day.active_users, 300_000, 300_000)
    assert_near(second_day.active_users, 400_000, 400_000)


def test_latency_percentiles(spark, data_dir):
    sorted_latencies_sql = f"""
        SELECT ts::DATE, {PATTERN_KIND}, list_sort(list(elapsed::DOUBLE)) FROM access_log
        WHERE ts IS NOT NULL AND {USABLE_ELAPSED} GROUP BY ALL"""
    exact = index_by_key(
        connect_duckdb(data_dir).sql(sorted_latencies_sql).fetchall(), 2
    )
    estimates = index_by_key(
        operations.approx_latency_percentiles(spark, data_dir).collect(), 2
    )
    assert estimates.keys() == exact.keys()
    for group_key, (latencies,) in exact.items():
        count, *percentiles = estimates[group_key]
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_heavy_keys(spark, data_dir):
    counts_sql = """
        SELECT *, sum(n) OVER (PARTITION BY first_day) FROM (
            SELECT date_trunc('month', ts)::DATE AS first_day, key_id, count(*) AS n FROM access_log
            WHERE ts IS NOT NULL AND key_id <> '' GROUP BY ALL)"""
    exact = index_by_key(connect_duckdb(data_dir).sql(counts_sql).fetchall(), 2)
    assert_heavy_hitters(keys.approx_heavy_keys(spark, data_dir), exact)


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, total = col("id"), 1_000_000
    key = when(row_id % 4 == 0, -floor(sqrt(row_id / 16))).otherwise(row_id)
    log_df = spark.range(total).select(
        timestamp_literal(datetime(2022, 5, 1)).alias("ts"),
        key.cast("string").alias("key_id"),
    )
    counts = log_df.groupBy("key_id").count().filter("count > 1").collect()
    exact = {(date(2022, 5, 1), key_id): (count, total) for key_id, count in counts}
    assert_heavy_hitters(sketches.heavy_hitter_keys(log_df), exact)
