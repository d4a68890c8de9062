"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tallyhouse.jobs import tables
from tallyhouse.jobs.categorise import rebuild_categorised
from tallyhouse.operators import events, log_audit, traffic
from tallyhouse.operators.categorise import filter_after_watermark
from tallyhouse.operators.joins import fan_out_join, lookup_join
from tallyhouse.plans import (
    accounts,
    engagement,
    event_logs,
    keys,
    market_data,
    operations,
)
from tallyhouse.plans.shared import read_categorised, read_requests
from tallyhouse.session import configure
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import TableSpec, Warehouse


@pytest.fixture
def strained(spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB AQE skew threshold."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    }.items():
        session.conf.set(name, value)
    return configure(session)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def capture_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df: DataFrame) -> float:
    # Spark detects skew by size in bytes, so hash all columns to prevent pruning down to the join key.
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def create_skewed_df(spark, num_rows: int) -> DataFrame:
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    plan = capture_explain_output(read_categorised(spark, awkward_dir), capsys)
    assert "GreaterThanOrEqual(ts,2019-01-01T00:00)" in plan
    assert (
        "struct<ts:timestamp_ntz,path:string,owner_id:string,key_id:string,body:string>"
        in plan
    )
    filtered_df = filter_after_watermark(
        read_requests(spark, awkward_dir), datetime(2022, 4, 15, 1, 2)
    )
    assert "GreaterThan(ts,2022-04-15T01:02)" in capture_explain_output(
        filtered_df, capsys
    )


def test_incremental_reads_prune_day_partitions(spark, warehouse, awkward_dir, capsys):
    rebuild_categorised(warehouse, read_requests(spark, awkward_dir))
    table = warehouse.open(tables.CATEGORISED)
    day = table.last_day()
    for df in table.read_from(day), table.read_days([day]):
        assert re.search(
            rf"PartitionFilters: \[.*{day}", capture_explain_output(df, capsys)
        )
        assert {file.split("/")[-2] for file in df.inputFiles()} == {f"dt={day}"}


def test_json_is_parsed_once_per_row(spark, awkward_dir):
    for df in (
        event_logs.parse_log_lines(spark, awkward_dir),
        events.parse_for_staging(read_input(spark, awkward_dir, "log_lines")),
        log_audit.json_field_counts(read_input(spark, awkward_dir, "log_lines")),
        market_data.flatten_bar_responses(spark, awkward_dir),
    ):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        accounts.audit_snapshot_integrity,
        accounts.diff_account_snapshots,
        engagement.daily_active_by_kind,
        engagement.weekly_active_vs_funded,
        keys.attribute_to_latest_owner,
        keys.audit_key_use,
        keys.identity_clusters,
        keys.key_owner_history,
        keys.key_rate_peaks,
        keys.revoked_key_exposure,
        market_data.ignored_bar_corrections,
        market_data.load_daily_bars,
        operations.owner_sessions,
        operations.route_latency,
    ],
)
def test_plans_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, awkward_dir, query, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(get_final_plan(query(spark, awkward_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian|SinglePartition", "".join(plans)
    )


@pytest.mark.parametrize(
    "query", [keys.attribute_to_latest_owner, operations.route_latency]
)
def test_shared_aggregate_reuses_exchange(spark, awkward_dir, query):
    assert "ReusedExchange" in get_final_plan(query(spark, awkward_dir))


def test_top_owners_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    counts_df = traffic.weekly_owner_counts(read_categorised(spark, awkward_dir))
    assert re.search(
        "WindowGroupLimit .*Partial", get_final_plan(traffic.top_owners(counts_df))
    )


def test_lookup_join_to_aggregate_splits_skewed_key(strained):
    skewed_df = create_skewed_df(strained, 120_000)
    aggregated_df = skewed_df.groupBy("key").agg(F.min("id").alias("least"))
    assert largest_task_share(skewed_df.join(aggregated_df, "key")) > 0.3
    assert largest_task_share(lookup_join(skewed_df, aggregated_df, ["key"])) < 0.1


def test_fan_out_join_distributes_skewed_key_across_tasks(strained):
    links_df = create_skewed_df(strained, 3000)
    days_df = strained.range(3000 * 20).selectExpr(
        "id % 3000 AS key", "id DIV 3000 AS day"
    )
    joined_df = fan_out_join(days_df, links_df, "key")
    assert joined_df.count() == 3000 * 20
    assert largest_task_share(days_df.join(links_df, "key")) > 0.3
    assert largest_task_share(joined_df) < 0.1


def test_skewed_day_partition_is_written_by_multiple_tasks(strained, tmp_path):
    spec = TableSpec("days", {"dt": "date", "id": "bigint"}, partition_by=("dt",))
    df = strained.range(100_000, numPartitions=8).withColumn(
        "dt", lit(date(2022, 5, 1))
    )
    assert len(Warehouse(strained, str(tmp_path)).replace(spec, df).inputFiles()) >= 4
