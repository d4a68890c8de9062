"""Test that CLI commands dispatch to their jobs with the given options."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.jobs import tables
from tallyhouse.plans import engagement_sql, market_data_sql, usage_tables_sql
from tallyhouse.sources.bar_endpoint import ENDPOINT_SETTING
from tallyhouse.sources.schemas import ACCESS_LOG
from tests.support.by_hand import read_table_rows
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.frames import land_gzip, land_parquet


def test_query_writes_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "gaps")
    main(["query", "find_bar_gaps", "--data", awkward_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), market_data_sql.FIND_BAR_GAPS, awkward_dir
    )


def test_query_uses_today_option(spark, awkward_dir, tmp_path):
    options = [
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path / "users"),
        "--today",
        "2022-03-01",
    ]
    main(["query", "rolling_active_users", *options])
    assert_rows(spark.read.parquet(options[3]).agg(F.max("dt")), [(date(2022, 2, 28),)])


def test_rebuild_then_extend(warehouse, awkward_dir):
    options = ["--warehouse", warehouse.root, "--data", awkward_dir]
    main(["rebuild", *options, "--today", "2022-03-01"])
    max_date_df = warehouse.read(tables.ROLLING_ACTIVE_USERS).agg(F.max("dt"))
    assert_rows(max_date_df, [(date(2022, 2, 28),)])

    main(["extend", *options, "--today", "2022-06-01"])
    report_df = warehouse.read(tables.ROLLING_ACTIVE_USERS)
    assert_matches_sql(report_df, engagement_sql.ROLLING_ACTIVE_USERS, awkward_dir)

    main(["compact", "categorised", "key_mapping", "--warehouse", warehouse.root])
    output_path = f"{warehouse.root}-report"
    main(
        [
            "query",
            "daily_active_long",
            *options[:2],
            "--data",
            "no-log",
            "--output",
            output_path,
        ]
    )
    report_df = warehouse.spark.read.parquet(output_path)
    assert_matches_sql(report_df, engagement_sql.DAILY_ACTIVE_LONG, awkward_dir)

    main(["erase", *options])
    assert warehouse.read(tables.ACTIVITY).filter("owner_id = 'o2'").isEmpty()


def test_empty_path_filter_keeps_all_events(warehouse, tmp_path):
    lines = [
        (f"event_logs/2022/05/0{day}/a.gz", 1, "\tapplog\t{}") for day in (1, 2, 3)
    ]
    log_root = land_gzip(tmp_path, [*lines, (lines[1][0], 2, "not an event")])
    options = [
        "--warehouse",
        warehouse.root,
        "--log-root",
        log_root,
        "--path-filter",
        "",
    ]
    main(["ingest", *options])
    main(["replay", *options, "--since", "2022-05-02"])
    main(["publish", "http_log", "--warehouse", warehouse.root, "--namespace", "logs"])
    assert_rows(
        warehouse.spark.sql("SELECT load FROM logs.http_log"), [("daily",), ("replay",)]
    )


def test_stream_processes_landing_directory(warehouse, awkward_dir, tmp_path):
    land_parquet(
        tmp_path / "in", ACCESS_LOG, read_table_rows(awkward_dir, "access_log")
    )
    main(
        [
            "stream",
            "categorise",
            "--warehouse",
            warehouse.root,
            "--landing",
            str(tmp_path / "in"),
        ]
    )
    stored_df = warehouse.read(tables.CATEGORISED).drop("dt")
    assert_matches_sql(stored_df, usage_tables_sql.IDENTIFIED_REQUESTS, awkward_dir)


def test_snapshot_copies_selected_tables(spark, warehouse, awkward_dir):
    options = [
        "--warehouse",
        warehouse.root,
        "--data",
        awkward_dir,
        "--namespace",
        "from_cli",
    ]
    main(["snapshot", *options, "--tables", "portal_users"])
    assert_rows(
        spark.table("from_cli.portal_users"),
        read_table_rows(awkward_dir, "portal_users"),
    )


def test_nightly_error_includes_failed_job_name(warehouse, awkward_dir):
    with pytest.raises(
        RuntimeError, match=f"^market_data failed: set {ENDPOINT_SETTING}"
    ):
        main(["nightly", "--warehouse", warehouse.root, "--data", awkward_dir])
