"""Test that usage jobs are idempotent, recover from failures and touch only affected partitions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.concurrency import StepsFailedError
from tallyhouse.jobs import activity, categorise, erase, rebuild, tables
from tallyhouse.jobs.nightly import run_nightly_jobs
from tallyhouse.operators.categorise import categorise_history
from tallyhouse.plans import engagement_sql, usage_tables
from tallyhouse.plans import usage_tables_sql as sql
from tallyhouse.plans.shared import requests_as_of, split_into_batches, read_requests
from tallyhouse.plans.usage_tables import FIRST_RUN
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import (
    ACCOUNT_OWNERS,
    DAILY_BALANCES,
    SchemaMismatchError,
)
from tallyhouse.sources.warehouse import BatchedTable, TableOwnershipError, Table
from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_rows, connect_duckdb
from tests.support.frames import (
    list_data_files,
    create_df,
    create_requests_df,
    scans,
    stop_at,
)


@pytest.fixture
def log(spark, awkward_dir):
    return read_requests(spark, awkward_dir)


def build_request(
    day: int, path: str = "/gomarkets", owner: str | None = "a", key: str | None = None
):
    return {
        "ts": datetime(2022, 5, day, 12),
        "path": path,
        "owner_id": owner,
        "key_id": key,
    }


def get_rewritten_days(files_before: set[str], files_after: set[str]) -> set[int]:
    return {
        date.fromisoformat(file.split("dt=")[1][:10]).day
        for file in files_before ^ files_after
    }


def test_append_recovers_from_failure_and_is_idempotent(warehouse, log, awkward_dir):
    categorise.append_new_requests(warehouse, requests_as_of(log, FIRST_RUN))
    with stop_at(BatchedTable, "_mark_complete"):
        categorise.append_new_requests(warehouse, log)
    for _ in range(2):
        categorise.append_new_requests(warehouse, log)
    categorised_df = categorise.stored_categorised(warehouse)
    assert_matches_sql(categorised_df, sql.CATEGORISE_INCREMENTAL, awkward_dir)


def test_daily_counts_recover_from_failure_between_writes(warehouse, log, awkward_dir):
    categorise.categorise_and_count(warehouse, requests_as_of(log, FIRST_RUN))
    with stop_at(categorise, "refresh_daily_counts"):
        categorise.categorise_and_count(warehouse, log)
    for _ in range(2):
        categorise.categorise_and_count(warehouse, log)
    assert_matches_sql(
        warehouse.read(tables.DAILY_COUNTS), sql.CATEGORISE_AND_COUNT, awkward_dir
    )


def test_reclassify_rewrites_only_changed_partitions(spark, warehouse):
    categorise.append_new_requests(
        warehouse,
        create_requests_df(spark, [build_request(1), build_request(2, "/oauth")]),
    )
    categorise.append_new_requests(
        warehouse,
        create_requests_df(spark, [build_request(3, "/oauth"), build_request(3)]),
    )
    path = warehouse.open(tables.CATEGORISED).path
    files_before = list_data_files(path)
    with stop_at(Table, "overwrite_partitions", after=True):
        categorise.reclassify(warehouse, days_per_step=1)

    assert categorise.reclassify(warehouse).count() == 1
    assert categorise.reclassify(warehouse).isEmpty()
    assert get_rewritten_days(files_before, list_data_files(path)) == {2, 3}
    assert_rows(
        warehouse.read(tables.CATEGORISED).select(F.day("dt"), "access_kind"),
        [(1, "data"), (2, "oauth"), (3, "oauth"), (3, "data")],
    )


@pytest.mark.parametrize(
    ("time_zone", "shift"), [("America/New_York", 0), ("Pacific/Auckland", 1)]
)
def test_extend_activity_resumes_from_latest_partition(
    spark, warehouse, time_zone, shift
):
    history = [build_request(1), build_request(2)]
    activity.rebuild_activity(
        warehouse, categorise_history(create_requests_df(spark, history)), time_zone
    )
    path = warehouse.open(tables.ACTIVITY).path
    files_before = list_data_files(path)
    categorise.append_new_requests(
        warehouse, create_requests_df(spark, [*history, *history, build_request(4)])
    )
    with stop_at(Table, "overwrite_partitions"):
        activity.extend_activity(warehouse, time_zone)
    activity.extend_activity(warehouse, time_zone)

    assert get_rewritten_days(files_before, list_data_files(path)) == {
        2 + shift,
        4 + shift,
    }
    activity_df = warehouse.read(tables.ACTIVITY).select(
        F.day("dt") - shift, "request_count"
    )
    assert_rows(activity_df, [(1, 1), (2, 2), (4, 1)])


def test_batch_retried_after_failure_is_counted_once(warehouse, log, awkward_dir):
    for label, batch_df in split_into_batches(log, [date(2022, 3, 1)]).items():
        for merge in (activity.merge_key_sightings, activity.merge_delivery):
            with stop_at(Table, "overwrite_partitions", after=label == "rest"):
                merge(warehouse, batch_df, label)
            merge(warehouse, batch_df, label)
    key_stats_df = warehouse.read(tables.KEY_SIGHTINGS).drop("bucket")
    assert_matches_sql(key_stats_df, sql.MERGE_KEY_MAPPING, awkward_dir)
    assert_matches_sql(
        warehouse.read(tables.KEY_MAPPING), sql.BUILD_KEY_MAPPING, awkward_dir
    )
    assert_matches_sql(warehouse.read(tables.ACTIVITY), sql.ACTIVITY_FULL, awkward_dir)
    assert_matches_sql(
        categorise.stored_categorised(warehouse), sql.CATEGORISE_FULL, awkward_dir
    )


def test_key_stats_merge_touches_only_affected_buckets(spark, warehouse):
    initial_requests = [build_request(2, key=f"k{n}") for n in range(50)]
    activity.merge_key_sightings(
        warehouse, create_requests_df(spark, initial_requests), "first"
    )
    table = warehouse.open(tables.KEY_SIGHTINGS)
    files_before = set(table.read().inputFiles())
    with scans() as scanned_partitions:
        activity.merge_key_sightings(
            warehouse, create_requests_df(spark, [build_request(1, key="k7")]), "late"
        )
        activity.merge_key_sightings(
            warehouse, create_requests_df(spark, [build_request(3)]), "keyless"
        )

    assert len(scanned_partitions["key_sightings"]) == 1
    assert (
        len(files_before) > 10
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    key_stats_df = table.read().select("key_id", F.day("first_seen"), "request_count")
    assert_rows(
        key_stats_df, [("k7", 1, 2), *((f"k{n}", 2, 1) for n in range(50) if n != 7)]
    )


def test_new_key_owner_backfills_only_partitions_with_that_key(spark, warehouse):
    initial_requests = [
        build_request(1, owner=None, key="k"),
        build_request(2, owner=None, key="other"),
        build_request(2),
    ]
    activity.merge_delivery(
        warehouse, create_requests_df(spark, initial_requests), "first"
    )
    path = warehouse.open(tables.ACTIVITY).path
    files_before = list_data_files(path)
    with scans() as scanned_partitions:
        activity.merge_delivery(
            warehouse,
            create_requests_df(spark, [build_request(3, owner="b", key="k")]),
            "next",
        )

    assert scanned_partitions["request_counts"] == {"dt=2022-05-01", "dt=2022-05-03"}
    assert (
        len(scanned_partitions["key_days"]) == 1
        and not scanned_partitions["categorised"]
    )
    assert get_rewritten_days(files_before, list_data_files(path)) == {1, 3}
    activity_df = warehouse.read(tables.ACTIVITY).select(F.day("dt"), "owner_id")
    assert_rows(activity_df, [(1, "b"), (2, "a"), (3, "b")])


def test_incremental_merge_continues_from_full_rebuild(
    spark, warehouse, log, awkward_dir
):
    funding_dfs = [
        read_input(spark, awkward_dir, name)
        for name in ("daily_balances", "account_owners")
    ]
    rebuild.rebuild_usage(
        warehouse, requests_as_of(log, FIRST_RUN), *funding_dfs, FIRST_RUN
    )
    activity.merge_delivery(
        warehouse, log.filter("log_date > DATE '2022-04-01'"), "overlapping"
    )
    assert_matches_sql(warehouse.read(tables.ACTIVITY), sql.ACTIVITY_FULL, awkward_dir)
    assert_matches_sql(
        categorise.stored_categorised(warehouse), sql.CATEGORISE_FULL, awkward_dir
    )


@pytest.mark.parametrize(
    "first",
    [
        categorise.rebuild_categorised,
        categorise.append_new_requests,
        categorise.categorise_and_count,
    ],
)
def test_incompatible_job_raises_ownership_error_before_writing(
    spark, warehouse, first
):
    first(warehouse, create_requests_df(spark, [build_request(1)]))
    files_before = list_data_files(warehouse.root)
    with pytest.raises(
        TableOwnershipError, match="'merge' cannot continue categorised"
    ):
        activity.merge_delivery(
            warehouse, create_requests_df(spark, [build_request(2)]), "second"
        )
    assert list_data_files(warehouse.root) == files_before


def test_erased_owner_is_not_restored_after_failure_and_merge(spark, warehouse):
    history = [
        build_request(1, owner=" Gone"),
        build_request(2, owner="gone", key="k"),
        build_request(2),
        build_request(3),
    ]
    activity.merge_delivery(warehouse, create_requests_df(spark, history), "first")
    account_owners_df = create_df(
        spark, ACCOUNT_OWNERS, [("x", "GONE "), ("x", "a"), ("x", " "), ("x", None)]
    )
    removed_owners_df = erase.find_removed_owners(
        account_owners_df, account_owners_df.filter("owner_id = 'a'")
    )
    path = warehouse.open(tables.CATEGORISED).path
    files_before = list_data_files(path)
    with stop_at(Table, "overwrite_partitions", after=True):
        erase.erase_owners(warehouse, removed_owners_df)

    assert not any(erase.erase_owners(warehouse, removed_owners_df).values())
    assert get_rewritten_days(files_before, list_data_files(path)) == {1, 2}
    activity.merge_delivery(
        warehouse,
        create_requests_df(spark, [build_request(2, owner=None, key="k")]),
        "late",
    )
    for spec in erase.ERASED_TABLES:
        assert {row.owner_id for row in warehouse.read(spec).collect()} <= {"a", None}
    assert warehouse.read(tables.CATEGORISED).count() == 3


def test_restarted_rebuild_writes_all_tables(spark, warehouse, awkward_dir):
    with stop_at(rebuild, "rebuild_reports"):
        usage_tables.rebuild_usage_warehouse(spark, awkward_dir, warehouse.root)
    report_df = usage_tables.rebuild_usage_warehouse(spark, awkward_dir, warehouse.root)

    queries = vars(sql) | vars(engagement_sql)
    expected = []
    for name, (spec, sum_column) in usage_tables.REBUILD_CONTROL_TOTALS.items():
        query = queries[name.upper()]
        table_df = warehouse.read(spec)
        table_df = table_df.drop("dt") if spec is tables.CATEGORISED else table_df
        assert_matches_sql(table_df, query, awkward_dir)
        totals_sql = f"SELECT count(*), sum({sum_column or 'NULL'}) FROM ({query})"
        expected.append(
            (name, *connect_duckdb(awkward_dir).sql(totals_sql).fetchall()[0])
        )
    assert_rows(report_df, expected)


def test_rebuild_finds_latest_log_date_with_predicate_pushdown(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [
        build_request(1) | {"log_date": date(2022, 5, 1)},
        {"log_date": date(2022, 5, 31)},
    ]
    create_requests_df(spark, rows).write.parquet(f"{tmp_path}/access_log.parquet")
    requests_df = read_requests(spark, str(tmp_path))
    funding_dfs = [
        create_df(spark, schema, []) for schema in (DAILY_BALANCES, ACCOUNT_OWNERS)
    ]
    plans = []
    original_first = type(requests_df).first

    def spy_first(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_first(df)

    monkeypatch.setattr(type(requests_df), "first", spy_first)
    rebuild.rebuild_usage(warehouse, requests_df, *funding_dfs, date(2022, 6, 1))
    watermark = warehouse.open(tables.CATEGORISED).note(activity.DELIVERED_THROUGH)
    assert watermark.read() == "2022-05-31"
    assert ["GreaterThanOrEqual(log_date,2022-05-31)" in plan for plan in plans] == [
        True
    ]


@pytest.mark.parametrize(
    "days", [[], [None], [8, None, 1], [9, 9, 8], [None, 30, 10, 1]]
)
def test_latest_log_date_handles_empty_stale_and_future_dated_logs(spark, days):
    log_dates = [day and date(2022, 5, day) for day in days]
    requests_df = create_requests_df(spark, [{"log_date": day} for day in log_dates])
    assert rebuild._get_latest_log_date(requests_df, date(2022, 5, 10)) == max(
        filter(None, log_dates), default=None
    )


def test_rebuild_validates_input_schemas_before_writing(
    spark, warehouse, log, awkward_dir
):
    balances_df = read_input(spark, awkward_dir, "daily_balances")
    invalid_owners_df = read_input(spark, awkward_dir, "account_owners").drop(
        "owner_id"
    )
    with pytest.raises(SchemaMismatchError, match="account_owners: owner_id"):
        rebuild.rebuild_usage(
            warehouse, log, balances_df, invalid_owners_df, date(2022, 6, 1)
        )
    assert not list_data_files(warehouse.root)


def test_nightly_run_reports_row_counts_and_is_idempotent(
    spark, warehouse, log, awkward_dir
):
    row_counts_sql = f"""
        SELECT count(*), count(DISTINCT (ts::DATE, owner_id, access_kind))
        FROM ({sql.CATEGORISE_BY_PATTERN})"""
    [usage_counts] = connect_duckdb(awkward_dir).sql(row_counts_sql).fetchall()
    stored_bars = by_hand.read_table_rows(awkward_dir, "stored_bars")
    inserted_count = len(
        by_hand.get_inserted_bars(stored_bars, by_hand.read_responses(awkward_dir))
    )
    expected = [
        ("categorise", "categorised", usage_counts[0], usage_counts[0]),
        ("categorise", "daily_counts", usage_counts[1], usage_counts[1]),
        (
            "market_data",
            "daily_bars",
            len(stored_bars) + inserted_count,
            inserted_count,
        ),
        ("market_data", "data_version", 1, 1),
    ]
    assert_rows(usage_tables.nightly_run(spark, awkward_dir, warehouse.root), expected)

    responses_df = read_input(spark, awkward_dir, "bar_responses")
    with scans() as scanned_partitions:
        rerun_report_df = run_nightly_jobs(warehouse, lambda: log, lambda: responses_df)
    assert (
        len(scanned_partitions["categorised"]) == 1
        and len(scanned_partitions["daily_bars"]) <= 7
    )
    assert_rows(rerun_report_df, [(*row[:3], 0) for row in expected])


def test_nightly_job_failure_does_not_block_other_job(
    spark, warehouse, awkward_dir, tmp_path
):
    with pytest.raises(StepsFailedError) as exc_info:
        run_nightly_jobs(
            warehouse,
            lambda: read_requests(spark, str(tmp_path / "missing")),
            lambda: read_input(spark, awkward_dir, "bar_responses"),
        )
    assert list(exc_info.value.errors) == ["categorise"]
    assert warehouse.read(tables.DATA_VERSION).count() == 1
