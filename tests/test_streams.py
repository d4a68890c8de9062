"""Test that streams produce correct tables when a micro-batch fails after writing and is retried."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallyhouse.jobs import ingest, tables
from tallyhouse.session import STATE_CHANGELOG, configure
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming import alerts, loads, runner, usage
from tests.support import by_hand
from tests.support.compare import assert_rows
from tests.support.frames import (
    track_row_reads,
    list_data_files,
    create_df,
    land_gzip,
    land_parquet,
    create_requests_df,
    scans,
)


def may_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2022, 5, day, hour, minute)


def request(ts, owner=None, key=None, **overrides):
    return {
        "ts": ts,
        "path": "/gomarkets",
        "owner_id": owner,
        "key_id": key,
    } | overrides


def run_with_failure_and_restart(run_job, monkeypatch) -> None:
    """Fail a stream after its second batch is written but before it is committed, then restart it."""

    def run_failing_stream(warehouse, name, stream_df, write_batch, **options):
        def write_batch_and_fail(batch_df, batch_label):
            write_batch(batch_df, batch_label)
            if batch_label.endswith("1"):
                raise InterruptedError("stopped on purpose")

        runner.run_stream(warehouse, name, stream_df, write_batch_and_fail, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        for module in (alerts, loads, usage):
            patch.setattr(module, "run_stream", run_failing_stream)
        run_job()
    run_job()


@pytest.fixture
def replay(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that runs a job with one micro-batch of requests per log date in May."""

    def run_batches(job, batches_by_day: dict[int, list[dict]]) -> None:
        columns = schemas.ACCESS_LOG
        for day, rows in batches_by_day.items():
            dated_rows = [row | {"log_date": may_timestamp(day).date()} for row in rows]
            land_parquet(
                tmp_path / "in",
                columns,
                [tuple(map(row.get, columns)) for row in dated_rows],
            )
        source_df = runner.read_parquet_stream(
            spark, str(tmp_path / "in"), columns, files_per_batch=1
        )
        run_with_failure_and_restart(partial(job, warehouse, source_df), monkeypatch)

    return run_batches


def count_state_rows(warehouse, stream_name: str) -> int:
    state_reader = warehouse.spark.read.format("statestore")
    return state_reader.load(f"{warehouse.root}/_streams/{stream_name}").count()


def test_event_files_are_ingested_exactly_once(
    warehouse, awkward_dir, tmp_path, monkeypatch
):
    lines = by_hand.read_table_rows(awkward_dir, "log_lines")
    oldest_file_key = min(lines)[0]
    root = land_gzip(tmp_path, [line for line in lines if line[0] != oldest_file_key])
    run_job = partial(loads.ingest_event_files, warehouse, root, files_per_batch=25)
    run_with_failure_and_restart(run_job, monkeypatch)
    land_gzip(tmp_path, [line for line in lines if line[0] == oldest_file_key])
    os.utime(tmp_path / oldest_file_key, (1e9, 1e9))
    run_job()

    events = by_hand.read_events(awkward_dir)
    assert_rows(
        ingest.read_stored_requests(warehouse), by_hand.get_broker_requests(events)
    )
    assert_rows(
        warehouse.read(tables.REJECTED_FILES).drop("load"),
        by_hand.get_rejected_files(events),
    )


def test_late_and_null_timestamp_requests_are_categorised(warehouse, replay):
    broker_request = request(may_timestamp(5), "a", path="/_brokerapi/x")
    replay(
        loads.categorise_requests,
        {
            5: [broker_request, request(may_timestamp(5))],
            6: [request(may_timestamp(1), key="k"), broker_request],
            7: [request(None, "b")],
        },
    )
    assert_rows(
        warehouse.read(tables.CATEGORISED).select("ts", "owner_id", "access_kind"),
        [(may_timestamp(5), "a", "brokerapi")] * 2
        + [(may_timestamp(1), None, "data"), (None, "b", "data")],
    )


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "in"
    columns = schemas.ACCESS_LOG
    session.conf.set(runner.INTERVAL_SETTING, "100 milliseconds")
    landing_dir.mkdir()
    source_df = runner.read_parquet_stream(session, str(landing_dir), columns)
    deadline = time.monotonic() + 60
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(loads.categorise_requests, warehouse, source_df)
        try:
            for expected_count in (1, 2):
                land_parquet(
                    landing_dir,
                    columns,
                    [tuple(map(request(may_timestamp(1), "a").get, columns))],
                )
                while warehouse.read(tables.CATEGORISED).count() != expected_count:
                    assert time.monotonic() < deadline and not future.done()
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_dedupe_drops_arbitrarily_late_duplicates(warehouse, replay):
    first_request = request(may_timestamp(1), "a")
    null_ts_request = request(None, "a")
    replay(
        loads.dedupe_requests,
        {
            1: [first_request, first_request],
            2: [null_ts_request, request(may_timestamp(1), "a", "")],
            30: [first_request, null_ts_request],
        },
    )
    assert_rows(
        warehouse.read(tables.UNIQUE_REQUESTS).select(
            "ts", "key_id", F.day("log_date")
        ),
        [(may_timestamp(1), None, 1), (None, None, 2), (may_timestamp(1), "", 2)],
    )


def test_dedupe_shuffles_and_sorts_once_per_batch(replay, monkeypatch):
    plans, original_write = [], Table._write

    def spy_write(table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    replay(
        loads.dedupe_requests,
        {1: [request(may_timestamp(1), "a")], 2: [request(may_timestamp(1), "b")]},
    )
    assert [(plan.count("Exchange "), plan.count("Sort ")) for plan in plans] == [
        (1, 1)
    ] * 2


def test_dedupe_handles_skewed_timestamp_split_across_tasks(
    warehouse, replay, monkeypatch
):
    monkeypatch.setattr(loads, "MAX_TASK_BYTES", 10_000)
    rows = [
        request(ts, str(owner))
        for owner in range(150)
        for ts in (None, may_timestamp(1))
    ]
    replay(loads.dedupe_requests, {1: rows[:200] * 2, 2: [], 3: rows[100:]})
    table = warehouse.open(tables.UNIQUE_REQUESTS)
    assert_rows(
        table.read().select("ts", "owner_id", F.day("log_date")),
        [
            (row["ts"], row["owner_id"], 1 if n < 200 else 3)
            for n, row in enumerate(rows)
        ],
    )
    rows_per_file_df = (
        table.read().select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 50


def test_batch_is_scanned_once_for_sizing_and_once_for_dedupe(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(loads, "MAX_TASK_BYTES", 10_000)
    rows = [
        request(may_timestamp(day), str(owner))
        for day in (1, 2, 3)
        for owner in range(30)
    ]
    batch_df, rows_read = track_row_reads(create_requests_df(spark, rows * 2))
    table = warehouse.open(tables.UNIQUE_REQUESTS)
    table.append(loads._deduplicate_new_requests(batch_df, table), rebalance=False)
    assert table.read().count() == 90
    assert rows_read.value == 2 * 180


def test_dedupe_handles_edge_cases_in_split_and_unsplit_day_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(loads, "MAX_TASK_BYTES", 5_000)
    table = warehouse.open(tables.UNIQUE_REQUESTS)
    timestamps = (
        None,
        datetime(1969, 12, 31, 23, 59),
        may_timestamp(1),
        may_timestamp(2, 0),
        datetime(2200, 1, 1),
    )
    edge_case_rows = [
        request(ts, owner, path=None) for ts in timestamps for owner in (None, "")
    ]
    skewed_rows = [request(may_timestamp(1, 12, minute), "a") for minute in range(60)]
    first_batch = edge_case_rows + [
        row | {"log_date": may_timestamp(2).date()} for row in edge_case_rows
    ]
    second_batch = [
        row | {"log_date": may_timestamp(3).date()}
        for row in (edge_case_rows + skewed_rows) * 2
    ]
    for rows in first_batch, [], second_batch, skewed_rows[:1]:
        table.append(
            loads._deduplicate_new_requests(create_requests_df(spark, rows), table),
            rebalance=False,
        )
    assert_rows(
        table.read().select("ts", "owner_id", F.day("log_date")),
        [(row["ts"], row["owner_id"], 2) for row in edge_case_rows]
        + [(row["ts"], "a", 3) for row in skewed_rows],
    )


def test_daily_counts_are_emitted_after_day_closes(warehouse, replay):
    late_request = request(may_timestamp(1), "late")
    future_request = request(may_timestamp(30), "early")
    replay(
        usage.count_closed_days,
        {
            1: [
                request(may_timestamp(1), "a"),
                request(may_timestamp(1)),
                future_request,
                request(None, "a"),
            ],
            2: [
                request(may_timestamp(2, 23, 59), ""),
                request(may_timestamp(1, 0), "a"),
            ],
            3: [
                request(may_timestamp(3), "a"),
                late_request,
                request(may_timestamp(2), ""),
            ],
            4: [request(may_timestamp(4, 0), "a")],
        },
    )
    assert_rows(
        warehouse.read(tables.DAILY_COUNTS).select(
            F.day("dt"), "owner_id", "request_count"
        ),
        [(1, "a", 2), (1, None, 1), (2, "", 2)],
    )
    assert count_state_rows(warehouse, "daily_counts") == 2


def test_active_users_are_resolved_by_access_key_and_updated_by_late_data(
    spark, warehouse, replay
):
    keys = [("joint", "a1", None, may_timestamp(1)), ("loose", None, None, None)]
    owners = [("a1", "a"), ("a1", "a"), ("a1", "b"), ("a1", ""), (None, "c")]
    job = partial(
        usage.track_active_users,
        access_keys=create_df(spark, schemas.ACCESS_KEYS, keys),
        account_owners=create_df(spark, schemas.ACCOUNT_OWNERS, owners),
    )
    replay(
        job,
        {
            2: [
                request(may_timestamp(2), "", "joint"),
                request(may_timestamp(1), None, "loose"),
            ],
            3: [request(may_timestamp(3), "c", "joint"), request(None, "d")],
            9: [request(may_timestamp(3, 3, 59), "a")],
        },
    )
    report_df = warehouse.read(tables.DAILY_ACTIVE_USERS)
    assert_rows(report_df, [(date(2022, 5, 2), 2, 1), (date(2022, 5, 3), 1, 0)])


def test_late_request_updates_shared_key_alert(warehouse, replay):
    replay(
        alerts.alert_on_shared_keys,
        {
            4: [
                request(may_timestamp(4), "a", "k"),
                request(may_timestamp(4), "a", "own"),
                request(may_timestamp(4), "", "own"),
            ],
            5: [
                request(may_timestamp(5), owner, key)
                for owner in "cb"
                for key in ("k", "tied")
            ],
            6: [
                request(may_timestamp(2), "c", "k"),
                request(may_timestamp(6), "a", "k"),
                request(None, "z", "own"),
            ],
        },
    )
    assert_rows(
        warehouse.read(tables.SHARED_KEY_ALERTS).drop("bucket"),
        [("k", 3, "c", "a", may_timestamp(4)), ("tied", 2, "b", "c", may_timestamp(5))],
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(
    spark, warehouse, tmp_path
):
    def run_batch(rows):
        columns = schemas.ACCESS_LOG
        land_parquet(
            tmp_path / "in", columns, [tuple(map(row.get, columns)) for row in rows]
        )
        alerts.alert_on_shared_keys(
            warehouse, runner.read_parquet_stream(spark, f"{tmp_path}/in", columns)
        )

    run_batch(
        [request(may_timestamp(1), owner, f"k{n}") for n in range(20) for owner in "ab"]
    )
    files_before = list_data_files(warehouse.root)
    with scans() as scanned_partitions:
        run_batch([request(may_timestamp(2), "c", "k7")])
    [bucket] = (
        scanned_partitions["key_first_uses"] | scanned_partitions["shared_key_alerts"]
    )
    assert {
        file.split("/")[1] for file in files_before ^ list_data_files(warehouse.root)
    } == {bucket}
    assert (
        warehouse.read(tables.SHARED_KEY_ALERTS).agg(F.sum("owner_count")).first()[0]
        == 41
    )


def test_rate_alerts_are_updated_and_expired_state_is_evicted(warehouse, replay):
    def build_burst(start, count):
        return [
            request(start + timedelta(seconds=n * 2), key="k") for n in range(count)
        ]

    replay(
        alerts.alert_on_request_rate,
        {
            1: build_burst(may_timestamp(1, 0), 15)
            + build_burst(may_timestamp(1, 5), 21)
            + build_burst(may_timestamp(1, 6), 20),
            2: build_burst(may_timestamp(2, 23, 59), 1)
            + build_burst(may_timestamp(1, 0), 6)
            + build_burst(may_timestamp(1, 5), 2),
            9: build_burst(may_timestamp(9), 31) + build_burst(may_timestamp(1, 6), 5),
        },
    )
    assert_rows(
        warehouse.read(tables.RATE_ALERTS).drop("dt"),
        [
            ("k", may_timestamp(1, 0), 21),
            ("k", may_timestamp(1, 5), 23),
            ("k", may_timestamp(9), 30),
        ],
    )
    assert count_state_rows(warehouse, "rate_alerts") == 2


def test_rate_alerts_resume_from_changelog_and_write_only_state_snapshots(
    spark, warehouse, tmp_path
):
    def run_batch(session, rows):
        columns = schemas.ACCESS_LOG
        landing_dir = tmp_path / "in"
        dated_rows = [{"log_date": may_timestamp(1).date()} | row for row in rows]
        land_parquet(
            landing_dir, columns, [tuple(map(row.get, columns)) for row in dated_rows]
        )
        alerts.alert_on_request_rate(
            warehouse, runner.read_parquet_stream(session, str(landing_dir), columns)
        )
        return set(Path(warehouse.root).glob("_streams/rate_alerts/state/0/*/[0-9]*"))

    changelog_session = configure(spark.newSession())
    changelog_session.conf.set(STATE_CHANGELOG, "true")
    valid_request = request(may_timestamp(1), key="k")
    invalid_overrides = [
        {"key_id": None},
        {"key_id": ""},
        {"ts": None},
        {"ts": may_timestamp(9)},
        {"log_date": None},
    ]
    rows = [
        valid_request,
        *(valid_request | override for override in invalid_overrides),
    ]
    initial_state_files = run_batch(changelog_session, rows * 15)
    new_state_files = run_batch(spark, rows * 6) - initial_state_files
    assert_rows(
        warehouse.read(tables.RATE_ALERTS).drop("dt"), [("k", may_timestamp(1), 21)]
    )
    assert {file.suffixes[0] for file in new_state_files} == {".zip"}


def test_trigger_interval_enables_changelog_checkpointing(spark):
    session = spark.newSession()
    session.conf.set(runner.INTERVAL_SETTING, "1 minute")
    assert configure(session).conf.get(STATE_CHANGELOG) == "true"
