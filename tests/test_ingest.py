"""Test gzip event file ingestion: incremental loads, deferred and rejected files, and failure recovery."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.jobs import ingest, tables
from tallyhouse.jobs.rebuild import rebuild_from_files
from tallyhouse.plans.engagement_sql import DAILY_ACTIVE_BY_KIND
from tallyhouse.sources.event_files import EventFiles
from tests.support import by_hand
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.frames import list_data_files, create_df, land_gzip, stop_at


def one_request(day: int, ts: str = "2022-05-01") -> tuple[str, int, str]:
    return (
        f"event_logs/2022/05/{day:02d}/a.gz",
        1,
        f'{ts}\thttplog\t{{"path":"/_brokerapi/{day}"}}',
    )


def get_loaded_days(warehouse) -> list[int]:
    return sorted(
        row.partition_date.day
        for row in ingest.read_stored_requests(warehouse).collect()
    )


@pytest.fixture(scope="module")
def log_root(tmp_path_factory, awkward_dir):
    lines = by_hand.read_table_rows(awkward_dir, "log_lines")
    return land_gzip(tmp_path_factory.mktemp("bucket"), lines)


@pytest.fixture(scope="module")
def closed_events(awkward_dir):
    latest_folder = by_hand.folders(awkward_dir)[-1]
    return [
        event
        for event in by_hand.read_events(awkward_dir)
        if event.folder < latest_folder
    ]


def test_closed_folders_are_loaded_once(warehouse, log_root, closed_events):
    progress = ingest.ingest_logs(warehouse, log_root)
    assert ingest.ingest_logs(warehouse, log_root) is None

    assert progress == ingest.IngestProgress(date(2022, 5, 27), datetime(2031, 1, 1))
    assert_rows(
        ingest.read_stored_requests(warehouse),
        by_hand.get_broker_requests(closed_events),
    )
    rejected_df = warehouse.read(tables.REJECTED_FILES).drop("load")
    assert_rows(rejected_df, by_hand.get_rejected_files(closed_events))
    assert warehouse.read(tables.INGEST_CHECKPOINT).count() == 1


def test_replay_loads_valid_lines_from_rejected_files_once(
    warehouse, log_root, closed_events
):
    ingest.ingest_logs(warehouse, log_root)
    loaded_files = list_data_files(warehouse.root)
    for _ in range(2):
        ingest.replay_rejected_files(warehouse, log_root)

    assert loaded_files < list_data_files(warehouse.root)
    assert_rows(
        ingest.read_replayed_requests(warehouse),
        by_hand.get_recoverable_requests(closed_events),
    )
    valid_events = [event for event in closed_events if not event.error]
    assert_rows(
        ingest.read_stored_requests(warehouse),
        by_hand.get_broker_requests(valid_events),
    )
    assert_rows(
        warehouse.read(tables.QUARANTINED_LINES).select("file_key", "line_no", "error"),
        [
            (event.file_key, event.line_no, event.error)
            for event in closed_events
            if event.error
        ],
    )


@pytest.mark.parametrize("large_file_bytes", [0, 300, 10**9])
def test_large_files_preserve_line_numbers(
    spark, log_root, awkward_dir, large_file_bytes
):
    files = EventFiles(spark, log_root, large_file_bytes)
    assert_rows(
        files.lines(files.days()), by_hand.read_table_rows(awkward_dir, "log_lines")
    )


def test_files_with_arbitrary_names_are_listed_and_read_by_key(
    spark, log_root, awkward_dir
):
    lines = by_hand.read_table_rows(awkward_dir, "log_lines")
    files = EventFiles(spark, log_root)
    keys = sorted({line[:1] for line in lines})
    assert_rows(files.files(), keys)
    selected_keys_df = create_df(spark, {"file_key": "string"}, keys[::2])
    assert_rows(
        files.lines_of(selected_keys_df),
        [line for line in lines if line[:1] in keys[::2]],
    )


def test_backfill_resumes_after_last_completed_step(warehouse, tmp_path):
    root = land_gzip(tmp_path, map(one_request, (1, 2, 3, 4)))
    step_counter = count()
    with stop_at(ingest, "load_lines", lambda *_: next(step_counter) == 1):
        ingest.load_pending_days(warehouse, root, days_per_step=2)
    first_day_files = {
        file for file in list_data_files(warehouse.root) if "2022-05-01" in file
    }
    land_gzip(tmp_path, [("event_logs/2022/05/02/late.gz", *one_request(2)[1:])])
    ingest.ingest_logs(warehouse, root)

    assert first_day_files and first_day_files < list_data_files(warehouse.root)
    assert get_loaded_days(warehouse) == [1, 2, 2, 3]


def test_reconciliation_reports_every_object(warehouse, tmp_path):
    root = land_gzip(tmp_path, [*map(one_request, (1, 2, 4)), one_request(3, "junk")])
    Path(root, "2022/05/02/_SUCCESS").touch()
    ingest.advance_checkpoint(warehouse, ingest.IngestProgress(date(2022, 5, 1), None))
    ingest.ingest_logs(warehouse, root)
    land_gzip(tmp_path, [("event_logs/2022/05/03/late.gz", 1, ""), one_request(5)])
    report_df = ingest.reconcile_objects(warehouse, root)
    assert_rows(
        report_df.selectExpr(
            "substr(object_key, 20)", "outcome", "line_count", "request_count"
        ),
        [
            ("01/a.gz", "earlier", None, 0),
            ("02/a.gz", "loaded", 1, 1),
            ("02/_SUCCESS", "loaded", 0, 0),
            ("03/a.gz", "rejected", 1, 0),
            ("03/late.gz", "missed", None, 0),
            ("04/a.gz", "pending", None, 0),
            ("05/a.gz", "held", None, 0),
        ],
    )


def test_failure_before_checkpoint_causes_no_data_loss_or_duplicates(
    warehouse, tmp_path
):
    root = land_gzip(tmp_path, [one_request(1), one_request(2)])
    with stop_at(ingest, "advance_checkpoint"):
        ingest.ingest_logs(warehouse, root)
    land_gzip(tmp_path, [one_request(3)])
    ingest.ingest_logs(warehouse, root)

    assert get_loaded_days(warehouse) == [1, 2]
    assert_rows(
        ingest.get_run_history(warehouse), [(date(2022, 5, 2), datetime(2022, 5, 1), 2)]
    )


def test_checkpoint_advances_by_folder_despite_future_events_and_rejected_files(
    warehouse, tmp_path
):
    for line in [
        one_request(1, "2030-01-01"),
        one_request(2, "junk"),
        *map(one_request, (3, 4)),
    ]:
        ingest.ingest_logs(warehouse, land_gzip(tmp_path, [line]))
    assert_rows(
        ingest.get_run_history(warehouse),
        [
            (date(2022, 5, 1), datetime(2030, 1, 1), 1),
            (date(2022, 5, 2), None, 0),
            (date(2022, 5, 3), datetime(2022, 5, 1), 1),
        ],
    )


def test_corrupt_gzip_fails_without_loading_or_advancing_checkpoint(
    warehouse, tmp_path
):
    root = land_gzip(tmp_path, map(one_request, (1, 2, 3)))
    # Truncate the file to simulate corruption.
    corrupt_file = Path(root, "2022/05/02/a.gz")
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-20])
    with pytest.raises(Exception, match="a.gz"):
        ingest.ingest_logs(warehouse, root)
    assert ingest.get_last_loaded_date(warehouse) is None
    assert get_loaded_days(warehouse) == []


def test_folder_status(warehouse, tmp_path):
    assert ingest.get_folder_status(warehouse, str(tmp_path / "nothing")).isEmpty()
    assert ingest.ingest_logs(warehouse, str(tmp_path / "nothing")) is None

    root = land_gzip(tmp_path, map(one_request, (1, 2)))
    ingest.ingest_logs(warehouse, root)
    land_gzip(tmp_path, [("event_logs/2022/05/02/blank.gz", 1, ""), one_request(4)])
    Path(root, "2022/05/09").mkdir()
    assert_rows(
        ingest.get_folder_status(warehouse, root),
        [
            (date(2022, 5, 1), 1, "loaded"),
            (date(2022, 5, 2), 2, "pending"),
            (date(2022, 5, 4), 1, "held"),
        ],
    )


def test_rebuild_from_files_matches_access_log_report(
    warehouse, log_root, closed_events, tmp_path
):
    access_log_dir = write_tables(
        tmp_path, {"access_log": by_hand.to_access_log(closed_events)}
    )
    assert_matches_sql(
        rebuild_from_files(warehouse, log_root), DAILY_ACTIVE_BY_KIND, access_log_dir
    )
