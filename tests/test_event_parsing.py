"""Test event parsing, validation and profiling against a pure-Python reference parser."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from re import fullmatch
from statistics import fmean

from pyspark.sql.functions import to_json

from tallyhouse.functions.json_values import with_parsed_json
from tallyhouse.jobs import ingest, tables
from tallyhouse.operators import events
from tallyhouse.plans import event_logs
from tallyhouse.sources.schemas import LOG_LINES
from tests.support import by_hand
from tests.support.compare import assert_rows
from tests.support.frames import create_df

JSON_TYPES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def test_json_is_parsed_strictly_and_serialised_canonically(spark):
    expected_json = {
        '{"b": 1.50, "a": 1, "a": "\\u00fc\\/"}': '{"a":"ü/","b":1.5}',
        "[1e2, -2.5E-7, 0e0, 1.20e+01, 100.0]": "[100,-0.00000025,0,12,100]",
        '["1e2]", "\\"", 1.2345678901234567890123e10]': '["1e2]","\\"",12345678901.234567890123]',
        "null": "null",
        "{} {}": None,
        "1,2": None,
        "1]": None,
        "[1.e2]": None,
        "Infinity": None,
        "": None,
    }
    input_df = create_df(spark, {"text": "string"}, [(text,) for text in expected_json])
    parsed_df = with_parsed_json(input_df, "value", "text")
    assert_rows(parsed_df.select("text", to_json("value")), expected_json.items())


def test_values_unsupported_by_variant_are_serialised_losslessly(spark):
    digits = "123456789" * 150
    expected_json = {
        "[1e40, 1E-40, -0e99]": f"[1{'0' * 40},0.{'0' * 39}1,0]",
        "1e400": "1" + "0" * 400,
        f"[{digits[:42]}, -{digits}.50]": f"[{digits[:42]},-{digits}.5]",
        "1e999999999": "1e999999999",
        '{"\U0001f600": 1, "\\uFF21": "\\u001f\\n"}': '{"\uff21":"\\u001F\\n","\U0001f600":1}',
        '["\\ud800", "\\ud83d\\ude00"]': '["\\uD800","\U0001f600"]',
        '"\\udc00"': '"\\uDC00"',
        f"[{digits}, NaN]": None,
        f"0{digits}": None,
    }
    rows = [
        ("file", line_no, f"\t\t{text}") for line_no, text in enumerate(expected_json)
    ]
    typed_df = events.typed_events(create_df(spark, LOG_LINES, rows))
    assert_rows(typed_df.select("line_no", "doc"), enumerate(expected_json.values()))


def test_typical_documents_skip_python_fallback(spark):
    text = '{"a": [1.5e18, 1234567890123456789], "é\U0001f600": "\\ud83d\\ude00", "id": "12e45f"}'
    parsed_df = events.parse_lines(
        create_df(spark, LOG_LINES, [("file", 1, f"\t\t{text}")])
    )
    assert_rows(parsed_df.select("error", "spelling"), [(None, None)])


def test_restaging_clears_previous_rejects(spark, warehouse):
    for line, expected_rejects in (("no tabs", 1), ("\t\t{}", 0)):
        ingest.stage_events(
            warehouse, create_df(spark, LOG_LINES, [("logs/2022/05/16/a.gz", 1, line)])
        )
        assert warehouse.read(tables.RAW_REJECTS).count() == expected_rejects


def test_long_line_is_parsed_without_truncation(spark):
    body = '"' + '\\"x' * 300_000 + '"'
    line = f'2022-05-16\tk\t{{"body":{body},"elapsed":1e1,"path":"/_brokerapi/"}}'
    lines_df = create_df(spark, LOG_LINES, [("event_logs/2022/05/16/a.gz", 1, line)])
    request = events.flatten_requests(events.parse_for_staging(lines_df)).first()
    assert (request.ts, request.elapsed, request.body) == (
        datetime(2022, 5, 16),
        "10",
        body,
    )


def test_every_non_blank_line_is_parsed_or_flagged_invalid(spark, data_dir):
    expected = [
        event._replace(
            doc=None if event.doc is by_hand.ABSENT else by_hand.compact(event.doc)
        )
        for event in by_hand.read_events(data_dir)
    ]
    assert_rows(event_logs.parse_log_lines(spark, data_dir), expected)


def test_every_line_is_staged_or_quarantined(spark, data_dir, warehouse):
    parsed_events = by_hand.read_events(data_dir)
    rejects_df = event_logs.quarantine_bad_files(spark, data_dir, warehouse.root)
    assert_rows(rejects_df, by_hand.get_rejected_files(parsed_events))
    assert_rows(
        warehouse.read(tables.RAW_EVENTS).select("file_key", "line_no"),
        [event[:2] for event in by_hand.filter_valid_file_events(parsed_events)],
    )


def test_events_are_flattened_regardless_of_path(spark, data_dir):
    expected = [
        event.request()
        for event in by_hand.filter_valid_file_events(by_hand.read_events(data_dir))
    ]
    assert_rows(event_logs.flatten_http_log(spark, data_dir), expected)


def test_profile_log_fields(spark, data_dir):
    object_events = [
        event for event in by_hand.read_events(data_dir) if isinstance(event.doc, dict)
    ]
    daily_totals = Counter(event.folder for event in object_events)
    field_counts = Counter(
        (event.folder, name, JSON_TYPES[type(value)])
        for event in object_events
        for name, value in event.doc.items()
    )
    first_seen_dates = {key[1:]: key[0] for key in sorted(field_counts, reverse=True)}
    expected = [
        (*key, n, n / daily_totals[key[0]], first_seen_dates[key[1:]])
        for key, n in field_counts.items()
    ]
    assert_rows(event_logs.profile_log_fields(spark, data_dir), expected)


def test_correspondent_daily_usage(spark, data_dir):
    def get_group_key(event):
        return (
            event.ts and event.ts.date(),
            event.member("correspondent"),
            event.member("env"),
        )

    def compute_metrics(group):
        elapsed_texts = [event.member("elapsed") or "" for event in group]
        latencies = [
            float(text)
            for text in elapsed_texts
            if fullmatch(r"[0-9]{1,9}(\.[0-9]+)?", text)
        ]
        write_requests = [
            e for e in group if e.member("method") in ("POST", "PUT", "PATCH", "DELETE")
        ]
        account_ids = {event.member("acc_id") for event in group} - {None, ""}
        return (
            len(group),
            len(write_requests),
            len(account_ids),
            fmean(latencies) if latencies else None,
        )

    loaded_events = by_hand.filter_valid_file_events(
        by_hand.get_pending_events(data_dir)
    )
    groups = by_hand.group_by(
        filter(by_hand.Event.is_broker_request, loaded_events), get_group_key
    )
    assert_rows(
        event_logs.correspondent_daily_usage(spark, data_dir),
        [(*key, *compute_metrics(group)) for key, group in groups.items()],
    )
