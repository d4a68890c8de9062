"""Slow, pure-Python reference implementations of log parsing and bar loading for Spark tests."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

from tallyhouse.operators.events import REQUEST_FIELDS
from tallyhouse.sources.schemas import ACCESS_LOG

ABSENT = object()
_HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)
_TIMESTAMP = re.compile(
    r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?)?",
    re.ASCII,
)


def read_table_rows(data_dir: str | Path, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_float=Decimal,
        parse_int=Decimal,
        parse_constant=_reject_json_constant,
    )


def compact(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(v)}" for k, v in sorted(value.items()))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Decimal):
        return format(value.normalize(_HIGH_PRECISION_CONTEXT), "f") if value else "0"
    return json.dumps(value, ensure_ascii=False)


class Event(NamedTuple):
    file_key: str
    line_no: int
    ts: datetime | None = None
    kind: str | None = None
    doc: object = ABSENT
    error: str | None = None

    @property
    def folder(self) -> date:
        return date(*map(int, self.file_key.split("/")[1:4]))

    def member(self, name: str) -> str | None:
        value = self.doc.get(name, ABSENT) if isinstance(self.doc, dict) else ABSENT
        if name == "body":
            return None if value is ABSENT or value == "" else compact(value)
        if value is ABSENT or value is None:
            return None
        return value if isinstance(value, str) else compact(value)

    def is_broker_request(self) -> bool:
        return "brokerapi" in (self.member("path") or "")

    def request(self) -> tuple:
        return (self.folder, self.ts, *map(self.member, REQUEST_FIELDS))


def _fields(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for char in line:
        if char == "\x10":
            in_quotes = not in_quotes
        elif char == "\t" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    return fields


def _parse_timestamp(text: str) -> datetime:
    match = _TIMESTAMP.fullmatch(text)
    if not match:
        raise ValueError(text)
    return datetime.fromisoformat(f"{match[1]} {match[2] or '00:00:00'}")


def parse_line(file_key: str, line_no: int, line: str) -> Event:
    event = Event(file_key, line_no)
    fields = _fields(line)
    if len(fields) != 3:
        return event._replace(error="field_count")
    try:
        ts = _parse_timestamp(fields[0]) if fields[0] else None
    except ValueError:
        return event._replace(error="bad_timestamp")
    try:
        doc = parse_json(fields[2]) if fields[2] else ABSENT
    except ValueError:
        return event._replace(error="bad_json")
    return event._replace(ts=ts, kind=fields[1] or None, doc=doc)


def read_events(data_dir: str | Path) -> list[Event]:
    lines = read_table_rows(data_dir, "log_lines")
    return [parse_line(*row) for row in sorted(lines) if row[2].strip(" \t\n\r\f\v")]


def filter_valid_file_events(events: list[Event]) -> list[Event]:
    rejected_files = {event.file_key for event in events if event.error}
    return [event for event in events if event.file_key not in rejected_files]


def get_rejected_files(events: list[Event]) -> list[tuple]:
    rejects = []
    for file_key, lines in group_by(events, lambda event: event.file_key).items():
        if invalid_lines := [event for event in lines if event.error]:
            first_error = invalid_lines[0].line_no, invalid_lines[0].error
            rejects.append(
                (
                    file_key,
                    lines[0].folder,
                    len(lines),
                    len(invalid_lines),
                    *first_error,
                )
            )
    return rejects


def get_broker_requests(events: list[Event]) -> list[tuple]:
    return [
        event.request()
        for event in filter_valid_file_events(events)
        if event.is_broker_request()
    ]


def get_recoverable_requests(events: list[Event]) -> list[tuple]:
    rejected_files = {event.file_key for event in events if event.error}
    return [
        (event.file_key, event.line_no, *event.request())
        for event in events
        if event.file_key in rejected_files and event.is_broker_request()
    ]


def to_access_log(events: list[Event]) -> list[tuple]:
    field_names = list(ACCESS_LOG)[1:-1]
    return [
        (e.ts, *map(e.member, field_names), e.folder)
        for e in filter_valid_file_events(events)
    ]


def folders(data_dir: str | Path) -> list[date]:
    return sorted(
        {Event(row[0], 0).folder for row in read_table_rows(data_dir, "log_lines")}
    )


def get_last_loaded_date(data_dir: str | Path) -> date:
    loaded_dates = [
        day for _, day in read_table_rows(data_dir, "ingest_checkpoint") if day
    ]
    return max(loaded_dates, default=date.min)


def get_pending_events(data_dir: str | Path) -> list[Event]:
    checkpoint = get_last_loaded_date(data_dir)
    pending_dates = {day for day in folders(data_dir)[:-1] if day > checkpoint}
    return [event for event in read_events(data_dir) if event.folder in pending_dates]


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class Response(NamedTuple):
    response_id: int
    fetched_at: datetime
    asof_date: date
    outcome: str
    bar_count: int | None = None
    skipped_count: int | None = None
    bars: tuple[tuple, ...] = ()


def _parse_amount(value: object) -> Decimal | None:
    if not isinstance(value, Decimal) or abs(value) > 10**30:
        return None
    amount = value.quantize(Decimal("1e-10"), context=_HIGH_PRECISION_CONTEXT)
    return amount if amount.copy_abs() < 10**28 else None


def _is_bar(element: object) -> bool:
    symbol = element.get("T") if isinstance(element, dict) else None
    return isinstance(symbol, str) and bool(re.fullmatch("[A-Z.]+", symbol))


def classify_response(
    response_id: int,
    fetched_at: datetime,
    asof_date: date,
    status: int | None,
    payload: str | None,
) -> Response:
    metadata = response_id, fetched_at, asof_date
    if status != 200:
        return Response(*metadata, "http_error")
    try:
        document = parse_json(payload or "")
    except ValueError:
        return Response(*metadata, "bad_payload")
    if not isinstance(document, dict) or not isinstance(
        document.get("results"), list | None
    ):
        return Response(*metadata, "bad_payload")
    elements = document.get("results") or []
    bars = tuple(
        (
            asof_date,
            element["T"],
            *(_parse_amount(element.get(field)) for field in "ohlcv"),
        )
        for element in elements
        if _is_bar(element)
    )
    counts = len(bars), len(elements) - len(bars)
    if any(None in bar for bar in bars):
        return Response(*metadata, "bad_bar", *counts)
    return Response(*metadata, "ok" if bars else "empty", *counts, bars)


def read_responses(data_dir: str | Path) -> list[Response]:
    """Read and classify all responses, returning them in fetch order."""
    responses = [
        classify_response(*row) for row in read_table_rows(data_dir, "bar_responses")
    ]
    return sorted(
        responses, key=lambda response: (response.fetched_at, response.response_id)
    )


def get_inserted_bars(
    stored_bars: list[tuple], responses: Iterable[Response]
) -> list[tuple]:
    """Return the bars inserted by a first-write-wins load, each with its response id appended."""
    existing_keys, inserted = {bar[:2] for bar in stored_bars}, []
    for response in responses:
        inserted += [
            (*b, response.response_id)
            for b in response.bars
            if b[:2] not in existing_keys
        ]
        existing_keys |= {bar[:2] for bar in response.bars}
    return inserted


def build_load_report(
    stored_bars: list[tuple], responses: list[Response], days: list[date]
) -> list[tuple]:
    """Count responses, rejected responses, inserted bars and stored bars for each requested day."""
    report = []
    for day in days:
        day_responses = [
            response for response in responses if response.asof_date == day
        ]
        rejected_count = sum(
            response.outcome not in ("ok", "empty") for response in day_responses
        )
        inserted_count = len(get_inserted_bars(stored_bars, day_responses))
        existing_count = sum(bar[0] == day for bar in stored_bars)
        report.append(
            (
                day,
                len(day_responses),
                rejected_count,
                inserted_count,
                existing_count + inserted_count,
            )
        )
    return report


def get_latest_bars(
    stored_bars: list[tuple], responses: Iterable[Response]
) -> dict[tuple, tuple]:
    """Map each (date, symbol) key to its last-written bar, with the response id appended."""

    def tiebreak_key(bar: tuple) -> list:
        open_, high, low, close, volume = bar[2:]
        return [
            (value is not None, value) for value in (volume, close, high, low, open_)
        ]

    latest = {bar[:2]: (*bar, None) for bar in sorted(stored_bars, key=tiebreak_key)}
    for response in responses:
        latest |= {
            b[:2]: (*b, response.response_id)
            for b in sorted(response.bars, key=tiebreak_key)
        }
    return latest
