"""Test market-data response validation and loading against a pure-Python reference loader."""

import io
from datetime import date, datetime, time, timezone
from urllib.error import HTTPError, URLError
from zoneinfo import ZoneInfo

import pytest

from tallyhouse.jobs import tables
from tallyhouse.plans import market_data
from tallyhouse.sources import bar_endpoint
from tallyhouse.sources.bar_endpoint import EndpointUnreachable, UrlEndpoint
from tallyhouse.sources.schemas import BARS
from tests.support import by_hand
from tests.support.compare import assert_rows


def reference_loaded_bars(data_dir) -> list[tuple]:
    stored_bars = by_hand.read_table_rows(data_dir, "stored_bars")
    return stored_bars + [
        bar[:-1]
        for bar in by_hand.get_inserted_bars(
            stored_bars, by_hand.read_responses(data_dir)
        )
    ]


def reference_latest_bars(data_dir) -> dict[tuple, tuple]:
    stored_bars = by_hand.read_table_rows(data_dir, "stored_bars")
    return by_hand.get_latest_bars(stored_bars, by_hand.read_responses(data_dir))


def test_flattened_bars_preserve_decimal_precision(spark, data_dir):
    assert_rows(
        market_data.flatten_bar_responses(spark, data_dir),
        [
            (*response[:2], *bar)
            for response in by_hand.read_responses(data_dir)
            for bar in response.bars
        ],
    )


def test_load_keeps_first_written_bars(spark, data_dir):
    assert_rows(
        market_data.load_daily_bars(spark, data_dir), reference_loaded_bars(data_dir)
    )


def test_upsert_keeps_latest_bars(spark, data_dir):
    assert_rows(
        market_data.upsert_latest_bars(spark, data_dir),
        reference_latest_bars(data_dir).values(),
    )


def test_ignored_corrections(spark, data_dir):
    latest_bars = reference_latest_bars(data_dir)
    pairs = [
        (loaded, latest_bars[loaded[:2]]) for loaded in reference_loaded_bars(data_dir)
    ]
    assert_rows(
        market_data.ignored_bar_corrections(spark, data_dir),
        [
            (*loaded[:2], latest[7], loaded[5], latest[5], loaded[6], latest[6])
            for loaded, latest in pairs
            if latest[7] is not None and loaded != latest[:7]
        ],
    )


def test_premature_bars(spark, data_dir):
    responses = by_hand.read_responses(data_dir)
    fetch_times = {response.response_id: response.fetched_at for response in responses}
    market_close = time(16, tzinfo=ZoneInfo("America/New_York"))
    expected = [
        (*bar, fetch_times[bar[-1]])
        for bar in by_hand.get_inserted_bars(
            by_hand.read_table_rows(data_dir, "stored_bars"), responses
        )
        if fetch_times[bar[-1]].replace(tzinfo=timezone.utc)
        < datetime.combine(bar[0], market_close)
    ]
    assert expected
    assert_rows(market_data.premature_bars(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("script", "outcome"),
    [
        ([503, None, 400], 400),
        ([404], 404),
        ([429, 429, 429], 429),
        ([None] * 3, EndpointUnreachable),
        ([503, None, 403], PermissionError),
    ],
)
def test_retries_only_transient_errors(monkeypatch, script, outcome):
    statuses = list(script)

    def fake_urlopen(url, timeout):
        status = statuses.pop(0)
        raise (
            HTTPError(url, status, "", {}, io.BytesIO(b"sorry"))
            if status
            else URLError("down")
        )

    monkeypatch.setattr(bar_endpoint, "urlopen", fake_urlopen)
    endpoint = UrlEndpoint("https://bars.example/{date}", attempts=3, backoff_seconds=0)
    if isinstance(outcome, int):
        assert endpoint.get(date(2022, 5, 13)) == (outcome, "sorry")
    else:
        with pytest.raises(outcome):
            endpoint.get(date(2022, 5, 13))
    assert not statuses


def test_reads_endpoint_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(ValueError, match=bar_endpoint.ENDPOINT_SETTING):
        bar_endpoint.configured_endpoint(session)
    # The URL and API key are dummy test values.
    session.conf.set(
        bar_endpoint.ENDPOINT_SETTING, "https://bars.example/{date}?key={key}"
    )
    session.conf.set(bar_endpoint.TOKEN_SETTING, "made-up")
    endpoint = bar_endpoint.configured_endpoint(session)
    assert endpoint.key == "made-up" and "made-up" not in repr(endpoint)
