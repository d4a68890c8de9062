"""Test that results are independent of the time slice width, which only affects task size."""

from datetime import timedelta

import pytest

from tallyhouse.operators import key_timelines
from tallyhouse.plans import keys_sql
from tallyhouse.plans.shared import read_categorised, read_requests
from tests.support.compare import assert_matches_sql

slice_widths = pytest.mark.parametrize(
    "width", [timedelta(minutes=1), timedelta(days=7), timedelta(days=99_999)], ids=str
)


@slice_widths
def test_owner_history(spark, awkward_dir, width):
    history_df = key_timelines.owner_history(read_requests(spark, awkward_dir), width)
    assert_matches_sql(history_df, keys_sql.KEY_OWNER_HISTORY, awkward_dir)


@slice_widths
def test_latest_owner(spark, awkward_dir, width):
    attributed_df = key_timelines.attribute_to_latest_owner(
        read_categorised(spark, awkward_dir), width
    )
    assert_matches_sql(attributed_df, keys_sql.ATTRIBUTE_TO_LATEST_OWNER, awkward_dir)


@slice_widths
def test_rate_peaks(spark, awkward_dir, width):
    peaks_df = key_timelines.rate_peaks(
        read_requests(spark, awkward_dir), slice_width=width
    )
    assert_matches_sql(peaks_df, keys_sql.KEY_RATE_PEAKS, awkward_dir)


def test_rate_peaks_rejects_window_wider_than_slice(spark, awkward_dir):
    with pytest.raises(ValueError, match="slice_width"):
        key_timelines.rate_peaks(
            read_requests(spark, awkward_dir), window=timedelta(days=1)
        )
