"""Flags and targets over load time, on made-up rows whose outcome is worked out by hand."""

import datetime as dt

from feedlens.operators import history
from feedlens.sources.feeds import kept_rows
from tests.helpers import feeds_from_rows


def _bio(day, pincode, adults, loaded):
    return (day, "S", "D", pincode, 0, adults, dt.datetime.fromisoformat(loaded))


def _demo(day, pincode, adults, loaded):
    return (day, "S", "D", pincode, 0, adults, dt.datetime.fromisoformat(loaded))


def _rows(spark, bio, demo=()):
    return kept_rows(feeds_from_rows(spark, bio, demo), with_loaded_at=True)


def test_alert_is_raised_withdrawn_and_raised_again(spark):
    bio = [
        _bio("01-03-2025", 1, 600, "2025-04-02 00:00:00"),
        _bio("02-03-2025", 1, 9000, "2025-04-05 12:00:00"),
        _bio("01-03-2025", 2, 500, "2025-04-02 00:00:00"),
    ]
    demo = [_demo("03-03-2025", 1, 500, "2025-04-03 12:00:00")]
    found = [tuple(r) for r in history.alert_latency(_rows(spark, bio, demo)).orderBy("raised_at").collect()]
    assert found == [
        (1, "2025-03", dt.datetime(2025, 4, 2), dt.datetime(2025, 4, 3, 12), 1.5),
        (1, "2025-03", dt.datetime(2025, 4, 5, 12), None, None),
    ]


def test_flag_that_appears_after_seven_months_has_its_lag(spark):
    bio = [_bio("01-03-2025", 1, 300, "2025-04-02 00:00:00"), _bio("01-03-2025", 1, 300, "2025-10-02 00:00:00")]
    row = history.ghost_persistence_by_load(_rows(spark, bio)).first()
    assert (row.critical_from_lag, row.lag0_share, row.lag1_share, row.lag6_share) == (7, 0.0, 0.5, 0.5)


def test_target_leaves_the_list_and_returns(spark):
    bio = [
        _bio("01-01-2025", 1, 600, "2025-02-10 00:00:00"),
        _bio("01-02-2025", 1, 600, "2025-03-01 00:00:00"),  # at the instant of a release: known to the next one
        _bio("05-02-2025", 1, 9000, "2025-06-10 00:00:00"),
    ]
    demo = [_demo("09-02-2025", 1, 500, "2025-05-10 00:00:00")]
    found = [tuple(r) for r in history.target_history(_rows(spark, bio, demo)).orderBy("valid_from").collect()]
    assert found == [(1, 2, dt.date(2025, 4, 1), dt.date(2025, 6, 1)), (1, 2, dt.date(2025, 7, 1), None)]


def test_no_rows_give_no_history(spark):
    rows = _rows(spark, [])
    for report in (history.alert_latency, history.ghost_persistence_by_load, history.target_history):
        assert report(rows).collect() == []
