"""The month-by-month master: what a merge writes, what readers see, and what a stop leaves (made-up rows)."""

import datetime as dt
import os

import pytest

from feedlens.operators.panel import build_master
from feedlens.plans import monthly_master
from feedlens.plans.monthly_master import MonthlyMaster, merge_by_load_month
from feedlens.sources.feeds import read_feeds
from tests.helpers import feeds_from_rows


def _bio(day, pincode, child, loaded):
    return (day, "S", "D", pincode, child, 0, loaded and dt.datetime.fromisoformat(loaded))


ROWS = [
    _bio("01-01-2025", 1, 5, "2025-02-03"),
    _bio("05-01-2025", 1, 7, "2025-02-03"),
    _bio("01-02-2025", 2, 1, "2025-03-02"),
    _bio("31-02-2025", 2, 9, "2025-03-02"),
    _bio("09-01-2025", 3, 0, "2025-03-31 23:59:59.999999"),
    _bio("01-02-2025", 2, 4, "2025-04-01 00:00:00"),
    _bio("02-02-2025", None, 4, "2025-04-01 00:00:00"),
]


def _folders(state):
    return {(run, month) for run in os.listdir(f"{state}/months") if run.startswith("run=") for month in os.listdir(f"{state}/months/{run}") if month.startswith("month=")}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_write_only_the_months_they_touch(spark, workdir):
    found = _rows(merge_by_load_month(feeds_from_rows(spark, ROWS), workdir))
    assert found == [("2025-02", "2025-01", 1, 12), ("2025-03", "2025-01", 2, 12), ("2025-03", "2025-02", 1, 1), ("2025-04", "2025-02", 1, 5)]
    assert len(_folders(workdir)) == 4
    store = MonthlyMaster(spark, workdir)
    assert _rows(store.read()) == _rows(build_master(feeds_from_rows(spark, ROWS)))
    assert [r.date_text for r in store.quarantine().collect()] == ["31-02-2025"]


def test_repeated_job_takes_only_new_loads(spark, workdir):
    merge_by_load_month(feeds_from_rows(spark, ROWS[:3]), workdir)
    before = _folders(workdir)
    assert _rows(merge_by_load_month(feeds_from_rows(spark, ROWS[:3]), workdir)) == [("2025-02", "2025-01", 1, 12), ("2025-03", "2025-02", 1, 1)]
    assert _folders(workdir) == before
    late = [*ROWS[:3], _bio("02-01-2025", 8, 2, "2025-05-09")]
    merge_by_load_month(feeds_from_rows(spark, late), workdir)
    assert {month for _, month in _folders(workdir) - before} == {"month=2025-01"}
    assert _rows(MonthlyMaster(spark, workdir).read()) == _rows(build_master(feeds_from_rows(spark, late)))


def test_stopped_merge_keeps_the_old_version_and_can_be_repeated(spark, workdir, monkeypatch):
    feeds, store = feeds_from_rows(spark, ROWS), MonthlyMaster(spark, workdir)
    store.merge(feeds, dt.datetime(2025, 3, 1))
    old = _rows(store.read())
    with monkeypatch.context() as patch:  # stops after the months are written, before the commit
        patch.setattr(monthly_master, "VERSION_SCHEMA", "not a schema")
        with pytest.raises(Exception, match="(?i)schema|type|syntax"):
            store.merge(feeds)
    assert _rows(store.read()) == old == [(1, "2025-01", 12, 0, 12, 0, 0, 0, 0, 0, 0, 0)]
    assert store.merge(feeds) == 2
    assert _rows(store.read()) == _rows(build_master(feeds))


def test_empty_feeds_and_rows_without_load_time(spark, workdir):
    assert merge_by_load_month(feeds_from_rows(spark), workdir).collect() == []
    store = MonthlyMaster(spark, f"{workdir}/other")
    assert store.read().collect() == []
    assert store.merge(feeds_from_rows(spark)) == 1 and store.read().collect() == []
    assert store.merge(feeds_from_rows(spark, [_bio("01-01-2025", 1, 5, None)])) == 2
    assert _rows(store.read()) == [(1, "2025-01", 5, 0, 5, 0, 0, 0, 0, 0, 0, 0)]


def test_result_on_odd_tables_equals_one_build(spark, odd_dir, workdir):
    feeds, store = read_feeds(spark, odd_dir), MonthlyMaster(spark, workdir)
    for bound in (dt.datetime(2025, 1, 1), dt.datetime(2025, 9, 15), None):
        store.merge(feeds, bound)
    assert _rows(store.read()) == _rows(build_master(feeds))
