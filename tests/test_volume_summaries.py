"""Quantiles from stored monthly summaries against the volumes themselves."""

import datetime as dt

import pytest

from feedlens.operators.panel import score_panel
from feedlens.plans import volume_summaries
from feedlens.plans.monthly_master import MonthlyMaster
from feedlens.plans.volume_summaries import VolumeSummaries
from feedlens.sources.feeds import read_feeds
from tests.helpers import feeds_from_rows


@pytest.mark.parametrize("size", [4096, 400])
def test_quantiles_of_all_ranges_keep_their_bound(spark, odd_dir, workdir, monkeypatch, size):
    monkeypatch.setattr(volume_summaries, "SKETCH_SIZE", size)
    store = MonthlyMaster(spark, workdir)
    store.merge(read_feeds(spark, odd_dir))
    summaries = VolumeSummaries(store)
    summaries.refresh()
    volumes = score_panel(store.read()).select("month", "total_txn").toPandas()
    months, found = sorted(volumes.month.unique()), summaries.quantiles().collect()
    assert len(found) == 5 * len(months) * (len(months) + 1) // 2
    for row in found:
        values = volumes.total_txn[(volumes.month >= row.from_month) & (volumes.month <= row.to_month)]
        n = len(values)
        assert row.master_rows == n and (values == row.total_txn).any()
        assert (values < row.total_txn).sum() <= (row.q + 0.01) * n and (values <= row.total_txn).sum() >= (row.q - 0.01) * n


def test_only_changed_months_are_summarised_again(spark, workdir):
    """Made-up rows: the second load touches one month and adds another."""
    def bio(day, pincode, count, loaded):
        return (day, "S", "D", pincode, count, 0, loaded)

    first, second = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
    rows = [bio("01-01-2025", 1, 5, first), bio("01-02-2025", 1, 9, first), bio("02-02-2025", 2, 1, second), bio("02-03-2025", 2, 4, second)]
    store = MonthlyMaster(spark, workdir)
    summaries = VolumeSummaries(store)
    assert summaries.refresh() == [] and summaries.quantiles().collect() == []
    store.merge(feeds_from_rows(spark, rows), first)
    assert summaries.refresh() == ["2025-01", "2025-02"]
    store.merge(feeds_from_rows(spark, rows))
    assert summaries.refresh() == ["2025-02", "2025-03"] and summaries.refresh() == []
    found = {(r.from_month, r.to_month): (r.master_rows, r.total_txn) for r in summaries.quantiles((0.5,)).collect()}
    assert found[("2025-01", "2025-03")] == (4, 4) and found[("2025-02", "2025-02")] == (2, 1) and len(found) == 6
