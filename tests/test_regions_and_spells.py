"""Region figures, ghost spells and resent extracts on made-up rows whose outcome is worked out by hand."""

import datetime as dt

from feedlens.operators.detection import ghost_spell_survival
from feedlens.operators.distributions import region_rollup
from feedlens.operators.panel import build_master, score_panel
from feedlens.operators.quality import load_resends, pincode_directory
from tests.helpers import MASTER_SCHEMA, feeds_from_rows, master_row


def _bio(day, pincode, child, loaded="2025-06-01", state="S", district="D"):
    return (day, state, district, pincode, child, 0, loaded and dt.datetime.fromisoformat(loaded))


def _scored(spark, months):
    """Critical months (volume 600 in one feed) and quiet ones of each postal code."""
    rows = [master_row(pin, f"2025-{m:02}", 0, 600 if critical else 1, 0, 0) for pin, m, critical in months]
    return score_panel(spark.createDataFrame(rows, MASTER_SCHEMA))


def test_regions_add_up_and_nameless_ones_stay_apart(spark):
    rows = [
        _bio("01-01-2025", 1, 10), _bio("01-01-2025", 2, 20, district="e "), _bio("01-01-2025", 3, 30, state="T"),
        _bio("01-01-2025", 4, 40, state=None), _bio("01-02-2025", 4, 1, district=" "),
    ]
    feeds = feeds_from_rows(spark, rows)
    found = region_rollup(score_panel(build_master(feeds)), pincode_directory(feeds)).collect()
    january = {(r.level, r.state, r.district, r.pincode): (r.pincodes, r.child_bio_updates) for r in found if r.month == "2025-01"}
    assert january == {
        ("all", None, None, None): (4, 100),
        ("state", "s", None, None): (2, 30), ("state", "t", None, None): (1, 30), ("state", None, None, None): (1, 40),
        ("district", "s", "d", None): (1, 10), ("district", "s", "e", None): (1, 20), ("district", "t", "d", None): (1, 30), ("district", None, None, None): (1, 40),
        ("pincode", "s", "d", 1): (1, 10), ("pincode", "s", "e", 2): (1, 20), ("pincode", "t", "d", 3): (1, 30), ("pincode", None, None, 4): (1, 40),
    }


def test_open_spells_count_as_at_risk_but_not_as_ended(spark):
    # Spells of 1, 1, 3 and 4 months that ended, and one of 3 months that reaches the last month.
    months = [(1, 1, True), (1, 2, False), (1, 3, True), (2, 1, True), (2, 2, True), (2, 3, True), (3, 4, True), (3, 5, True), (3, 6, True), (3, 7, True)]
    months += [(4, m, True) for m in (10, 11, 12)]
    found = [tuple(r) for r in ghost_spell_survival(_scored(spark, months)).orderBy("n").collect()]
    assert [r[:3] for r in found] == [(1, 5, 2), (2, 3, 0), (3, 3, 1), (4, 1, 1)]
    assert [round(r[3], 9) for r in found] == [0.6, 0.6, 0.4, 0.0]


def test_no_critical_months_give_no_survival(spark):
    assert ghost_spell_survival(_scored(spark, [(1, 1, False)])).collect() == []
    assert ghost_spell_survival(_scored(spark, [])).collect() == []


def test_extract_sent_again_with_changes_is_found(spark):
    first = [_bio("01-05-2025", pin, pin) for pin in range(100)]
    again = [_bio("01-05-2025", pin, pin if pin >= 5 else 999, "2025-06-09 23:59:59") for pin in range(100)]
    other = [_bio("02-05-2025", pin, 7000 + pin, "2025-06-05") for pin in range(99)] + [_bio("01-05-2025", 50, 50, "2025-06-05")]
    odd = [_bio(None, None, 1, "2025-06-01"), _bio(None, None, 1, "2025-06-09"), _bio("01-05-2025", 1, 1, None), first[0]]
    found = load_resends(feeds_from_rows(spark, [*first, *again, *other, *odd])).orderBy("load_day").collect()
    day = [dt.date(2025, 6, d) for d in (1, 5, 9)]
    assert [tuple(r) for r in found] == [("bio", day[0], 101, None, 0, 0.0), ("bio", day[1], 100, day[0], 1, 0.01), ("bio", day[2], 101, day[0], 96, 96 / 101)]
