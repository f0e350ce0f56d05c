"""Feed reports on small hand-made feeds with repeated, resent, late and silent rows."""

import datetime as dt

from feedlens.operators import quality as qual
from tests.helpers import feeds_from_rows

L1 = dt.datetime(2025, 1, 5, 10, 0, 0)
L2 = dt.datetime(2025, 3, 2, 8, 0, 0)


def _feeds(spark):
    bio = [
        ("10-12-2024", "S", "D", 1, 5, 5, L1),
        ("10-12-2024", "S", "D", 1, 5, 5, L1),  # exact copy
        ("10-12-2024", "S", "D", 1, 5, 5, L2),  # same activity sent again later
        ("2024-12-10", "S", "D", 1, 1, 1, L1),  # same day written another way
        ("3/1/2025", "S", "D", 1, 2, 2, L2),
        ("x", "S", "D", 1, 2, 2, L2),  # bad date
        ("4-1-2025", "S", "D", None, 2, 2, L2),  # no pincode
    ]
    demo = [("11-11-2024", "S", "D", 1, 3, 3, L1), ("12-03-2025", "S", "D", 1, 0, 0, L2)]
    enrol = [("11-11-2024", "S", "D", 1, 1, 0, 0, L1), ("12-12-2024", "S", "D", 1, 1, 0, 0, L1),
             ("12-01-2025", "S", "D", 1, 1, 0, 0, L2), ("12-03-2025", "S", "D", 1, 1, 0, 0, L2)]
    return feeds_from_rows(spark, bio, demo, enrol)


def test_repeat_and_key_counts(spark):
    feeds = _feeds(spark)
    repeats = {r.feed: r for r in qual.feed_repeat_rows(feeds).collect()}
    assert (repeats["bio"].rows, repeats["bio"].exact_copies, repeats["bio"].same_activity) == (7, 1, 2)
    keys = {r.feed: r for r in qual.feed_key_repeats(feeds).collect()}
    # Kept bio rows: four on 10 December (two text forms), one on 3 January.
    assert (keys["bio"].kept_rows, keys["bio"].keys, keys["bio"].extra_rows, keys["bio"].month_keys) == (5, 2, 3, 2)


def test_late_rows(spark):
    rows = {(r.feed, r.lag_months): r for r in qual.late_row_report(_feeds(spark)).collect()}
    assert rows[("bio", 1)].rows == 3 and rows[("bio", 3)].rows == 1 and rows[("bio", 2)].rows == 2
    assert abs(sum(r.share for k, r in rows.items() if k[0] == "bio") - 1.0) < 1e-12


def test_gaps_and_silence_spells(spark):
    feeds = _feeds(spark)
    gaps = {(r.pincode, r.month): (r.bio_rows, r.demo_rows, r.enrol_rows) for r in qual.feed_gap_months(feeds).collect()}
    assert gaps == {
        (1, "2024-11"): (0, 1, 1),
        (1, "2024-12"): (4, 0, 1),
        (1, "2025-01"): (1, 0, 1),
        (1, "2025-03"): (0, 1, 1),  # a feed with only zero counts is not a gap
    }
    spells = {(r.feed, r.first_month): (r.last_month, r.months) for r in qual.feed_silence_spells(feeds).collect()}
    # Demo is silent in December and January: one run across the year end.
    assert spells[("demo", "2024-12")] == ("2025-01", 2)
    # Bio is silent in November and March; February has no row at all and breaks the run.
    assert spells[("bio", "2024-11")] == ("2024-11", 1) and spells[("bio", "2025-03")] == ("2025-03", 1)
    assert len(spells) == 3


def test_null_check_counts_every_column(spark):
    nulls = {(r.feed, r.column_name): r.nulls for r in qual.feed_null_check(_feeds(spark)).collect()}
    assert nulls[("bio", "pincode")] == 1 and nulls[("bio", "date")] == 0 and nulls[("enrol", "loaded_at")] == 0
    assert len([k for k in nulls if k[0] == "enrol"]) == 8
