"""Breaks, forecasts, shared silences and segment counts on made-up rows, against brute force or known answers."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from feedlens.operators.segments import PROFILE_COLUMNS, segment_count_review
from feedlens.operators.series import activity_breaks, demand_forecast
from feedlens.operators.silences import silence_patterns
from tests.helpers import feeds_from_rows

MONTHS = [f"{2023 + m // 12}-{m % 12 + 1:02}" for m in range(36)]


def _panel(spark, volumes):
    rows = [(pin, month, int(v)) for pin, series in volumes.items() for month, v in zip(MONTHS, series) if v is not None]
    return spark.createDataFrame(rows, "pincode bigint, month string, total_txn bigint")


def _cheapest(volumes):
    """All ways to cut a series, the cheapest first; fewer and earlier cuts win ties."""
    y, n = np.log1p(np.array(volumes, float)), len(volumes)
    penalty = 1.5 * np.abs(np.diff(y)).mean() * np.log(n)
    ways = [cuts for k in range(n // 3) for cuts in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip(cuts, cuts[1:]))]
    costs = [sum(np.abs(p - np.median(p)).sum() for p in np.split(y, cuts)) + len(cuts) * penalty for cuts in ways]
    return next(cuts for cuts, cost in zip(ways, costs) if cost <= min(costs) + 1e-9)


def test_breaks_are_the_cheapest_cuts(spark):
    rng = np.random.default_rng(5)
    volumes = {pin: np.repeat(rng.integers(0, 3000, 4), rng.integers(1, 5, 4)) + rng.integers(0, 1 + pin % 7 * 20, 1) for pin in range(60)}
    volumes |= {pin: rng.integers(0, 4, rng.integers(6, 13)) for pin in range(60, 90)}
    found = {(r.pincode, r.month): (r.before, r.after) for r in activity_breaks(_panel(spark, volumes)).collect()}
    want = {}
    for pin, series in volumes.items():
        cuts = _cheapest(series) if len(series) >= 6 else ()
        means = [p.mean() for p in np.split(np.array(series, float), cuts)]
        want |= {(pin, MONTHS[cut]): (means[k], means[k + 1]) for k, cut in enumerate(cuts)}
    assert found.keys() == want.keys() and len(want) > 20
    assert np.allclose([found[key] for key in want], list(want.values()))


def test_only_lasting_shifts_are_breaks(spark):
    shift = [100] * 6 + [None] + [900] * 6
    volumes = {1: [50] * 20, 2: [50] * 9 + [5000] + [50] * 9, 3: shift, 4: [1, 1, 900, 900, 900]}
    assert [tuple(r) for r in activity_breaks(_panel(spark, volumes)).collect()] == [(3, MONTHS[7], 100.0, 900.0)]
    assert activity_breaks(_panel(spark, {1: []})).collect() == []


def test_forecast_follows_a_repeated_year(spark):
    year = [100, 120, 90, 80, 300, 900, 400, 100, 90, 80, 70, 60]
    found = demand_forecast(_panel(spark, {1: (year * 3)[:30]})).orderBy("month").collect()
    assert [r.month for r in found] == MONTHS[27:30] + MONTHS[30:33]
    assert [r.forecast for r in found] == [(year * 3)[m] for m in range(27, 33)]
    assert [r.actual for r in found] == [80, 300, 900, None, None, None]


def test_forecast_of_steady_volumes_beats_the_last_value(spark):
    noise = np.random.default_rng(1).integers(800, 1200, (40, 36))
    found = demand_forecast(_panel(spark, dict(enumerate(noise)))).where("actual is not null").collect()
    assert len(found) == 120
    assert sum(abs(r.forecast - r.actual) for r in found) < sum(abs(int(noise[r.pincode][32]) - r.actual) for r in found)


def test_test_months_see_nothing_later(spark):
    old = {1: [10, 20, 30, 1, 2, 3], 2: [None] * 4 + [7], 3: [5]}
    new = {1: [10, 20, 30, 999, 999, 999], 2: [None] * 4 + [8], 3: [5]}
    tested = [{(r.pincode, r.month): r.forecast for r in demand_forecast(_panel(spark, v)).where(f"month < '{MONTHS[6]}'").collect()} for v in (old, new)]
    assert tested[0] == tested[1]
    assert tested[0] == {(pin, MONTHS[m]): value for pin, value in ((1, 20.0), (2, None), (3, 5.0)) for m in (3, 4, 5)}
    coming = {r.pincode: (r.forecast, r.actual) for r in demand_forecast(_panel(spark, old)).where(f"month = '{MONTHS[6]}'").collect()}
    assert coming == {1: (6.5, None), 2: (7.0, None), 3: (5.0, None)}
    assert demand_forecast(_panel(spark, {1: []})).collect() == []


def _silent_feeds(spark, silences, months):
    """Every postal code reports all feeds in all months but for its silences; enrolments never fail."""
    at, rows = dt.datetime(2025, 12, 1), {"bio": [], "demo": [], "enrol": []}
    for pin, gaps in silences.items():
        for m in range(1, months + 1):
            for feed, found in rows.items():
                if (feed, m) not in gaps:
                    found.append((f"2025-{m:02}-01", "S", "D", pin, 1, 1, *([1] if feed == "enrol" else []), at))
    return feeds_from_rows(spark, **rows)


def test_complete_silence_patterns_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    cells = [(feed, m) for feed in ("bio", "demo") for m in range(1, 6)]
    silences = {pin: {cell for cell in cells if rng.random() < 0.4} | ({("bio", 1), ("demo", 2)} if pin % 3 == 0 else set()) for pin in range(24)}
    found = silence_patterns(_silent_feeds(spark, silences, 5), 0.25).collect()
    want = {}
    for size in range(1, len(cells) + 1):
        for members in combinations(cells, size):
            having = [gaps for gaps in silences.values() if gaps.issuperset(members)]
            if len(having) >= 6 and set.intersection(*having) == set(members):
                want[tuple(f"{feed} 2025-{m:02}" for feed, m in members)] = len(having)
    assert {tuple(r.silences): r.pincodes for r in found} == want and len(found) == len(want) > 10
    assert all(r.share == r.pincodes / 24 for r in found)


def test_silences_common_to_all_form_one_pattern(spark):
    # More silences than fit one number, which also would make 2**70 subsets.
    gaps = {("bio", m) for m in range(1, 13)} | {("demo", m) for m in range(1, 13)}
    found = silence_patterns(_silent_feeds(spark, {1: gaps, 2: gaps, 3: gaps - {("bio", 1)}}, 12)).collect()
    assert sorted((len(r.silences), r.pincodes) for r in found) == [(23, 3), (24, 2)]
    assert silence_patterns(_silent_feeds(spark, {1: set()}, 2)).collect() == []
    assert silence_patterns(_silent_feeds(spark, {}, 2)).collect() == []


def _profile(spark, points):
    return spark.createDataFrame([(pin, *map(float, p)) for pin, p in enumerate(points)], "pincode bigint, " + ", ".join(f"{c} double" for c in PROFILE_COLUMNS))


@pytest.mark.parametrize("groups", [3, 5])
def test_planted_groups_get_their_number_of_segments(spark, workdir, groups):
    rng = np.random.default_rng(groups)
    centres = np.array([[0, 0, 0, 0, 300], [1, 0, 9, 0, 300], [0, 1, 0, 1, 9000], [1, 1, 0, 0, 9000], [0, 0, 9, 1, 9000]])[:groups]
    points = [centre + rng.random(5) * 0.01 for centre in centres for _ in range(8)]
    found = segment_count_review(_profile(spark, points), f"{workdir}/clusters", range(2, 7), starts=4).collect()
    assert [r.k for r in found if r.best] == [groups] and [r.k for r in found] == [2, 3, 4, 5, 6]
    assert next(r for r in found if r.best).smallest_segment == 8
    written = spark.read.parquet(f"{workdir}/clusters").groupBy("k").agg({"pincode": "count", "raw_cluster": "max"}).collect()
    assert {r.k for r in written} == {2, 3, 4, 5, 6} and all(r["count(pincode)"] == len(points) for r in written)


def test_equal_points_leave_no_segment_empty(spark, workdir):
    points = [[0, 0, 0, 0, 300]] * 6 + [[1, 0, 0, 0, 300], [1, 1, 0, 0, 300], [1, 1, 1, 0, 900]]
    found = segment_count_review(_profile(spark, points), f"{workdir}/clusters", starts=2).collect()
    assert [r.k for r in found] == [2, 3] and all(r.smallest_segment >= 1 for r in found)
    assert segment_count_review(_profile(spark, points[:6]), f"{workdir}/none", starts=2).collect() == []
