"""Exact quantiles and chart tables against brute-force NumPy computations."""

import math
import random

import numpy as np
import pytest

from feedlens.operators import distributions as dist
from feedlens.operators.quantiles import approx_quantiles, exact_quantiles_many

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]


def _brute(values, p):
    s = sorted(values)
    h = p * (len(s) - 1)
    f, c = math.floor(h), math.ceil(h)
    return s[f] + (h - f) * (s[c] - s[f])


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(7)
    a = [rnd.choice([0.0, 0.0, 1.0, 2.5]) if rnd.random() < 0.4 else rnd.random() * 100 for _ in range(3000)]
    b = [float(rnd.randint(0, 40)) for _ in range(2000)]
    rows = [(x, b[i] if i < len(b) else None) for i, x in enumerate(a)]
    return a, b, spark.createDataFrame(rows, "a double, b double")


@pytest.mark.parametrize("limit", [1_000_000, 5])
def test_exact_quantiles_match_brute_force(sample, limit):
    a, b, df = sample
    got = exact_quantiles_many(df, {"a": PROBS, "b": PROBS}, buckets=8, single_task_limit=limit)
    assert got["a"] == [_brute(a, p) for p in PROBS]
    assert got["b"] == [_brute(b, p) for p in PROBS]
    assert np.allclose(got["a"], np.quantile(a, PROBS))


def test_quantile_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles_many(df, {"a": [0.5]})["a"] == [None]


def test_approx_quantiles_rank_error(sample):
    a, _, df = sample
    n = len(a)
    s = sorted(a)
    for row in approx_quantiles(df, "a", [0.25, 0.5, 0.9], 0.001).collect():
        v, q = row["a"], row["q"]
        assert v in set(a)
        assert sum(x < v for x in s) <= (q + 0.001) * n
        assert sum(x <= v for x in s) >= (q - 0.001) * n


def test_histogram_matches_numpy(spark, sample):
    a, _, df = sample
    got = dist.histogram(spark, df, "a").collect()
    counts, edges = np.histogram(a, bins=15)
    assert [r.entities for r in got] == counts.tolist()
    assert [r.bin for r in got] == list(range(15))
    assert got[0].bin_lo == pytest.approx(edges[0]) and got[-1].bin_hi == pytest.approx(edges[-1])


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(0.3,)] * 5, "a double")
    got = dist.histogram(spark, df, "a").collect()
    counts, _ = np.histogram([0.3] * 5, bins=15)
    assert [r.entities for r in got] == counts.tolist() and sum(r.entities for r in got) == 5


def test_density_matches_brute_force(spark, sample):
    a, _, df = sample
    x = np.array(a)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    want = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = dist.density_curve(spark, df, "a").collect()
    assert [r.point for r in got] == list(range(200))
    assert np.allclose([r.density for r in got], want, rtol=1e-9)
    assert np.allclose([r.count_scale for r in got], want * n * (x.max() - x.min()) / 15, rtol=1e-9)


def test_density_needs_spread(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "a double")
    assert dist.density_curve(spark, df, "a").count() == 0


def test_volume_rank_curve_laws(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([0, 5, 5, 7, 100, 2000]) + rnd.randint(0, 3) for _ in range(1500)]
    df = spark.createDataFrame([(v,) for v in vals], "total_txn long")
    rows = dist.volume_rank_curve(df, ranges=8).collect()
    s = sorted(vals)
    prev_last = -1
    for r in rows:
        assert r.last_rank - r.first_rank + 1 == r.rows
        assert r.first_rank == prev_last + 1
        assert s[r.first_rank] == s[r.last_rank] == r.total_txn
        prev_last = r.last_rank
    assert prev_last == len(vals) - 1


def test_peak_trough_earliest_wins(spark):
    trend = spark.createDataFrame(
        [("2025-01", 5, 1), ("2025-02", 9, 1), ("2025-03", 9, 1), ("2025-04", 5, 1)],
        "month string, child_bio_updates long, total_txn long",
    )
    row = dist.peak_trough(trend).first()
    assert (row.peak_month, row.peak_value, row.trough_month, row.trough_value) == ("2025-02", 9, "2025-01", 5)


def test_churn_frequency_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 0.125), (2, 0.135), (3, 0.285), (4, 0.5)], "pincode long, top10_frac double")
    got = {r.frac_round: r.num_pins for r in dist.churn_frequency(df).collect()}
    want = {}
    for v in (0.125, 0.135, 0.285, 0.5):
        k = float(np.round(v * 100) / 100)
        want[k] = want.get(k, 0) + 1
    assert got == want


def test_seasonal_flag(spark):
    trend = spark.createDataFrame(
        [("2025-08", 1, 1), ("2025-09", 1, 1), ("2025-11", 1, 1), ("2025-12", 1, 1)],
        "month string, child_bio_updates long, total_txn long",
    )
    flags = [r.in_season for r in dist.seasonal_trend(trend).collect()]
    assert flags == [False, True, True, False]


def test_monthly_active_entities_exact_when_small(spark, odd_dir):
    from feedlens.operators.panel import build_master
    from feedlens.operators.quality import monthly_active_entities_approx
    from feedlens.sources.feeds import read_feeds

    feeds = read_feeds(spark, odd_dir)
    exact = {r.month: r["count"] for r in build_master(feeds).groupBy("month").count().collect()}
    got = {r.month: r.entities_est for r in monthly_active_entities_approx(spark, feeds).collect()}
    assert got == exact
