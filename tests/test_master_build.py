"""Raw feed parsing and the master build on hand-made rows and on the odd table set."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.functions.dates import parse_day
from feedlens.operators.panel import MASTER_COLUMNS, build_master
from feedlens.operators.quality import check_no_nulls, check_unique_key, feed_date_check
from feedlens.plans.jobs import StageFailed, run_master_build, validate_master
from feedlens.sources.feeds import read_feed, read_feeds, BIO
from tests.helpers import feeds_from_rows

T0 = dt.datetime(2025, 4, 5, 10, 0, 0)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01-03-2025", dt.date(2025, 3, 1)),
        ("1/3/2025", dt.date(2025, 3, 1)),
        ("1-3-2025", dt.date(2025, 3, 1)),
        ("2025-03-01", dt.date(2025, 3, 1)),  # ISO is year-month-day, never day first
        ("29-02-2024", dt.date(2024, 2, 29)),
        ("31-02-2025", None),
        ("29-02-2025", None),
        ("2025-13-01", None),
        ("x", None),
        ("", None),
        ("   ", None),
        ("N/A", None),
        ("#VALUE!", None),
        ("1.5.2025", None),
        ("1-3/2025", None),
        ("1-3-20255", None),
        ("01-03-2025\n", None),
        (None, None),
    ],
)
def test_parse_day(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day("t")).first()[0]
    assert got == expected


def test_master_rules(spark):
    feeds = feeds_from_rows(
        spark,
        bio=[
            ("01-03-2025", "S", "D", 100001, 2, 3, T0),
            ("01-03-2025", "S", "D", 100001, 2, 3, T0),  # exact copy: both count
            ("2025-03-09", "S", "D", 100001, None, 1, T0),  # null count counts as 0
            ("31-02-2025", "S", "D", 100001, 50, 50, T0),  # bad date: left out
            ("02-03-2025", "S", "D", None, 70, 70, T0),  # null pincode: left out
        ],
        demo=[("5/4/2025", "S", "D", 100002, 4, 6, T0)],
        enrol=[("15-03-2025", "S", "D", 100001, 1, 2, 3, T0)],
    )
    master = {(r.pincode, r.month): r for r in build_master(feeds).collect()}
    assert set(master) == {(100001, "2025-03"), (100002, "2025-04")}  # no month is invented
    a = master[(100001, "2025-03")]
    assert (a.bio_child, a.bio_adult, a.bio_total) == (4, 7, 11)
    assert (a.demo_child, a.demo_adult, a.demo_total) == (0, 0, 0)  # a silent feed is zero
    assert (a.enrol_infant, a.enrol_child, a.enrol_adult, a.enrol_total) == (1, 2, 3, 6)
    b = master[(100002, "2025-04")]
    assert (b.demo_total, b.bio_total, b.enrol_total) == (10, 0, 0)
    checks = {r.feed: r for r in feed_date_check(feeds).collect()}
    assert (checks["bio"].rows, checks["bio"].bad_dates, checks["bio"].null_pincodes) == (5, 1, 1)


def test_columns_bound_by_name_and_text_counts(spark, workdir):
    # Reordered columns, an extra column and counts written as decimals.
    pdf = pd.DataFrame(
        {
            "bio_age_17_": ["3.0", "2012.0"],
            "extra": ["x", "y"],
            "pincode": ["100001", "100001"],
            "date": ["01-03-2025", "02-03-2025"],
            "bio_age_5_17": ["1", ""],
            "loaded_at": ["2025-04-05 10:00:00", "2025-04-05 10:00:00"],
        }
    )
    path = os.path.join(workdir, "bio.csv")
    pdf.to_csv(path, index=False)
    feed = read_feed(spark, path, BIO, fmt="csv")
    rows = feed.orderBy("date").collect()
    assert [r.bio_age_17_ for r in rows] == [3, 2012]
    assert rows[1].bio_age_5_17 is None


def test_missing_feed_fails_clearly(spark, workdir):
    with pytest.raises(FileNotFoundError, match="bio feed"):
        read_feeds(spark, os.path.join(workdir, "nowhere"))


def test_checks_count_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None)], "pincode long, month string")
    assert check_unique_key(df).first()[0] == 2
    assert check_no_nulls(df).first()[0] == 1
    with pytest.raises(StageFailed, match="master_build"):
        validate_master(df)


def _brute_master(odd_dir):
    """The master computed row by row in pandas: the independent statement of the rules."""
    import re

    def day(text):
        if not isinstance(text, str):
            return None
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
                return dt.date.fromisoformat(text)
            m = re.fullmatch(r"(\d{1,2})([-/])(\d{1,2})\2(\d{4})", text)
            if m:
                return dt.date(int(m.group(4)), int(m.group(3)), int(m.group(1)))
        except ValueError:
            return None
        return None

    parts = []
    spec = {
        "bio_updates": {"bio_age_5_17": "bio_child", "bio_age_17_": "bio_adult"},
        "demo_updates": {"demo_age_5_17": "demo_child", "demo_age_17_": "demo_adult"},
        "enrol_updates": {"age_0_5": "enrol_infant", "age_5_17": "enrol_child", "age_18_greater": "enrol_adult"},
    }
    for table, cols in spec.items():
        raw = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet"))
        raw["day"] = raw["date"].map(day)
        raw = raw[raw["day"].notna() & raw["pincode"].notna()]
        out = pd.DataFrame({"pincode": raw["pincode"].astype("int64"), "month": raw["day"].map(lambda d: d.strftime("%Y-%m"))})
        for src, dst in cols.items():
            out[dst] = raw[src].fillna(0).astype("int64")
        parts.append(out)
    allrows = pd.concat(parts).fillna(0)
    master = allrows.groupby(["pincode", "month"], as_index=False).sum()
    for c in ("bio_child", "bio_adult", "demo_child", "demo_adult", "enrol_infant", "enrol_child", "enrol_adult"):
        master[c] = master[c].astype("int64")
    master["bio_total"] = master.bio_child + master.bio_adult
    master["demo_total"] = master.demo_child + master.demo_adult
    master["enrol_total"] = master.enrol_infant + master.enrol_child + master.enrol_adult
    return master[MASTER_COLUMNS].sort_values(["pincode", "month"]).reset_index(drop=True)


def test_master_on_odd_tables_matches_brute_force(spark, odd_dir, workdir):
    feeds = read_feeds(spark, odd_dir)
    built = run_master_build(feeds, os.path.join(workdir, "out"))
    got = spark.read.parquet(os.path.join(workdir, "out", "master")).toPandas()
    got = got.sort_values(["pincode", "month"]).reset_index(drop=True)
    want = _brute_master(odd_dir)
    assert built.master_rows == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    quarantine = spark.read.parquet(os.path.join(workdir, "out", "quarantine"))
    bad = sum(r.bad_dates for r in built.checks.collect())
    assert quarantine.count() == bad == built.quarantine_rows
    one_pass = sorted(tuple(r) for r in built.checks.collect())
    separate = sorted(tuple(r) for r in feed_date_check(feeds).select("feed", "rows", "bad_dates", "null_pincodes").collect())
    assert one_pass == separate
    assert set(r.feed for r in quarantine.select("feed").distinct().collect()) <= {"bio", "demo", "enrol"}


def test_feed_sums_are_preserved(spark, odd_dir):
    from feedlens.operators.quality import feed_reconciliation

    feeds = read_feeds(spark, odd_dir)
    recon = feed_reconciliation(feeds, build_master(feeds))
    assert recon.where(F.col("raw_sum") != F.col("master_sum")).count() == 0
