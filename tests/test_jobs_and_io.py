"""Text round trips, the resumable audit run, the late-row merge and the flag revisions."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from feedlens.operators import profiles as prof
from feedlens.operators.detection import is_critical
from feedlens.operators.panel import MASTER_COLUMNS, build_master, score_panel
from feedlens.plans import jobs
from feedlens.plans.monthly_master import MonthlyMaster
from feedlens.sources.feeds import read_feeds
from feedlens.sources.text_tables import read_master_csv, read_summary_csv, write_csv
from tests.helpers import EDGE_PANEL, MASTER_SCHEMA, feeds_from_rows


def _sorted(df, keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_master_text_round_trip(spark, workdir):
    master = spark.createDataFrame(EDGE_PANEL, MASTER_SCHEMA)
    path = os.path.join(workdir, "master_csv")
    write_csv(master, path)
    write_csv(master, path)  # overwrites
    back = read_master_csv(spark, path)
    assert back.columns == MASTER_COLUMNS
    assert _sorted(back, ["pincode", "month"]) == _sorted(master, ["pincode", "month"])


def test_master_text_reads_decimal_counts_by_header(spark, workdir):
    path = os.path.join(workdir, "hand.csv")
    cols = list(reversed(MASTER_COLUMNS))
    with open(path, "w") as f:
        f.write(",".join(cols) + "\n")
        values = {c: "2012.0" for c in MASTER_COLUMNS}
        values.update(pincode="100001", month="2025-03")
        f.write(",".join(values[c] for c in cols) + "\n")
    row = read_master_csv(spark, path).first()
    assert row.pincode == 100001 and row.month == "2025-03" and row.bio_total == 2012


def test_summary_text_round_trip(spark, workdir):
    summary = prof.behaviour_profile(score_panel(spark.createDataFrame(EDGE_PANEL, MASTER_SCHEMA))).summary
    path = os.path.join(workdir, "summary_csv")
    write_csv(summary, path)
    back = read_summary_csv(spark, path)
    assert back.schema == summary.schema or [f.dataType for f in back.schema] == [f.dataType for f in summary.schema]
    assert _sorted(back, ["pincode"]) == _sorted(summary, ["pincode"])
    assert back.where(F.col("median_BDR").isNull()).count() == 4


def test_summary_text_reads_flags_in_any_case(spark, workdir):
    path = os.path.join(workdir, "flags.csv")
    cols = prof.SUMMARY_COLUMNS
    with open(path, "w") as f:
        f.write(",".join(cols) + "\n")
        vals = ["7", "3", "1", "2", "0.3", "0.6", "1", "0.3", "", "", "TRUE", "False", "0.5", "0.5", "true", "0.1", "0.1", "FALSE"]
        f.write(",".join(vals) + "\n")
    row = read_summary_csv(spark, path).first()
    assert row.median_BDR is None and row.high_BDR is True and row.high_bio_only is False and row.is_saturated is False


def test_audit_run_resumes(spark, odd_dir, workdir):
    out = os.path.join(workdir, "audit")
    first = {r.output: r.rows for r in jobs.audit_run(spark, odd_dir, out, stages=("master_build",)).collect()}
    assert set(first) == {"master", "quarantine"}
    stamp = os.path.getmtime(glob.glob(os.path.join(out, "master", "*.parquet"))[0])
    full = {r.output: r.rows for r in jobs.audit_run(spark, odd_dir, out).collect()}
    assert os.path.getmtime(glob.glob(os.path.join(out, "master", "*.parquet"))[0]) == stamp  # skipped
    assert set(full) == {"master", "quarantine", "ghost_list", "audit_targets", "entity_summary"}
    assert full["master"] == first["master"]
    master = spark.read.parquet(os.path.join(out, "master"))
    scored = score_panel(master)
    assert full["ghost_list"] == scored.where(is_critical()).count()
    assert full["entity_summary"] == master.select("pincode").distinct().count()
    again = {r.output: r.rows for r in jobs.audit_run(spark, odd_dir, out).collect()}
    assert again == full


def test_late_merge_in_runs_equals_one_build(spark, odd_dir, workdir):
    feeds = read_feeds(spark, odd_dir)
    store = MonthlyMaster(spark, os.path.join(workdir, "merge"))
    bounds = [dt.datetime(2024, 12, 31), dt.datetime(2025, 9, 30)]
    for b in bounds:
        store.merge(feeds, b)
    before = _sorted(store.read(), ["pincode", "month"])
    # A stopped run: some of its months are written but no version names them.
    partial = os.path.join(workdir, "merge", "months", "run=stopped")
    build_master(feeds).limit(5).write.partitionBy("month").parquet(partial)
    assert _sorted(store.read(), ["pincode", "month"]) == before
    store.merge(feeds)
    want = _sorted(build_master(feeds), ["pincode", "month"])
    assert _sorted(store.read(), ["pincode", "month"]) == want
    store.merge(feeds)  # nothing new: unchanged
    assert _sorted(store.read(), ["pincode", "month"]) == want


def test_late_merge_with_cutoff_equals_build_over_early_rows(spark, odd_dir, workdir):
    feeds = read_feeds(spark, odd_dir)
    cutoff = dt.datetime(2025, 6, 30)
    store = MonthlyMaster(spark, os.path.join(workdir, "merge_cut"))
    store.merge(feeds, dt.datetime(2025, 1, 15))
    store.merge(feeds, cutoff)
    early = feeds.map(lambda spec, df: df.where(F.col("loaded_at") <= F.lit(cutoff)))
    assert _sorted(store.read(), ["pincode", "month"]) == _sorted(build_master(early), ["pincode", "month"])


def test_merge_bound_inside_a_repeated_clock_hour(spark, workdir):
    """01:30 happens twice on the night that clocks go back; the bound lies between the two."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    loads = [dt.datetime(2025, 10, 26, hour, 30, tzinfo=dt.timezone.utc) for hour in (0, 1)]
    feeds = feeds_from_rows(spark, [("01-10-2025", "S", "D", k, 1, 0, load) for k, load in enumerate(loads)])
    store = MonthlyMaster(spark, os.path.join(workdir, "hour"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        store.merge(feeds, dt.datetime(2025, 10, 26, 1, 0))
        assert [r.pincode for r in store.read().collect()] == [0]
        store.merge(feeds)
        assert sorted((r.pincode, r.bio_child) for r in store.read().collect()) == [(0, 1), (1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_flag_revisions_match_two_builds(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    cutoff = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    got = {(r.pincode, r.month): r for r in jobs.ghost_flag_revisions(feeds, cutoff).collect()}
    early = score_panel(build_master(feeds.map(lambda s, df: df.where(F.col("loaded_at") <= F.lit(cutoff)))))
    final = score_panel(build_master(feeds))
    e = {(r.pincode, r.month): r for r in early.withColumn("crit", is_critical()).collect()}
    f = {(r.pincode, r.month): r for r in final.withColumn("crit", is_critical()).collect()}
    want = {k for k in set(e) | set(f) if (k in e and e[k].crit) != (k in f and f[k].crit)}
    assert set(got) == want and want
    for k in want:
        assert got[k].early_total == (e[k].total_txn if k in e else 0)
        assert got[k].final_sgi == (f[k].SGI_Score if k in f else None)
