"""The streamed master and alerts equal the batch results, across a restart."""

import os

import pandas as pd
from pyspark.sql import functions as F

from feedlens.operators.detection import is_critical
from feedlens.operators.panel import build_master, score_panel
from feedlens.sources.feeds import FEEDS, read_feeds
from feedlens.streaming import StreamPaths, compact, current_alerts, current_master, start_master_stream, stream_feeds


def _land(odd_dir, landing, upto=None, after=None, tag="a"):
    """Copy feed rows loaded in (after, upto] into one new file per feed in the landing folders."""
    for spec in FEEDS:
        pdf = pd.read_parquet(os.path.join(odd_dir, f"{spec.table}.parquet"))
        if after is not None:
            pdf = pdf[pdf["loaded_at"] > after]
        if upto is not None:
            pdf = pdf[pdf["loaded_at"] <= upto]
        folder = os.path.join(landing, f"{spec.table}.parquet")
        os.makedirs(folder, exist_ok=True)
        pdf.to_parquet(os.path.join(folder, f"part-{tag}.parquet"), index=False)


def _run(spark, landing, paths, alerts, compact_every=None):
    handles = start_master_stream(
        spark, stream_feeds(spark, landing), paths, alerts=alerts, available_now=True, compact_every=compact_every
    )
    for h in handles:
        h.awaitTermination()


def _rows(df, keys):
    return sorted(tuple(r) for r in df.orderBy(*keys).collect())


def test_stream_with_restart_equals_batch(spark, odd_dir, workdir):
    landing = os.path.join(workdir, "landing")
    paths = StreamPaths(os.path.join(workdir, "stream"))
    cut = pd.Timestamp("2025-06-01", tz="UTC")
    _land(odd_dir, landing, upto=cut, tag="a")
    _run(spark, landing, paths, alerts=True)
    early_alerts = {(r.pincode, r.month) for r in current_alerts(spark, paths).collect()}
    before = _rows(current_master(spark, paths), ["pincode", "month"])
    assert compact(spark, paths) is not None
    assert _rows(current_master(spark, paths), ["pincode", "month"]) == before
    _land(odd_dir, landing, after=cut, tag="b")  # later loads, including late rows for old months
    _run(spark, landing, paths, alerts=True, compact_every=1)  # restarts from the checkpoint
    batch = build_master(read_feeds(spark, odd_dir))
    assert _rows(current_master(spark, paths), ["pincode", "month"]) == _rows(batch, ["pincode", "month"])
    want = score_panel(batch).where(is_critical()).select("pincode", "month", "total_txn", "SGI_Score")
    assert _rows(current_alerts(spark, paths), ["pincode", "month"]) == _rows(want, ["pincode", "month"])
    events = spark.read.parquet(paths.events)
    withdrawn = {(r.pincode, r.month) for r in events.where(F.col("event") == "withdraw").collect()}
    final_keys = {(r.pincode, r.month) for r in want.collect()}
    assert early_alerts - final_keys <= withdrawn
    quarantined = spark.read.parquet(paths.quarantine).count()
    from feedlens.operators.quality import feed_date_check

    assert quarantined == sum(r.bad_dates for r in feed_date_check(read_feeds(spark, odd_dir)).collect())
