"""Properties: results do not depend on partitioning, the join and union forms of the feed
merge agree, and the sync gap stays symmetric and in [0, 1)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.scores import sync_gap
from feedlens.operators.panel import (
    build_master,
    monthly_rollup,
    score_panel,
    with_totals,
)
from feedlens.operators.profiles import behaviour_profile
from feedlens.plans.jobs import run_master_build
from feedlens.sources.feeds import kept_rows, read_feeds


def _rows(df, keys):
    return sorted(tuple(r) for r in df.orderBy(*keys).collect())


def test_master_does_not_depend_on_partitioning(spark, odd_dir, workdir):
    feeds = read_feeds(spark, odd_dir)
    base = _rows(build_master(feeds), ["pincode", "month"])
    shuffled = feeds.map(lambda spec, df: df.repartition(7))
    assert _rows(build_master(shuffled), ["pincode", "month"]) == base
    run_master_build(shuffled, workdir)
    assert _rows(spark.read.parquet(f"{workdir}/master"), ["pincode", "month"]) == base


def test_union_form_equals_full_outer_join_form(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    per_feed = []
    for spec, _ in feeds.items():
        one = kept_rows(feeds).where(F.col("feed") == spec.name)
        per_feed.append(monthly_rollup(one).select("pincode", "month_start", *spec.master_counts))
    joined = per_feed[0].join(per_feed[1], ["pincode", "month_start"], "full").join(
        per_feed[2], ["pincode", "month_start"], "full"
    )
    joined = joined.fillna(0).withColumn("month", F.date_format("month_start", "yyyy-MM"))
    assert _rows(with_totals(joined), ["pincode", "month"]) == _rows(build_master(feeds), ["pincode", "month"])


def test_profile_flags_do_not_depend_on_partitioning(spark, odd_dir):
    master = build_master(read_feeds(spark, odd_dir))
    a = behaviour_profile(score_panel(master)).summary
    b = behaviour_profile(score_panel(master.repartition(5, "month"))).summary
    flags = ["pincode", "high_BDR", "high_bio_only", "low_CBCR", "is_saturated", "top10_count", "months_total"]
    assert _rows(a.select(*flags), ["pincode"]) == _rows(b.select(*flags), ["pincode"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=20))
def test_sync_gap_symmetric_and_bounded(spark, pairs):
    df = spark.createDataFrame(pairs, "b long, d long")
    rows = df.select(sync_gap("b", "d").alias("x"), sync_gap("d", "b").alias("y")).collect()
    assert all(r.x == r.y and 0 <= r.x < 1 for r in rows)
