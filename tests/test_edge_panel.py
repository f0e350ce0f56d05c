"""Boundary behaviour of detection and profiles on a hand-made sixteen-row panel."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import detection as det
from feedlens.operators import profiles as prof
from feedlens.operators.panel import score_panel
from feedlens.operators.quantiles import exact_quantiles
from feedlens.operators.segments import active_entities, entity_profile
from tests.helpers import EDGE_PANEL, MASTER_SCHEMA


@pytest.fixture(scope="module")
def scored(spark):
    return score_panel(spark.createDataFrame(EDGE_PANEL, MASTER_SCHEMA))


@pytest.fixture(scope="module")
def profile(scored):
    return prof.behaviour_profile(scored)


def _pins(df):
    return sorted(r["pincode"] for r in df.select("pincode").collect())


def test_tiers_are_disjoint_and_respect_boundaries(scored):
    crit = {(r.pincode, r.month) for r in det.critical_ghosts(scored).collect()}
    watch = {(r.pincode, r.month) for r in det.watchlist_ghosts(scored).collect()}
    healthy = {(r.pincode, r.month) for r in det.healthy_periods(scored).collect()}
    assert crit == {(1, "2025-03"), (1, "2025-04"), (4, "2025-03"), (6, "2025-03"), (6, "2025-04")}
    assert watch == {(2, "2025-03"), (2, "2025-04")}
    assert (3, "2025-04") in healthy  # a score of exactly 0.8 is healthy
    assert (3, "2025-03") not in crit | watch | healthy  # high gap under 200: in no tier
    assert not (crit & watch) and not (crit & healthy) and not (watch & healthy)


def test_scores_of_known_rows(scored):
    row = scored.where((F.col("pincode") == 3) & (F.col("month") == "2025-04")).first()
    assert row.SGI_Score == 0.8 and row.total_txn == 604
    row = scored.where((F.col("pincode") == 5) & (F.col("month") == "2025-04")).first()
    assert row.SGI_Score == pytest.approx(0.794643, abs=1e-6)


def test_sync_gap_is_symmetric(spark):
    from feedlens.functions.scores import sync_gap

    df = spark.createDataFrame([(0, 9), (9, 0), (13, 131), (131, 13)], "b long, d long")
    vals = [r[0] for r in df.select(sync_gap("b", "d")).collect()]
    assert vals[0] == vals[1] and vals[2] == vals[3] and all(0 <= v < 1 for v in vals)


def test_volume_quantiles_and_coverage(scored):
    q = exact_quantiles(scored, "total_txn", [0.25, 0.5, 0.75, 0.9, 0.95])
    assert q == pytest.approx([83.5, 500.5, 601, 652.5, 725])
    cov = det.tier_coverage(scored).first()
    assert cov.rows == 16
    assert cov.pct_above_200 == pytest.approx(100 * 9 / 16)
    assert cov.pct_above_500 == pytest.approx(100 * 8 / 16)


def test_repeat_offenders_and_streaks(scored):
    offenders = det.repeat_offenders(scored).collect()
    assert [(r.pincode, r.ghost_months) for r in offenders] == [(1, 2), (6, 2)]
    streaks = {r.pincode: r for r in det.ghost_streaks(scored).collect()}
    assert streaks[6].longest_run == 2 and streaks[6].first_critical == "2025-03"
    assert streaks[4].longest_run == 1 and streaks[4].ghost_months == 1
    summary = det.audit_summary(det.repeat_offenders(scored)).first()
    assert (summary.targets, summary.max_ghost_months, summary.months_2_3) == (2, 2, 2)


def test_active_entities(scored):
    assert _pins(active_entities(entity_profile(scored))) == [1, 2, 3, 4, 5]


def test_row_cutoffs(profile):
    assert profile.row_cut.ici_p90 == pytest.approx(0.956575, abs=1e-6)
    assert profile.row_cut.ici_p75 == pytest.approx(0.824550, abs=1e-6)
    assert profile.row_cut.bdr_cap == pytest.approx(90.1)
    rows = profile.rows
    assert rows.where(F.col("BDR_capped").isNull()).count() == 13  # capping keeps nulls
    top = rows.where("ici_top10").select("pincode").distinct().collect()
    assert [r.pincode for r in top] == [6] and rows.where("ici_top10").count() == 2


def test_entity_flags(profile):
    ents = {r.pincode: r for r in profile.entities.collect()}
    assert ents[1].median_BDR == 0
    assert ents[5].median_BDR == pytest.approx(45.55)
    assert all(ents[p].median_BDR is None for p in (2, 3, 4, 6))
    assert [p for p in sorted(ents) if ents[p].high_BDR] == [5]
    assert all(isinstance(ents[p].high_BDR, bool) for p in ents)  # never null
    assert [p for p in sorted(ents) if ents[p].high_bio_only] == [2, 3, 4, 6]
    assert [p for p in sorted(ents) if ents[p].low_CBCR] == [4, 6]
    assert [p for p in sorted(ents) if ents[p].is_saturated] == [1, 2, 5, 6]
    assert _pins(prof.zero_compliance(profile.entities)) == [4, 6]
    assert _pins(prof.still_enrolling(profile.entities)) == [3, 4]


def test_churn_persistence(profile, spark):
    row = prof.churn_persistence(profile.entities).first()
    assert (row.never, row.persistent, row.chronic, row.total) == (5, 1, 0, 6)


def test_chronic_on_two_months(spark):
    two_months = [r for r in EDGE_PANEL if r[1] in ("2025-03", "2025-04")]
    scored = score_panel(spark.createDataFrame(two_months, MASTER_SCHEMA))
    p = prof.behaviour_profile(scored)
    row = prof.churn_persistence(p.entities).first()
    chronic = [r.pincode for r in p.entities.where(F.col("top10_frac") >= 0.5).collect()]
    assert row.chronic >= 1 and 6 in chronic


def test_profile_summary_shape(profile):
    summary = profile.summary
    assert summary.columns == prof.SUMMARY_COLUMNS
    total = summary.agg(F.sum("months_total")).first()[0]
    assert total == len(EDGE_PANEL)


def test_offender_recurrence_counts_spells_and_gaps(spark):
    from tests.helpers import master_row

    rows = [
        master_row(7, "2024-12", 0, 600, 0, 0),
        master_row(7, "2025-01", 0, 600, 0, 0),  # December to January continues a spell
        master_row(7, "2025-02", 300, 300, 300, 300),
        master_row(7, "2025-04", 0, 900, 0, 0),  # March is absent: a gap of two months
        master_row(8, "2025-01", 0, 900, 0, 0),
    ]
    scored = score_panel(spark.createDataFrame(rows, MASTER_SCHEMA))
    got = {r.pincode: r for r in det.offender_recurrence(scored).collect()}
    assert set(got) == {7}
    assert (got[7].ghost_months, got[7].spells, got[7].longest_gap_months, got[7].shortest_gap_months) == (3, 2, 2, 2)
    streak = det.ghost_streaks(scored).where("pincode = 7").first()
    assert streak.longest_run == 2 and streak.first_critical == "2024-12" and streak.last_critical == "2025-04"


def test_thresholds_without_master_rows_count_nothing(spark):
    scored = score_panel(spark.createDataFrame([], MASTER_SCHEMA))
    rows = det.threshold_review(scored).collect()
    assert len(rows) == 35
    assert {(r.ghost_months, r.entities, r.targets) for r in rows} == {(0, 0, 0)}
    assert {r.volume_rule for r in rows if r.volume_cutoff is None} == {"p25", "p50", "p75", "p90", "p95"}
