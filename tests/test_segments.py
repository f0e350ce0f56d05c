"""Segmentation recovers planted archetypes and names them from their mean profiles."""

import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import segments as seg
from feedlens.operators.segments import name_clusters

# Four planted profiles (mean SGI, churn, distress, saturation, volume), ten postal codes each.
CENTRES = {
    "Review: Silent Node": (0.50, 0.60, 100, 0.03, 600),
    "STABLE: Mega-Hub": (0.30, 0.65, 400, 0.06, 6200),
    "PRIORITY: Migration Hotspot": (0.60, 0.88, 200, 0.02, 700),
    "HIGH-RISK: Desynchronized Hub": (0.70, 0.68, 600, 0.04, 1900),
}


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(11)
    rows, truth = [], {}
    pin = 1
    for label, centre in CENTRES.items():
        for _ in range(10):
            rows.append((pin, *[c * (1 + rnd.uniform(-0.02, 0.02)) for c in centre]))
            truth[pin] = label
            pin += 1
    schema = "pincode long, SGI_Score double, Identity_Churn double, Bio_Distress double, Enrol_Saturation double, total_txn double"
    return spark.createDataFrame(rows, schema), truth


@pytest.mark.parametrize("seed", [42, 7])
def test_planted_groups_and_labels(planted, seed):
    profile, truth = planted
    result = seg.entity_segments(profile, seed=seed, starts=3)
    got = {r.pincode: (r.Cluster, r.Category) for r in result.assigned.collect()}
    assert set(got) == set(truth)
    assert all(got[p][1] == truth[p] for p in truth)
    ids = {"Review: Silent Node": 0, "STABLE: Mega-Hub": 1, "PRIORITY: Migration Hotspot": 2, "HIGH-RISK: Desynchronized Hub": 3}
    assert all(got[p][0] == ids[got[p][1]] for p in got)


def test_features_are_standardised(planted):
    profile, _ = planted
    feats = seg.segment_features(profile)
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in seg.FEATURE_COLUMNS],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in seg.FEATURE_COLUMNS]).first()
    for c in seg.FEATURE_COLUMNS:
        assert abs(stats[f"m_{c}"]) < 1e-9 and stats[f"s_{c}"] == pytest.approx(1.0)


def test_constant_feature_becomes_zero(spark):
    rows = [(i, 0.5, 0.6, 100.0 + i, 0.03, 600.0 + 10 * i) for i in range(6)]
    profile = spark.createDataFrame(rows, "pincode long, SGI_Score double, Identity_Churn double, Bio_Distress double, Enrol_Saturation double, total_txn double")
    feats = seg.segment_features(profile).collect()
    assert all(r.sgi_z == 0.0 and r.churn_z == 0.0 for r in feats)


def test_too_few_active_postal_codes_fail(spark):
    rows = [(i, 0.5, 0.6, 100.0, 0.03, 600.0) for i in range(3)]
    profile = spark.createDataFrame(rows, "pincode long, SGI_Score double, Identity_Churn double, Bio_Distress double, Enrol_Saturation double, total_txn double")
    with pytest.raises(ValueError, match="at least 4"):
        seg.entity_segments(profile, starts=1)


def test_naming_rule():
    means = [
        {"raw_cluster": 0, "total_txn": 700, "Identity_Churn": 0.9, "Bio_Distress": 200},
        {"raw_cluster": 1, "total_txn": 6000, "Identity_Churn": 0.6, "Bio_Distress": 400},
        {"raw_cluster": 2, "total_txn": 600, "Identity_Churn": 0.6, "Bio_Distress": 100},
        {"raw_cluster": 3, "total_txn": 1900, "Identity_Churn": 0.7, "Bio_Distress": 600},
    ]
    names = name_clusters(means)
    assert names[1] == (1, "STABLE: Mega-Hub")
    assert names[0] == (2, "PRIORITY: Migration Hotspot")
    assert names[3] == (3, "HIGH-RISK: Desynchronized Hub")
    assert names[2] == (0, "Review: Silent Node")


def test_fixed_assignment_tables(spark):
    from feedlens.operators.panel import score_panel
    from tests.helpers import EDGE_PANEL, MASTER_SCHEMA

    scored = score_panel(spark.createDataFrame(EDGE_PANEL, MASTER_SCHEMA))
    assigned = spark.createDataFrame(
        [(p, p % 4, f"label{p % 4}") for p in (1, 2, 3, 4, 5)], "pincode long, Cluster int, Category string"
    )
    labelled = seg.labelled_periods(scored, assigned)
    assert labelled.where(F.col("Category") == seg.LOW_ACTIVITY).select("pincode").distinct().collect()[0][0] == 6
    assert labelled.where(F.col("pincode") == 6).where(F.col("Cluster").isNull()).count() == 6
    counts = {r.Category: r.rows for r in seg.category_counts(labelled).collect()}
    assert counts[seg.LOW_ACTIVITY] == 6 and sum(counts.values()) == len(EDGE_PANEL)
    assert seg.segmented_periods(labelled).count() == len(EDGE_PANEL) - 6
    summary = {r.Cluster: r for r in seg.cluster_summary(assigned, seg.entity_profile(scored)).collect()}
    assert summary[1].entities == 2  # postal codes 1 and 5


def test_other_k_needs_a_namer(planted):
    profile, truth = planted
    with pytest.raises(ValueError, match="namer"):
        seg.entity_segments(profile, k=2, starts=1)

    def by_volume(means):
        ordered = sorted(means, key=lambda m: -m["total_txn"])
        return {m["raw_cluster"]: (i, f"volume rank {i}") for i, m in enumerate(ordered)}

    result = seg.entity_segments(profile, k=2, starts=2, namer=by_volume)
    got = {r.pincode: r.Category for r in result.assigned.collect()}
    mega = [p for p, label in truth.items() if label == "STABLE: Mega-Hub"]
    assert {got[p] for p in mega} == {"volume rank 0"} and set(got.values()) == {"volume rank 0", "volume rank 1"}
