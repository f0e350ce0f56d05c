"""The audit on text feeds, and segments kept over time; rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import segments as seg
from feedlens.operators.detection import critical_ghosts, repeat_offenders
from feedlens.plans import catalog, jobs
from feedlens.plans.context import AuditContext
from feedlens.sources.feeds import read_feeds, write_feeds_text
from tests.helpers import feeds_from_rows
from tests.test_segments import CENTRES

# Names that break carelessly quoted text.
AWKWARD = ['a,b', 'say "x"', "back\\", '\\"', "two\nlines", "  edges  ", "", None, "',"]


def test_awkward_names_survive_text_feeds(spark, workdir):
    bio = [("01-03-2025", name, name, k, 1, k, None) for k, name in enumerate(AWKWARD)]
    feeds = feeds_from_rows(spark, bio)
    write_feeds_text(feeds, workdir + "/feeds")
    back = {r.pincode: r for r in read_feeds(spark, workdir + "/feeds", "csv").bio.collect()}
    assert len(back) == len(bio)
    for k, name in enumerate(AWKWARD):
        assert (back[k].district or "") == (name or "") and back[k].bio_age_17_ == k and back[k].loaded_at is None


def test_text_audit_equals_audit_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ctx = AuditContext(spark, folder)
    got = {r.pincode: r for r in catalog.text_audit(spark, folder).collect()}
    summary = {r.pincode: r for r in ctx.profile.summary.collect()}
    ghosts = {r.pincode: r for r in critical_ghosts(ctx.scored).groupBy("pincode").agg(F.count("*").alias("n"), F.sum("total_txn").alias("v")).collect()}
    targets = {r.pincode: r.ghost_months for r in repeat_offenders(ctx.scored).collect()}
    assert set(got) == set(summary) and targets
    for pin, row in got.items():
        for name in ("months_total", "median_BDR", "high_BDR", "low_CBCR", "is_saturated"):
            assert row[name] == summary[pin][name]
        assert (row.ghost_rows, row.ghost_txn) == ((ghosts[pin].n, ghosts[pin].v) if pin in ghosts else (0, 0))
        assert row.ghost_months == targets.get(pin)
        assert row.Category != ""


def _months(spark, early, late):
    rows = [(pin, month, *values) for month, part in (("2025-03", early), ("2025-04", late)) for pin, values in part.items()]
    return spark.createDataFrame(rows, "pincode long, month string, SGI_Score double, Identity_Churn double, Bio_Distress double, Enrol_Saturation double, total_txn double")


def test_later_months_are_placed_in_the_earlier_segments(spark, workdir):
    labels = list(CENTRES)
    early = {10 * g + k: tuple(v * (1 + k / 200) for v in CENTRES[label]) for g, label in enumerate(labels) for k in range(5)}
    late = {0: CENTRES[labels[1]], 10: CENTRES[labels[1]], 20: (0.6, 0.9, 200.0, 0.02, 200.0), 99: CENTRES[labels[3]]}
    late = {pin: tuple(map(float, v)) for pin, v in late.items()}
    got = {r.pincode: tuple(r)[1:] for r in jobs.segment_shift(_months(spark, early, late), workdir).collect()}
    assert got[0] == (labels[0], labels[1], True)
    assert got[10] == (labels[1], labels[1], False)
    assert got[20] == (labels[2], None, False)  # a mean volume of 200 is not active
    assert got[99] == (None, labels[3], False)
    assert len(got) == 21


def test_too_few_early_postal_codes_fail(spark, workdir):
    early = {k: tuple(map(float, CENTRES["STABLE: Mega-Hub"])) for k in range(3)}
    with pytest.raises(ValueError, match="at least 4"):
        jobs.segment_shift(_months(spark, early, early), workdir)


def test_no_point_is_nearer_to_another_mean(spark, data_root):
    means = AuditContext(spark, f"{data_root}/sf0.01").means
    assigned = seg.entity_segments(means).assigned
    placed = seg.place_in_segments(means, seg.segment_centres(means, assigned))
    both = placed.withColumnRenamed("Category", "nearest").join(assigned, "pincode")
    assert both.count() == assigned.count() and both.where("nearest <> Category").count() == 0
