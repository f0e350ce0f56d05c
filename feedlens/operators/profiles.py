"""Behaviour profile of each postal code: churn, biometric distress, child compliance, saturation.

Row-level cutoffs (identity-churn p90/p75, the 95th-percentile cap of the adult ratio) are
taken once over all master rows; entity-level cutoffs once over all postal codes. All are
exact linear-interpolation quantiles (``feedlens.operators.quantiles``) held as literals in
the plan, so each comparison is a plain predicate inside whole-stage codegen.

The four metric families share one ``groupBy('pincode')``: one shuffle of master rows
builds the whole 18-column summary. The entity table is checkpointed before its own
quantiles are taken, so a flag compares exactly the floating-point means the cutoff was
drawn from, even if an executor is lost and a task recomputed.

Flags are two-valued: a missing ratio compares as false, never null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.scores import biometric_only, guarded_ratio
from feedlens.operators.quantiles import exact_quantiles, exact_quantiles_many
from feedlens.session import cut_lineage

SUMMARY_COLUMNS = [
    "pincode",
    "months_total",
    "top10_count",
    "top25_count",
    "top10_frac",
    "top25_frac",
    "biometric_only_count",
    "biometric_only_frac",
    "median_BDR",
    "mean_BDR",
    "high_BDR",
    "high_bio_only",
    "mean_CBCR",
    "median_CBCR",
    "low_CBCR",
    "mean_enrol_sat",
    "median_enrol_sat",
    "is_saturated",
]


@dataclass(frozen=True)
class RowCutoffs:
    """Quantiles over all master rows."""

    ici_p90: float | None
    ici_p75: float | None
    bdr_cap: float | None


@dataclass(frozen=True)
class EntityCutoffs:
    """Quantiles over all postal codes."""

    median_bdr_p75: float | None
    bio_only_p75: float | None
    mean_cbcr_p25: float | None
    enrol_sat_p25: float | None


def _lit(value: float | None):
    return F.lit(value).cast("double")


def with_bdr_valid(scored: DataFrame) -> DataFrame:
    """Add ``BDR_valid``: unsmoothed ``bio_adult / demo_adult``, null when demo_adult is 0."""
    return scored.withColumn("BDR_valid", guarded_ratio("bio_adult", "demo_adult"))


def row_cutoffs(scored: DataFrame, churn_probs=(0.90, 0.75), cap_prob: float = 0.95) -> RowCutoffs:
    """Identity-churn p90 and p75 over all rows; the adult-ratio cap over its non-null values."""
    q = exact_quantiles_many(with_bdr_valid(scored), {"Identity_Churn": list(churn_probs), "BDR_valid": [cap_prob]})
    p90, p75 = q["Identity_Churn"]
    return RowCutoffs(p90, p75, q["BDR_valid"][0])


def cap_at(x, cap: float | None):
    """Clip at ``cap`` keeping nulls null (``least(NULL, cap)`` would return the cap)."""
    return F.when(x > _lit(cap), _lit(cap)).otherwise(x)


def flag_rows(scored: DataFrame, cut: RowCutoffs) -> DataFrame:
    """Row flags: ``ici_top10``, ``ici_top25`` (inclusive) and the capped ratio ``BDR_capped``."""
    ici = F.col("Identity_Churn")
    return with_bdr_valid(scored).withColumns(
        {
            "ici_top10": F.coalesce(ici >= _lit(cut.ici_p90), F.lit(False)),
            "ici_top25": F.coalesce(ici >= _lit(cut.ici_p75), F.lit(False)),
            "BDR_capped": cap_at(F.col("BDR_valid"), cut.bdr_cap),
        }
    )


def churn_flags(flagged: DataFrame) -> DataFrame:
    """Identity churn of each postal-code month with its top-decile and top-quartile flags."""
    return flagged.select("pincode", "month", "Identity_Churn", "ici_top10", "ici_top25")


def bdr_capped(flagged: DataFrame, cut: RowCutoffs) -> DataFrame:
    """Unsmoothed adult ratio of each month, capped at its 95th percentile; nulls stay null."""
    return flagged.select("pincode", "month", "BDR_valid", "BDR_capped", _lit(cut.bdr_cap).alias("cap"))


def entity_metrics(flagged: DataFrame) -> DataFrame:
    """All per-postal-code metrics in one aggregation (flags are added by ``entity_flags``)."""
    months = F.count(F.lit(1))
    agg = flagged.groupBy("pincode").agg(
        months.alias("months_total"),
        F.count_if("ici_top10").alias("top10_count"),
        F.count_if("ici_top25").alias("top25_count"),
        F.count_if(biometric_only()).alias("biometric_only_count"),
        F.median("BDR_capped").alias("median_BDR"),
        F.avg("BDR_capped").alias("mean_BDR"),
        F.avg("CBCR").alias("mean_CBCR"),
        F.median("CBCR").alias("median_CBCR"),
        F.avg("Enrol_Saturation").alias("mean_enrol_sat"),
        F.median("Enrol_Saturation").alias("median_enrol_sat"),
        F.avg("enrol_total").alias("mean_new_enrol"),
    )
    return agg.withColumns(
        {
            "top10_frac": F.col("top10_count") / F.col("months_total"),
            "top25_frac": F.col("top25_count") / F.col("months_total"),
            "biometric_only_frac": F.col("biometric_only_count") / F.col("months_total"),
        }
    )


def entity_cutoffs(entities: DataFrame) -> EntityCutoffs:
    """The four entity-level quantiles, each over all postal codes (nulls skipped)."""
    q = exact_quantiles_many(
        entities,
        {"median_BDR": [0.75], "biometric_only_frac": [0.75], "mean_CBCR": [0.25], "median_enrol_sat": [0.25]},
    )
    return EntityCutoffs(q["median_BDR"][0], q["biometric_only_frac"][0], q["mean_CBCR"][0], q["median_enrol_sat"][0])


def entity_flags(entities: DataFrame, cut: EntityCutoffs) -> DataFrame:
    """Add the four two-valued entity flags; comparisons with a cutoff are inclusive."""
    return entities.withColumns(
        {
            "high_BDR": F.coalesce(F.col("median_BDR") >= _lit(cut.median_bdr_p75), F.lit(False)),
            "high_bio_only": F.coalesce(F.col("biometric_only_frac") >= _lit(cut.bio_only_p75), F.lit(False)),
            "low_CBCR": F.coalesce(F.col("mean_CBCR") <= _lit(cut.mean_cbcr_p25), F.lit(False)),
            "is_saturated": F.coalesce(F.col("median_enrol_sat") <= _lit(cut.enrol_sat_p25), F.lit(False)),
        }
    )


@dataclass(frozen=True)
class BehaviourProfile:
    """The flagged rows, the flagged entity table and every cutoff used."""

    rows: DataFrame
    entities: DataFrame
    row_cut: RowCutoffs
    entity_cut: EntityCutoffs

    @property
    def summary(self) -> DataFrame:
        """The 18-column entity summary."""
        return self.entities.select(*SUMMARY_COLUMNS)


def behaviour_profile(scored: DataFrame, checkpoint: bool = True) -> BehaviourProfile:
    """Build the flagged rows and the flagged entity table from scored master rows."""
    row_cut = row_cutoffs(scored)
    flagged = flag_rows(scored, row_cut)
    entities = entity_metrics(flagged)
    if checkpoint:
        entities = cut_lineage(entities)
    ent_cut = entity_cutoffs(entities)
    return BehaviourProfile(flagged, entity_flags(entities, ent_cut), row_cut, ent_cut)


def cutoffs_row(profile: BehaviourProfile, spark) -> DataFrame:
    """Every cutoff of the profile in one row."""
    r, e = profile.row_cut, profile.entity_cut
    return spark.createDataFrame(
        [(r.ici_p90, r.ici_p75, r.bdr_cap, e.median_bdr_p75, e.bio_only_p75, e.mean_cbcr_p25, e.enrol_sat_p25)],
        "ici_p90 double, ici_p75 double, bdr_cap double, median_bdr_p75 double, bio_only_p75 double, "
        "mean_cbcr_p25 double, enrol_sat_p25 double",
    )


def churn_profile(entities: DataFrame) -> DataFrame:
    """Months in the master and months in the top churn decile and quartile per postal code."""
    return entities.select("pincode", "months_total", "top10_count", "top25_count", "top10_frac", "top25_frac")


def distress_profile(entities: DataFrame) -> DataFrame:
    """Biometric-only months, capped adult ratio and the two distress flags per postal code."""
    return entities.select(
        "pincode",
        "months_total",
        "biometric_only_count",
        "biometric_only_frac",
        "median_BDR",
        "mean_BDR",
        "high_BDR",
        "high_bio_only",
    )


def compliance_profile(entities: DataFrame) -> DataFrame:
    """Mean and median child biometric compliance and the lowest-quartile flag per postal code."""
    return entities.select("pincode", "months_total", "mean_CBCR", "median_CBCR", "low_CBCR")


def saturation_profile(entities: DataFrame) -> DataFrame:
    """Mean and median enrolment saturation, mean new enrolment and the saturation flag."""
    return entities.select(
        "pincode", "months_total", "mean_enrol_sat", "median_enrol_sat", "mean_new_enrol", "is_saturated"
    )


def period_flag_counts(flagged: DataFrame, cut: RowCutoffs) -> DataFrame:
    """Row-level flag totals over all master rows, in one pass."""
    return flagged.agg(
        F.avg("Identity_Churn").alias("ici_mean"),
        _lit(cut.ici_p75).alias("ici_p75"),
        _lit(cut.ici_p90).alias("ici_p90"),
        F.count_if("ici_top10").alias("top10_rows"),
        F.count_if("ici_top25").alias("top25_rows"),
        _lit(cut.bdr_cap).alias("bdr_cap"),
        F.count_if(F.col("BDR_valid") > _lit(cut.bdr_cap)).alias("capped_rows"),
        F.count_if(F.col("BDR_valid").isNull()).alias("null_bdr_rows"),
        F.count_if(biometric_only()).alias("biometric_only_rows"),
    )


def churn_persistence(entities: DataFrame) -> DataFrame:
    """How many postal codes never, sometimes, chronically or frequently reach the top churn decile."""
    frac = F.col("top10_frac")
    return entities.agg(
        F.count_if(frac == 0).alias("never"),
        F.count_if(frac > 0).alias("persistent"),
        F.count_if(frac >= 0.5).alias("chronic"),
        F.count_if(frac >= 0.66).alias("frequent"),
        F.count(F.lit(1)).alias("total"),
    )


def flag_summary(entities: DataFrame) -> DataFrame:
    """How many postal codes carry each behaviour flag."""
    return entities.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("top10_frac") > 0).alias("churn_flagged"),
        F.count_if("high_BDR").alias("high_BDR"),
        F.count_if("high_bio_only").alias("high_bio_only"),
        F.count_if("low_CBCR").alias("low_CBCR"),
        F.count_if("is_saturated").alias("is_saturated"),
    )


def danger_zone_quantile(entities: DataFrame) -> DataFrame:
    """Postal codes with both a high capped ratio and a high biometric-only share."""
    return entities.where(F.col("high_BDR") & F.col("high_bio_only")).select(
        "pincode", "median_BDR", "biometric_only_frac"
    )


def in_fixed_zone(cut: EntityCutoffs, ratio_boundary: float = 1.0):
    """Fixed-boundary danger zone: median ratio strictly above 1 and biometric-only share >= its p75."""
    return F.coalesce(
        (F.col("median_BDR") > F.lit(ratio_boundary))
        & (F.col("biometric_only_frac") >= _lit(cut.bio_only_p75)),
        F.lit(False),
    )


def danger_zone_fixed(entities: DataFrame, cut: EntityCutoffs, ratio_boundary: float = 1.0) -> DataFrame:
    """Postal codes in the fixed-boundary danger zone (median ratio above 1, high biometric-only share)."""
    return entities.where(in_fixed_zone(cut, ratio_boundary)).select("pincode", "median_BDR", "biometric_only_frac")


def distress_zones(entities: DataFrame) -> DataFrame:
    """Place each postal code in the matrix of identity churn against biometric distress."""
    churn = F.coalesce(F.col("top10_frac") > 0, F.lit(False))
    distress = F.coalesce("high_BDR", F.lit(False))
    zone = (
        F.when(churn & distress, "Biometric Distress Zone")
        .when(churn, "Migration / Address Churn")
        .when(distress, "Isolated Biometric Problem")
    )
    return entities.select("pincode", churn.alias("high_churn"), distress.alias("high_BDR"), zone.alias("zone"))


def capacity_plan(scored: DataFrame, entities: DataFrame, start: str, end: str, floor: float = 0.04) -> DataFrame:
    """How far each postal code's season exceeds its usual load, and what kind of capacity it needs.

    Loads are means over the months that have a master row, ``start`` to ``end`` (``yyyy-MM``,
    both included) being the season. A factor is null where either mean is missing or the usual
    one is 0.
    """
    season = F.col("month").between(start, end)
    loads = scored.groupBy("pincode").agg(
        *[F.avg(F.when(part, F.col(c))).alias(f"{name}_{c}") for c in ("total_txn", "bio_child") for name, part in (("season", season), ("usual", ~season))]
    )
    needs = entities.select(
        "pincode",
        F.coalesce("is_saturated", F.lit(False)).alias("is_saturated"),
        F.coalesce(F.col("median_enrol_sat") > F.lit(floor), F.lit(False)).alias("still_enrolling"),
    )
    return loads.join(needs, "pincode").select(
        "pincode",
        F.col("season_total_txn").alias("season_load"),
        F.col("usual_total_txn").alias("usual_load"),
        F.try_divide("season_total_txn", "usual_total_txn").alias("load_factor"),
        F.try_divide("season_bio_child", "usual_bio_child").alias("child_factor"),
        "is_saturated",
        "still_enrolling",
    )


def chart_thresholds(scored: DataFrame, profile: BehaviourProfile, tier1: int = 200, tier2: int = 500, ratio_boundary: float = 1.0) -> DataFrame:
    """The threshold lines of the report charts and how many points each line flags."""
    volume, cut = F.col("total_txn"), profile.entity_cut
    watchlist, critical = scored.agg(F.count_if(volume > tier1), F.count_if(volume > tier2)).first()
    ratio, share, compliance, saturated = profile.entities.agg(
        F.count_if(F.col("median_BDR") > ratio_boundary), F.count_if("high_bio_only"), F.count_if("low_CBCR"), F.count_if("is_saturated")
    ).first()
    lines = [
        ("volume_distribution", "watchlist", "y", float(tier1), watchlist),
        ("volume_distribution", "critical", "y", float(tier2), critical),
        ("biometric_distress", "ratio", "y", ratio_boundary, ratio),
        ("biometric_distress", "biometric_only", "x", cut.bio_only_p75, share),
        ("child_compliance", "low_compliance", "x", cut.mean_cbcr_p25, compliance),
        ("enrol_saturation", "saturated", "x", cut.enrol_sat_p25, saturated),
    ]
    return scored.sparkSession.createDataFrame(lines, "chart string, line string, axis string, value double, flagged bigint")


def top_churn(entities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postal codes with the largest top-decile share; ties by smaller pincode."""
    return (
        entities.orderBy(F.desc("top10_frac"), F.asc("pincode"))
        .limit(k)
        .select("pincode", "months_total", "top10_count", "top10_frac")
    )


def top_distress(entities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postal codes with the largest median capped ratio; nulls last, ties by pincode."""
    return (
        entities.orderBy(F.desc_nulls_last("median_BDR"), F.asc("pincode"))
        .limit(k)
        .select("pincode", "median_BDR", "biometric_only_frac", "high_BDR", "high_bio_only")
    )


def bottom_compliance(entities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postal codes with the smallest mean compliance; ties by pincode."""
    return (
        entities.orderBy(F.asc_nulls_last("mean_CBCR"), F.asc("pincode"))
        .limit(k)
        .select("pincode", "months_total", "mean_CBCR", "median_CBCR", "low_CBCR")
    )


def top_enrolling(entities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postal codes with the largest median enrolment share; ties by pincode."""
    return (
        entities.orderBy(F.desc("median_enrol_sat"), F.asc("pincode"))
        .limit(k)
        .select("pincode", "months_total", "median_enrol_sat", "mean_new_enrol", "is_saturated")
    )


def zero_compliance(entities: DataFrame) -> DataFrame:
    """Postal codes with no child biometric compliance in any master month."""
    return entities.where(F.col("mean_CBCR") == 0).select("pincode", "months_total")


def still_enrolling(entities: DataFrame, floor: float = 0.04) -> DataFrame:
    """Postal codes whose median enrolment share stays above ``floor``."""
    return entities.where(F.col("median_enrol_sat") > F.lit(floor)).select("pincode", "median_enrol_sat")


def describe_metric(scored: DataFrame, column: str, digits: int = 4) -> DataFrame:
    """Count, mean, sample deviation, min, p10..p90 and max of a per-row score, rounded half to even."""
    from feedlens.functions.scores import round_half_even

    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    qs = exact_quantiles(scored, column, probs)
    stats = scored.agg(
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )
    quantile_cols = {f"p{int(round(p * 100))}": _lit(q) for p, q in zip(probs, qs)}
    stats = stats.withColumns(quantile_cols)
    out = ["count"] + [
        round_half_even(F.col(c), digits).alias(c) for c in ("mean", "std", "min", "p10", "p25", "p50", "p75", "p90", "max")
    ]
    return stats.select(*out)
