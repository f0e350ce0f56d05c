"""Ghost detection: postal-code months whose biometric and demographic feeds are out of step.

A month is *critical* when its sync gap is above 0.8 and its volume above 500, on the
*watchlist* when the gap is above 0.8 and the volume is 200 to 500 (both ends included),
and *healthy* when the gap is at most 0.8 (exactly 0.8 is healthy). High-gap months under
200 are in none of the three. Boundaries are parameters with these defaults.

All operators are filters and aggregates over the scored master; the per-postal-code
counts shuffle only on ``pincode`` and see at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import month_index
from feedlens.operators.panel import MASTER_COLUMNS
from feedlens.operators.quantiles import exact_quantiles

GAP = 0.8
TIER1 = 200
TIER2 = 500
GHOST_COLUMNS = [*MASTER_COLUMNS, "total_txn", "SGI_Score", "Identity_Churn", "Bio_Distress", "Enrol_Saturation"]


def is_critical(gap: float = GAP, tier2: int = TIER2) -> Column:
    """Sync gap above ``gap`` and volume above ``tier2``."""
    return (F.col("SGI_Score") > F.lit(gap)) & (F.col("total_txn") > F.lit(tier2))


def is_watchlist(gap: float = GAP, tier1: int = TIER1, tier2: int = TIER2) -> Column:
    """Sync gap above ``gap`` and volume from ``tier1`` to ``tier2``, both included."""
    return (F.col("SGI_Score") > F.lit(gap)) & F.col("total_txn").between(tier1, tier2)


def is_healthy(gap: float = GAP) -> Column:
    """Sync gap at most ``gap`` (exactly 0.8 is healthy), at any volume."""
    return F.col("SGI_Score") <= F.lit(gap)


def is_low_gap(gap: float = GAP, tier1: int = TIER1) -> Column:
    """High gap but under the lowest tier: in no ghost tier at all."""
    return (F.col("SGI_Score") > F.lit(gap)) & (F.col("total_txn") < F.lit(tier1))


def tier(gap: float = GAP, tier1: int = TIER1, tier2: int = TIER2) -> Column:
    """``critical``, ``watchlist``, ``healthy`` or null (high gap, low volume)."""
    return (
        F.when(is_healthy(gap), "healthy")
        .when(is_critical(gap, tier2), "critical")
        .when(is_watchlist(gap, tier1, tier2), "watchlist")
    )


def _largest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("total_txn"), F.asc("pincode"), F.asc("month"))


def critical_ghosts(scored: DataFrame, gap: float = GAP, tier2: int = TIER2) -> DataFrame:
    """Every critical month with the master columns and four scores, largest volume first."""
    return _largest_first(scored.where(is_critical(gap, tier2)).select(*GHOST_COLUMNS))


def watchlist_ghosts(scored: DataFrame, gap: float = GAP, tier1: int = TIER1, tier2: int = TIER2) -> DataFrame:
    """Every watchlist month (volume 200 to 500), largest volume first."""
    return _largest_first(scored.where(is_watchlist(gap, tier1, tier2)).select(*GHOST_COLUMNS))


def healthy_periods(scored: DataFrame, gap: float = GAP) -> DataFrame:
    """Months whose feeds move together, at any volume."""
    return scored.where(is_healthy(gap)).select("pincode", "month", "bio_total", "demo_total", "total_txn", "SGI_Score")


def top_critical(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest critical months; ties by pincode then month so the set is unique."""
    return (
        critical_ghosts(scored)
        .limit(k)
        .select("month", "pincode", "bio_total", "demo_total", "SGI_Score", "total_txn")
    )


def tier_coverage(scored: DataFrame, tier1: int = TIER1, tier2: int = TIER2) -> DataFrame:
    """Percentage of master rows strictly above each volume tier; null without rows."""
    rows = F.count(F.lit(1))
    return scored.agg(
        rows.alias("rows"),
        F.try_divide(F.count_if(F.col("total_txn") > tier1) * 100.0, rows).alias(f"pct_above_{tier1}"),
        F.try_divide(F.count_if(F.col("total_txn") > tier2) * 100.0, rows).alias(f"pct_above_{tier2}"),
    )


def ghost_tier_counts(scored: DataFrame) -> DataFrame:
    """Critical, watchlist and combined counts in one pass."""
    counts = scored.agg(
        F.count_if(is_critical()).alias("critical"), F.count_if(is_watchlist()).alias("watchlist")
    )
    return counts.withColumn("combined", F.col("critical") + F.col("watchlist"))


def sgi_stats(scored: DataFrame, gap: float = GAP) -> DataFrame:
    """Minimum, maximum, mean of the sync gap and rows above the alarm line."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("SGI_Score").alias("min_sgi"),
        F.max("SGI_Score").alias("max_sgi"),
        F.avg("SGI_Score").alias("mean_sgi"),
        F.count_if(F.col("SGI_Score") > gap).alias("rows_above"),
    )


def ghost_month_counts(scored: DataFrame) -> DataFrame:
    """Critical months per postal code (watchlist months do not count)."""
    return scored.where(is_critical()).groupBy("pincode").agg(F.count(F.lit(1)).alias("ghost_months"))


def repeat_offenders(scored: DataFrame, min_months: int = 2) -> DataFrame:
    """Postal codes with at least ``min_months`` critical months, most first."""
    return (
        ghost_month_counts(scored)
        .where(F.col("ghost_months") >= min_months)
        .orderBy(F.desc("ghost_months"), F.asc("pincode"))
    )


def audit_summary(offenders: DataFrame) -> DataFrame:
    """Target count, most ghost months, and targets by months band."""
    g = F.col("ghost_months")
    return offenders.agg(
        F.count(F.lit(1)).alias("targets"),
        F.max(g).cast("long").alias("max_ghost_months"),
        F.count_if(g >= 6).alias("months_6_plus"),
        F.count_if(g == 5).alias("months_5"),
        F.count_if(g == 4).alias("months_4"),
        F.count_if(g.between(2, 3)).alias("months_2_3"),
    )


def sync_scatter(scored: DataFrame) -> DataFrame:
    """Points of the feed-sync chart tagged by tier; high-gap months under 200 are left out."""
    return scored.withColumn("tier", tier()).where(F.col("tier").isNotNull()).select(
        "pincode", "month", "bio_total", "demo_total", "tier"
    )


def monthly_ghost_rates(scored: DataFrame) -> DataFrame:
    """Tier counts per month; critical + watchlist + healthy + low_gap = rows."""
    rows = F.count(F.lit(1))
    return (
        scored.groupBy("month")
        .agg(
            rows.alias("rows"),
            F.count_if(is_critical()).alias("critical"),
            F.count_if(is_watchlist()).alias("watchlist"),
            F.count_if(is_healthy()).alias("healthy"),
            F.count_if(is_low_gap()).alias("low_gap"),
        )
        .withColumn("critical_share", F.col("critical") / F.col("rows"))
        .orderBy("month")
    )


def ghost_streaks(scored: DataFrame) -> DataFrame:
    """First and last critical month and the longest run of consecutive critical months.

    Gaps-and-islands: within a postal code, consecutive critical months share
    ``month_index - row_number``. The window holds one postal code's critical months only,
    bounded by the reporting period.
    """
    crit = scored.where(is_critical()).select("pincode", "month", month_index("month").alias("m"))
    by_pin = Window.partitionBy("pincode").orderBy("m")
    islands = crit.withColumn("island", F.col("m") - F.row_number().over(by_pin))
    runs = islands.groupBy("pincode", "island").agg(
        F.count(F.lit(1)).alias("run"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    return runs.groupBy("pincode").agg(
        F.min("first").alias("first_critical"),
        F.max("last").alias("last_critical"),
        F.sum("run").cast("long").alias("ghost_months"),
        F.max("run").cast("long").alias("longest_run"),
    )


def offender_recurrence(scored: DataFrame, min_months: int = 2) -> DataFrame:
    """For each repeat offender: its critical spells and the gaps in months between them.

    A spell is a run of consecutive critical calendar months (as in ``ghost_streaks``); a gap
    is the number of calendar months between the end of one spell and the start of the
    next. A single long spell means chronic imbalance; many spells with long gaps suggest
    recurring extract failures. Windows hold one postal code's spells only.
    """
    crit = scored.where(is_critical()).select("pincode", month_index("month").alias("m"))
    by_pin = Window.partitionBy("pincode").orderBy("m")
    spells = (
        crit.withColumn("island", F.col("m") - F.row_number().over(by_pin))
        .groupBy("pincode", "island")
        .agg(F.min("m").alias("start"), F.max("m").alias("end"), F.count(F.lit(1)).alias("months"))
    )
    ordered = Window.partitionBy("pincode").orderBy("start")
    gaps = spells.withColumn("gap", F.col("start") - F.lag("end").over(ordered) - 1)
    return (
        gaps.groupBy("pincode")
        .agg(
            F.sum("months").cast("long").alias("ghost_months"),
            F.count(F.lit(1)).alias("spells"),
            F.max("gap").cast("long").alias("longest_gap_months"),
            F.min("gap").cast("long").alias("shortest_gap_months"),
        )
        .where(F.col("ghost_months") >= min_months)
    )


def district_ghost_summary(scored: DataFrame, directory: DataFrame, min_months: int = 2) -> DataFrame:
    """Ghost activity per district: postal codes, months, critical and watchlist months, targets.

    Master rows are first reduced to one row per postal code, so the join with the
    directory (one row per postal code) and the final grouping see postal codes, not months.
    """
    per_pin = scored.groupBy("pincode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_critical()).alias("critical"),
        F.count_if(is_watchlist()).alias("watchlist"),
    )
    located = per_pin.join(directory.select("pincode", "state", "district"), "pincode", "left")
    return (
        located.groupBy("state", "district")
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.sum("rows").cast("long").alias("rows"),
            F.sum("critical").cast("long").alias("critical"),
            F.sum("watchlist").cast("long").alias("watchlist"),
            F.count_if(F.col("critical") >= min_months).alias("targets"),
        )
        .orderBy(F.desc("critical"), F.asc_nulls_last("state"), F.asc_nulls_last("district"))
    )


#: Volume rules compared by `threshold_review`: fixed cutoffs, then quantiles of all volumes.
FIXED_RULES = {"fixed_200": TIER1, "fixed_500": TIER2}
QUANTILE_RULES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}


def threshold_review(scored: DataFrame, gaps: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9), min_months: int = 2) -> DataFrame:
    """Ghost months, postal codes and audit targets under every pair of gap and volume cutoffs.

    All pairs are counted in one pass per postal code. Without master rows, the quantile
    cutoffs are null and all counts 0.
    """
    quantiles = exact_quantiles(scored, "total_txn", list(QUANTILE_RULES.values()))
    cutoffs = {**FIXED_RULES, **dict(zip(QUANTILE_RULES, quantiles, strict=True))}
    pairs = [(gap, rule, None if cut is None else float(cut)) for gap in gaps for rule, cut in cutoffs.items()]
    per_pin = scored.groupBy("pincode").agg(
        *[F.count_if((F.col("SGI_Score") > gap) & (F.col("total_txn") > F.lit(cut).cast("double"))).alias(f"n{i}") for i, (gap, _, cut) in enumerate(pairs)]
    )
    counts = per_pin.agg(
        *[c for i in range(len(pairs)) for c in (F.coalesce(F.sum(f"n{i}"), F.lit(0)), F.count_if(F.col(f"n{i}") > 0), F.count_if(F.col(f"n{i}") >= min_months))]
    ).first()
    rows = [(*pair, *counts[3 * i : 3 * i + 3]) for i, pair in enumerate(pairs)]
    return scored.sparkSession.createDataFrame(
        rows, "sgi_cutoff double, volume_rule string, volume_cutoff double, ghost_months bigint, entities bigint, targets bigint"
    )


def ghost_spell_survival(scored: DataFrame) -> DataFrame:
    """Chance that a ghost spell lasts longer than n months, for every n up to the longest spell.

    A spell is a run of consecutive critical calendar months of one postal code. One that
    reaches the latest month of ``scored`` may still go on; it counts as lasting at least as
    long as it has, and never as ended (Kaplan-Meier). Returns (n, at_risk, ended, survival):
    spells of n months or more, spells that ended after exactly n, and the estimate.
    """
    m = month_index("month")
    last = scored.agg(F.max(m)).first()[0]
    by_pin = Window.partitionBy("pincode").orderBy("m")
    critical = scored.where(is_critical()).select("pincode", m.alias("m"))
    spells = critical.withColumn("island", F.col("m") - F.row_number().over(by_pin)).groupBy("pincode", "island")
    lengths = spells.agg(F.count("*").cast("int").alias("n"), F.max("m").alias("end")).groupBy("n")
    counts = lengths.agg(F.count("*").alias("spells"), F.count_if(F.col("end") != F.lit(last)).alias("ended"))
    # From here on there is one row per length, so at most one per month of the reporting period.
    every = counts.agg(F.max("n").alias("top")).where("top is not null").select(F.explode(F.sequence(F.lit(1), F.col("top"))).alias("n"))
    filled = every.join(counts, "n", "left").fillna(0)
    longer = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = filled.withColumn("at_risk", F.sum("spells").over(longer))
    return table.select("n", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival"))
