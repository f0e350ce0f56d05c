"""The tables behind the report charts: trends, rank curve, histograms and density curves.

Each operator returns a small result table computed by distributed aggregation:

* the monthly trend is a ``groupBy('month')``;
* the volume rank curve ranks distinct volumes only, in value ranges (no single-partition
  window over the whole table);
* histograms use ``min``/``max`` (two scalars), a bin expression and a left join from the
  fixed bin list so empty bins appear;
* density curves weight each distinct value by its count, expand it into its kernel
  values at the 200 grid points (a fixed-size array per value, linear in the data) and
  sum by grid point with map-side partial sums - no join pairs rows with the grid.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.scores import round_half_even
from feedlens.session import cut_lineage

SEASON_START = "2025-09"
SEASON_END = "2025-11"


def monthly_trend(scored: DataFrame) -> DataFrame:
    """Per month: summed child biometric updates and summed total volume, in month order."""
    return (
        scored.groupBy("month")
        .agg(
            F.sum("bio_child").cast("long").alias("child_bio_updates"),
            F.sum("total_txn").cast("long").alias("total_txn"),
        )
        .orderBy("month")
    )


def district_month_trend(scored: DataFrame, directory: DataFrame) -> DataFrame:
    """Per district and month: postal codes reporting, child biometric updates, all transactions.

    The directory has one row per postal code; Spark broadcasts it only when its measured
    size is under the broadcast threshold.
    """
    located = scored.join(directory.select("pincode", "state", "district"), "pincode", "left")
    return (
        located.groupBy("state", "district", "month")
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.sum("bio_child").cast("long").alias("child_bio_updates"),
            F.sum("total_txn").cast("long").alias("total_txn"),
        )
        .orderBy(F.asc_nulls_last("state"), F.asc_nulls_last("district"), "month")
    )


def peak_trough(trend: DataFrame) -> DataFrame:
    """Months with the most and the fewest child biometric updates; the earliest wins a tie."""
    v = F.col("child_bio_updates")
    return trend.agg(
        F.min_by("month", F.struct((-v).alias("k"), F.col("month"))).alias("peak_month"),
        F.max(v).alias("peak_value"),
        F.min_by("month", F.struct(v.alias("k"), F.col("month"))).alias("trough_month"),
        F.min(v).alias("trough_value"),
    )


def seasonal_trend(trend: DataFrame, start: str = SEASON_START, end: str = SEASON_END) -> DataFrame:
    """The monthly trend with the school-admission season marked (months as ``yyyy-MM``)."""
    return trend.withColumn("in_season", F.col("month").between(start, end)).orderBy("month")


def volume_rank_curve(scored: DataFrame, column: str = "total_txn", ranges: int = 256,
                      max_per_range: int = 1_000_000) -> DataFrame:
    """Each distinct volume with how many rows hold it and the 0-based ranks it occupies.

    Distinct volumes are cut into value ranges at approximate quantiles - at least
    ``ranges``, and more when needed to keep about ``max_per_range`` distinct values per
    range - and one count per range reaches the driver to fix each range's rank offset.
    Ranks inside a range come from a window partitioned by range, so no task ranks more
    than a bounded number of values.
    """
    counts = cut_lineage(scored.groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    distinct = counts.count()
    ranges = max(ranges, -(-distinct // max_per_range))
    bounds = counts.agg(
        F.percentile_approx(column, [i / ranges for i in range(1, ranges)], 10 * ranges).alias("b")
    ).first()["b"]
    splits = [-math.inf, *sorted(set(float(b) for b in (bounds or []))), math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    with_range = Bucketizer(splits=splits, inputCol="v", outputCol="range").transform(
        counts.withColumn("v", F.col(column).cast("double"))
    )
    sizes = sorted(
        (r["range"], r["n"]) for r in with_range.groupBy("range").agg(F.sum("rows").alias("n")).collect()
    )
    offsets, running = [], 0
    for rng, n in sizes:
        offsets.extend([F.lit(rng), F.lit(running)])
        running += n
    offset_of = F.create_map(*(offsets or [F.lit(0.0), F.lit(0)]))
    order = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = with_range.withColumn("last_rank", offset_of[F.col("range")] + F.sum("rows").over(order) - 1)
    return ranked.select(
        F.col(column).cast("long").alias(column),
        F.col("rows").cast("long").alias("rows"),
        (F.col("last_rank") - F.col("rows") + 1).cast("long").alias("first_rank"),
        F.col("last_rank").cast("long").alias("last_rank"),
    ).orderBy(column)


def churn_frequency(entities: DataFrame) -> DataFrame:
    """Postal codes per ``top10_frac`` rounded half to even to 2 places."""
    return (
        entities.groupBy(round_half_even(F.col("top10_frac"), 2).alias("frac_round"))
        .agg(F.count(F.lit(1)).alias("num_pins"))
        .orderBy("frac_round")
    )


def distress_scatter(entities: DataFrame, share_boundary: float | None, ratio_boundary: float = 1.0) -> DataFrame:
    """Per postal code: biometric-only share against median capped ratio, with both boundaries."""
    share = F.lit(share_boundary).cast("double")
    return entities.select(
        "pincode",
        "biometric_only_frac",
        "median_BDR",
        "high_BDR",
        "high_bio_only",
        F.coalesce(
            (F.col("median_BDR") > F.lit(ratio_boundary)) & (F.col("biometric_only_frac") >= share), F.lit(False)
        ).alias("in_fixed_zone"),
        F.lit(float(ratio_boundary)).alias("ratio_boundary"),
        share.alias("share_boundary"),
    )


def value_stats(values: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Count, min, max and sample deviation of several columns in one pass (a few scalars)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.stddev_samp(x).alias(f"s{i}")]
    row = values.agg(*aggs).first()
    return {c: {"n": row[f"n{i}"], "lo": row[f"lo{i}"], "hi": row[f"hi{i}"], "s": row[f"s{i}"]}
            for i, c in enumerate(columns)}


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int = 15, stats: dict | None = None) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin includes the maximum; empty bins kept.

    A constant column is widened by 0.5 on each side. A value's bin is first estimated as
    ``floor((x - lo) / w)`` and then corrected against the bin edges ``lo + i w`` so the
    membership rule ``[lo + i w, lo + (i + 1) w)`` holds exactly.
    """
    ext = stats or value_stats(values, [column])[column]
    lo, hi = ext["lo"], ext["hi"]
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select(
            "bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
            F.lit(0).cast("long").alias("entities"),
        )
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    x = F.col(column)
    est = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1)).cast("int")

    def edge(i):
        return F.lit(lo) + i.cast("double") * F.lit(w)

    lowered = F.when(x < edge(est), est - 1).otherwise(est)
    fixed = F.when((x >= edge(lowered + 1)) & (lowered < bins - 1), lowered + 1).otherwise(lowered)
    counts = values.where(x.isNotNull()).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("entities"))
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("bin_lo"),
            (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("bin_hi"),
            F.coalesce(F.col("entities"), F.lit(0)).cast("long").alias("entities"),
        )
        .orderBy("bin")
    )


def density_curve(spark: SparkSession, values: DataFrame, column: str, points: int = 200, bins: int = 15,
                  stats: dict | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, and its histogram scale.

    Bandwidth ``h = s n^(-1/5)`` with ``s`` the sample deviation. ``count_scale`` puts the
    curve on the count axis of a ``bins``-bar histogram. No rows when n < 2 or s = 0.
    """
    x = F.col(column)
    stats = stats or value_stats(values, [column])[column]
    schema = "point int, x double, density double, count_scale double"
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    if not n or n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = [lo + j * step for j in range(points - 1)] + [hi]
    norm = n * h * math.sqrt(2 * math.pi)
    scale = n * (hi - lo) / bins
    grid_lit = F.array(*[F.lit(g) for g in grid])
    # Equal values share one kernel: weight each distinct value by how often it occurs.
    weighted = values.where(x.isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("w"))
    kernels = weighted.select(
        F.posexplode(
            F.transform(grid_lit, lambda g: F.exp(-F.pow((g - F.col("x")) / F.lit(h), 2) / 2) * F.col("w"))
        ).alias("point", "k")
    )
    sums = kernels.groupBy("point").agg(F.sum("k").alias("kernel_sum"))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        F.element_at(grid_lit, F.col("point") + 1).alias("x"),
        (F.col("kernel_sum") / F.lit(norm)).alias("density"),
        (F.col("kernel_sum") / F.lit(norm) * F.lit(scale)).alias("count_scale"),
    ).orderBy("point")


def region_rollup(scored: DataFrame, directory: DataFrame) -> DataFrame:
    """The monthly trend of the whole country, each state, each district and each postal code.

    ``directory`` names each postal code's state and district (``quality.pincode_directory``);
    names are returned in lower case. All levels come from one aggregation, so their figures
    add up. Postal codes without names form a region of their own with null names; ``level``
    tells it from the rows of coarser levels.
    """
    places = directory.select("pincode", F.lower("state").alias("state"), F.lower("district").alias("district"))
    rows = scored.join(places, "pincode", "left")
    month, state, district, pincode = (F.col(c) for c in ("month", "state", "district", "pincode"))
    levels = [[month], [month, state], [month, state, district], [month, state, district, pincode]]
    totals = rows.groupingSets(levels, month, state, district, pincode).agg(
        # The bits of the grouping id say which of state, district and postal code are summed over.
        F.grouping_id(month, state, district, pincode).alias("summed"),
        F.count("*").alias("pincodes"),
        F.sum("bio_child").alias("child_bio_updates"),
        F.sum("total_txn").alias("total_txn"),
    )
    level = F.element_at(F.create_map(*(F.lit(x) for pair in {7: "all", 3: "state", 1: "district", 0: "pincode"}.items() for x in pair)), F.col("summed").cast("int"))
    return totals.select(level.alias("level"), "state", "district", "pincode", "month", "pincodes", "child_bio_updates", "total_txn")
