"""Segmentation of active postal codes into four behavioural archetypes with MLlib K-Means.

Steps: per-postal-code means of the monthly scores (``entity_profile``) -> postal codes
with mean volume above 200 (``active_entities``) -> five standardised features
(``segment_features``) -> K-Means, best of several starts (``entity_segments``) -> a name
for each cluster from its unscaled mean profile.

Cluster ids from K-Means carry no meaning and change with the seed, so names are derived
from each cluster's mean profile: the highest mean volume is the mega-hub; of the rest,
the highest identity churn is the migration hotspot; of the rest, the highest biometric
distress is the desynchronised hub; the last is the silent node. Clusters are renumbered
to the ids paired with those names.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlens.functions.scores import round_half_even
from feedlens.operators.detection import is_critical, is_watchlist
from feedlens.session import cut_lineage

PROFILE_COLUMNS = ["SGI_Score", "Identity_Churn", "Bio_Distress", "Enrol_Saturation", "total_txn"]
FEATURE_COLUMNS = ["sgi_z", "churn_z", "distress_log_z", "saturation_z", "volume_log_z"]

# Segment ids and names, and the label of postal codes outside the segmentation scope.
SILENT_NODE = (0, "Review: Silent Node")
MEGA_HUB = (1, "STABLE: Mega-Hub")
MIGRATION_HOTSPOT = (2, "PRIORITY: Migration Hotspot")
DESYNC_HUB = (3, "HIGH-RISK: Desynchronized Hub")
LOW_ACTIVITY = "Tier 3: Low Activity"


def entity_profile(scored: DataFrame) -> DataFrame:
    """Unweighted mean of each postal code's monthly scores and volume (master months only)."""
    return scored.groupBy("pincode").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in PROFILE_COLUMNS]
    )


def active_entities(profile: DataFrame, tier1: int = 200) -> DataFrame:
    """Postal codes whose mean monthly volume is strictly above ``tier1``."""
    return profile.where(F.col("total_txn") > tier1).select("pincode", F.col("total_txn").alias("mean_total_txn"))


def _raw_features(active_profile: DataFrame) -> DataFrame:
    return active_profile.select(
        "pincode",
        F.col("SGI_Score").alias("sgi_z"),
        F.col("Identity_Churn").alias("churn_z"),
        F.log1p("Bio_Distress").alias("distress_log_z"),
        F.col("Enrol_Saturation").alias("saturation_z"),
        F.log1p("total_txn").alias("volume_log_z"),
    )


def segment_features(profile: DataFrame, tier1: int = 200) -> DataFrame:
    """Standardised five-feature vector of each active postal code.

    Means and population deviations are taken over the active postal codes only; a
    feature with zero deviation becomes 0 everywhere. Ten scalars reach the driver.
    """
    return _features_and_count(profile, tier1)[0]


def _features_and_count(profile: DataFrame, tier1: int) -> tuple[DataFrame, int]:
    raw = _raw_features(profile.where(F.col("total_txn") > tier1))
    scale = _feature_scale(raw).first()
    return _standardised(raw, scale), scale["n"]


def _feature_scale(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"{c}_mean") for c in FEATURE_COLUMNS],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in FEATURE_COLUMNS],
    )


def _standardised(raw: DataFrame, stats: Row) -> DataFrame:
    cols = []
    for c in FEATURE_COLUMNS:
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return raw.select("pincode", *cols)


def segment_centres(profile: DataFrame, assigned: DataFrame, tier1: int = 200) -> DataFrame:
    """What is needed to place other postal codes in a fitted segmentation.

    One row per segment: its ``Category``, the mean of its members' standardised features, and
    the means and deviations (``*_mean``, ``*_sd``) with which the features were standardised.
    """
    raw = _raw_features(profile.where(F.col("total_txn") > tier1))
    scale = _feature_scale(raw).first()
    features = _standardised(raw, scale)
    centres = features.join(assigned, "pincode").groupBy("Category").agg(*[F.avg(c).alias(c) for c in FEATURE_COLUMNS])
    return centres.withColumns({f"{c}_{part}": F.lit(scale[f"{c}_{part}"]) for c in FEATURE_COLUMNS for part in ("mean", "sd")})


def place_in_segments(profile: DataFrame, centres: DataFrame, tier1: int = 200) -> DataFrame:
    """(pincode, Category): the segment of ``segment_centres`` nearest to each active postal code."""
    known = centres.collect()
    features = _standardised(_raw_features(profile.where(F.col("total_txn") > tier1)), known[0])

    def distance(centre: Row):
        return sum(((F.col(c) - F.lit(centre[c])) ** 2 for c in FEATURE_COLUMNS), F.lit(0.0))

    nearest = F.array_min(F.array(*[F.struct(distance(k).alias("distance"), F.lit(k["Category"]).alias("Category")) for k in known]))
    return features.select("pincode", nearest["Category"].alias("Category"))


@dataclass(frozen=True)
class Segmentation:
    """Assignment of active postal codes to named clusters, and the fit that produced it."""

    assigned: DataFrame  # pincode, Cluster, Category
    cost: float
    seed: int


def fit_kmeans(features: DataFrame, k: int = 4, seed: int = 42, starts: int = 10, max_iter: int = 300,
               n: int | None = None, partitions: int = 8) -> tuple[DataFrame, float, int]:
    """Best of ``starts`` MLlib K-Means fits (seeds ``seed``, ``seed + 1``, ...) by training cost.

    Points are hash-partitioned and sorted by key first, so the initialisation - which
    samples per partition - repeats from run to run on the same data. For the same reason
    ``partitions`` does not follow the number of points. Warns when the best fit was still
    moving after ``max_iter`` iterations.
    """
    n = features.count() if n is None else n
    if n < k:
        raise ValueError(f"segmentation needs at least {k} active postal codes, found {n}")
    points = _points(features, partitions)
    points.count()
    model, cost, s = _best_fit(points, k, seed, starts, max_iter)
    assigned = cut_lineage(model.transform(points).select("pincode", "raw_cluster"))
    points.unpersist()
    return assigned, cost, s


def _points(features: DataFrame, partitions: int) -> DataFrame:
    return (
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
        .transform(features.repartition(partitions, "pincode").sortWithinPartitions("pincode"))
        .select("pincode", "features")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _best_fit(points: DataFrame, k: int, seed: int, starts: int, max_iter: int) -> tuple[KMeansModel, float, int]:
    def fit(s: int):
        model = KMeans(k=k, seed=s, maxIter=max_iter, featuresCol="features", predictionCol="raw_cluster").fit(points)
        return model, model.summary.trainingCost, s

    # The starts are independent Spark jobs; submitting them from several threads lets the
    # scheduler run them side by side. The lowest cost wins, the smaller seed on a tie.
    with ThreadPoolExecutor(max_workers=min(starts, 10)) as pool:
        fits = list(pool.map(fit, range(seed, seed + starts)))
    model, cost, s = min(fits, key=lambda f: (f[1], f[2]))
    if model.summary.numIter >= max_iter:
        warnings.warn(f"K-Means did not converge within {max_iter} iterations", stacklevel=3)
    return model, cost, s


def _fill_empty(assigned: DataFrame, centres: list, k: int) -> DataFrame:
    """Give each cluster without members the point that lies farthest from its own centre.

    ``assigned`` has pincode, features and raw_cluster. Needed where some points are equal, since
    K-Means may then find fewer than ``k`` clusters.
    """
    used = {row["raw_cluster"] for row in assigned.select("raw_cluster").distinct().collect()}
    moved: list[int] = []
    for _ in range(k - len(used)):
        own = F.element_at(F.array(*[F.array(*map(F.lit, map(float, centre))) for centre in centres]), F.col("raw_cluster") + 1)
        gaps = F.zip_with(vector_to_array("features"), own, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x)
        far = assigned.where(~F.col("pincode").isin(moved)).orderBy(distance.desc(), "pincode").first()
        moved.append(far["pincode"])
    free = sorted(set(range(k)) - used)
    cluster = F.col("raw_cluster")
    for pincode, empty in zip(moved, free, strict=True):
        cluster = F.when(F.col("pincode") == pincode, empty).otherwise(cluster)
    return assigned.withColumn("raw_cluster", cluster)


def segment_count_review(profile: DataFrame, path: str, counts: Sequence[int] = range(2, 9), seed: int = 42, starts: int = 10,
                         max_iter: int = 300, tier1: int = 200, per_partition: int = 50_000) -> DataFrame:
    """How well separated the segments are for each number of segments in ``counts``.

    Writes each active postal code's cluster to ``path``, one folder ``k=...`` per number, and
    takes all figures from what was written. ``silhouette`` is the mean over all points of how much
    nearer, in squared distance, a point is to its own cluster than to the next one. Numbers of
    segments that are not below the number of distinct points are left out. ``best`` marks the
    largest silhouette, the smallest number on ties.
    """
    spark = profile.sparkSession
    features = cut_lineage(segment_features(profile, tier1))
    distinct = features.select(FEATURE_COLUMNS).distinct().count()
    # Seventy fits of many short jobs each: no more tasks than the points need.
    points = _points(features, ceil(features.count() / per_partition) or 1)
    judge = ClusteringEvaluator(featuresCol="features", predictionCol="raw_cluster")
    rows = []
    for k in (k for k in counts if k < distinct):
        model, _, _ = _best_fit(points, k, seed, starts, max_iter)
        found = _fill_empty(model.transform(points), model.clusterCenters(), k)
        found.select("pincode", "raw_cluster").write.parquet(f"{path}/k={k}")
        written = points.join(spark.read.parquet(f"{path}/k={k}"), "pincode")
        smallest = written.groupBy("raw_cluster").count().agg(F.min("count")).first()[0]
        rows.append((k, judge.evaluate(written), smallest))
    points.unpersist()
    best = max(rows, key=lambda row: (row[1], -row[0]), default=(None,))[0]
    return spark.createDataFrame([(*row, row[0] == best) for row in rows], "k int, silhouette double, smallest_segment bigint, best boolean")


def name_clusters(means: list[dict]) -> dict[int, tuple[int, str]]:
    """Map raw cluster ids to (Cluster, Category) from each cluster's mean profile."""
    remaining = list(means)
    out: dict[int, tuple[int, str]] = {}
    for key, label in (("total_txn", MEGA_HUB), ("Identity_Churn", MIGRATION_HOTSPOT), ("Bio_Distress", DESYNC_HUB)):
        if not remaining:
            break
        pick = max(remaining, key=lambda m: (m[key], -m["raw_cluster"]))
        out[pick["raw_cluster"]] = label
        remaining.remove(pick)
    for m in remaining:
        out[m["raw_cluster"]] = SILENT_NODE
    return out


def entity_segments(profile: DataFrame, k: int = 4, seed: int = 42, starts: int = 10, tier1: int = 200,
                    namer=None) -> Segmentation:
    """Segment active postal codes into ``k`` named archetypes.

    ``namer`` maps the clusters' mean profiles (one dict per cluster, with ``raw_cluster``) to
    ``{raw_cluster: (Cluster, Category)}``; the default rule (``name_clusters``) is defined
    for ``k = 4`` only, so another ``k`` needs a ``namer``. Only ``k`` rows of cluster means
    reach the driver; the names are applied with a literal ``k``-entry map.
    """
    if k != 4 and namer is None:
        raise ValueError("cluster names are defined for k = 4; pass a namer for another k")
    features, n = _features_and_count(profile, tier1)
    assigned_raw, cost, best_seed = fit_kmeans(features, k, seed, starts, n=n)
    means = (
        assigned_raw.join(profile, "pincode")
        .groupBy("raw_cluster")
        .agg(*[F.avg(c).alias(c) for c in PROFILE_COLUMNS])
        .collect()
    )
    names = (namer or name_clusters)([m.asDict() for m in means])
    cluster_map = F.create_map(*[x for raw, (cid, _) in names.items() for x in (F.lit(raw), F.lit(cid))])
    label_map = F.create_map(*[x for raw, (_, lab) in names.items() for x in (F.lit(raw), F.lit(lab))])
    assigned = assigned_raw.select(
        "pincode",
        cluster_map[F.col("raw_cluster")].cast("int").alias("Cluster"),
        label_map[F.col("raw_cluster")].alias("Category"),
    )
    return Segmentation(assigned, cost, best_seed)


def cluster_summary(assigned: DataFrame, profile: DataFrame) -> DataFrame:
    """Members and mean unscaled profile of each cluster, rounded half to even to 3 places."""
    return (
        assigned.join(profile, "pincode")
        .groupBy("Cluster", "Category")
        .agg(F.count(F.lit(1)).alias("entities"), *[F.avg(c).alias(c) for c in PROFILE_COLUMNS])
        .select("Cluster", "Category", "entities", *[round_half_even(F.col(c), 3).alias(c) for c in PROFILE_COLUMNS])
        .orderBy("Cluster")
    )


def labelled_periods(scored: DataFrame, assigned: DataFrame) -> DataFrame:
    """Each master row with its postal code's segment; unsegmented codes are low activity.

    The segment table has one row per active postal code; Spark broadcasts it only when
    its measured size is under the broadcast threshold, and shuffles both sides otherwise.
    """
    return scored.join(assigned, "pincode", "left").select(
        "pincode",
        "month",
        "bio_total",
        "demo_total",
        "total_txn",
        "Cluster",
        F.coalesce(F.col("Category"), F.lit(LOW_ACTIVITY)).alias("Category"),
        *[c for c in ("SGI_Score",) if c in scored.columns],
    )


def category_counts(labelled: DataFrame) -> DataFrame:
    """Master rows (months, not postal codes) per segment label, largest first."""
    return (
        labelled.groupBy("Category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("Category"))
    )


def segmented_periods(labelled: DataFrame) -> DataFrame:
    """Master rows of segmented postal codes, the points of the segment chart."""
    return labelled.where(F.col("Category") != LOW_ACTIVITY).select(
        "pincode", "month", "bio_total", "demo_total", "Category"
    )


def category_ghost_counts(labelled: DataFrame, offenders: DataFrame) -> DataFrame:
    """Per segment label: postal codes, months, critical and watchlist months, audit targets."""
    per_pin = labelled.groupBy("pincode", "Category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_critical()).alias("critical"),
        F.count_if(is_watchlist()).alias("watchlist"),
    )
    flagged = per_pin.join(offenders.select("pincode", F.lit(True).alias("is_target")), "pincode", "left")
    return flagged.groupBy("Category").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("critical").cast("long").alias("critical"),
        F.sum("watchlist").cast("long").alias("watchlist"),
        F.count_if(F.coalesce(F.col("is_target"), F.lit(False))).alias("targets"),
    ).orderBy("Category")
