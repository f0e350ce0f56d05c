"""Exact whole-table quantiles with linear interpolation, computed without a single-task merge.

The profile flags compare each row or postal code with a quantile of the whole table:
``h = q (n - 1)``, ``value = v[floor h] + (h - floor h) (v[ceil h] - v[floor h])`` over the
sorted values. Spark's ``percentile`` gives that value but merges every distinct value of
the column in one task, which does not survive a table of billions of distinct ratios.

``exact_quantiles`` finds the same values by distributed selection:

1. group the column by value (a shuffle with map-side combine; ties collapse to one row)
   and count rows and distinct values;
2. a column with few distinct values (at most ``SINGLE_TASK_LIMIT``, a checked bound) is
   ranked whole with a running count in one task;
3. otherwise its distinct values are cut into ``buckets`` ranges at approximate quantiles,
   rows and distinct values are counted per range (one small row per range reaches the
   driver), and only the ranges holding a wanted rank are kept; a kept range still above
   the limit is cut again, so every ranking task stays within the limit at any scale;
4. values are ranked inside the kept ranges with a window partitioned by range.

Every step is a built-in aggregate or window; only range bounds and counts, and the
handful of selected values, reach the driver. The result is exact for any data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
# Columns with at most this many distinct values are ranked whole inside one task.
SINGLE_TASK_LIMIT = 1_000_000


def interpolate(lower: float, upper: float, fraction: float) -> float:
    """``lower + fraction (upper - lower)``, the linear rule between two neighbouring ranks."""
    if fraction == 0.0 or lower == upper:
        return lower
    return lower + fraction * (upper - lower)


def _ranks_for(prob: float, n: int) -> tuple[int, int, float]:
    h = prob * (n - 1)
    lo = math.floor(h)
    return lo, math.ceil(h), h - lo


@dataclass
class _Segment:
    """A value range [lo, hi) of one column, with the rank of its first value and its size."""

    col: int
    lo: float
    hi: float
    offset: int
    distinct: int
    ranks: list[int]
    bounds: list[float] | None = None

    def contains(self):
        cond = F.col("c") == self.col
        if self.lo != -math.inf:
            cond = cond & (F.col("v") >= F.lit(self.lo))
        if self.hi != math.inf:
            cond = cond & (F.col("v") < F.lit(self.hi))
        return cond


def _segment_ids(segments: list[_Segment]):
    """Column holding the index of the segment a (c, v) row falls in, or null."""
    expr = None
    for i, seg in enumerate(segments):
        expr = F.when(seg.contains(), F.lit(i)) if expr is None else expr.when(seg.contains(), F.lit(i))
    return expr


def exact_quantiles_many(
    df: DataFrame, wanted: dict[str, Sequence[float]], buckets: int = DEFAULT_BUCKETS,
    single_task_limit: int = SINGLE_TASK_LIMIT,
) -> dict[str, list[float | None]]:
    """Exact linear-interpolation quantiles of several columns of ``df``.

    ``wanted`` maps a column name to its probabilities. Nulls are skipped per column; a
    column with no value gives None for each of its probabilities.

    All columns share every pass. A value range is ranked inside one task only when it holds
    at most ``single_task_limit`` distinct values (a checked bound); a larger range is cut
    into ``buckets`` sub-ranges at approximate quantiles, sized, and only the sub-ranges
    holding a wanted rank are kept - repeatedly, until each is small enough.
    """
    names = list(wanted)
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("c"), F.col(n).cast("double").alias("v")) for i, n in enumerate(names)])
        ).alias("x")
    ).select("x.c", "x.v").where(F.col("v").isNotNull())
    distinct = stacked.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    grid = [i / buckets for i in range(1, buckets)]
    try:
        heads = {
            r["c"]: r
            for r in distinct.groupBy("c")
            .agg(
                F.sum("n").alias("rows"),
                F.count(F.lit(1)).alias("distinct"),
                F.percentile_approx("v", grid, 10 * buckets).alias("bounds"),
            )
            .collect()
        }
        present = [i for i in range(len(names)) if i in heads and heads[i]["rows"]]
        result: dict[str, list[float | None]] = {n: [None for _ in wanted[n]] for n in names}
        plans = {i: [_ranks_for(p, heads[i]["rows"]) for p in wanted[names[i]]] for i in present}
        pending = [
            _Segment(i, -math.inf, math.inf, 0, heads[i]["distinct"],
                     sorted({r for lo, hi, _ in plans[i] for r in (lo, hi)}), list(heads[i]["bounds"]))
            for i in present
        ]
        direct: list[_Segment] = []
        while pending:
            direct += [seg for seg in pending if seg.distinct <= single_task_limit]
            pending = _refine([seg for seg in pending if seg.distinct > single_task_limit], distinct, buckets, direct)
        hits = _rank_hits(distinct, direct) if direct else []

        def value_at(i: int, rank: int) -> float:
            for h in hits:
                if h["c"] == i and h["first_rank"] <= rank <= h["last_rank"]:
                    return h["v"]
            raise AssertionError(f"no value at rank {rank} of {names[i]}")

        for i in present:
            result[names[i]] = [interpolate(value_at(i, lo), value_at(i, hi), frac) for lo, hi, frac in plans[i]]
        return result
    finally:
        distinct.unpersist()


def _refine(big: list[_Segment], distinct: DataFrame, buckets: int, direct: list[_Segment]) -> list[_Segment]:
    """Cut each large segment at approximate quantiles and keep the parts holding wanted ranks.

    One job draws bounds (unless known), one job sizes the parts. A part that did not get
    smaller than its parent is ranked whole (``direct``) so the loop always ends.
    """
    if not big:
        return []
    tagged = distinct.withColumn("seg", _segment_ids(big)).where(F.col("seg").isNotNull())
    need = [i for i, seg in enumerate(big) if seg.bounds is None]
    if need:
        grid = [i / buckets for i in range(1, buckets)]
        drawn = (
            tagged.where(F.col("seg").isin(need))
            .groupBy("seg")
            .agg(F.percentile_approx("v", grid, 10 * buckets).alias("bounds"))
            .collect()
        )
        for r in drawn:
            big[r["seg"]].bounds = list(r["bounds"])
    parts = []
    for i, seg in enumerate(big):
        splits = [-math.inf, *sorted(set(seg.bounds or [])), math.inf]
        if len(splits) < 3:
            splits = [-math.inf, 0.0, math.inf]
        parts.append(
            Bucketizer(splits=splits, inputCol="v", outputCol="bucket").transform(tagged.where(F.col("seg") == i))
        )
        seg.bounds = splits
    bucketed = parts[0]
    for p in parts[1:]:
        bucketed = bucketed.unionByName(p)
    sizes = bucketed.groupBy("seg", "bucket").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct")).collect()
    by_seg: dict[int, list] = {}
    for r in sizes:
        by_seg.setdefault(r["seg"], []).append((r["bucket"], r["rows"], r["distinct"]))
    children = []
    for i, seg in enumerate(big):
        offset = seg.offset
        for bucket, rows, count in sorted(by_seg.get(i, [])):
            b = int(bucket)
            lo, hi = max(seg.lo, seg.bounds[b]), min(seg.hi, seg.bounds[b + 1])
            inside = [r for r in seg.ranks if offset <= r < offset + rows]
            if inside:
                child = _Segment(seg.col, lo, hi, offset, count, inside)
                (direct if count >= seg.distinct else children).append(child)
            offset += rows
    return children


def _rank_hits(distinct: DataFrame, segments: list[_Segment]) -> list:
    """Rows (c, v, first_rank, last_rank) holding a wanted rank, ranked within each segment.

    A running count ordered by value inside each segment, shifted by the segment's offset,
    gives each distinct value its rank range; only a few literals enter the plan.
    """
    offset_of = F.create_map(*[x for i, seg in enumerate(segments) for x in (F.lit(i), F.lit(seg.offset))])
    ranks_of = F.create_map(
        *[x for i, seg in enumerate(segments) for x in (F.lit(i), F.array(*[F.lit(r) for r in seg.ranks]))]
    )
    order = Window.partitionBy("seg").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        distinct.withColumn("seg", _segment_ids(segments))
        .where(F.col("seg").isNotNull())
        .withColumn("last_rank", offset_of[F.col("seg")] + F.sum("n").over(order) - 1)
        .withColumn("first_rank", F.col("last_rank") - F.col("n") + 1)
    )
    return ranked.where(
        F.exists(ranks_of[F.col("seg")], lambda r: (r >= F.col("first_rank")) & (r <= F.col("last_rank")))
    ).select("c", "v", "first_rank", "last_rank").collect()


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], buckets: int = DEFAULT_BUCKETS
) -> list[float | None]:
    """Exact linear-interpolation quantiles of the non-null values of ``column``.

    Returns one Python float per probability, or None for every probability when the column
    has no non-null value.
    """
    return exact_quantiles_many(df, {column: list(probs)}, buckets)[column]


def exact_quantile(df: DataFrame, column: str, prob: float, buckets: int = DEFAULT_BUCKETS) -> float | None:
    """One exact linear-interpolation quantile; see ``exact_quantiles``."""
    return exact_quantiles(df, column, [prob], buckets)[0]


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """Quantiles of ``column`` from Spark's mergeable sketch, within ``relative_error`` of rank.

    Each returned value is one of the column's values whose rank is within
    ``relative_error * n`` of ``q * n``. One pass, no shuffle of the values: each task
    keeps a bounded summary and only summaries are merged.
    """
    accuracy = int(math.ceil(1.0 / relative_error)) * 10
    probs = [float(p) for p in probs]
    est = df.agg(F.percentile_approx(column, probs, accuracy).alias("est"))
    prob_array = F.array(*[F.lit(p) for p in probs])
    return est.select(F.posexplode("est").alias("pos", column)).select(
        F.element_at(prob_array, F.col("pos") + 1).alias("q"), column
    )
