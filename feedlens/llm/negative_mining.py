"""Hard negatives by search in a multiway hyperplane tree.

Vectors are padded to one length, so that a range of inner products with an anchor is a range of
distances: a ring around it. A node of the tree has some split points; each vector belongs to the
subtree of the nearest. For every split point the node knows how near and how far the vectors of
each subtree are. A subtree is left out when, seen from any split point, its distances cannot
meet the ring. Leaves are compared exactly.

The top node is planned by Spark: its split points are drawn from the vectors, its distance ranges
are aggregated over all of them, and each anchor is sent only to the subtrees that remain. A task
builds the lower nodes for one block of a subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.vectors import as_matrix, distances, exact_products, padding

TOP_SPLITS, SPLITS, LEAF_ROWS = 32, 12, 256
#: Vector components in the block of data, and ring searches, that one task holds.
TASK_VALUES, TASK_RINGS = 1 << 20, 4096
#: Distances are rounded, so rings get this relative allowance.
SLACK = 1e-6
LEAST, MOST = -(1 << 62), 1 << 62

_RING = "anchor_id long, positive_id long, v array<long>, label long, low long, high long"
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


class Node(NamedTuple):
    """Split points with the nearest and farthest member of each subtree, or the rows of a leaf."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    children: list[np.ndarray | Node]


def meets(rings: np.ndarray, to_points: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Whether ring r can hold members of subtree j.

    `rings` has the inner and outer radius of each ring, `to_points` the distance of its centre to
    each split point, `near` and `far` the distances of split point i to the members of subtree j.
    """
    inner, outer = rings[:, 0, None], rings[:, 1, None]
    possible = np.ones((len(rings), near.shape[1]), bool)
    for i in range(near.shape[0]):
        here = to_points[:, i, None]
        possible &= (here - far[i] <= outer) & (near[i] - here <= outer) & (here + far[i] >= inner)
    return possible


def grow(padded: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> np.ndarray | Node:
    """Tree over the given rows; rows that no split point tells apart stay in one leaf."""
    if len(rows) <= LEAF_ROWS:
        return rows
    points = padded[rng.choice(rows, SPLITS, replace=False)]
    away = distances(padded[rows], points)
    owner = away.argmin(axis=1)
    used = np.unique(owner)
    if len(used) == 1:
        return rows
    near = np.stack([away[owner == j].min(axis=0) for j in used], axis=1)
    far = np.stack([away[owner == j].max(axis=0) for j in used], axis=1)
    return Node(points, near, far, [grow(padded, rows[owner == j], rng) for j in used])


class RingSearch:
    """The best `k` rows for each of many rings, found together in one walk through a tree."""

    def __init__(self, rings: pa.Table, data: pa.Table, width: int, top: float, k: int, same_label: bool):
        self.centres, self.own = as_matrix(rings["v"], width), rings["anchor_id"].to_numpy()
        self.low, self.high, self.label = (rings[c].to_numpy().copy() for c in ("low", "high", "label"))
        # In order of ids, a stable sort by score leaves ties with the smaller id.
        data = data.sort_by("vec_id")
        self.rows, self.ids, self.labels = as_matrix(data["v"], width), data["vec_id"].to_numpy(), data["label"].to_numpy()
        self.k, self.same, self.top = k, same_label, top
        self.squares = (self.centres.astype(float) ** 2).sum(axis=1)
        self.scores = np.full((len(rings), k), LEAST)
        self.found = np.full((len(rings), k), len(data))
        padded = np.hstack([self.rows.astype(float), padding(self.rows, top)])
        self.visit(grow(padded, np.arange(len(data)), np.random.default_rng(7)), np.arange(len(rings)))

    def visit(self, node: np.ndarray | Node, active: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for first in range(0, len(node), LEAF_ROWS):
                self.scan(node[first : first + LEAF_ROWS], active)
            return
        centres = np.hstack([self.centres[active].astype(float), np.zeros((len(active), 1))])
        to_points = distances(centres, node.points)
        for j, child in enumerate(node.children):
            rings = ring_radii(self.squares[active], self.low[active], self.high[active], self.top)
            possible = meets(rings, to_points, node.near[:, j, None], node.far[:, j, None])[:, 0]
            if possible.any():
                self.visit(child, active[possible])

    def scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = exact_products(self.centres[active], self.rows[rows])
        fits = (scores >= self.low[active, None]) & (scores <= self.high[active, None]) & (self.own[active, None] != self.ids[rows])
        fits &= (self.label[active, None] == self.labels[rows]) == self.same
        some = fits.any(axis=1)
        active, scores = active[some], np.where(fits[some], scores[some], LEAST)
        scores = np.hstack([self.scores[active], scores])
        found = np.hstack([self.found[active], np.broadcast_to(rows, (len(active), len(rows)))])
        best = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[active] = np.take_along_axis(scores, best, axis=1)
        self.found[active] = np.take_along_axis(found, best, axis=1)
        # Whatever scores less than the k-th best so far is of no more use; the ring shrinks.
        self.low[active] = np.maximum(self.low[active], self.scores[active, -1])


def ring_radii(squares: np.ndarray, low: np.ndarray, high: np.ndarray, top: float) -> np.ndarray:
    """Inner and outer radius of the ring around each anchor that holds the products from low to high."""
    radii = np.sqrt(np.maximum(squares[:, None] + top - 2 * np.stack([high, low], axis=1).astype(float), 0))
    allowance = SLACK * np.sqrt(squares + top)[:, None] + SLACK
    return radii + allowance * np.array([-1, 1])


class _Search:
    """Ring search over all vectors: the top node of the tree, and its subtrees as a written table."""

    def __init__(self, vectors: DataFrame):
        self.width, self.top = vectors.agg(F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()
        width, top = self.width, self.top
        drawn = vectors.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TOP_SPLITS).toArrow()
        points = np.unique(as_matrix(drawn["v"], width), axis=0)
        self.points = points = np.hstack([points.astype(float), padding(points, top)])

        def away(column: pa.Array) -> np.ndarray:
            rows = as_matrix(column, width)
            return distances(np.hstack([rows.astype(float), padding(rows, top)]), points)

        def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away(batch.column(2)).argmin(axis=1), pa.int32())], ["vec_id", "label", "v", "subtree"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far, owner = away(batch.column(0)), batch.column(1).to_numpy()
                for j in np.unique(owner).tolist():
                    own = far[owner == j]
                    columns = [np.full(len(points), j, np.int32), np.arange(len(points), dtype=np.int32), own.min(axis=0), own.max(axis=0)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["subtree", "point", "near", "far"])

        self.data = stored(vectors.select("vec_id", "label", "v").mapInArrow(owned, "vec_id long, label long, v array<long>, subtree int"), "subtrees")
        self.near, self.far = np.full((2, len(points), len(points)), np.inf)
        spans = self.data.select("v", "subtree").mapInArrow(ranges, "subtree int, point int, near double, far double")
        for row in spans.groupBy("subtree", "point").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
            self.near[row.point, row.subtree], self.far[row.point, row.subtree] = row.near, row.far
        sizes = self.data.groupBy("subtree").agg(F.count("*").alias("rows"))
        self.blocks = stored(sizes.select("subtree", F.ceil(F.col("rows") * width / TASK_VALUES).cast("int").alias("blocks")), "blocks")

    def _sent(self, rings: DataFrame, home: bool) -> DataFrame:
        """Rings with each subtree they have to visit: that of their nearest split point, or all others."""
        width, top, points, near, far = self.width, self.top, self.points, self.near, self.far

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centres = as_matrix(batch.column(2), width).astype(float)
                to_points = distances(np.hstack([centres, np.zeros((len(centres), 1))]), points)
                nearest = np.eye(len(points), dtype=bool)[to_points.argmin(axis=1)]
                radii = ring_radii((centres**2).sum(axis=1), batch.column(4).to_numpy(), batch.column(5).to_numpy(), top)
                ring, subtree = np.nonzero(nearest if home else meets(radii, to_points, near, far) & ~nearest)
                sent = batch.take(pa.array(ring))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(subtree, pa.int32())], [*batch.schema.names, "subtree"])

        return rings.mapInArrow(run, f"{_RING}, subtree int")

    def _best(self, rings: DataFrame, k: int, same_label: bool, home: bool) -> DataFrame:
        width, top = self.width, self.top

        def solve(left: pa.Table, right: pa.Table) -> pa.Table:
            parts = [np.zeros((0, 4), np.int64)]
            if left.num_rows and right.num_rows:
                search = RingSearch(left, right, width, top, k, same_label)
                ring, place = np.nonzero(search.scores > LEAST)
                keys = (left[c].to_numpy()[ring] for c in ("anchor_id", "positive_id"))
                parts.append(np.stack([*keys, search.ids[search.found[ring, place]], search.scores[ring, place]], axis=1))
            return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), np.concatenate(parts).T, strict=True)))

        sent = stored(self._sent(rings, home).join(self.blocks, "subtree"), "rings")
        groups = sent.groupBy("subtree").agg(F.ceil(F.count("*") / TASK_RINGS).cast("int").alias("groups"))
        blocked = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
        data = self.data.join(self.blocks, "subtree").join(groups, "subtree")
        data = data.select("subtree", blocked.alias("block"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), "vec_id", "label", "v")
        grouped = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.col("groups")).cast("int")
        asked = sent.join(groups, "subtree").withColumn("part", grouped).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        keys = ("subtree", "block", "part")
        found = asked.drop("blocks", "groups").groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, _FOUND)
        return stored(_first(found, k), "found")

    def best(self, rings: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The `k` best rows in each ring, ties to the smaller id.

        The subtree around the anchor is searched first. Its k-th best score narrows the ring
        with which the others are ruled out.
        """
        keys = ["anchor_id", "positive_id"]
        home = self._best(rings, k, same_label, True)
        reached = home.where(F.col("rank") == k).select(*keys, F.col("score").alias("reached"))
        narrowed = rings.join(reached, keys, "left").withColumn("low", F.greatest("low", F.coalesce("reached", F.lit(LEAST))))
        rest = self._best(narrowed.select(rings.columns), k, same_label, False)
        return _first(home.union(rest).drop("rank"), k)


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as rows of its own label do.

    `vectors` has vec_id, an integer `label` and an array column `v` of integers; `is_anchor` is a
    condition on these columns. Scores are inner products, whose sums must fit 64 bits; shorter
    vectors count as filled up with zeros. An anchor's positives are the best `positives` other
    rows of its label. For each, the best `negatives` rows of another label are returned whose
    score is from `low` to `high` percent of the positive's, as (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score); ties go to the smaller vec_id. A positive with
    a negative score has no such rows.

    Rows with a null id, label or vector take no part, nor do vectors holding a null. Of rows that
    share a vec_id, only the first by label and vector counts. No rows or no anchors give no rows.
    """
    usable = reduce(and_, (F.col(c).isNotNull() for c in ("vec_id", "label", "v"))) & F.forall("v", lambda x: x.isNotNull())
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("v").cast("array<long>").alias("v"), is_anchor.alias("asks"))
    rows = rows.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "vectors")
    if rows.where("asks and size(v) > 0").isEmpty():
        return rows.where(F.lit(False)).selectExpr("vec_id as anchor_id", "vec_id as positive_id", "1 as rank", "vec_id as negative_id", "vec_id as positive_score", "vec_id as negative_score")

    search = _Search(rows)
    anchors = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "v", "label")
    everywhere = anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "v", "label", F.lit(LEAST + 1).alias("low"), F.lit(MOST).alias("high"))
    best = search.best(everywhere, positives, True).where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = stored(best, "positives")
    lowest, highest = F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"{high} * positive_score div 100")
    rings = best.join(anchors, "anchor_id").select("anchor_id", "positive_id", "v", "label", lowest.alias("low"), highest.alias("high"))
    found = search.best(rings, negatives, False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
