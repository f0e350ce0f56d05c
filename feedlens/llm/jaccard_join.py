"""Word-shingle Jaccard join: which documents are linked, directly or through others, by near-equal text.

Shingle hashes fall into fixed groups by their leading bits. A document's counts per group are
a point, and the sum of the smaller counts of two points bounds the shingles the documents can
share. An R-tree over the points finds, for each document, the others within reach of the
threshold; only those are compared exactly.

In many dimensions unrelated documents lie close in every single coordinate, so one tree over
the whole corpus would have to visit nearly all of it. The points are therefore first dealt to
cells: documents with equal smallest hashes under the same few reorderings of the hashes share
a cell, and each cell has its own tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.hashing import U64, mix, shingle_sets
from feedlens.llm.tables import block_pairs, stored, whole_runs

GROUP_BITS = 6
#: A pair at 0.8 misses one cell with probability 1 - 0.8**3, and all 32 with one of 1e-10.
CELLS, CELL_ROWS = 32, 3
#: Rows of a cell that one task compares; larger cells are cut into blocks.
BLOCK = 1024
LEAF = 32

_FACTORS = mix(np.arange(1, CELLS * CELL_ROWS + 1, dtype=U64)) | U64(1)


def cell_keys(shingles: np.ndarray) -> np.ndarray:
    """The cells of one non-empty shingle set."""
    lowest = np.full(CELLS * CELL_ROWS, ~U64(0))
    for first in range(0, len(shingles), 512):
        np.minimum(lowest, (_FACTORS[:, None] * shingles[None, first : first + 512]).min(axis=1), out=lowest)
    joined = (lowest.reshape(CELLS, CELL_ROWS) * _FACTORS[:CELL_ROWS]).sum(axis=1, dtype=U64)
    return mix(joined + np.arange(CELLS, dtype=U64))


def group_counts(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles >> U64(64 - GROUP_BITS)).astype(np.int64), minlength=1 << GROUP_BITS)
    return counts.astype(np.uint16 if len(shingles) < 65536 else np.uint32).tobytes()


def _summaries(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, counts, cells = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                some = len(shingles) > 0
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
                counts.append(group_counts(shingles) if some else None)
                cells.append(cell_keys(shingles).view(np.int64) if some else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(counts, pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "counts", "cells"],
            )

    return run


def _shingle_rows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return run


class CountTree:
    """Packed R-tree over count vectors: leaves of neighbouring points under bounding boxes.

    The points are sorted by size and then cut into leaves along their widest coordinate. Only
    the upper corner of a box matters to the overlap bound, and only the smallest size in it to
    the overlap that a link needs.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        order = np.argsort(sizes, kind="stable")
        widest = int(points.var(axis=0).argmax())
        for first in range(0, len(order), LEAF * 8):
            slab = order[first : first + LEAF * 8]
            order[first : first + LEAF * 8] = slab[np.argsort(points[slab, widest], kind="stable")]
        self.order, self.points, self.sizes = order, points[order], sizes[order]
        self.starts = np.arange(0, len(order), LEAF)
        self.upper = np.maximum.reduceat(self.points, self.starts)
        self.least = np.minimum.reduceat(self.sizes, self.starts)

    def within_reach(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(members, others, bounds): for a leaf's members, every point that the bound can't rule out."""
        for k, first in enumerate(self.starts):
            boxes = np.minimum(self.upper, self.upper[k]).sum(axis=1)
            near = np.flatnonzero((100 + percent) * boxes >= percent * (self.least + self.least[k]))
            own = slice(first, first + LEAF)
            for leaf in near:
                other = slice(self.starts[leaf], self.starts[leaf] + LEAF)
                shared = np.minimum(self.points[own, None], self.points[None, other]).sum(axis=2)
                total = self.sizes[own, None] + self.sizes[None, other]
                i, j = np.nonzero((100 + percent) * shared >= percent * total)
                yield self.order[own][i], self.order[other][j], shared[i, j] / total[i, j]


def _search(percent: int, nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search each cell's tree for pairs of documents in different components.

    A pair that shares several cells is found in the first of them only. `nearest` keeps one
    partner for each document in a cell: the closest with a smaller id, or else the closest of
    all. Those links join most of a group of copies without listing all its pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, "task"):
            all_ids, all_parts, sides, slots = (table[c].to_numpy() for c in ("doc_id", "component", "side", "slot"))
            all_cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(-1, CELLS)
            counts = table["counts"].to_pylist()
            found: list[np.ndarray] = []
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if last - first < 2:
                    continue
                ids, parts, side, cells = (x[first:last] for x in (all_ids, all_parts, sides, all_cells))
                points = np.array([np.frombuffer(c, np.uint16 if len(c) == 2 << GROUP_BITS else np.uint32) for c in counts[first:last]], np.int64)
                hits = []
                for i, j, near in CountTree(points, points.sum(axis=1)).within_reach(percent):
                    keep = (parts[i] != parts[j]) & ((side[i] != side[j]) | (side[i] < 0)) & (nearest | (i < j))
                    i, j, near = i[keep], j[keep], near[keep]
                    keep = (cells[i] == cells[j]).argmax(axis=1) == slots[first]
                    hits.append((i[keep], j[keep], near[keep]))
                i, j, near = (np.concatenate(x) for x in zip(*hits, strict=True))
                if nearest:
                    order = np.lexsort((ids[j], -near, ids[j] > ids[i], i))
                    i, j = i[order], j[order]
                    heads = np.flatnonzero(np.diff(i, prepend=-1))
                    i, j = i[heads], j[heads]
                found.append(np.unique(np.stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])]), axis=1))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles overlap by `percent` of their union.

    `docs` has `doc_id` and `text`; other columns are ignored. Returns (doc_id, n_shingles,
    component_id), one row for each input row. The component is the smallest doc_id reachable
    by links. A text of fewer than `width` words has its word sequence as one shingle; a text
    without words, or a null, links with nothing. Rows that share a doc_id count as one
    document, linked with whatever any of their texts is linked with.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(
        docs.mapInArrow(_summaries(width), "doc_id long, n_shingles long, digest binary, counts binary, cells array<long>"), "shingles"
    )
    equal = stored(summary.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "equal")
    firsts = summary.join(equal, (F.col("doc_id") == F.col("first_id")) & (summary.digest == equal.digest), "left_semi")

    entries = firsts.select("doc_id", F.posexplode("cells").alias("slot", "cell")).distinct()
    shared = entries.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    points = firsts.select("doc_id", "counts", "cells")
    members = stored(entries.join(shared, "cell").join(points, "doc_id"), "members")

    def search(rows: DataFrame, nearest: bool) -> DataFrame:
        dealt = block_pairs(rows, F.col("size"), F.col("doc_id"), BLOCK)
        dealt = dealt.select("task", "side", "slot", "doc_id", "component", "counts", "cells").repartition("task").sortWithinPartitions("task")
        return stored(dealt.mapInArrow(_search(percent, nearest), "a long, b long").distinct(), "pairs")

    pairs = search(members.withColumn("component", F.col("doc_id")), True)
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
    sets = stored(docs.join(involved.hint("merge"), "doc_id", "left_semi").mapInArrow(_shingle_rows(width), "doc_id long, shingles array<long>"), "sets")

    def verified(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return pairs.join(left, "a").join(right, "b").where((100 + percent) * both >= percent * (F.size("x") + F.size("y"))).select("a", "b")

    near = connected_components(verified(pairs))
    labelled = members.join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_cells = labelled.groupBy("cell").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("cell")
    rest = verified(search(labelled.join(open_cells, "cell"), False))
    final = connected_components(near.toDF("a", "b").union(rest))

    return (
        summary.select("doc_id", "n_shingles", "digest")
        .join(equal, "digest", "left")
        .join(final, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
