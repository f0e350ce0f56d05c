"""Exact top-k search by inner product as a Voronoi join.

The data are padded with one coordinate that brings all of them to the same length, the queries
with a zero, which turns the largest inner products into the smallest distances. Queries and data
are grouped by their nearest pivot. From short summaries of the data groups follows how far the
k-th neighbour of any query in a group can be at most, and only data that can lie within that
distance is sent to the query group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.vectors import as_matrix, distances, exact_products, padding

DATA_PIVOTS = 64
#: Queries that one group holds on average, and data rows that one task compares with them.
GROUP_QUERIES, TASK_ROWS = 2000, 10_000
#: Distances are rounded, so bounds get this relative allowance.
SLACK = 1e-6


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query vector, the `k` other vectors with the largest inner products.

    `vectors` has vec_id and an array column `v` of integers; shorter vectors count as filled up
    with zeros. `is_query` is a condition on vec_id. Null vectors take no part. Returns
    (query_id, rank, vec_id, score); ties go to the smaller vec_id. A row never finds rows of
    its own vec_id; repeated rows count once.
    """
    schema = "vec_id long, v array<long>"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("v").cast("array<long>").alias("v"), is_query.alias("asks"))
    vectors = stored(vectors.where("v is not null").distinct(), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    n_queries, width, top = vectors.agg(F.count_if("asks"), F.max(F.size("v")), F.max(squares)).first()
    if not n_queries or not width:
        return vectors.where(F.lit(False)).selectExpr("vec_id as query_id", "1 as rank", "vec_id", "vec_id as score")

    n_groups = -(-n_queries // GROUP_QUERIES)

    def padded(rows: np.ndarray, are_queries: bool) -> np.ndarray:
        return np.hstack([rows.astype(float), np.zeros((len(rows), 1)) if are_queries else padding(rows, top)])

    def pivots(rows: DataFrame, n: int, are_queries: bool) -> np.ndarray:
        drawn = np.zeros((n, width))
        found = rows.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(n).select("v").collect()
        for i, row in enumerate(found):
            drawn[i, : len(row.v)] = row.v
        return padded(drawn[: len(found)], are_queries)

    data_pivots, query_pivots = pivots(vectors, DATA_PIVOTS, False), pivots(vectors.where("asks"), n_groups, True)

    def grouped(rows: DataFrame, centres: np.ndarray, are_queries: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = distances(padded(as_matrix(batch.column(1), width), are_queries), centres)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array(far[np.arange(len(cell)), cell])], ["vec_id", "v", "cell", "far"]
                )

        return rows.select("vec_id", "v").mapInArrow(run, f"{schema}, cell int, far double")

    queries = stored(grouped(vectors.where("asks"), query_pivots, True), "queries")
    data = stored(grouped(vectors, data_pivots, False), "data")

    # A query is no candidate of its own, so one more neighbour is asked for than is needed.
    nearest = data.withColumn("n", F.row_number().over(Window.partitionBy("cell", F.pmod("vec_id", F.lit(97))).orderBy("far"))).where(F.col("n") <= k + 1)
    nearest = nearest.groupBy("cell").agg(F.slice(F.sort_array(F.collect_list("far")), 1, k + 1).alias("far")).collect()
    reach = {row.cell: row.far for row in queries.groupBy("cell").agg(F.max("far").alias("far")).collect()}
    between = distances(query_pivots, data_pivots)
    limits = np.full((n_groups, len(data_pivots)), -1.0)
    for group, radius in reach.items():
        bounds = np.sort(np.concatenate([radius + between[group, row.cell] + np.array(row.far) for row in nearest]))
        kth = bounds[k] if len(bounds) > k else np.inf
        limits[group] = radius + kth  # farther from the group's pivot than this is out of reach
    limits = limits * (1 + SLACK) + SLACK * (1 + np.sqrt(top))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, cell = batch.column(3).to_numpy(), batch.column(2).to_numpy()
            # The triangle inequality rules most pairs out; the distance to the group's pivot decides the rest.
            possible = between[:, cell] - far <= limits[:, cell]
            exact = distances(padded(as_matrix(batch.column(1), width), False), query_pivots).T
            row, group = np.nonzero((possible & (exact <= limits[:, cell])).T)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(group, pa.int32())], ["vec_id", "v", "cell"])

    sent = data.mapInArrow(wanted, f"{schema}, cell int")
    blocks = max(1, -(-data.count() // TASK_ROWS))
    sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = queries.select("vec_id", "v", "cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if left.num_rows and right.num_rows:
            order = np.argsort(right["vec_id"].to_numpy())
            ids, rows = right["vec_id"].to_numpy()[order], as_matrix(right["v"], width)[order]
            query_ids, query_rows = left["vec_id"].to_numpy(), as_matrix(left["v"], width)
            for first in range(0, len(query_ids), 256):
                scores = exact_products(query_rows[first : first + 256], rows)
                for query, row in zip(query_ids[first : first + 256], scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    best = others[np.argsort(-row[others], kind="stable")[:k]]
                    parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": row[best]}))
        found = pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pa.Table.from_pandas(found.astype("int64"), preserve_index=False)

    best = asked.groupBy("cell", "block").cogroup(sent.groupBy("cell", "block")).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
