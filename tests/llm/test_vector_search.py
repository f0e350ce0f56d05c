"""Vector searches against brute force over small made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import knn_join, negative_mining
from feedlens.llm.knn_join import top_products
from feedlens.llm.negative_mining import hard_negatives

SCHEMA = "vec_id long, label int, v array<long>, anchor_id long, rank string, subtree string"


def product(x, y):
    return sum(a * b for a, b in zip(x, y, strict=False))


def clustered(rng, n, width, lengths):
    """Vectors around a few directions, of very different lengths, with repeats and ties."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    made = []
    for _ in range(n):
        centre, length = rng.choice(centres), rng.choice(lengths)
        made.append([int(length * (c + rng.gauss(0, 0.3))) for c in centre])
    return [*made, *made[:20], *[made[0]] * 30, [0] * width, made[1][:2]]


def mined(rows, anchors):
    """Expected (anchor, positive, rank, negative, positive score, negative score)."""
    found = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-product(v, w), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(a, positive, k, i, -p, -n) for k, (n, i) in enumerate(fitting[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("lengths", [[100], [5, 100, 900]])
def test_hard_negatives_match_brute_force(spark, lengths, monkeypatch):
    # Small leaves, blocks and ring groups, so that few rows already make a deep tree in many tasks.
    for name, value in (("LEAF_ROWS", 16), ("TASK_VALUES", 400), ("TASK_RINGS", 20)):
        monkeypatch.setattr(negative_mining, name, value)
    rng = random.Random(4)
    rows = [(i, rng.randrange(4), v) for i, v in enumerate(clustered(rng, 500, 5, lengths))]
    odd = [(2000, None, [1] * 5), (2010, 1, None), (2020, 1, [1, None, 1, 1, 1]), (None, 1, [900] * 5)]
    table = spark.createDataFrame([(*row, -1, "x", "y") for row in [*rows, *odd, rows[10]]], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = mined(rows, set(range(0, len(rows), 10)))
    assert want and sorted(map(tuple, found)) == want


def test_far_subtrees_are_left_out():
    centre, radii = np.array([[0.0, 5.0]]), np.array([[3.0, 4.0]])
    near, far = np.array([[0.0, 4.5, 2.0], [0.5, 0.0, 1.5]]), np.array([[2.0, 6.0, 3.5], [6.0, 0.9, 4.0]])
    assert negative_mining.meets(radii, centre, near, far).tolist() == [[False, False, True]]


def test_no_vectors_and_no_anchors(spark):
    row = (1, 1, [1, 2], 0, "", "")
    for rows in ([], [row]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect() == []
    assert hard_negatives(spark.createDataFrame([row], SCHEMA), F.col("vec_id") == 1).collect() == []


def test_top_products_of_vectors_of_different_lengths(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "GROUP_QUERIES", 4)
    rng = random.Random(8)
    rows = list(enumerate(clustered(rng, 600, 6, [3, 50, 800])))
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = top_products(table, F.col("vec_id") % 20 == 0, 10).collect()
    want = []
    for a, v in rows[::20]:
        best = sorted((-product(v, w), i) for i, w in rows if i != a)[:10]
        want += [(a, k, i, -score) for k, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
