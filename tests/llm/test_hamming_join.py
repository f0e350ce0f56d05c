"""The signature join against all pairs of small made-up texts."""

import random
import re

import numpy as np
import pytest

from feedlens.llm import hamming_join
from feedlens.llm.hamming_join import masked_keys, near_duplicate_components, spanning_links, symbol_distance

SCHEMA = "doc_id long, text string, component long, key string, node string"


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def components(texts, percent):
    """Smallest id reachable by links, from all pairs."""
    sets = [(i, shingles(t)) for i, t in texts]
    part = {i: i for i, _ in texts}
    for a, x in sets:
        for b, y in sets:
            if x and y and part[a] != part[b] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((part[a], part[b]))
                part = {i: low if c == high else c for i, c in part.items()}
    return part


@pytest.fixture(scope="module")
def texts():
    """Copies with few and many edits, equal texts, chains, and rows without text (all made up)."""
    rng = random.Random(11)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(150)) for _ in range(6)]
    made = [base[0], base[0].upper(), None, "", "\t \n", "one", "One", "a b c d e", "ab " * 4000, *base]
    for k in range(150):  # one group whose members lie around the threshold
        words = base[1].split()
        for place in rng.sample(range(150), rng.randrange(1, 7)):
            words[place] = f"edit{k}x{place}"
        made.append(" ".join(words))
    chain = base[2].split()
    for k in range(25):  # neighbours are linked, ends are not
        chain = [*chain[2:], f"next{k}", f"more{k}"]
        made.append(" ".join(chain))
    rng.shuffle(made)
    return list(enumerate(made, 1))


@pytest.mark.parametrize("block_bytes", [1 << 24, 1 << 17])
def test_components_match_all_pairs(spark, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(hamming_join, "BLOCK_BYTES", block_bytes)  # the smaller size cuts groups into blocks
    docs = spark.createDataFrame([(i, t, -1, "x", "y") for i, t in texts], SCHEMA)
    found = near_duplicate_components(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, 85)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts}


def test_signatures_within_reach_share_a_key(spark):
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 1 << 16, (300, 2, 32), dtype=np.uint16)
    symbols[:, 1] = symbols[:, 0]
    wanted = []
    for row in symbols:
        places = rng.choice(32, rng.integers(0, hamming_join.REACH + 1), replace=False)
        row[1, places] ^= rng.integers(1, 1 << 16, len(places), dtype=np.uint16)
        wanted.append(len(places))
    rows = [(k, *(side.view(np.int64).tolist() for side in row)) for k, row in enumerate(symbols)]
    pairs = spark.createDataFrame(rows, "k int, a array<long>, b array<long>")
    shared = pairs.select("k", symbol_distance("a", "b").alias("far"), masked_keys("a").alias("x"), masked_keys("b").alias("y")).orderBy("k").collect()
    assert [r.far for r in shared] == wanted
    assert all(set(r.x) & set(r.y) for r in shared)


def test_spanning_links_keep_groups_together():
    a, b = spanning_links(np.array([5, 7, 9, 20]), np.array([7, 9, 3, 21]))
    assert dict(zip(a.tolist(), b.tolist(), strict=True)) == {3: 3, 5: 3, 7: 3, 9: 3, 20: 20, 21: 20}


def test_repeated_ids_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(3, text, 0, "", ""), (3, "something else entirely that stands alone here", 0, "", ""), (8, text, 0, "", "")]
    assert [r.component_id for r in near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()] == [3, 3, 3]
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, monkeypatch):
    plans, store = {}, hamming_join.stored

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(hamming_join, "stored", noted)
    text = " ".join(f"w{k}" for k in range(40))
    near_duplicate_components(spark.createDataFrame([(k, f"{text} end{k}", 0, "", "") for k in range(3)], SCHEMA)).collect()
    for label in ("members", "pairs"):
        assert "SortMergeJoin" in plans[label] and "BroadcastHashJoin" not in plans[label]
