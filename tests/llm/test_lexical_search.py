"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from feedlens.llm import lexical_search
from feedlens.llm.lexical_search import ranked_documents

DOCS, ITEMS = "doc_id long, text string, item_id long, score string", "item_id string, text string, doc_id long, rank int"


def terms(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def ranked(docs, items, k):
    counted = [(i, terms(text)) for i, text in docs if i is not None]
    n = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scored = []
        for i, c in counted:
            norm = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in wanted if c[t])
            scored += [(-score, i)] if score else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    """Texts over a skewed vocabulary, copies, ties, and odd rows (all made up)."""
    rng = random.Random(2)
    vocabulary = [f"{rng.choice(['wört', 'Term', 'x'])}{k}" for k in range(150)]
    weights = [1 / (k + 1) for k in range(150)]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=n))

    docs = [text(rng.randrange(1, 120)) for _ in range(400)]
    docs += [docs[3]] * 40 + [docs[4].upper(), None, "", "?!", "Term1" * 3, text(20000), "term1 " * 5000]
    docs = [*enumerate(docs, 1), (7, docs[9]), (None, docs[3])]
    items = [(f"i{k}", text(rng.randrange(1, 40))) for k in range(12)]
    items += [("long", " ".join(vocabulary)), ("long", "more terms"), (items[0]), ("none", None), ("blank", " . "), ("unknown", "absent")]
    return docs, items


@pytest.mark.parametrize(("block_terms", "group"), [(500_000, 8192), (60, 50)])
def test_ranking_matches_scoring_every_document(spark, tables, block_terms, group, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "GROUP_DOCUMENTS", group)
    docs, items = tables
    left = spark.createDataFrame([(*row, 0, "x") for row in docs], DOCS)
    right = spark.createDataFrame([(*row, 0, 1) for row in items], ITEMS)
    found = ranked_documents(left, right, 30).collect()
    assert sorted(map(tuple, found), key=str) == ranked(docs, items, 30)


def test_low_bounds_are_not_scored(monkeypatch):
    import numpy as np

    corpus = lexical_search.Corpus(100, 1000, np.array([1000, 10]))
    terms_held = np.concatenate([np.zeros(10, int), np.ones(90, int)])
    postings = lexical_search.Postings(np.full(100, 10), np.ones(100, int), terms_held, np.ones(100, int), corpus)
    scored = []
    total = postings.total
    monkeypatch.setattr(postings, "total", lambda documents, terms: scored.extend(documents) or total(documents, terms))
    best = lexical_search.Best(5)
    lexical_search.search_group(np.arange(100), postings, np.array([0, 1]), best)
    assert best.ids.tolist() == [0, 1, 2, 3, 4] and sorted(scored) == list(range(10))


def test_no_documents_and_no_items(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([("a", "word", 0, 0)], ITEMS)
    assert ranked_documents(docs, some).collect() == []
    assert ranked_documents(spark.createDataFrame([(1, "word", 0, "")], DOCS), items).collect() == []
