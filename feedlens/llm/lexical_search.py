"""Ranked lexical search: for each item, the documents with the highest-scoring terms.

Every document carries, for each item, the set of the item's terms that it holds: its presence mask.
Documents with the same mask are grouped by bitmap operations, and a mask's terms bound what its
documents can score. The groups are scored from the highest bound down, until the next one
cannot reach the best scores found so far.

The corpus is split into words once. What is kept of each document is its length and its counts
of the terms that items ask for.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.hashing import chunks, segment_hashes, text_buffers, words
from feedlens.llm.tables import stored

#: ASCII characters that end a term; letters, digits and everything beyond ASCII belong to terms.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Distinct terms of the items that tasks hold at a time; more items are searched in blocks.
BLOCK_TERMS = 500_000
#: Documents whose masks are grouped at a time.
GROUP_DOCUMENTS = 8192


def counted_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of terms, distinct term hashes in order, their counts) of each text; case of A-Z is ignored."""
    data, offsets = text_buffers(column)
    for first, last in chunks(offsets):
        base = offsets[first]
        part, own = data[base : offsets[last]], offsets[first : last + 1] - base
        starts, ends, text = words(part, own, SEPARATORS)
        hashes = segment_hashes(part, starts, ends)
        bounds = np.searchsorted(text, np.arange(last - first + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield b - a, *np.unique(hashes[a:b], return_counts=True)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [found.view(np.int64) for _, found, _ in counted_terms(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _document_terms(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Length of each document, and the places in `wanted` of the terms it holds, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for length, found, times in counted_terms(batch.column(1)):
                place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                held = wanted[place] == found
                lengths.append(length)
                terms.append(place[held].astype(np.int32))
                counts.append(times[held].astype(np.int32))
            arrays = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "length", "terms", "counts"])

    return run


class Corpus(NamedTuple):
    """Documents with terms, their terms in total, and the weight of each wanted term."""

    documents: int
    terms: int
    weights: np.ndarray


class Postings:
    """What each term adds to the score of each document that holds it, for one group of documents."""

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, corpus: Corpus):
        norm = 100 - 50 + 50 * lengths * corpus.documents // corpus.terms
        document = np.repeat(np.arange(len(lengths)), sizes)
        counts = counts.astype(np.int64)
        scores = corpus.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[document]))
        order = np.argsort(terms, kind="stable")
        self.document, self.scores = document[order], scores[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))
        heads = np.flatnonzero(np.diff(self.bounds))
        self.highest = np.zeros(len(corpus.weights), np.int64)
        if len(heads):
            self.highest[heads] = np.maximum.reduceat(self.scores, self.bounds[heads])
        self.size = len(lengths)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number the distinct sets of these terms that documents hold: (mask of each document, bound of each mask)."""
        mask, bounds = np.zeros(self.size, np.int64), np.zeros(1, np.int64)
        for first in range(0, len(terms), 32):
            bits = np.zeros(self.size, np.int64)
            for k, term in enumerate(terms[first : first + 32]):
                bits[self.document[self.bounds[term] : self.bounds[term + 1]]] |= 1 << k
            part, bits = np.unique(bits, return_inverse=True)
            both, mask = np.unique(mask * len(part) + bits, return_inverse=True)
            held = part[both % len(part)]
            gained = sum(((held >> k) & 1) * self.highest[term] for k, term in enumerate(terms[first : first + 32]))
            bounds = bounds[both // len(part)] + gained
        return mask, bounds

    def total(self, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Full score of each of the given documents, which are in order."""
        total = np.zeros(len(documents), np.int64)
        for term in terms:
            held = self.document[self.bounds[term] : self.bounds[term + 1]]
            if len(held):
                place = np.minimum(np.searchsorted(held, documents), len(held) - 1)
                total += np.where(held[place] == documents, self.scores[self.bounds[term] + place], 0)
        return total


class Best:
    """The `k` highest-scoring documents so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def reached(self) -> int:
        """Score that a document needs at least to be of use."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        some = scores >= self.reached
        ids, scores = np.concatenate([self.ids, ids[some]]), np.concatenate([self.scores, scores[some]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_group(ids: np.ndarray, postings: Postings, terms: np.ndarray, best: Best) -> None:
    """Score the documents of a group mask by mask, from the highest bound down, until none can be of use."""
    mask, bounds = postings.masks(terms)
    by_mask = np.argsort(mask, kind="stable")
    starts = np.searchsorted(mask[by_mask], np.arange(len(bounds) + 1))
    order, sizes = np.argsort(-bounds, kind="stable"), np.diff(starts)
    done, step = 0, best.k
    while done < len(order) and bounds[order[done]] >= best.reached:
        # Masks are taken in growing portions, each still worth scoring when it is taken.
        last = done + 1 + int(np.searchsorted(np.cumsum(sizes[order[done:]]), step))
        taken = order[done:last]
        taken = taken[bounds[taken] >= best.reached]
        documents = np.sort(np.concatenate([by_mask[starts[m] : starts[m + 1]] for m in taken]))
        best.add(ids[documents], postings.total(documents, terms))
        done, step = last, step * 2


def _best_documents(items: list[np.ndarray], corpus: Corpus, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP_DOCUMENTS):
                part = batch.slice(first, GROUP_DOCUMENTS)
                ids, lengths = part.column(0).to_numpy(), part.column(1).to_numpy()
                sizes = np.diff(part.column(2).offsets.to_numpy())
                terms, counts = (part.column(c).flatten().to_numpy() for c in (2, 3))
                postings = Postings(lengths, sizes, terms, counts, corpus)
                for wanted, found in zip(items, best, strict=True):
                    search_group(ids, postings, wanted, found)
        for item, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), item, np.int32)), pa.array(found.ids), pa.array(found.scores)], ["item", "doc_id", "score"])

    return run


def _blocks(items: DataFrame) -> list[DataFrame]:
    total = items.agg(F.sum(F.size("terms"))).first()[0] or 0
    n = math.ceil(total / BLOCK_TERMS)
    return [items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k) for k in range(n)]


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` documents that score highest for each item, as (item_id, rank, doc_id, score).

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. Terms are runs
    of letters, digits and characters beyond ASCII, without regard to the case of A-Z. A term's
    weight falls with the number of documents that hold it; its repeats in a document count less
    and less, and less in long documents. Only scores above 0 are returned, ties by smaller doc_id.

    A null text has no terms; an item without terms, or whose terms no document holds, has no rows.
    Rows of `items` that share an item_id make up one item. Rows of `docs` that share a doc_id are
    separate documents; those without a doc_id take no part.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {item_type}, terms array<long>")
    asked = asked.groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms"))
    asked = stored(asked.where(F.size("terms") > 0), "items")
    found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where(F.lit(False))
    for block in _blocks(asked):
        rows = block.orderBy("item_id").toArrow()
        terms = [np.asarray(t, np.int64).view(np.uint64) for t in rows["terms"].to_pylist()]
        wanted = np.unique(np.concatenate(terms)) if terms else np.zeros(0, np.uint64)
        if not len(wanted):
            continue
        counted = stored(texts.mapInArrow(_document_terms(wanted), "doc_id long, length long, terms array<int>, counts array<int>"), "document-terms")
        n, length = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        holding = np.zeros(len(wanted), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[row.term] = row["count"]
        if not n:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        places = [np.searchsorted(wanted, t) for t in terms]
        best = counted.where(F.size("terms") > 0).mapInArrow(_best_documents(places, Corpus(n, length, weights), k), "item int, doc_id long, score long")
        names = block.sparkSession.createDataFrame(pa.table({"item": pa.array(np.arange(len(rows), dtype=np.int32)), "item_id": rows["item_id"]}))
        found = found.union(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
