"""Near-equal paragraphs across documents, by MinHash banding with exact verification.

Paragraphs that collide in a band are compared by the exact Jaccard similarity of their word
shingles. Links join paragraphs to clusters, and all but the first paragraph of a cluster are
marked for removal.

A passage pasted into the middle of another paragraph makes neither paragraph similar to the
other. Places of such passages are found by runs of words that begin at content-chosen words:
every long enough passage holds one, and equal passages hold equal ones. Around these places all
windows of words are compared, and matching neighbours join to the whole common passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.hashing import U64, anchored_passages, chunks, counted_shingles, mix, segment_hashes, text_buffers, words
from feedlens.llm.tables import block_pairs, stored, whole_runs

#: Paragraphs of a band that one task compares; larger bands are cut into blocks.
BLOCK = 512
#: Distinct shingles compared at a time.
COLUMNS = 4096
NEW_LINE = 10


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands of `rows` minima so that a pair of the given similarity collides with probability `recall`."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def _paragraphs(width: int, min_words: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = mix(np.arange(1, bands * rows + 1, dtype=U64)) | U64(1)

    def keys(shingles: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """The band keys of each set; set i begins at heads[i]."""
        lowest = np.stack([np.minimum.reduceat(shingles * factor, heads) for factor in factors])
        return mix((lowest.reshape(bands, rows, -1) * factors[:rows, None]).sum(axis=1, dtype=U64) + np.arange(bands, dtype=U64)[:, None]).T.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, texts = text_buffers(batch.column(1))
            bounds = np.unique(np.concatenate([texts, np.flatnonzero(data == NEW_LINE) + 1]))
            ids = batch.column(0).to_numpy()
            owner = np.searchsorted(texts, bounds[:-1], "right") - 1
            kept, sets, counts = [], [], []
            for k, (n_words, shingles) in enumerate(counted_shingles(data, bounds, width)):
                if n_words >= min_words:
                    kept.append(k)
                    counts.append(n_words)
                    sets.append(shingles)
            kept = np.array(kept, int)
            start, end = bounds[kept] - texts[owner[kept]], bounds[kept + 1] - texts[owner[kept]]
            for first in range(0, len(kept), 5000):
                part = slice(first, first + 5000)
                sizes = np.array([len(x) for x in sets[part]])
                bound, shingles = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(sets[part])
                kinds = (np.add.reduceat(mix(shingles), bound[:-1]) + sizes.astype(U64)).view(np.int64)
                # Sets are sorted, so the upper halves are too.
                short = (shingles >> U64(32)).astype(np.uint32)
                new = np.concatenate([[True], short[1:] != short[:-1]])
                new[bound[:-1]] = True
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(new)])[bound].astype(np.int32)), pa.array(short[new].view(np.int32)))
                cells = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), pa.array(keys(shingles, bound[:-1]).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner[kept[part]]]), pa.array(start[part]), pa.array(end[part]), pa.array(counts[part], pa.int64()), pa.array(kinds), lists, cells],
                    ["doc_id", "start", "end", "n_words", "kind", "shingles", "cells"],
                )

    return run


def _runs(length: int, unit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, texts = text_buffers(batch.column(2))
            lines = np.unique(np.concatenate([texts, np.flatnonzero(data == NEW_LINE) + 1]))
            owner, start, _, hashes = anchored_passages(data, texts, length, unit)
            line = lines[np.searchsorted(lines, start, "right") - 1]
            own = texts[owner]
            columns = [batch.column(0).to_numpy()[owner], batch.column(1).to_numpy()[owner], start - own, line - own, hashes.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "start", "line", "kind"])

    return run


def _covered(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` places lie in one of the ranges from a first to before a last."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1))[:n] > 0


def _windows(length: int, unit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of `length` words that holds one of a text's listed runs and no word set apart."""
    factors = mix(np.arange(501, 501 + length, dtype=U64)) | U64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, texts = text_buffers(batch.column(2))
            places = []
            for k in (3, 4, 5):
                lists = batch.column(k)
                sizes = np.diff(lists.offsets.to_numpy())
                places.append((np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy()))
            for first, last in chunks(texts):
                base = texts[first]
                own = texts[first : last + 1] - base
                part = data[base : texts[last]]
                starts, ends, text = words(part, own)
                n = len(starts) - length + 1
                if n < 1:
                    continue
                runs, low, high = (np.searchsorted(starts, at[(k >= first) & (k < last)] + own[k[(k >= first) & (k < last)] - first]) for k, at in places)
                apart = np.concatenate([[0], np.cumsum(_covered(low, high, len(starts)))])
                near = _covered(np.maximum(runs - (length - unit), 0), runs + 1, len(starts))[:n]
                at = np.flatnonzero(near & (text[:n] == text[length - 1 :]) & (apart[length:] == apart[:n]))
                hashes, total = segment_hashes(part, starts, ends), np.zeros(len(at), U64)
                for k in range(length):
                    total += hashes[at + k] * factors[k]
                owner = text[at]
                columns = [batch.column(0).to_numpy()[first + owner], batch.column(1).to_numpy()[first + owner], at - np.searchsorted(text, owner), starts[at] - own[owner], ends[at + length - 1] - own[owner], mix(total).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "word", "start", "end", "kind"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two of a block's sets."""
    names, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(where, kind="stable")
    where, owner = where[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(names), COLUMNS):
        part = slice(*np.searchsorted(where, [first, first + COLUMNS]))
        present = np.zeros((len(sets), min(COLUMNS, len(names) - first)), np.float32)
        present[owner[part], where[part] - first] = 1
        total += present @ present.T
    return total


def _linked(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the linked paragraphs of each task's block; each gets a link to the first it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, "task"):
            kinds, lists = table["kind"].to_numpy(), table["shingles"].combine_chunks()
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            a, b = [], []
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if last - first < 2:
                    continue
                sets = [values[offsets[k] : offsets[k + 1]] for k in range(first, last)]
                sizes = np.array([len(s) for s in sets])
                if last - first == 2:
                    both = np.intersect1d(*sets, assume_unique=True).size
                    label = np.array([0, 0 if (100 + percent) * both >= percent * sizes.sum() else 1])
                else:
                    near = (100 + percent) * overlaps(sets) >= percent * (sizes[:, None] + sizes)
                    label, before = np.arange(last - first), None
                    while before is None or (label != before).any():
                        before, label = label, np.where(near, label, last - first).min(axis=1)
                joined = np.flatnonzero(label != np.arange(last - first))
                a.append(kinds[first + joined])
                b.append(kinds[first + label[joined]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def repeated_passages(docs: DataFrame, apart: DataFrame, length: int = 50, unit: int = 25) -> DataFrame:
    """Passages of at least `length` words that occur again in the corpus, in their full extent.

    `apart` lists lines that take no part, as (doc_id, start, end) byte ranges; no passage
    reaches over them. Of equal windows of `length` words the one with the smallest (doc_id,
    start) stays. Neighbouring windows whose first occurrences are neighbours too form one
    passage, and overlapping copies of one passage one range. Returns the columns of
    `repeated_paragraphs`: each cluster has the passage that
    stays and its copies. Passages may overlap where parts of a text first occur in different
    places. `unit` is the length of the runs by which places are found. Shorter texts and nulls
    have no passages; identical rows count once.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    apart = apart.select("doc_id", F.col("start").alias("line"), "end")
    runs = stored(docs.mapInArrow(_runs(length, unit), "key long, doc_id long, start long, line long, kind long"), "runs")
    runs = stored(runs.join(apart, ["doc_id", "line"], "left_anti"), "runs-left")
    again = runs.groupBy("kind").agg(F.count("*").alias("n")).where("n > 1").select("kind")
    # Written first, so that the join shuffles on its own and Spark can split a frequent run.
    places = stored(runs.join(stored(again, "repeated-kinds"), "kind").select("key", "doc_id", "start"), "places")
    listed = places.groupBy("key", "doc_id").agg(F.collect_set("start").alias("runs"))
    lines = apart.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "end"))).alias("apart"))
    listed = stored(listed.join(lines, "doc_id", "left").select("key", "runs", F.coalesce("apart.line", F.array().cast("array<long>")).alias("low"), F.coalesce("apart.end", F.array().cast("array<long>")).alias("high")), "listed")
    texts = docs.join(listed, "key").dropDuplicates(["key"]).select("key", "doc_id", "text", "runs", "low", "high")
    windows = stored(texts.mapInArrow(_windows(length, unit), "key long, doc_id long, word long, start long, end long, kind long"), "windows")

    first = F.min(F.struct("doc_id", "word", "key", "start", "end")).alias("first")
    kinds = stored(windows.groupBy("kind").agg(F.count("*").alias("n"), first).where("n > 1").select("kind", "first"), "window-kinds")
    copies = windows.join(kinds, "kind").where(F.struct("doc_id", "word", "key") != F.struct("first.doc_id", "first.word", "first.key"))
    copies = stored(copies.withColumn("shift", F.col("first.word") - F.col("word")), "copies")
    same = ["key", "doc_id", "first.key", "shift"]
    copies = copies.withColumn("run", F.col("word") - F.row_number().over(Window.partitionBy(*same).orderBy("word")))
    found = copies.groupBy("key", "doc_id", F.col("first.key").alias("source"), "shift", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("word").alias("word"), (F.max("word") + length).alias("after"), F.min("first.doc_id").alias("first_id"), F.min("first.start").alias("first_start"), F.max("first.end").alias("first_end"),
        F.min("first.word").alias("first_word"), (F.max("first.word") + length).alias("first_after"),
    )
    # Text that repeats itself holds many overlapping copies of one passage; they are one range.
    found = found.withColumn("cluster_id", F.xxhash64("source", "first_start", "first_end"))
    placed = Window.partitionBy("key", "cluster_id").orderBy("word", "after")
    reach = F.max("after").over(placed.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("apart", F.coalesce(F.col("word") > reach, F.lit(True)).cast("int"))
    found = found.withColumn("range", F.sum("apart").over(placed.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = found.groupBy("key", "doc_id", "cluster_id", "range", "first_id", "first_start", "first_end", (F.col("first_after") - F.col("first_word")).alias("first_words")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("after") - F.min("word")).alias("n_words")
    )
    found = stored(found, "copied-passages")
    kept = found.select(F.col("first_id").alias("doc_id"), F.col("first_start").alias("start"), F.col("first_end").alias("end"), F.col("first_words").alias("n_words"), "cluster_id", F.lit(False).alias("removed"))
    return found.select("doc_id", "start", "end", "n_words", "cluster_id", F.lit(True).alias("removed")).union(kept.distinct())


def repeated_paragraphs(docs: DataFrame, min_words: int = 10, width: int = 5, percent: int = 80, recall: float = 0.9999, rows: int = 2) -> DataFrame:
    """Clusters of paragraphs whose `width`-word shingles overlap by `percent` of their union.

    `docs` has doc_id and text. Paragraphs are the lines of a text; those of fewer than
    `min_words` words are left alone. A pair at the threshold is found with probability
    `recall`, and compared by the 32-bit hashes of all shingles, of which two differing ones in
    a pair of paragraphs are equal with a probability below one in a million. Returns one row for each paragraph that has a partner,
    in its own document or another: (doc_id, start, end, n_words, cluster_id, removed), with
    its byte range in the UTF-8 text. In each cluster the paragraph with the smallest
    (doc_id, start) stays. Null and empty texts have no paragraphs. Rows that share a doc_id
    are one document; identical rows among them count once.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _paragraphs(width, min_words, band_count(percent / 100, rows, recall), rows),
        "doc_id long, start long, end long, n_words long, kind long, shingles array<int>, cells array<long>",
    )
    found = stored(found, "paragraphs")
    places = found.select("doc_id", "start", "end", "n_words", "kind").distinct()
    entries = found.select("kind", F.explode("cells").alias("cell"))
    shared = entries.groupBy("cell").agg(F.min("kind").alias("low"), F.max("kind").alias("high")).where("low < high").select("cell")
    members = stored(entries.join(stored(shared, "bands"), "cell").distinct(), "members")
    members = members.join(members.groupBy("cell").agg(F.count("*").alias("size")), "cell")
    # Equal paragraphs become one row in each task before any of them move.
    sets = found.groupBy("kind").agg(F.first("shingles").alias("shingles")).join(members.select("kind").distinct(), "kind", "left_semi")
    dealt = block_pairs(members.join(sets, "kind"), F.col("size"), F.col("kind"), BLOCK).select("task", "kind", "shingles")
    links = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_linked(percent), "a long, b long")
    clusters = connected_components(links)

    labelled = stored(places.join(clusters, F.col("kind") == F.col("node"), "left").withColumn("cluster", F.coalesce("component", "kind")), "clusters")
    first = F.min(F.struct("doc_id", "start")).alias("first")
    several = labelled.groupBy("cluster").agg(F.count("*").alias("n"), first).where("n > 1").select("cluster", "first")
    return labelled.join(several, "cluster").select(
        "doc_id", "start", "end", "n_words", F.col("cluster").alias("cluster_id"), (F.struct("doc_id", "start") != F.col("first")).alias("removed")
    )


def repeated_text(docs: DataFrame) -> DataFrame:
    """Repeated paragraphs, and passages that still repeat once the removed paragraphs are gone.

    Takes what `repeated_paragraphs` takes, and returns the same columns. Passages are looked
    for in all other paragraphs, also in those that their cluster keeps, and the one that stays
    is chosen among these; see `repeated_passages`.
    """
    paragraphs = stored(repeated_paragraphs(docs), "repeated-paragraphs")
    return paragraphs.union(repeated_passages(docs, paragraphs.where("removed")))
