"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of `length` bytes is tied to one anchor inside it: the short substring whose hash
is smallest, the leftmost of equals. Equal strings have equal anchors at equal offsets, so all
strings of one anchor occurrence can be treated as one span and compared by hash:

* where the bytes common to all strings of a span occur only once, none of them is repeated;
* where the whole span, aligned on its anchor, occurs again, all of them are repeated;
* any other span is cut by offset and its parts are compared in the same way, down to single
  strings.

Each comparison is an aggregation over hashes, so no group of copies is ever gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hashing import U64, chunks, first_minima, mix, segment_hashes, text_buffers
from feedlens.llm.tables import stored

#: Offsets per span after each cut.
CUTS = (16, 1)
SPAN_COLUMNS = "key long, low int, high int, anchor int, core long, whole long"


def _span_table(keys: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, core: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    ints = [pa.array(x.astype(np.int32)) for x in (low, high, anchor)]
    return pa.RecordBatch.from_arrays([pa.array(keys), *ints, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], ["key", "low", "high", "anchor", "core", "whole"])


def _aligned(hashes: np.ndarray, before: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Add to a hash where its bytes lie relative to the anchor, and how many strings it stands for."""
    return mix(hashes + before.astype(U64) * U64(0x9E3779B97F4A7C15) + np.asarray(count).astype(U64) * U64(0xC2B2AE3D27D4EB4F))


def _anchored_spans(length: int, anchor_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, offsets = text_buffers(batch.column(1))
            for first, last in chunks(offsets):
                base = offsets[first]
                part, own = data[base : offsets[last]], offsets[first : last + 1] - base
                if len(part) < length:
                    continue
                grams = segment_hashes(part, slice(0, len(part) - anchor_bytes + 1), slice(anchor_bytes, len(part) + 1), False)
                anchors = first_minima(grams, length - anchor_bytes + 1)
                starts = np.arange(len(anchors))
                text = np.searchsorted(own, starts, "right") - 1
                inside = starts + length <= own[text + 1]
                anchors, starts, text = anchors[inside], starts[inside], text[inside]
                if not len(starts):
                    continue
                heads = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
                low, high = starts[heads], starts[np.concatenate([heads[1:], [len(starts)]]) - 1]
                anchor, text = anchors[heads], text[heads]
                whole = _aligned(segment_hashes(part, low, high + length, False), anchor - low, high - low)
                yield _span_table(keys[first + text], low - own[text], high - own[text], anchor - own[text], grams[anchor], whole)

    return run


def _cut_spans(length: int, offsets_each: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the spans listed with each text into parts of `offsets_each` anchor offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            spans = lists.flatten()
            low, high, anchor = (spans.field(k).to_numpy().astype(np.int64) for k in range(3))
            keys = batch.column(0).to_numpy()
            for first, last in chunks(offsets):
                rows = slice(bounds[first], bounds[last])
                text = np.repeat(np.arange(first, last), np.diff(bounds[first : last + 1]))
                begin = offsets[text] - offsets[first]
                a, b, c = low[rows] + begin, high[rows] + begin, anchor[rows] + begin
                top, bottom = (c - b) // offsets_each, (c - a) // offsets_each
                each = bottom - top + 1
                at = np.repeat(np.arange(len(a)), each)
                block = top[at] + np.arange(len(at)) - np.repeat(np.cumsum(each) - each, each)
                nearest, farthest = c[at] - block * offsets_each, c[at] - (block + 1) * offsets_each + 1
                a, b, c, begin = np.maximum(a[at], farthest), np.minimum(b[at], nearest), c[at], begin[at]
                part = data[offsets[first] : offsets[last]]
                core = _aligned(segment_hashes(part, nearest, farthest + length, False), block, offsets_each)
                whole = _aligned(segment_hashes(part, a, b + length, False), c - a, b - a)
                yield _span_table(keys[text[at]], a - begin, b - begin, c - begin, core, whole)

    return run


def _compared(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(spans whose strings are all repeated, one span of each kind that needs a closer look)."""
    spans = stored(spans, "spans")
    # Written first, so that a join can split the rows of a core that very many spans share.
    again = stored(spans.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    spans = stored(spans.join(again, "core"), "shared-spans")
    kinds = spans.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "low", "high", "anchor")).alias("one"))
    kinds = stored(kinds, "span-kinds")
    repeated = spans.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select("key", "low", "high")
    several = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return repeated, kinds.join(several, "core").select("one.*")


def _without(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge each text's repeated strings into runs and take the runs out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            out: list[tuple] = []
            for k, spans in enumerate(batch.column(2)):
                bounds = np.array(sorted((s["low"], s["high"] + length) for s in spans.as_py()))
                reach = np.maximum.accumulate(bounds[:, 1])
                heads = np.flatnonzero(np.concatenate([[True], bounds[1:, 0] > reach[:-1]]))
                starts, ends = bounds[heads, 0], reach[np.concatenate([heads[1:], [len(reach)]]) - 1]
                text, digest = data[offsets[k] : offsets[k + 1]], hashlib.sha256()
                for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True):
                    digest.update(text[a:b].tobytes())
                removed = [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                out.append((removed, digest.hexdigest()))
            runs = pa.array([r for r, _ in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array([d for _, d in out])], ["key", "removed", "kept_sha256"])

    return run


def repeated_spans(docs: DataFrame, length: int = 400, anchor_bytes: int = 128) -> DataFrame:
    """Find each text's bytes that lie in a `length`-byte string that also starts elsewhere.

    `docs` has doc_id and text; texts are compared as UTF-8, a null as an empty one, and no
    string crosses texts. A string may repeat within one text, also overlapping itself.
    Returns (doc_id, n_bytes, removed, kept_sha256), one row for each row of `docs`: the
    maximal runs of such bytes as (start, end) offsets, and the digest of all other bytes.
    A repeated row is a copy like any other.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.where(F.octet_length("text") >= length).mapInArrow(_anchored_spans(length, anchor_bytes), SPAN_COLUMNS)
    found, open_spans = _compared(spans)
    repeated = stored(found, "repeated")
    involved = stored(repeated.select("key").union(open_spans.select("key")).distinct(), "involved")
    copied = stored(texts.join(involved, "key", "left_semi").dropDuplicates(["key"]), "texts")
    for offsets_each in CUTS:
        listed = open_spans.groupBy("key").agg(F.collect_list(F.struct("low", "high", "anchor")).alias("spans"))
        parts = copied.join(listed, "key").select("key", "text", "spans").mapInArrow(_cut_spans(length, offsets_each), SPAN_COLUMNS)
        found, open_spans = _compared(parts)
        repeated = repeated.union(found)
    runs = repeated.groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    removed = copied.join(runs, "key").select("key", "text", "spans").mapInArrow(_without(length), "key long, removed array<struct<start: long, end: long>>, kept_sha256 string")
    whole = docs.select("doc_id", key.alias("key"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha"))
    return whole.join(removed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.array().cast("array<struct<start: long, end: long>>")).alias("removed"), F.coalesce("kept_sha256", "sha").alias("kept_sha256")
    )
