"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document's signature holds 32 symbols of 16 bits, each drawn from the smallest hash of its
shingle set under one reordering. The signature is split into 8 chunks of 4 symbols. Two
signatures that differ in at most 15 symbols differ in at most one symbol of some chunk, so they
agree on one of the 32 keys that a chunk has once any one of its symbols is masked. Equal keys
therefore find every pair within that distance. Found pairs are confirmed on the full sets.

Links only matter up to connected groups, so large groups of copies are never paired all against
all: each row is first compared with the first row of its keys, and later rounds compare only rows
that are still in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.hashing import U64, mix, shingle_sets
from feedlens.llm.tables import stored, whole_runs

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 8, 4, 16
#: Symbols in which two signatures may differ and still share a key: one in every chunk but one, which may have two.
REACH = 2 * CHUNKS - 1
#: Size of the blocks into which a task's rows are cut, and what a row counts at least.
BLOCK_BYTES, ROW_BYTES = 1 << 24, 1 << 13

_FACTORS = mix(np.arange(701, 701 + CHUNKS * CHUNK_SYMBOLS, dtype=U64)) | U64(1)
_PLACES = np.arange(CHUNK_SYMBOLS, dtype=U64) * U64(SYMBOL_BITS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The chunks of a non-empty shingle set's signature, one 64-bit number each."""
    lowest = np.full(len(_FACTORS), ~U64(0))
    for first in range(0, len(shingles), 512):
        np.minimum(lowest, (_FACTORS[:, None] * shingles[None, first : first + 512]).min(axis=1), out=lowest)
    symbols = mix(lowest) >> U64(64 - SYMBOL_BITS)
    return (symbols.reshape(CHUNKS, CHUNK_SYMBOLS) << _PLACES).sum(axis=1, dtype=U64)


def _signed(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "chunks"],
            )

    return run


def _shingle_rows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return run


def masked_keys(chunks: str) -> Column:
    """One key for each chunk and each of its symbols that is left out."""
    keys = []
    for chunk in range(CHUNKS):
        for symbol in range(CHUNK_SYMBOLS):
            rest = ~(((1 << SYMBOL_BITS) - 1) << (symbol * SYMBOL_BITS))
            rest = rest if rest >= -(1 << 63) else rest + (1 << 64)
            keys.append(F.xxhash64(F.lit(chunk * CHUNK_SYMBOLS + symbol), F.col(chunks)[chunk].bitwiseAND(F.lit(rest))))
    return F.array(*keys)


def symbol_distance(a: str, b: str) -> Column:
    """Number of symbols in which two signatures differ."""

    def differing(chunk: int) -> Column:
        bits = F.col(a)[chunk].bitwiseXOR(F.col(b)[chunk])
        for shift in (8, 4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
            if shift == 8:
                bits = bits.bitwiseAND(F.lit(0x00FF00FF00FF00FF))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0001000100010001)))

    return reduce(add, (differing(chunk) for chunk in range(CHUNKS)))


def _dealt(members: DataFrame) -> DataFrame:
    """Deal the rows of each key to tasks of bounded size in which all open pairs meet.

    Rows of the group that the key's first row belongs to are settled among themselves. Only
    the others, the asking rows, have to meet every row, so a large settled group is moved
    once for each block of asking rows. Adds `task`, `asks` and `answers`.
    """
    weight = F.lit(ROW_BYTES) + 8 * F.col("n_shingles")
    asking = F.col("component") != F.col("lead_component")
    blocks = members.groupBy("key").agg(F.sum(weight).alias("all"), F.sum(F.when(asking, weight)).alias("open")).where("open is not null")
    blocks = blocks.select("key", *(F.ceil(F.col(c) / BLOCK_BYTES).cast("int").alias(f"{c}_blocks") for c in ("all", "open")))

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("node", "key"), F.col(count)).cast("int")

    def cells(asked: Column, answered: Column) -> Column:
        return F.flatten(F.transform(asked, lambda i: F.transform(answered, lambda j: F.struct(i.alias("i"), j.alias("j")))))

    every_open, every_all = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("open_blocks", "all_blocks"))
    as_answer = cells(every_open, F.array(part("all_blocks")))
    as_question = cells(F.array(part("open_blocks")), every_all)
    return (
        members.join(blocks, "key")
        .withColumn("cell", F.explode(F.when(asking, F.array_union(as_answer, as_question)).otherwise(as_answer)))
        .withColumn("asks", asking & (F.col("cell.i") == part("open_blocks")))
        .withColumn("answers", F.col("cell.j") == part("all_blocks"))
        .withColumn("task", F.xxhash64("key", "cell"))
        .drop("cell", "open_blocks", "all_blocks")
    )


def _open_pairs(rows: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a task's rows that are within reach, of different groups and not yet compared.

    A pair that shares several keys is taken under the first of them only. Pairs with the key's
    first row were compared before.
    """
    symbols, sizes, group, node = rows["chunks"].view(np.uint16), rows["n_shingles"], rows["component"], rows["node"]
    slot, lead, asks = rows["slot"][0], rows["lead"][0], rows["asks"]
    free = node != lead
    right = np.flatnonzero(rows["answers"] & free)
    left = np.flatnonzero(asks & free)
    settled = group == rows["lead_component"][0]
    for first in range(0, len(left), 128):
        i = left[first : first + 128]
        near = (symbols[i, None] != symbols[None, right]).sum(axis=2, dtype=np.uint8) <= REACH
        near &= group[i, None] != group[None, right]
        near &= settled[None, right] | (node[i, None] < node[None, right])
        near &= 100 * np.minimum(sizes[i, None], sizes[None, right]) >= percent * np.maximum(sizes[i, None], sizes[None, right])
        a, b = np.nonzero(near)
        a, b = i[a], right[b]
        differs = (symbols[a] != symbols[b]).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
        chunk = (differs.sum(axis=2) <= 1).argmax(axis=1)
        own = chunk * CHUNK_SYMBOLS + differs[np.arange(len(a)), chunk].argmax(axis=1) == slot
        yield a[own], b[own]


_ROW = "task long, key long, slot int, lead long, lead_component long, node long, component long, n_shingles long, asks boolean, answers boolean, chunks array<long>"
_COLUMNS = [field.split()[0] for field in _ROW.split(", ")]


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, dict[str, np.ndarray]]]:
    """The rows of each task, as a table and as arrays."""
    for table, bounds in whole_runs(batches, "task"):
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            rows = table.slice(first, last - first)
            arrays = {name: rows[name].to_numpy() for name in _COLUMNS[1:-1]}
            arrays["chunks"] = rows["chunks"].combine_chunks().flatten().to_numpy().reshape(-1, CHUNKS)
            yield rows, arrays


def _rows_to_compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the rows of each task that have an open pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows in _tasks(batches):
            wanted = np.zeros(len(table), bool)
            for a, b in _open_pairs(rows, percent):
                wanted[a] = wanted[b] = True
            if wanted.any():
                yield from table.filter(pa.array(wanted)).select(_COLUMNS).to_batches()

    return run


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects what the links a[i] - b[i] connect."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        found = label.copy()
        np.minimum.at(found, x, low)
        np.minimum.at(found, y, low)
        found = found[found]
        if (found == label).all():
            return nodes, nodes[label]
        label = found


def _compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the full sets of each task's open pairs and return links between groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows in _tasks(batches):
            sets = table["shingles"].combine_chunks()
            starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
            ends, sizes, found = np.append(starts[1:], len(codes)), rows["n_shingles"], []
            marked = np.zeros(codes.max() + 1, np.int64)
            for a, b in _open_pairs(rows, percent):
                for i in np.unique(a):
                    own = codes[starts[i] : ends[i]]
                    marked[own] = 1
                    others = b[a == i]
                    both = np.add.reduceat(marked[codes], starts)[others] if len(others) > len(starts) // 4 else np.array([marked[codes[starts[j] : ends[j]]].sum() for j in others])
                    marked[own] = 0
                    others = others[(100 + percent) * both >= percent * (sizes[i] + sizes[others])]
                    found.append(np.stack([np.full(len(others), rows["component"][i]), rows["component"][others]]))
            if found:
                a, b = spanning_links(*np.concatenate(found, axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose sets of `width`-word shingles overlap by `percent` of their union.

    `docs` has `doc_id` and `text`; other columns are ignored. Returns (doc_id, n_shingles,
    component_id), one row for each input row. The component is the smallest doc_id reachable by
    links. A text of fewer than `width` words has its word sequence as one shingle; a text
    without words, or a null, links with nothing. Rows that share a doc_id count as one document,
    linked with whatever any of their texts is linked with. Every returned link is confirmed on
    the full sets. At the default threshold a pair is missed only when its signatures differ in
    more than `REACH` symbols, which happens to about 3 in a million pairs that just reach it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signed(width), "doc_id long, n_shingles long, digest binary, chunks array<long>"), "signatures")
    distinct = signed.where("digest is not null").groupBy("digest")
    distinct = stored(distinct.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("chunks").alias("chunks")), "distinct-sets")

    keys = distinct.select("node", F.posexplode(masked_keys("chunks")).alias("slot", "key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("lead"), F.count("*").alias("size")).where("size > 1").drop("size")
    # Spark takes exploded rows and arrays for much smaller than they are and would broadcast them.
    members = stored(keys.hint("merge").join(shared, "key"), "members")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = stored(nodes.select(F.col("node").alias("doc_id")).distinct(), "wanted")
        return stored(docs.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(_shingle_rows(width), "node long, shingles array<long>"), "sets")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in table.columns))

    described = distinct.select("node", "n_shingles", "chunks").hint("merge")
    pairs = members.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(side(described, "a"), "a").join(side(described, "b"), "b").where(symbol_distance("chunks_a", "chunks_b") <= REACH)
    pairs = stored(pairs.where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")).select("a", "b"), "pairs")
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    linked = pairs.join(side(sets, "a"), "a").join(side(sets, "b"), "b").where((100 + percent) * both >= percent * (F.size("shingles_a") + F.size("shingles_b")))
    near = connected_components(linked.select("a", "b"))

    lead_groups = near.select(F.col("node").alias("lead"), F.col("component").alias("lead_component"))
    grouped = members.join(near, "node", "left").join(lead_groups, "lead", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node")).withColumn("lead_component", F.coalesce("lead_component", "lead"))
    dealt = _dealt(grouped.join(described, "node")).select(_COLUMNS).repartition("task").sortWithinPartitions("task")
    left = stored(dealt.mapInArrow(_rows_to_compare(percent), _ROW), "open-rows")
    with_sets = left.join(sets_of(left), "node").select(*_COLUMNS, "shingles").repartition("task").sortWithinPartitions("task")
    final = connected_components(near.toDF("a", "b").union(with_sets.mapInArrow(_compare(percent), "a long, b long")))

    firsts = distinct.select("digest", F.col("node").alias("first_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(firsts, "digest", "left")
        .join(final, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
