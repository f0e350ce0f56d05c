"""Written intermediate tables, and whole key groups inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the session's shared folder and read it back.

    The copy survives lost executors, and its file sizes let Spark decide whether a later
    join may broadcast it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by `key` so that no run of equal keys is split.

    Yields tables with the row bounds of their runs: run i covers rows bounds[i] to bounds[i + 1].
    """
    held: list[pa.Table] = []

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table[key].to_numpy()
        return table.combine_chunks(), np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        table, keys = pa.Table.from_batches([batch]), batch.column(key).to_numpy()
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield cut(pa.concat_tables(held))
            held = []
        if keys[0] != keys[-1]:
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield cut(pa.concat_tables([*held, table.slice(0, last)]))
            held, table = [], table.slice(last)
        held.append(table)
    if held:
        yield cut(pa.concat_tables(held))


def block_pairs(rows: DataFrame, size: Column, member: Column, per_block: int) -> DataFrame:
    """Deal the rows of large groups to tasks so that any two rows of a group meet in one.

    `rows` has a long column `cell`; a group of more than `per_block` rows is cut into blocks,
    and each pair of blocks becomes one task. Adds the long column `task` and the int column
    `side`: in a task of two different blocks, rows of the first have 0 and of the second 1,
    and only rows of different sides need comparing; in a task of one block, all have -1.
    """
    blocks = F.ceil(size / F.lit(per_block)).cast("int")
    return (
        rows.withColumn("_blocks", blocks)
        .withColumn("_own", F.pmod(F.xxhash64(member, "cell"), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("task", F.xxhash64("cell", F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), -1).otherwise((F.col("_own") > F.col("_other")).cast("int")))
        .drop("_blocks", "_own", "_other")
    )
