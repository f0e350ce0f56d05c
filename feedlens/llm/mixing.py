"""Mix of sources to target weights by fitting word budgets.

Documents are counted by exact length in each source. Whole rounds of a source fill most of its
target. Of the documents for the rest, every length gets its share, so that long and short ones have
the same chance. The last few words are a subset-sum problem over the length counts, solved by
dynamic programming, and documents of the chosen lengths are picked in a seeded order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

#: Most words that are left to dynamic programming.
ROOM = 4096
#: Documents that may be handed back, one at a time, until the budget is met exactly.
TRIES = 16
#: Parts into which the documents of one length are cut for picking.
PARTS = 64


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, start: float = 0.5) -> np.ndarray:
    """How many documents of each length to take so that their words come close to `budget`.

    `lengths` are in ascending order. Never takes more than `counts`. Shares that are no whole
    number are carried over to the next length, beginning with `start` (0 to 1), so any stretch of
    lengths keeps its share; only a few documents more or less then meet the budget. Beyond
    half of all words, the documents to leave out are fitted instead, so that many are free to
    choose from.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total <= 0:
        return np.zeros(len(counts), np.int64)
    if budget >= total:
        return counts.copy()
    if 2 * budget > total:
        return counts - fit_budget(lengths, counts, total - budget, start)
    due = np.floor(np.cumsum(counts) * (budget / total) + start).astype(np.int64)
    take = np.minimum(np.diff(due, prepend=0), counts)
    left = budget - int((lengths * take).sum())
    while left < 0:  # drop the shortest document that makes room, or else the longest
        taken = np.flatnonzero(take * lengths)
        k = taken[min(int(np.searchsorted(lengths[taken], -left)), len(taken) - 1)]
        take[k] -= 1
        left += int(lengths[k])
    best = take + _fill(lengths, counts - take, left)
    small = (lengths > 0) & (lengths <= ROOM)
    for k in range(TRIES):  # the gap may fit no document; handing back a few makes other sums possible
        if int((lengths * best).sum()) == budget or not (take * small).any():
            break
        held = np.cumsum(take * small)
        back = int(np.searchsorted(held, int(held[-1] * (k + 0.5) / TRIES), "right"))
        take[back] -= 1
        left += int(lengths[back])
        found = take + _fill(lengths, counts - take, left)
        best = max(best, found, key=lambda x: int((lengths * x).sum()))
    return best


def _fill(lengths: np.ndarray, free: np.ndarray, left: int) -> np.ndarray:
    """Free documents, few and long ones if possible, whose words come closest to `left` from below."""
    take = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for k in order:
        if lengths[k] and left > ROOM:
            take[k] = min(int(free[k]), (left - ROOM) // int(lengths[k]))
            left -= int(take[k] * lengths[k])
    reached, mask, steps = 1, (1 << (left + 1)) - 1, []
    for k in order:
        size, more, part = int(lengths[k]), int(free[k] - take[k]), 1
        while size and more > 0 and part * size <= left and not reached >> left & 1:
            part = min(part, more)
            steps.append((k, part, reached))
            reached |= (reached << part * size) & mask
            more, part = more - part, part * 2
    at = reached.bit_length() - 1
    for k, part, before in reversed(steps):
        if not before >> at & 1:
            take[k] += part
            at -= part * int(lengths[k])
    return take


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """(source, position, source_size, target) for documents given as (source, size).

    Sources in code point order, null last, weigh `weights` in turn and share the words of all.
    A target stops at `max_repeats` times its source; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("position", position)
    totals = stored(totals.withColumn("weight", F.get(cycle, F.col("position") % len(weights))), "sources")
    cap, level, before = F.col("source_size") * max_repeats, 0.0, -1.0
    while level != before:
        before = level
        full = cap <= F.col("weight") * level
        words, capped, weight = totals.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        level = (words - (capped or 0)) / weight if weight else level
    return totals.select("source", "position", "source_size", F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def _plan(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        budget = int(np.rint(rows["rest"].iloc[0]))
        start = np.random.default_rng([seed, int(rows["position"].iloc[0])]).random()
        rows["picked"] = fit_budget(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), budget, start)
        return rows[["position", "size", "picked"]]

    return plan


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often each document goes into the mix.

    `docs` has doc_id, text and source. Returns one row for each row of `docs`: (doc_id, size,
    source_size, target, repeats, taken), where size counts the words separated by ASCII white
    space (a null text has none) and taken is size times repeats. No document is repeated more
    than `max_repeats` times. The same rows and seed give the same mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(sizes, weights, max_repeats)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(targets.withColumn("rounds", rounds).withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")), "targets")
    placed = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop("source")
    placed = placed.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("part", F.pmod("order", F.lit(PARTS)))

    parts = stored(placed.groupBy("position", "size", "part").agg(F.count("*").alias("n"), F.first("rest").alias("rest")), "lengths")
    by_length = parts.groupBy("position", "size").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    plan = by_length.groupBy("position").applyInPandas(_plan(seed), "position int, size long, picked long")
    before = F.sum("n").over(Window.partitionBy("position", "size").orderBy("part")) - F.col("n")
    quotas = parts.withColumn("before", before).join(plan, ["position", "size"])
    quotas = quotas.select("position", "size", "part", F.greatest(F.col("picked") - F.col("before"), F.lit(0)).alias("quota"))

    number = F.row_number().over(Window.partitionBy("position", "size", "part").orderBy("order", "doc_id"))
    picked = placed.withColumn("number", number).join(quotas, ["position", "size", "part"])
    repeats = F.col("rounds") + (F.col("number") <= F.col("quota")).cast("long")
    return picked.select("doc_id", "size", "source_size", "target", repeats.alias("repeats"), (F.col("size") * repeats).alias("taken"))
