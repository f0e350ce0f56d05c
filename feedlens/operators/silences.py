"""Feeds and months that are silent together at many postal codes.

Silences that always come together are one pattern, so only complete patterns are listed: those
to which no silence can be added without losing postal codes. They are grown level by level. A
pattern gets one more silence, and then every silence that its remaining postal codes all share.
Each complete pattern is reached in one way only: by the last silence in order that had to be added.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.quality import feed_months
from feedlens.session import cut_lineage
from feedlens.sources.feeds import FEEDS, Feeds

#: Silences kept in one number of a set.
BITS = 62


def _has(words: str, item: Column) -> Column:
    return F.getbit(F.get(words, F.floor(item / BITS).cast("int")), (item % BITS).cast("int")) == 1


def silence_patterns(feeds: Feeds, min_share: float = 0.05) -> DataFrame:
    """Complete sets of silences that at least ``min_share`` of all postal codes have in common.

    A silence is a feed and month without kept rows of a postal code that another feed reports.
    Returns ``silences`` (texts like ``enrol 2025-03``), ``pincodes``, the number of postal codes
    that have them all, and ``share``. The driver sees only the list of frequent silences, at
    most one per feed and month.
    """
    silent = F.array_compact(F.array(*[F.when(F.col(f"{spec.name}_rows") == 0, F.concat(F.lit(f"{spec.name} "), "month")) for spec in FEEDS]))
    have = cut_lineage(feed_months(feeds).groupBy("pincode").agg(F.array_sort(F.flatten(F.collect_list(silent))).alias("silences")))
    total = have.count()
    least = max(1, ceil(min_share * total - 1e-9))
    frequent = have.select(F.explode("silences").alias("silence")).groupBy("silence").count().where(F.col("count") >= least)
    names = sorted(row["silence"] for row in frequent.collect())
    if not names:
        return have.select("silences", F.lit(0).cast("long").alias("pincodes"), F.lit(0.0).alias("share")).limit(0)

    def word(part: list[str]) -> Column:
        """One number with a bit for each of the silences in ``part`` that a postal code has."""
        bits = [F.when(F.array_contains("silences", name), F.lit(1 << i)).otherwise(0) for i, name in enumerate(part)]
        return sum(bits, F.lit(0).cast("long"))

    def shared(column: str) -> Column:
        return F.array(*[F.bit_and(F.get(column, F.lit(k))) for k in range(ceil(len(names) / BITS))])

    # Postal codes with the same silences are one row from here on.
    sets = have.select(F.array(*[word(names[k : k + BITS]) for k in range(0, len(names), BITS)]).alias("own")).groupBy("own").agg(F.count("*").alias("n"))
    whole = sets.agg(shared("own").alias("pattern"), F.sum("n").alias("pincodes")).withColumn("last", F.lit(-1))
    rows = cut_lineage(sets.join(F.broadcast(whole), how="cross").select("pattern", "last", "own", "n"))
    levels = [whole.select("pattern", "pincodes")]
    items = F.sequence(F.lit(0), F.lit(len(names) - 1))
    while True:
        more = F.filter(items, lambda i: (i > F.col("last")) & _has("own", i) & ~_has("pattern", i))
        grown = rows.select("pattern", "own", "n", F.explode(more).alias("item"))
        found = grown.groupBy("pattern", "item").agg(shared("own").alias("complete"), F.sum("n").alias("pincodes")).where(F.col("pincodes") >= least)
        # A pattern that gains a silence before the added one is reached from there.
        found = found.where(~F.exists(items, lambda i: (i < F.col("item")) & _has("complete", i) & ~_has("pattern", i)))
        found = cut_lineage(found)
        if found.isEmpty():
            break
        levels.append(found.select(F.col("complete").alias("pattern"), "pincodes"))
        rows = cut_lineage(grown.join(found, ["pattern", "item"]).select(F.col("complete").alias("pattern"), F.col("item").alias("last"), "own", "n"))
    patterns = levels[0]
    for level in levels[1:]:
        patterns = patterns.union(level)
    listed = F.filter(items, lambda i: _has("pattern", i))
    texts = F.transform(listed, lambda i: F.get(F.array(*map(F.lit, names)), i))
    return patterns.select(texts.alias("silences"), "pincodes", (F.col("pincodes") / total).alias("share")).where(F.size("silences") > 0)
