"""Benchmark decontamination with a positional inverted index of the training corpus.

Only terms that can decide a match are indexed: for every window of a benchmark item, its
rarest terms in the corpus. Their postings, each shifted by the term's place in the item, meet
on the position where the item would begin in the document. Positions on which a whole window's
rarest terms agree are then compared word for word. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

#: ASCII characters that end a word; letters, digits and everything beyond ASCII belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest terms of each window that have to agree before words are compared.
RAREST = 3
#: Benchmark words joined at a time; a longer benchmark is searched in blocks of this size, so
#: that what is broadcast has a bound.
BLOCK_WORDS = 200_000


def terms(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _anchors(items: DataFrame, corpus: DataFrame, window: int) -> DataFrame:
    """(item, place, term) of the rarest corpus terms in each window of each item."""
    placed = items.select("item", F.col("words"), F.posexplode("words").alias("place", "term"))
    vocabulary = placed.select("term").distinct()
    counts = corpus.select(F.explode("words").alias("term")).join(F.broadcast(vocabulary), "term").groupBy("term").agg(F.count("*").alias("found"))
    counts = stored(counts, "term-counts")
    last = F.greatest(F.size("words") - window, F.lit(0))
    first = F.greatest(F.col("place") - window + 1, F.lit(0))
    windows = placed.join(counts, "term", "left").select(
        "item", "place", "term", F.coalesce("found", F.lit(0)).alias("found"), F.explode(F.sequence(first, F.least("place", last))).alias("start")
    )
    ranked = windows.groupBy("item", "start").agg(F.slice(F.sort_array(F.collect_list(F.struct("found", "place", "term"))), 1, RAREST).alias("rarest"))
    return ranked.select("item", F.explode("rarest").alias("r")).select("item", "r.place", "r.term").distinct()


def _blocks(items: DataFrame) -> list[DataFrame]:
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    n = ceil(total / BLOCK_WORDS)
    return [items.where(F.pmod(F.xxhash64("item"), F.lit(n)) == k) for k in range(n)]


def _prepared(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    corpus = docs.select("doc_id", terms(F.col("text")).alias("words"))
    items = items.select("item_id", terms(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    return corpus, stored(items.withColumn("item", F.xxhash64("item_id", "words")), "items")


def _postings(corpus: DataFrame, anchors: DataFrame) -> DataFrame:
    """(doc_id, item, place, shift): where each item would begin for an indexed term to fit."""
    listed = corpus.select("doc_id", F.posexplode("words").alias("at", "term"))
    return listed.join(F.broadcast(anchors), "term").select("doc_id", "item", "place", (F.col("at") - F.col("place")).alias("shift"))


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every occurrence in `docs` of `window` consecutive words of a benchmark item.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. An item of
    fewer words is one window; an item or a document without words, or a null text, has no
    matches. Returns (doc_id, item_id, start, length): the matched words of the document.
    Rows that share a doc_id are searched each and reported under that id.
    """
    corpus, items = _prepared(docs, items)
    found = None
    for block in _blocks(items):
        anchors = stored(_anchors(block, corpus, window), "anchors")
        begins = _postings(corpus, anchors).groupBy("doc_id", "item", "shift").agg(F.count("*").alias("agree"))
        lined_up = begins.join(F.broadcast(block.select("item", "item_id", F.col("words").alias("sought"))), "item")
        lined_up = stored(lined_up.where(F.col("agree") >= F.least(F.lit(RAREST), F.size("sought"))).drop("agree"), "candidates")
        length = F.least(F.lit(window), F.size("sought"))
        starts = F.filter(
            F.sequence(F.lit(0), F.size("sought") - length),
            lambda j: (F.col("shift") + j >= 0)
            & (F.slice("words", F.greatest(F.col("shift") + j + 1, F.lit(1)), length) == F.slice("sought", j + 1, length)),
        )
        # Texts are split into words after the join, which moves them as they are.
        placed = docs.select("doc_id", "text").join(lined_up.hint("merge"), "doc_id").withColumn("words", terms(F.col("text")))
        matches = placed.select("doc_id", "item_id", "shift", length.alias("length"), F.explode(starts).alias("j"))
        matches = matches.select("doc_id", "item_id", (F.col("shift") + F.col("j")).alias("start"), "length").distinct()
        found = matches if found is None else found.union(matches)
    if found is None:
        return corpus.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0).alias("start"), F.lit(0).alias("length"))
    return stored(found, "matches")


def proximity_matches(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 5) -> DataFrame:
    """Places where an item's rarest terms all occur near their places in the item.

    Each term may lie up to `slack` words off, so edited passages are found too. Returns
    (doc_id, item_id, start): the lowest word position, rounded down to a multiple of
    `slack` + 1, at which the item would begin. Inputs are those of `phrase_matches`.
    """
    corpus, items = _prepared(docs, items)
    found = corpus.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0).alias("start"))
    step = slack + 1
    for block in _blocks(items):
        anchors = stored(_anchors(block, corpus, window), "anchors")
        bucket = F.floor(F.col("shift") / step).cast("int")
        near = _postings(corpus, anchors).select("doc_id", "item", "place", F.explode(F.array(bucket, bucket - 1)).alias("bucket")).distinct()
        needed = anchors.groupBy("item").agg(F.count("*").alias("needed")).join(block.select("item", "item_id"), "item")
        agreed = near.groupBy("doc_id", "item", "bucket").agg(F.count("*").alias("agree")).join(needed, "item").where("agree = needed")
        found = found.union(agreed.groupBy("doc_id", "item_id").agg((F.min("bucket") * step).cast("int").alias("start")))
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie inside a benchmark passage.

    Takes what `phrase_matches` takes. Returns one row for each row of `docs`: (doc_id,
    n_words, n_hit, item_ids, contaminated), with the distinct ids of the items found, sorted
    as strings.
    """
    matches = phrase_matches(docs, items, window)
    positions = matches.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    hits = positions.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    named = matches.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    found = stored(hits.join(named, "doc_id"), "hits")
    lengths = docs.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
    return lengths.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
