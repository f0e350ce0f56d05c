"""Removal of boilerplate lines that spread over many sites.

Each line's sites are counted in a mergeable HyperLogLog sketch. For lines whose estimate comes
near the limit, the documents of every site are counted exactly: a site counts only if the line
stands in a set share of them, since short lines repeat by chance on any site that is large enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

SKETCH_BITS = 12
#: Three standard errors of a sketch with 2**12 registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: White space that may stand around a line, the carriage return of CRLF line ends included.
BLANKS = " \t\r\f\v\x85\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
#: Widespread lines that a copy with lines of its own has at least; fewer are a footer or the like.
COPIED_LINES = 3


def widespread_lines(lines: DataFrame, min_sites: int, min_share: float = 0.005) -> DataFrame:
    """`line` values that are usual on at least `min_sites` sites; `lines` has line, site and key.

    A line is usual on a site if at least `min_share` of the site's documents, told apart by
    `key`, have it. Rows with a null site count for no site.
    """
    lines = lines.where("site is not null")
    frequent = lines.groupBy("line").agg(F.count("site").alias("n")).where(F.col("n") >= min_sites).select("line")
    sketches = lines.join(frequent, "line").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    sketches = stored(sketches.where(F.col("sites") >= min_sites * (1 - MARGIN)).select("line"), "line-sites")
    found = lines.join(sketches, "line", "left_semi").select("line", "site", "key").distinct().groupBy("line", "site").agg(F.count("*").alias("n"))
    sites = stored(lines.select("site", "key").distinct().groupBy("site").agg(F.count("*").alias("documents")), "sites")
    usual = found.join(sites, "site").where(F.col("n") >= min_share * F.col("documents"))
    return usual.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line")


def _copied_lines(marked: DataFrame, max_share: float) -> DataFrame:
    """`line` values that are widespread because whole documents were copied.

    A text is a copy if its widespread lines recur in the same order on another site, make up
    more than `max_share` of it, and are all its lines or at least `COPIED_LINES`. A line is
    copied if most texts with it are copies.
    """
    order = F.transform(F.sort_array(F.collect_list(F.struct("place", "line"))), lambda x: x["line"])
    texts = marked.groupBy("key", "site", "size", "filled").agg(F.sum("chars").alias("chars"), F.count("*").alias("n"), F.xxhash64(order).alias("sequence"))
    texts = stored(texts, "marked-texts")
    several = texts.groupBy("sequence").agg(F.min("site").alias("low"), F.max("site").alias("high")).where("low < high").select("sequence")
    whole = (F.col("n") == F.col("filled")) | (F.col("n") >= COPIED_LINES)
    copies = texts.where((F.col("chars") > max_share * F.col("size")) & whole).join(several, "sequence", "left_semi")
    copies = stored(copies.select("key").distinct().withColumn("copy", F.lit(1)), "copies")
    votes = marked.select("line", "key").distinct().join(copies, "key", "left").groupBy("line").agg(F.count("copy").alias("copies"), F.count("*").alias("n"))
    return stored(votes.where("2 * copies > n").select("line"), "copied-lines")


def drop_widespread_lines(docs: DataFrame, min_sites: int = 10, max_share: float = 0.5, min_share: float = 0.005) -> DataFrame:
    """Remove from each text the lines that are usual on at least `min_sites` distinct sources.

    `docs` has doc_id, text and source. A line is usual on a source if at least `min_share` of
    the source's documents that have text contain it. Lines are compared without surrounding white
    space, so CRLF texts are treated like others; blank lines are kept and never counted. Lines that spread because whole documents were copied stay,
    for document deduplication to judge: those that mostly stand in texts of which more than
    `max_share` recurs line by line on another source. All others go, whatever their share.

    Returns the rows with their columns as they were, but for text, and n_lines and n_removed
    added (replacing columns of those names). A null text stays null with no lines. Repeated
    rows are treated alike and all returned.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    split = F.split("text", "\n")
    filled = F.size(F.filter(split, lambda x: F.trim(x, F.lit(BLANKS)) != ""))
    # Computed before the texts are taken apart, or else once for every line.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("source").alias("site"), F.length("text").alias("size"), filled.alias("filled"), split.alias("parts"))
    lines = texts.select("key", "site", "size", "filled", F.posexplode("parts").alias("place", "content"))
    lines = lines.withColumn("content", F.trim("content", F.lit(BLANKS))).where("content <> ''")
    lines = stored(lines.select("key", "site", "size", "filled", "place", F.xxhash64("content").alias("line"), F.length("content").alias("chars")), "lines")
    marked = stored(lines.join(widespread_lines(lines, min_sites, min_share), "line").distinct(), "marked")
    removed = marked.join(_copied_lines(marked, max_share), "line", "left_anti").groupBy("key").agg(F.collect_set("place").alias("places"))
    text = F.col("row.text")
    places = F.coalesce("places", F.array().cast("array<int>"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(places, i)), "\n")
    return rows.join(removed.hint("merge"), "key", "left").select(
        *kept,
        F.when(F.size(places) == 0, text).otherwise(left).alias("text"),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.size(places).cast("long").alias("n_removed"),
    )
