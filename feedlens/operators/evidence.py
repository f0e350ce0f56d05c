"""Evidence behind critical ghost months, for auditors who have to tell why the feeds disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import month_of, month_text, parse_day
from feedlens.functions.scores import sync_gap
from feedlens.operators.detection import GAP, TIER2
from feedlens.session import cut_lineage
from feedlens.sources.feeds import Feeds, FeedSpec, parsed_rows, typed_feed

KEY = ["pincode", "month_start"]


def _volumes(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Kept rows of a feed with their day and summed counts."""
    volume = reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)) for c in spec.raw_counts])
    kept = parsed_rows(spec, typed_feed(spec, raw)).where("day is not null and pincode is not null")
    return kept.select("feed", *KEY, "day", volume.alias("volume"))


def _all_volumes(feeds: Feeds) -> DataFrame:
    return reduce(DataFrame.unionByName, [_volumes(spec, raw) for spec, raw in feeds.items()])


def _totals(rows: DataFrame) -> DataFrame:
    def own(feed: str) -> Column:
        return F.sum(F.when(F.col("feed") == feed, F.col("volume")).otherwise(0))

    return rows.groupBy(*KEY).agg(
        own("bio").alias("bio"), own("demo").alias("demo"), F.sum("volume").alias("total"),
        F.count_if(F.col("feed") == "bio").alias("bio_rows"), F.count_if(F.col("feed") == "demo").alias("demo_rows"),
    )


def ghost_evidence(feeds: Feeds, gap: float = GAP, tier2: int = TIER2) -> DataFrame:
    """One row per critical month, with signs of its cause.

    ``feeds`` are the feeds as stored, with all their columns. The weak feed is the one of bio and
    demo with the smaller total, the other is the strong one.

    * ``weak_rows`` - rows the weak feed delivered; 0 points to a missing extract;
    * ``peers_silent`` - share of the month's other postal codes for which that feed delivered
      nothing either, null where there are no others;
    * ``active_days``, ``peak_day``, ``peak_share`` - days with rows in the strong feed, the largest
      of them (the earliest of equals) and its share of the feed's total;
    * ``holds_once`` - whether the month stays critical when rows that differ in nothing but
      their load time count once.
    """
    critical = (sync_gap(F.col("bio"), F.col("demo")) > F.lit(gap)) & (F.col("total") > F.lit(tier2))
    rows = _all_volumes(feeds)
    months = cut_lineage(_totals(rows))
    peers = months.groupBy("month_start").agg(
        (F.count(F.lit(1)) - 1).alias("others"), F.count_if(F.col("bio_rows") == 0).alias("bio_silent"), F.count_if(F.col("demo_rows") == 0).alias("demo_silent")
    )
    weak_bio = F.col("bio") < F.col("demo")
    ghosts = cut_lineage(months.where(critical).withColumn("weak_feed", F.when(weak_bio, "bio").otherwise("demo")).withColumn("strong_feed", F.when(weak_bio, "demo").otherwise("bio")))

    strong = rows.join(ghosts.select(*KEY, F.col("strong_feed").alias("feed")), [*KEY, "feed"], "left_semi")
    daily = strong.groupBy(*KEY, "day").agg(F.sum("volume").alias("volume"))
    peaks = daily.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("active_days"), F.max_by("day", F.struct("volume", -F.unix_date("day"))).alias("peak_day"), F.max("volume").alias("peak")
    )

    def counted_once(spec: FeedSpec, raw: DataFrame) -> DataFrame:
        of_ghost = ghosts.select(F.col("pincode").alias("_pincode"), F.col("month_start").alias("_month"))
        same = (F.col("pincode").cast("long") == F.col("_pincode")) & (month_of(parse_day("date")) == F.col("_month"))
        return raw.join(of_ghost, same, "left_semi").dropDuplicates([c for c in raw.columns if c != "loaded_at"])

    lasting = _totals(_all_volumes(feeds.map(counted_once))).where(critical).select(*KEY, F.lit(True).alias("holds"))
    rows_weak = F.when(weak_bio, F.col("bio_rows")).otherwise(F.col("demo_rows"))
    silent = F.when(weak_bio, F.col("bio_silent")).otherwise(F.col("demo_silent")) - (rows_weak == 0).cast("int")
    found = ghosts.join(peers, "month_start").join(peaks, KEY).join(lasting, KEY, "left")
    return found.select(
        "pincode",
        month_text("month_start").alias("month"),
        F.col("total").cast("long").alias("total_txn"),
        "weak_feed",
        rows_weak.alias("weak_rows"),
        F.try_divide(silent.cast("double"), F.col("others")).alias("peers_silent"),
        "active_days",
        "peak_day",
        (F.col("peak") / F.greatest("bio", "demo")).alias("peak_share"),
        F.coalesce("holds", F.lit(False)).alias("holds_once"),
    )
