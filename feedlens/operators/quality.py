"""Data-quality checks and feed reports over the raw feeds and the master.

Each check returns a small ``DataFrame`` of counts computed in one pass per feed. The master
build refuses to write when its own checks (unique key, no null cell) fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import month_text, months_between_days, parse_day, utc_day
from feedlens.session import cut_lineage
from feedlens.sources.feeds import COUNT_COLUMNS, FEEDS, Feeds, kept_rows


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_date_check(feeds: Feeds) -> DataFrame:
    """Per feed: all rows, rows with a missing or unreadable date, rows with a null pincode."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(parse_day(F.col("date")).isNull()).alias("bad_dates"),
            F.count_if(F.col("pincode").isNull()).alias("null_pincodes"),
        ).select(F.lit(spec.name).alias("feed"), "rows", "bad_dates", "null_pincodes")
        for spec, df in feeds.items()
    ]
    return _union_all(parts)


def feed_null_check(feeds: Feeds) -> DataFrame:
    """Null cells per (feed, column) for every stored column; empty text is not null."""
    parts = []
    for spec, df in feeds.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])
            ).alias("x")
        )
        parts.append(stacked.select(F.lit(spec.name).alias("feed"), "x.column_name", "x.nulls"))
    return _union_all(parts)


def feed_repeat_rows(feeds: Feeds) -> DataFrame:
    """Per feed: rows, exact copies, and the same activity sent again in a later load.

    Two nested ``groupBy`` steps count distinct whole rows, then distinct rows without
    ``loaded_at``. One shuffle by a hash of the activity's values serves both, and spreads
    even the hottest postal code. Nulls group with nulls.
    """
    parts = []
    for spec, df in feeds.items():
        activity = [c for c in df.columns if c != "loaded_at"]
        df = df.repartition(*activity)
        whole = df.groupBy(*activity, "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
        per_activity = whole.groupBy(*activity).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        stats = per_activity.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("d_all"),
            F.count(F.lit(1)).alias("d_act"),
        )
        parts.append(
            stats.select(
                F.lit(spec.name).alias("feed"),
                "rows",
                (F.col("rows") - F.col("d_all")).alias("exact_copies"),
                (F.col("rows") - F.col("d_act")).alias("same_activity"),
            )
        )
    return _union_all(parts)


def feed_key_repeats(feeds: Feeds) -> DataFrame:
    """Per feed: kept rows, distinct (pincode, day) keys, rows beyond the first, distinct months.

    Days written in different text forms are the same key once parsed.
    """
    parts = []
    for spec, df in feeds.items():
        kept = df.select("pincode", parse_day(F.col("date")).alias("day")).where(
            F.col("day").isNotNull() & F.col("pincode").isNotNull()
        )
        per_day = kept.groupBy("pincode", "day").agg(F.count(F.lit(1)).alias("n"))
        per_month = per_day.groupBy("pincode", F.trunc("day", "month").alias("m")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys")
        )
        stats = per_month.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("kept_rows"),
            F.coalesce(F.sum("keys"), F.lit(0)).cast("long").alias("keys"),
            F.count(F.lit(1)).alias("month_keys"),
        )
        parts.append(
            stats.select(
                F.lit(spec.name).alias("feed"),
                "kept_rows",
                "keys",
                (F.col("kept_rows") - F.col("keys")).alias("extra_rows"),
                "month_keys",
            )
        )
    return _union_all(parts)


def late_row_report(feeds: Feeds) -> DataFrame:
    """Per feed and load lag in calendar months: rows and their share of the feed's good-date rows."""
    parts = []
    for spec, df in feeds.items():
        day = parse_day(F.col("date"))
        lag = months_between_days(utc_day("loaded_at"), F.col("day")).cast("int")
        good = df.select(day.alias("day"), "loaded_at").where(F.col("day").isNotNull())
        parts.append(good.groupBy(lag.alias("lag_months")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "feed", F.lit(spec.name)
        ))
    counts = _union_all(parts)
    # A handful of (feed, lag) rows: the feed total comes from a window over them.
    feed_rows = F.sum("rows").over(Window.partitionBy("feed"))
    return counts.select("feed", "lag_months", "rows", (F.col("rows") / feed_rows).alias("share")).orderBy(
        "feed", "lag_months"
    )


def feed_months(feeds: Feeds) -> DataFrame:
    """Kept rows of each feed per (pincode, month), for every key with a kept row."""
    per_key = kept_rows(feeds).groupBy("pincode", "month_start").agg(
        *[F.count_if(F.col("feed") == spec.name).alias(f"{spec.name}_rows") for spec in FEEDS]
    )
    return per_key.select("pincode", month_text("month_start").alias("month"), *[f"{spec.name}_rows" for spec in FEEDS])


def feed_gap_months(feeds: Feeds) -> DataFrame:
    """(pincode, month) keys where at least one feed delivered no kept row while another did."""
    return feed_months(feeds).where((F.col("bio_rows") == 0) | (F.col("demo_rows") == 0) | (F.col("enrol_rows") == 0))


def feed_silence_spells(feeds: Feeds) -> DataFrame:
    """Runs of consecutive months in which one feed delivered nothing for a postal code while
    another feed reported.

    A month counts as silent for a feed when the postal code has kept rows in that month
    from some feed but none from this one. A calendar month with no kept row from any feed
    ends a run. Gaps-and-islands over month numbers within (pincode, feed): a window holds
    one postal code's silent months of one feed, bounded by the reporting period.
    """
    per_key = feed_gap_months(feeds)
    silent = per_key.select(
        "pincode",
        "month",
        F.explode(
            F.array(*[F.when(F.col(f"{spec.name}_rows") == 0, F.lit(spec.name)) for spec in FEEDS])
        ).alias("feed"),
    ).where(F.col("feed").isNotNull())
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    order = Window.partitionBy("pincode", "feed").orderBy("m")
    islands = silent.withColumn("m", number).withColumn("island", F.col("m") - F.row_number().over(order))
    return islands.groupBy("pincode", "feed", "island").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
    ).drop("island")


def pincode_load_lag(feeds: Feeds, probs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per postal code and feed: kept rows and load lag in days (median, 90th percentile, max).

    The lag of a row is the number of days from its activity day to the UTC day it was
    loaded. Quantiles are exact with linear interpolation. Rows are first counted per
    (pincode, feed, lag) - map-side, so a postal code with a third of all rows reaches the
    shuffle as a few hundred lag counts - and ranks are then taken over those counts with a
    window per (pincode, feed), whose size is bounded by the number of distinct lags.
    """
    parts = []
    for spec, df in feeds.items():
        day = parse_day(F.col("date"))
        parts.append(
            df.where(day.isNotNull() & F.col("pincode").isNotNull()).select(
                "pincode", F.lit(spec.name).alias("feed"), F.datediff(utc_day("loaded_at"), day).alias("lag_days")
            )
        )
    hist = _union_all(parts).groupBy("pincode", "feed", "lag_days").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("pincode", "feed")
    running = group.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("last_rank", F.sum("n").over(running) - 1)
        .withColumn("first_rank", F.col("last_rank") - F.col("n") + 1)
        .withColumn("rows", F.sum("n").over(group))
    )

    def value_at(rank):
        return F.max(F.when((F.col("first_rank") <= rank) & (F.col("last_rank") >= rank), F.col("lag_days")))

    aggs = [F.max("rows").cast("long").alias("rows"), F.max("lag_days").alias("max_lag_days")]
    for i, q in enumerate(probs):
        h = F.lit(q) * (F.col("rows") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [value_at(lo).alias(f"lo{i}"), value_at(hi).alias(f"hi{i}"), F.max(h - lo).alias(f"frac{i}")]
    per = ranked.groupBy("pincode", "feed").agg(*aggs)
    names = {0.5: "median_lag_days", 0.9: "p90_lag_days"}
    quantiles = [
        (F.col(f"lo{i}") + F.col(f"frac{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(
            names.get(q, f"p{int(q * 100)}_lag_days")
        )
        for i, q in enumerate(probs)
    ]
    return per.select("pincode", "feed", "rows", *quantiles, "max_lag_days")


def feed_reconciliation(feeds: Feeds, master: DataFrame) -> DataFrame:
    """Per feed and month: kept raw rows, their count sum, and the master's total for that feed.

    The raw side is one aggregation over the kept rows (each row's other-feed counts are
    zero, so the sum of all seven counts is its own feed's sum); the master side is one
    aggregation by month, unpivoted to one row per feed.
    """
    kept = kept_rows(feeds)
    total = None
    for c in COUNT_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    raw = kept.groupBy("feed", month_text("month_start").alias("month")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum(total).cast("long").alias("raw_sum")
    )
    master_month = master.groupBy("month").agg(
        *[F.sum(spec.total_column).cast("long").alias(spec.name) for spec in FEEDS]
    )
    master_long = master_month.select(
        "month",
        F.explode(
            F.array(*[F.struct(F.lit(spec.name).alias("feed"), F.col(spec.name).alias("master_sum")) for spec in FEEDS])
        ).alias("x"),
    ).select("month", "x.feed", "x.master_sum")
    return raw.join(master_long, ["feed", "month"], "left").select(
        "feed", "month", "raw_rows", "raw_sum", F.coalesce(F.col("master_sum"), F.lit(0)).cast("long").alias("master_sum")
    ).orderBy("feed", "month")


def check_unique_key(df: DataFrame, keys=("pincode", "month")) -> DataFrame:
    """Rows beyond the first for each key (0 when the key is unique)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows")
    )


def check_no_nulls(df: DataFrame) -> DataFrame:
    """Null (and NaN) cells over all columns, in one aggregation."""
    terms = []
    for field in df.schema.fields:
        c = F.col(field.name)
        cond = c.isNull()
        if field.dataType.simpleString() in ("double", "float"):
            cond = cond | F.isnan(c)
        terms.append(F.count_if(cond))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.agg(total.cast("long").alias("null_cells"))


def monthly_active_entities_approx(spark: SparkSession, feeds: Feeds, exact_below: int = 1000,
                                   relative_error: float = 0.01) -> DataFrame:
    """Active postal codes per month from a HyperLogLog sketch, exact for small months.

    The sketch is one pass with map-side merged registers. Months whose estimate is small
    (below 1.25 times ``exact_below``) are recounted exactly on just their rows, so a small
    month is never reported with sketch error.
    """
    kept = kept_rows(feeds).select("pincode", "month_start")
    est = kept.groupBy("month_start").agg(F.approx_count_distinct("pincode", relative_error).alias("est"))
    small = est.where(F.col("est") < int(exact_below * 1.25)).select("month_start")
    exact = (
        kept.join(F.broadcast(small), "month_start")
        .groupBy("month_start")
        .agg(F.countDistinct("pincode").alias("exact"))
    )
    return est.join(exact, "month_start", "left").select(
        month_text("month_start").alias("month"),
        F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("entities_est"),
    ).orderBy("month")



# Leading or trailing white space of any kind, including no-break spaces.
EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_blanks(name: str):
    """Text without leading and trailing blanks of any kind (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(F.col(name), EDGE_BLANKS, "")


def pincode_directory(feeds: Feeds) -> DataFrame:
    """The canonical state and district of each postal code, with how many spellings occur.

    Names are compared after stripping edge blanks and lower-casing. A postal code's name pair
    is the one on most of its kept rows over all feeds, the alphabetically first on a tie; a
    postal code without any complete pair has null names. Each name is spelt as on most rows
    of all postal codes, so that a district never splits by spelling. Counting first by
    (pincode, name) lets map-side aggregation absorb a postal code with a large share of the
    rows before anything is shuffled.
    """
    parts = []
    for spec, df in feeds.items():
        parts.append(
            df.where(parse_day(F.col("date")).isNotNull() & F.col("pincode").isNotNull()).select(
                "pincode", strip_blanks("state").alias("state"), strip_blanks("district").alias("district")
            )
        )
    counted = cut_lineage(_union_all(parts).groupBy("pincode", "state", "district").agg(F.count(F.lit(1)).alias("rows")))
    names = counted.where((F.length("state") > 0) & (F.length("district") > 0)).withColumns(
        {"state_key": F.lower("state"), "district_key": F.lower("district")}
    )

    def spelling(name: str, *keys: str) -> DataFrame:
        """The most frequent spelling of each name; the first in byte order on a tie."""
        spelt = names.groupBy(*keys, name).agg(F.sum("rows").alias("rows"))
        return spelt.groupBy(*keys).agg(F.min_by(name, F.struct((-F.col("rows")).alias("r"), name)).alias(name))

    pairs = names.groupBy("pincode", "state_key", "district_key").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("spellings")
    )
    per_pin = pairs.groupBy("pincode").agg(
        F.min_by(
            F.struct("state_key", "district_key"), F.struct((-F.col("rows")).alias("r"), "state_key", "district_key")
        ).alias("name"),
        F.count(F.lit(1)).alias("name_pairs"),
        F.sum("spellings").cast("long").alias("spellings"),
    ).select("pincode", "name.*", "name_pairs", "spellings")
    named = per_pin.join(spelling("state", "state_key"), "state_key").join(
        spelling("district", "state_key", "district_key"), ["state_key", "district_key"]
    )
    return counted.select("pincode").distinct().join(named, "pincode", "left").select(
        "pincode",
        "state",
        "district",
        F.coalesce("name_pairs", F.lit(0)).cast("long").alias("name_pairs"),
        F.coalesce("spellings", F.lit(0)).cast("long").alias("spellings"),
    )


def load_resends(feeds: Feeds) -> DataFrame:
    """For each extract, the earlier extract of the same feed that it repeats most of.

    An extract is what one feed loaded on one calendar day (UTC). Its content is its set of
    distinct rows over all stored columns but ``loaded_at``; nulls equal each other. Returns
    (feed, load_day, content_rows, source_day, shared_rows, resent_share); the source is the
    earliest day on ties, and null if no row was loaded before. Rows without a load time are
    in no extract.

    Each distinct row is first reduced to the days on which it was loaded, and rows with the same
    days to a count. Only these counts are spread over pairs of days, so a row that every extract
    contains costs no more than any other.
    """
    parts = []
    for spec, df in feeds.items():
        content = [c for c in df.columns if c != "loaded_at"]
        days = df.where("loaded_at is not null").select(*content, utc_day("loaded_at").alias("_day")).groupBy(*content)
        days = days.agg(F.array_sort(F.collect_set("_day")).alias("_days")).groupBy("_days").agg(F.count("*").alias("rows"))
        parts.append(days.select(F.lit(spec.name).alias("feed"), F.col("_days").alias("days"), "rows"))
    counted = cut_lineage(_union_all(parts))
    loads = counted.select("feed", F.explode("days").alias("load_day"), "rows").groupBy("feed", "load_day").agg(F.sum("rows").alias("content_rows"))
    pairs = counted.where(F.size("days") > 1).select("feed", "days", "rows", F.explode("days").alias("load_day"))
    earlier = F.filter("days", lambda day: day < F.col("load_day"))
    shared = pairs.select("feed", "load_day", F.explode(earlier).alias("source_day"), "rows")
    shared = shared.groupBy("feed", "load_day", "source_day").agg(F.sum("rows").alias("shared_rows"))
    best = shared.groupBy("feed", "load_day").agg(F.min(F.struct((-F.col("shared_rows")).alias("n"), "source_day")).alias("best"))
    both = F.coalesce(-F.col("best.n"), F.lit(0)).cast("long")
    return loads.join(best, ["feed", "load_day"], "left").select(
        "feed", "load_day", "content_rows", F.col("best.source_day").alias("source_day"), both.alias("shared_rows"), (both / F.col("content_rows")).alias("resent_share")
    )
