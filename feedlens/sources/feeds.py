"""Readers for the three raw activity feeds.

Each feed is a table of daily activity rows: ``date`` (text), ``state``, ``district``,
``pincode``, a few age-band counts and ``loaded_at``. Columns are bound by header name, so
extra or reordered columns do not matter. Counts are cast to whole numbers by value, so a
text count written ``2012.0`` reads as 2012.

The feeds can be Parquet tables (the default) or headered text files as they land from the
source extracts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import month_of, month_text, parse_day


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed: its short name, table name and raw count column -> master column."""

    name: str
    table: str
    counts: tuple[tuple[str, str], ...]

    @property
    def raw_counts(self) -> list[str]:
        return [raw for raw, _ in self.counts]

    @property
    def master_counts(self) -> list[str]:
        return [out for _, out in self.counts]

    @property
    def total_column(self) -> str:
        return f"{self.name}_total"


# The three feeds, their raw age-band columns and the master columns they sum into.
BIO = FeedSpec("bio", "bio_updates", (("bio_age_5_17", "bio_child"), ("bio_age_17_", "bio_adult")))
DEMO = FeedSpec("demo", "demo_updates", (("demo_age_5_17", "demo_child"), ("demo_age_17_", "demo_adult")))
ENROL = FeedSpec(
    "enrol",
    "enrol_updates",
    (("age_0_5", "enrol_infant"), ("age_5_17", "enrol_child"), ("age_18_greater", "enrol_adult")),
)
FEEDS: tuple[FeedSpec, ...] = (BIO, DEMO, ENROL)
KEY_COLUMNS = ("pincode", "month")
COUNT_COLUMNS = tuple(c for spec in FEEDS for c in spec.master_counts)


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds as DataFrames, in the order bio, demo, enrol."""

    bio: DataFrame
    demo: DataFrame
    enrol: DataFrame

    def items(self) -> list[tuple[FeedSpec, DataFrame]]:
        return [(BIO, self.bio), (DEMO, self.demo), (ENROL, self.enrol)]

    def map(self, fn) -> "Feeds":
        return Feeds(*(fn(spec, df) for spec, df in self.items()))


def whole_count(c: Column) -> Column:
    """Cast a count to ``bigint`` by value: ``2012``, ``2012.0`` and 2012.0 all give 2012."""
    return c.try_cast("decimal(38,6)").cast("long")


#: Comma-separated text in which a quoted cell may hold commas, line breaks, backslashes and edge
#: blanks; a quote inside it is doubled.
TEXT_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: Rows of a text file; a file with line breaks inside cells is read by one task.
TEXT_FILE_ROWS = 2_000_000

_INTEGRAL = {"bigint", "int", "smallint", "tinyint"}


def _as_long(raw: DataFrame, name: str) -> Column:
    # Integer columns (typed Parquet) pass through; text and decimals are cast by value.
    if raw.schema[name].dataType.simpleString() in _INTEGRAL:
        return F.col(name).cast("long")
    return whole_count(F.col(name))


def read_feed(spark: SparkSession, path: str, spec: FeedSpec, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed by header name.

    ``fmt`` is ``parquet`` or ``csv`` (headered text, read as strings and cast by name).
    A missing path raises ``FileNotFoundError`` naming the feed.
    """
    try:
        if fmt == "csv":
            raw = spark.read.options(**TEXT_FORMAT).csv(path)
        else:
            raw = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"{spec.name} feed not found: {path}") from exc
        raise
    present = set(raw.columns)
    missing = [c for c in ("date", "pincode", *spec.raw_counts) if c not in present]
    if missing:
        raise ValueError(f"{spec.name} feed at {path} lacks columns {missing}")
    return typed_feed(spec, raw)


def typed_feed(spec: FeedSpec, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns of a feed that the library uses, by name and with their types, and those in ``keep`` as they are."""
    present = set(raw.columns)
    cols = [
        F.col("date").cast("string").alias("date"),
        (F.col("state").cast("string") if "state" in present else F.lit(None).cast("string")).alias("state"),
        (F.col("district").cast("string") if "district" in present else F.lit(None).cast("string")).alias(
            "district"
        ),
        _as_long(raw, "pincode").alias("pincode"),
        *[_as_long(raw, c).alias(c) for c in spec.raw_counts],
        (F.col("loaded_at").try_cast("timestamp") if "loaded_at" in present else F.lit(None).cast("timestamp")).alias(
            "loaded_at"
        ),
        *keep,
    ]
    return raw.select(*cols)


def stored_feeds(spark: SparkSession, source_dir: str) -> Feeds:
    """The three Parquet feeds with every column as stored, for checks of the raw data."""
    return Feeds(*(spark.read.parquet(f"{source_dir.rstrip('/')}/{spec.table}.parquet") for spec in FEEDS))


def read_feeds(spark: SparkSession, source_dir: str, fmt: str = "parquet", suffix: str | None = None) -> Feeds:
    """Read the three feeds from ``source_dir/<table>.<suffix>`` (suffix defaults to ``fmt``)."""
    suffix = fmt if suffix is None else suffix
    base = source_dir.rstrip("/")
    return Feeds(*(read_feed(spark, f"{base}/{spec.table}.{suffix}", spec, fmt) for spec in FEEDS))


def write_feeds_text(feeds: Feeds, folder: str) -> None:
    """Write the feeds as headered text to ``folder/<table>.csv``, for ``read_feeds(fmt="csv")``."""
    for spec, df in feeds.items():
        text = df.write.options(**TEXT_FORMAT, quoteAll=True, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        text.option("maxRecordsPerFile", TEXT_FILE_ROWS).csv(f"{folder}/{spec.table}.csv")


def parsed_rows(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Raw rows with ``feed`` name, the parsed ``day`` and its month (null for a bad date)."""
    day = parse_day(F.col("date"))
    return raw.select(
        F.lit(spec.name).alias("feed"),
        F.col("date").alias("date_text"),
        "pincode",
        "loaded_at",
        day.alias("day"),
        *spec.raw_counts,
    ).withColumn("month_start", month_of("day"))


def feed_parse(feeds: Feeds) -> DataFrame:
    """Every raw row of the three feeds with its date parsed, copies included.

    Columns: feed, date_text, pincode, loaded_at, date (null when the text is no valid day),
    month (``yyyy-MM`` or null).
    """
    parts = [
        parsed_rows(spec, df).select(
            "feed",
            "date_text",
            "pincode",
            "loaded_at",
            F.col("day").alias("date"),
            month_text("month_start").alias("month"),
        )
        for spec, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kept_rows(feeds: Feeds, with_loaded_at: bool = False) -> DataFrame:
    """Rows the master counts - good date and non-null pincode - in one wide union.

    Every row carries all seven master count columns: its own feed's counts (null as 0) and
    zeros for the other feeds, so a single aggregation builds the master. Copies are kept.
    """
    parts = []
    for spec, df in feeds.items():
        p = parsed_rows(spec, df).where(F.col("day").isNotNull() & F.col("pincode").isNotNull())
        cols = [F.col("feed"), F.col("pincode"), F.col("month_start")]
        if with_loaded_at:
            cols.append(F.col("loaded_at"))
        for other in FEEDS:
            for raw, out in other.counts:
                if other.name == spec.name:
                    cols.append(F.coalesce(F.col(raw), F.lit(0).cast("long")).alias(out))
                else:
                    cols.append(F.lit(0).cast("long").alias(out))
        parts.append(p.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_date_rows(feeds: Feeds) -> DataFrame:
    """Raw rows whose date is missing or unreadable, tagged with their feed: the quarantine.

    Columns: feed, date_text, state, district, pincode, the seven master count columns (the
    row's own feed filled, the others null) and loaded_at.
    """
    parts = []
    for spec, df in feeds.items():
        own = dict((out, raw) for raw, out in spec.counts)
        counts = [
            (F.col(own[c]) if c in own else F.lit(None).cast("long")).alias(c) for c in COUNT_COLUMNS
        ]
        parts.append(
            df.where(parse_day(F.col("date")).isNull()).select(
                F.lit(spec.name).alias("feed"),
                F.col("date").alias("date_text"),
                "state",
                "district",
                "pincode",
                *counts,
                "loaded_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
