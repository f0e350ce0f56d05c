"""The master kept as one replaceable part per activity month.

A merge adds newly loaded feed rows to the stored master and writes only the months that got
some. Nothing is changed in place: a merge writes its months to a folder of its own and then commits
a small version table that says in which folder each month lies. Readers follow the last
committed version, so they see the old master until the new one is complete, and a merge that
stops half-way leaves nothing but unused folders. One merge may run at a time.

    <state>/months/run=<id>/month=<yyyy-MM>   master rows of one month
    <state>/quarantine/run=<id>               rows of that run whose date cannot be read
    <state>/versions/<id>                     the months of the master after that run
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import month_text, utc_day
from feedlens.operators.panel import MASTER_COLUMNS, monthly_rollup, with_totals
from feedlens.session import cut_lineage, glob_paths
from feedlens.sources.feeds import COUNT_COLUMNS, Feeds, bad_date_rows, kept_rows

VERSION_SCHEMA = "version bigint, bound_micros bigint, month string, run string, master_rows bigint, total_txn bigint, written boolean"
_STORED = ", ".join(f"{c} bigint" for c in MASTER_COLUMNS if c != "month") + ", run string, month string"


def epoch_micros(time: dt.datetime) -> int:
    """Microseconds since 1970 in UTC; a time without a zone is taken as UTC."""
    if time.tzinfo is None:
        time = time.replace(tzinfo=dt.timezone.utc)
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


class MonthlyMaster:
    """A stored master under ``state_dir``, merged and read month by month."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")

    def versions(self) -> DataFrame:
        """The months of every committed version; a version without any has one row with a null month."""
        marks = glob_paths(self.spark, f"{self.state_dir}/versions/*/_SUCCESS")
        if not marks:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*(m.removesuffix("/_SUCCESS") for m in marks))

    def _latest(self) -> list[Row]:
        rows = self.versions().collect()
        last = max((row.version for row in rows), default=None)
        return [row for row in rows if row.version == last]

    def read_months(self, months: list[Row]) -> DataFrame:
        """The master rows of some months, each given with the run that wrote it."""
        base = f"{self.state_dir}/months"
        if not months:
            return self.spark.createDataFrame([], _STORED).select(*MASTER_COLUMNS)
        paths = [f"{base}/run={row.run}/month={row.month}" for row in months]
        return self.spark.read.schema(_STORED).option("basePath", base).parquet(*paths).select(*MASTER_COLUMNS)

    def read(self) -> DataFrame:
        """The master after the last complete merge, empty before the first."""
        return self.read_months(self.current_months())

    def current_months(self) -> list[Row]:
        """The months of the last committed version, with the run that wrote each."""
        return [row for row in self._latest() if row.month is not None]

    def quarantine(self) -> DataFrame:
        """Rows that committed merges set aside because their date cannot be read."""
        runs = [row.run for row in self.versions().where("month is null").collect()]
        base = f"{self.state_dir}/quarantine"
        if not runs:
            raise FileNotFoundError(f"no merge has been committed under {self.state_dir}")
        return self.spark.read.option("basePath", base).parquet(*(f"{base}/run={run}" for run in runs)).drop("run")

    def merge(self, feeds: Feeds, bound: dt.datetime | int | None = None) -> int:
        """Add the rows loaded after the last merge's bound and up to ``bound``; return the new version.

        ``bound`` is a time (UTC if it names no zone) or microseconds since 1970; None takes all
        that is there. Rows without a load time belong to the first merge. A merge that finds no
        new rows moves the bound and writes no month.
        """
        bound = epoch_micros(bound) if isinstance(bound, dt.datetime) else bound
        before = self._latest()
        previous = before[0].bound_micros if before else None
        loaded = F.unix_micros("loaded_at")
        fresh = F.lit(True) if bound is None else loaded <= bound
        fresh = fresh & (loaded > previous) if previous is not None else fresh | loaded.isNull()
        kept, bad = kept_rows(feeds, with_loaded_at=True).where(fresh), bad_date_rows(feeds).where(fresh)
        if bound is None:
            newest = [df.agg(F.max(loaded)).first()[0] for df in (kept, bad)]
            bound = max((m for m in [*newest, previous] if m is not None), default=None)
        return self._add(kept, bad, bound, before)

    def _add(self, kept: DataFrame, bad: DataFrame, bound: int | None, before: list[Row]) -> int:
        """Add kept rows to the version ``before``, set bad ones aside, and commit the result."""
        run = uuid.uuid4().hex
        added = monthly_rollup(kept).withColumn("month", month_text("month_start")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = {row.month for row in added.select("month").distinct().collect()}
            old = {row.month: row for row in before if row.month is not None}
            written = []
            if touched:
                stored = self.read_months([row for month, row in old.items() if month in touched])
                both = added.select("pincode", "month", *COUNT_COLUMNS).unionByName(stored.select("pincode", "month", *COUNT_COLUMNS))
                # A month has one row per postal code, so one task can write it as one file.
                months = with_totals(monthly_rollup(both, ("pincode", "month"))).repartition("month")
                months.write.partitionBy("month").parquet(f"{self.state_dir}/months/run={run}")
                now = self.read_months([Row(month=month, run=run) for month in touched])
                total = F.sum(F.col("bio_total") + F.col("demo_total") + F.col("enrol_total"))
                written = now.groupBy("month").agg(F.count("*").alias("n"), total.alias("txn")).collect()
        finally:
            added.unpersist()
        bad.write.parquet(f"{self.state_dir}/quarantine/run={run}")

        version = before[0].version + 1 if before else 1
        rows = [(version, bound, None, run, 0, 0, False)]
        rows += [(version, bound, row.month, run, row.n, row.txn, True) for row in written]
        rows += [(version, bound, m, row.run, row.master_rows, row.total_txn, False) for m, row in old.items() if m not in touched]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{self.state_dir}/versions/{run}")
        return version


def merge_by_load_month(feeds: Feeds, state_dir: str) -> DataFrame:
    """Merge the feeds in one run per calendar month (UTC) of load time, and report what each run wrote.

    Returns (run, month, master_rows, total_txn): for each run, named after its load month, the
    activity months it rewrote with their size right after it. Load months that were merged
    before are not taken again, so the job can be repeated after a stop and as feeds grow.
    The feeds are read once, however many load months they hold.
    """
    store = MonthlyMaster(feeds.bio.sparkSession, state_dir)
    done = store.versions().agg(F.max("bound_micros")).first()[0]
    fresh = F.lit(True) if done is None else F.unix_micros("loaded_at") > done
    load_month = month_text(utc_day("loaded_at")).alias("load_month")
    kept = cut_lineage(monthly_rollup(kept_rows(feeds, with_loaded_at=True).where(fresh).withColumn("load_month", load_month), ("pincode", "month_start", "load_month")))
    bad = cut_lineage(bad_date_rows(feeds).where(fresh).withColumn("load_month", load_month))
    months = sorted({row.load_month for row in kept.select("load_month").union(bad.select("load_month")).distinct().collect() if row.load_month})
    for month in months:
        first = dt.datetime.fromisoformat(f"{month}-01")
        # Rows without a load time belong to the first run of all.
        now = F.col("load_month") == month if done or month != months[0] else F.coalesce("load_month", F.lit(month)) == month
        end = epoch_micros((first + dt.timedelta(days=32)).replace(day=1)) - 1
        store._add(kept.where(now), bad.where(now).drop("load_month"), end, store._latest())
    run = month_text(utc_day(F.timestamp_micros("bound_micros")))
    return store.versions().where("written").select(run.alias("run"), "month", "master_rows", "total_txn")
