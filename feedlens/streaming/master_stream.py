"""The master table and critical-ghost alerts maintained continuously from streamed feeds.

The three feeds are read as file streams (new files are picked up as they land, in
arrival order) and summed by (pincode, month) in Spark's state store. No watermark is set:
a row is accepted however late it arrives, so state holds one running total per master
key - exactly the size of the master itself.

Each micro-batch emits the keys it changed with their full running totals
(``outputMode('update')``). ``foreachBatch`` writes them to a change log partitioned by batch
id, overwriting only that batch's partition, so a batch replayed after a restart replaces
its own output instead of adding to it. The current master is the latest change of each key.

Alerts are derived in the same ``foreachBatch``: for each changed key the new critical
status is compared with the key's last alert event from earlier batches; a key turning
critical gets an ``alert`` event, a key leaving critical gets a ``withdraw`` event.

Rows with a bad date or a null pincode never reach the state; bad-date rows are appended
to a quarantine by a second streaming query as they arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import month_text
from feedlens.operators.detection import is_critical
from feedlens.operators.panel import MASTER_COLUMNS, monthly_rollup, score_panel, with_totals
from feedlens.session import glob_paths, path_exists
from feedlens.sources.feeds import FEEDS, TEXT_FORMAT, Feeds, bad_date_rows, kept_rows, typed_feed

EVENT_SCHEMA = "pincode bigint, month string, event string, total_txn bigint, SGI_Score double, batch_id bigint"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming deployment (all under one shared root)."""

    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/master_changes"

    @property
    def events(self) -> str:
        return f"{self.root}/alert_events"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/master_snapshots"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def stream_feeds(spark: SparkSession, source_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 suffix: str | None = None) -> Feeds:
    """Open the three feeds as file streams with the schema of what is already there.

    With ``fmt="csv"`` the files are headered text whose columns all stand in the same order;
    ``text_intake`` takes files whose headers differ or that hold damaged lines.
    """
    suffix = fmt if suffix is None else suffix
    base = source_dir.rstrip("/")
    out = []
    for spec in FEEDS:
        path = f"{base}/{spec.table}.{suffix}"
        options = TEXT_FORMAT if fmt == "csv" else {}
        schema = spark.read.format(fmt).options(**options).load(path).schema
        reader = spark.readStream.schema(schema).format(fmt).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A glob that matches exactly this name lets the source be a landing folder of
        # files or a single file alike (a plain file path is refused as a stream root).
        raw = reader.load(f"{base}/{spec.table}.{suffix[:-1]}[{suffix[-1]}]")
        out.append(typed_feed(spec, raw))
    return Feeds(*out)


#: The change log: changed master rows by batch.
CHANGE_SCHEMA = ", ".join(f"{c} {'string' if c == 'month' else 'bigint'}" for c in (*MASTER_COLUMNS, "batch_id"))


def _latest(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """The row with the largest ``order`` value per key (one aggregation, no window)."""
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def _last_snapshot(spark: SparkSession, paths: StreamPaths) -> int | None:
    marks = glob_paths(spark, f"{paths.snapshots}/upto=*/_SUCCESS")
    ids = [int(m.rsplit("/upto=", 1)[1].split("/", 1)[0]) for m in marks]
    return max(ids) if ids else None


def current_master(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The master as of the last completed batch: each key's latest running totals.

    Reads the newest compacted snapshot, if any, plus only the change-log partitions after
    it (partition pruning on ``batch_id``).
    """
    counts = [c for c in MASTER_COLUMNS if c not in ("pincode", "month")]
    upto = _last_snapshot(spark, paths)
    parts = []
    if path_exists(spark, paths.changes):
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(paths.changes)
        if upto is not None:
            changes = changes.where(F.col("batch_id") > upto)
        parts.append(changes.select(*MASTER_COLUMNS, "batch_id"))
    if upto is not None:
        snap = spark.read.parquet(f"{paths.snapshots}/upto={upto}")
        parts.append(snap.select(*MASTER_COLUMNS, F.lit(upto).cast("long").alias("batch_id")))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'month' else 'bigint'}" for c in MASTER_COLUMNS))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(both, ["pincode", "month"], "batch_id", counts).select(*MASTER_COLUMNS)


def compact(spark: SparkSession, paths: StreamPaths) -> int | None:
    """Write the current master as a snapshot so later reads skip the older change log.

    The snapshot is named after the last batch it covers; it is written in full before it
    is used, and earlier snapshots and change-log partitions are left in place.
    """
    if not path_exists(spark, paths.changes):
        return None
    last = spark.read.schema(CHANGE_SCHEMA).parquet(paths.changes).agg(F.max("batch_id")).first()[0]
    if last is None or last == _last_snapshot(spark, paths):
        return last
    current_master(spark, paths).write.mode("overwrite").parquet(f"{paths.snapshots}/upto={last}")
    return last


def current_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Keys whose last event is an alert, with their current volume and sync gap."""
    if not path_exists(spark, paths.events):
        return spark.createDataFrame([], "pincode bigint, month string, total_txn bigint, SGI_Score double")
    events = spark.read.schema(EVENT_SCHEMA).parquet(paths.events)
    last = _latest(events, ["pincode", "month"], "batch_id", ["event"])
    alerted = last.where(F.col("event") == "alert").select("pincode", "month")
    scored = score_panel(current_master(spark, paths))
    return alerted.join(scored, ["pincode", "month"]).select("pincode", "month", "total_txn", "SGI_Score")


def _batch_writer(spark: SparkSession, paths: StreamPaths, alerts: bool, compact_every: int | None = None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = with_totals(batch.withColumn("month", month_text("month_start"))).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            paths.changes
        )
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, paths)
        # A batch of bad-date rows only changes no key and writes no partition.
        if not alerts or not path_exists(spark, f"{paths.changes}/batch_id={batch_id}"):
            return
        now = score_panel(spark.read.parquet(f"{paths.changes}/batch_id={batch_id}").select(*MASTER_COLUMNS))
        now = now.select("pincode", "month", is_critical().alias("critical"), "total_txn", "SGI_Score")
        if path_exists(spark, paths.events):
            history = spark.read.schema(EVENT_SCHEMA).parquet(paths.events).where(F.col("batch_id") < batch_id)
            before = _latest(history, ["pincode", "month"], "batch_id", ["event"]).select(
                "pincode", "month", (F.col("event") == "alert").alias("was_critical")
            )
        else:
            before = spark.createDataFrame([], "pincode bigint, month string, was_critical boolean")
        joined = now.join(before, ["pincode", "month"], "left").withColumn(
            "was_critical", F.coalesce(F.col("was_critical"), F.lit(False))
        )
        events = joined.where(F.col("critical") != F.col("was_critical")).select(
            "pincode",
            "month",
            F.when(F.col("critical"), F.lit("alert")).otherwise(F.lit("withdraw")).alias("event"),
            "total_txn",
            "SGI_Score",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            paths.events
        )

    return write_batch


def start_master_stream(spark: SparkSession, feeds: Feeds, paths: StreamPaths, alerts: bool = False,
                        available_now: bool = True, processing_time: str | None = None,
                        compact_every: int | None = 50):
    """Start the running-total query and the quarantine query; returns both handles.

    Every ``compact_every`` batches the change log is compacted into a snapshot, so reads
    of the current master stay proportional to the master, not to the stream's history.
    """
    totals = monthly_rollup(kept_rows(feeds))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _batch_writer(spark, paths, alerts, compact_every)
    ).option(
        "checkpointLocation", paths.checkpoint("master")
    )
    quarantine = (
        bad_date_rows(feeds)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", paths.checkpoint("quarantine"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
        quarantine = quarantine.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
        quarantine = quarantine.trigger(processingTime=processing_time)
    return writer.start(), quarantine.start()


def run_until_caught_up(spark: SparkSession, feeds: Feeds, paths: StreamPaths, alerts: bool = False) -> None:
    """Consume everything available now, then stop (a scheduled run of the stream)."""
    handles = start_master_stream(spark, feeds, paths, alerts=alerts, available_now=True)
    for h in handles:
        h.awaitTermination()
        if h.exception() is not None:
            raise RuntimeError(f"stream failed: {h.exception()}")
