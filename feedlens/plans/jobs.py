"""End-to-end jobs that write their outputs: master build, ghost audit, behaviour profile,
the resumable audit run, and the flag-revision report.

Outputs are Parquet folders written with ``mode('overwrite')``. Spark's file commit
protocol moves task files into place only when the whole job commits, so a reader never
sees a half-written output. A stage is complete once its small manifest table (output
name and row count) has been written after all its outputs; a rerun skips complete
stages and redoes the rest.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import month_text
from feedlens.functions.scores import sync_gap
from feedlens.operators.detection import GAP, TIER2, critical_ghosts, repeat_offenders
from feedlens.operators.panel import MASTER_COLUMNS, build_master
from feedlens.operators.quality import feed_date_check
from feedlens.operators.segments import entity_profile, entity_segments, place_in_segments, segment_centres
from feedlens.plans.context import AuditContext
from feedlens.session import cut_lineage, files_state, path_exists, publish
from feedlens.sources.feeds import COUNT_COLUMNS, Feeds, bad_date_rows, kept_rows, read_feeds, write_feeds_text
from feedlens.sources.text_tables import GHOST_TYPES, SUMMARY_TYPES, TARGET_TYPES, read_typed_csv, write_csv

MANIFEST_SCHEMA = "output string, rows bigint, source string"


class StageFailed(RuntimeError):
    """A validation of a named stage failed; nothing of that stage was published."""

    def __init__(self, stage: str, message: str):
        super().__init__(f"{stage}: {message}")
        self.stage = stage


def write_table(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return its row count.

    The table is written beside ``path`` and takes its place only when complete, so a failed
    write leaves the old table readable. The old table stays beside it as
    ``<path>.replaced-<id>``. The count is observed while the rows are written (a named
    ``Observation``), so it costs no second pass over the data.
    """
    run = uuid.uuid4().hex[:12]
    seen = Observation(f"written-{run}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}.new-{run}")
    rows = int(seen.get["rows"])
    publish(df.sparkSession, f"{path}.new-{run}", path, f"{path}.replaced-{run}")
    return rows


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a committed Parquet table, or None when none is at ``path``.

    A table counts as committed once Spark's job commit has written its ``_SUCCESS`` marker.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class MasterBuild:
    master_rows: int
    quarantine_rows: int
    checks: DataFrame


def validate_master(master: DataFrame, stage: str = "master_build") -> None:
    """Raise ``StageFailed`` unless (pincode, month) is unique and no cell is null.

    Both checks run in one job: count rows and null cells per key, then total them.
    """
    null_cells = None
    for field in master.schema.fields:
        term = F.col(field.name).isNull().cast("long")
        null_cells = term if null_cells is None else null_cells + term
    per_key = master.groupBy("pincode", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(null_cells).alias("nulls")
    )
    row = per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls")
    ).first()
    if row["extra"]:
        raise StageFailed(stage, f"(pincode, month) repeats: {row['extra']} extra rows")
    if row["nulls"]:
        raise StageFailed(stage, f"{row['nulls']} null cells in the master")


def run_master_build(feeds: Feeds, out_dir: str) -> MasterBuild:
    """Build, validate and write the master and the bad-date quarantine under ``out_dir``.

    Rows with a bad date are set aside in ``quarantine`` with their feed name rather than stopping
    the run. They go there straight from the scan, while the master is aggregated; only rows that
    the master counts are shuffled. The master is validated before it is written.
    """
    # The master is written sorted by key. The sort's range partitioning already clusters
    # equal keys, so validating the sorted, cached rows needs no further shuffle.
    master = build_master(feeds).orderBy("pincode", "month").persist(StorageLevel.MEMORY_AND_DISK)

    def set_aside() -> tuple[int, DataFrame]:
        rows = write_table(bad_date_rows(feeds), f"{out_dir}/quarantine")
        write_table(feed_date_check(feeds), f"{out_dir}/feed_checks")
        return rows, master.sparkSession.read.parquet(f"{out_dir}/feed_checks")

    try:
        with ThreadPoolExecutor(max_workers=1) as pool:
            aside = pool.submit(set_aside)
            validate_master(master)
            master_rows = write_table(master, f"{out_dir}/master")
            quarantine_rows, checks = aside.result()
    finally:
        master.unpersist()
    return MasterBuild(master_rows, quarantine_rows, checks)


def run_ghost_audit(ctx: AuditContext, out_dir: str) -> dict[str, int]:
    """Write the ghost list (every critical month) and the labelled audit targets.

    The two outputs are independent; the ghost list is written while the segmentation that
    labels the targets runs.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        ghost = pool.submit(write_table, critical_ghosts(ctx.scored), f"{out_dir}/ghost_list")
        target_rows = write_table(audit_targets(ctx), f"{out_dir}/audit_targets")
        ghost_rows = ghost.result()
    return {"ghost_list": ghost_rows, "audit_targets": target_rows}


def audit_targets(ctx: AuditContext) -> DataFrame:
    """Repeat offenders with their segment label (null outside the segmentation scope).

    The segmentation decides only the label, never whether a postal code is listed.
    """
    offenders = repeat_offenders(ctx.scored)
    return (
        offenders.join(ctx.segments.assigned.select("pincode", "Category"), "pincode", "left")
        .select("pincode", "ghost_months", "Category")
        .orderBy(F.desc("ghost_months"), F.asc("pincode"))
    )


def run_behaviour_profile(ctx: AuditContext, out_dir: str) -> dict[str, int]:
    """Write the 18-column entity summary."""
    return {"entity_summary": write_table(ctx.profile.summary, f"{out_dir}/entity_summary")}


STAGES = ("master_build", "ghost_audit", "behaviour_profile")


def _manifest_path(out_dir: str, stage: str) -> str:
    return f"{out_dir}/_stages/{stage}"


def _finished(spark: SparkSession, out_dir: str, stage: str, source: str) -> bool:
    """Whether the stage's outputs were made from feeds in the state that ``source`` describes."""
    manifest = read_table(spark, _manifest_path(out_dir, stage), MANIFEST_SCHEMA)
    return manifest is not None and manifest.where(F.col("source") == source).limit(1).count() > 0


def audit_run(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet",
              stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Run master build, then ghost audit and behaviour profile; report rows per output.

    Resumable: a stage that finished on the same feed files is skipped; the others are redone
    whole, and all of them once a feed file was added, replaced or removed.
    The audit and profile stages read the written master, not the raw feeds; they do not
    depend on each other, so they are submitted together and their jobs overlap.
    """

    def finish(stage: str, written: dict[str, int]) -> None:
        manifest = spark.createDataFrame([(output, rows, source) for output, rows in written.items()], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("overwrite").parquet(_manifest_path(out_dir, stage))

    feeds = read_feeds(spark, source_dir, fmt)
    source = files_state(spark, [path for _, df in feeds.items() for path in df.inputFiles()])
    todo = [stage for stage in stages if not _finished(spark, out_dir, stage, source)]
    if "master_build" in todo:
        built = run_master_build(feeds, out_dir)
        finish("master_build", {"master": built.master_rows, "quarantine": built.quarantine_rows})
    later = [stage for stage in todo if stage != "master_build"]
    if later:
        master = read_table(spark, f"{out_dir}/master")
        if master is None:
            raise StageFailed(later[0], "the master table is missing; run master_build first")
        ctx = AuditContext(spark, master=master.select(*MASTER_COLUMNS))
        runners = {"ghost_audit": run_ghost_audit, "behaviour_profile": run_behaviour_profile}
        unknown = [stage for stage in later if stage not in runners]
        if unknown:
            raise ValueError(f"unknown stage {unknown[0]}")

        def run(stage: str) -> None:
            try:
                finish(stage, runners[stage](ctx, out_dir))
            except ValueError as exc:
                raise StageFailed(stage, str(exc)) from exc

        with ThreadPoolExecutor(max_workers=len(later)) as pool:
            for done in [pool.submit(run, stage) for stage in later]:
                done.result()
    report = None
    for stage in stages:
        m = read_table(spark, _manifest_path(out_dir, stage), MANIFEST_SCHEMA)
        report = m if report is None else report.unionByName(m)
    return report.select("output", "rows")


def text_audit(feeds: Feeds, out_dir: str) -> DataFrame:
    """Run the audit on feeds written as text and deliver its reports as text.

    Under ``out_dir``, ``feeds`` holds the three feeds as headered text, from which alone the audit
    works; ``ghost_list``, ``audit_targets`` and ``entity_summary`` under ``reports`` are its
    results, also as headered text. Returns one row for each postal code of the summary, with its
    ghost months, read back from those files.
    """
    spark = feeds.bio.sparkSession
    write_feeds_text(feeds, f"{out_dir}/feeds")
    run_master_build(read_feeds(spark, f"{out_dir}/feeds", "csv"), out_dir)
    ctx = AuditContext(spark, master=spark.read.parquet(f"{out_dir}/master"))
    reports = {
        "ghost_list": (critical_ghosts(ctx.scored), GHOST_TYPES),
        "audit_targets": (audit_targets(ctx), TARGET_TYPES),
        "entity_summary": (ctx.profile.summary, SUMMARY_TYPES),
    }
    for name, (report, _) in reports.items():
        write_csv(report, f"{out_dir}/reports/{name}")
    ghosts, targets, summary = (read_typed_csv(spark, f"{out_dir}/reports/{name}", types) for name, (_, types) in reports.items())
    per_pin = ghosts.groupBy("pincode").agg(F.count(F.lit(1)).alias("ghost_rows"), F.sum("total_txn").alias("ghost_txn"))
    return summary.join(per_pin, "pincode", "left").join(targets, "pincode", "left").select(
        "pincode", "months_total", "median_BDR", "high_BDR", "low_CBCR", "is_saturated",
        F.coalesce("ghost_rows", F.lit(0)).cast("long").alias("ghost_rows"),
        F.coalesce("ghost_txn", F.lit(0)).cast("long").alias("ghost_txn"),
        "ghost_months", "Category",
    )


def segment_shift(scored: DataFrame, out_dir: str, since: str = "2025-04") -> DataFrame:
    """Segments of postal codes before the month ``since``, and where their later months place them.

    The segmentation is fitted on the earlier months and written to ``out_dir``; later months are
    placed in the written segments, without another fit. Returns (pincode, early_category,
    late_category, moved); a category is null for a period in which the postal code is not active.
    Fewer active postal codes before ``since`` than segments are an error.
    """
    spark = scored.sparkSession
    early = cut_lineage(entity_profile(scored.where(F.col("month") < since)))
    late = entity_profile(scored.where(F.col("month") >= since))
    assigned = entity_segments(early).assigned
    write_table(assigned, f"{out_dir}/segments")
    write_table(segment_centres(early, assigned), f"{out_dir}/centres")
    before = spark.read.parquet(f"{out_dir}/segments").select("pincode", F.col("Category").alias("early_category"))
    after = place_in_segments(late, spark.read.parquet(f"{out_dir}/centres")).withColumnRenamed("Category", "late_category")
    moved = F.coalesce(F.col("early_category") != F.col("late_category"), F.lit(False))
    return before.join(after, "pincode", "full").select("pincode", "early_category", "late_category", moved.alias("moved"))


# ---------------------------------------------------------------------------
# Flags that change once late rows arrive
# ---------------------------------------------------------------------------

DEFAULT_REVISION_CUTOFF = dt.datetime(2026, 1, 11, 0, 0, tzinfo=dt.timezone.utc)


def ghost_flag_revisions(feeds: Feeds, cutoff: dt.datetime = DEFAULT_REVISION_CUTOFF) -> DataFrame:
    """(pincode, month) keys whose critical flag differs between early and final data.

    Early master: rows loaded at or before ``cutoff``; final master: all rows. Both are
    summed in the same single aggregation - each kept row adds to the final sums and, when
    loaded early enough, to the early sums - so the feeds are scanned and shuffled once.
    """
    rows = kept_rows(feeds, with_loaded_at=True).withColumn("early", F.col("loaded_at") <= F.lit(cutoff))
    sums = rows.groupBy("pincode", "month_start").agg(
        F.count_if("early").alias("early_rows"),
        *[F.sum(c).alias(f"final_{c}") for c in COUNT_COLUMNS],
        *[F.sum(F.when(F.col("early"), F.col(c)).otherwise(F.lit(0))).alias(f"early_{c}") for c in COUNT_COLUMNS],
    )

    def side(tag: str):
        bio = F.col(f"{tag}_bio_child") + F.col(f"{tag}_bio_adult")
        demo = F.col(f"{tag}_demo_child") + F.col(f"{tag}_demo_adult")
        enrol = F.col(f"{tag}_enrol_infant") + F.col(f"{tag}_enrol_child") + F.col(f"{tag}_enrol_adult")
        total = bio + demo + enrol
        sgi = sync_gap(bio, demo)
        return total, sgi, (sgi > F.lit(GAP)) & (total > F.lit(TIER2))

    e_total, e_sgi, e_crit = side("early")
    f_total, f_sgi, f_crit = side("final")
    present = F.col("early_rows") > 0
    out = sums.select(
        "pincode",
        month_text("month_start").alias("month"),
        (present & e_crit).alias("early_critical"),
        f_crit.alias("final_critical"),
        F.when(present, e_total).otherwise(F.lit(0)).cast("long").alias("early_total"),
        f_total.cast("long").alias("final_total"),
        F.when(present, e_sgi).alias("early_sgi"),
        f_sgi.alias("final_sgi"),
    )
    return out.where(F.col("early_critical") != F.col("final_critical"))
