"""How ghost flags and audit targets develop as feed rows are loaded.

The functions take kept feed rows with ``pincode``, ``month_start``, ``loaded_at`` and the seven
counts. Rows are first summed per postal code, month and step of load time; running sums over
the steps then give the master row as it stood at each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import month_of, month_text, months_between_days, utc_day
from feedlens.functions.scores import sync_gap
from feedlens.operators.detection import GAP, TIER2

KEY = ("pincode", "month_start")


def _critical(gap: float, tier2: int) -> Column:
    return (sync_gap(F.col("bio"), F.col("demo")) > F.lit(gap)) & (F.col("total") > F.lit(tier2))


def _loaded_so_far(rows: DataFrame, step: Column) -> DataFrame:
    """(pincode, month_start, step, added, bio, demo, total) per step at which rows of a key arrived.

    ``added`` is the volume that the step brought, the others are sums up to the step. Rows
    with a null step come last.
    """
    bio, demo = F.col("bio_child") + F.col("bio_adult"), F.col("demo_child") + F.col("demo_adult")
    enrol = F.col("enrol_infant") + F.col("enrol_child") + F.col("enrol_adult")
    steps = rows.groupBy(*KEY, step.alias("step")).agg(F.sum(bio).alias("bio"), F.sum(demo).alias("demo"), F.sum(bio + demo + enrol).alias("added"))
    before = Window.partitionBy(*KEY).orderBy(F.asc_nulls_last("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        *KEY, "step", "added", F.sum("bio").over(before).alias("bio"), F.sum("demo").over(before).alias("demo"), F.sum("added").over(before).alias("total")
    )


def _flag_changes(rows: DataFrame, step: Column, gap: float, tier2: int) -> DataFrame:
    """(pincode, month_start, step, change): 1 where a month turns critical, -1 where it stops being so."""
    flagged = _loaded_so_far(rows.where("loaded_at is not null"), step).withColumn("flag", _critical(gap, tier2).cast("int"))
    change = F.col("flag") - F.lag("flag", 1, 0).over(Window.partitionBy(*KEY).orderBy("step"))
    return flagged.withColumn("change", change).where("change <> 0").select(*KEY, "step", "change")


def ghost_persistence_by_load(rows: DataFrame, share_lags: int = 6, gap: float = GAP, tier2: int = TIER2) -> DataFrame:
    """For every critical month of the final master, how its volume and flag built up by load lag.

    A row's lag is the number of calendar months from its activity month to the month it was
    loaded (UTC), 0 if it was loaded earlier. ``lag{k}_share``, for k up to ``share_lags``, is
    the share of the final volume loaded within ``k`` months; ``critical_from_lag`` is the first
    lag, however long, at which the rows loaded so far already made the month critical.
    """
    lag = months_between_days(utc_day("loaded_at"), F.col("month_start"))
    so_far = _loaded_so_far(rows, F.when(lag < 0, 0).otherwise(lag))
    final = F.struct(F.col("step").isNull(), "step")
    shares = [F.coalesce(F.sum(F.when(F.col("step") <= k, F.col("added"))), F.lit(0)).alias(f"lag{k}") for k in range(share_lags + 1)]
    months = so_far.groupBy(*KEY).agg(
        *[F.max_by(c, final).alias(c) for c in ("bio", "demo", "total")], *shares, F.min(F.when(_critical(gap, tier2), F.col("step"))).alias("critical_from_lag")
    )
    return months.where(_critical(gap, tier2)).select(
        "pincode",
        month_text("month_start").alias("month"),
        F.col("total").cast("long").alias("total_txn"),
        sync_gap(F.col("bio"), F.col("demo")).alias("SGI_Score"),
        *[(F.col(f"lag{k}") / F.col("total")).alias(f"lag{k}_share") for k in range(share_lags + 1)],
        F.col("critical_from_lag").cast("int").alias("critical_from_lag"),
    )


def alert_latency(rows: DataFrame, gap: float = GAP, tier2: int = TIER2) -> DataFrame:
    """Every ghost alert with the load time that raised it and the one that withdrew it.

    Rows with the same ``loaded_at`` arrive together. A month can be alerted several times;
    an alert that still stands has neither ``withdrawn_at`` nor ``open_days``. Rows without a
    load time are left out.
    """
    changes = _flag_changes(rows, F.col("loaded_at"), gap, tier2)
    ends = changes.withColumn("withdrawn_at", F.lead("step").over(Window.partitionBy(*KEY).orderBy("step")))
    open_days = (F.unix_micros("withdrawn_at") - F.unix_micros("step")) / F.lit(86_400_000_000)
    return ends.where("change = 1").select(
        "pincode", month_text("month_start").alias("month"), F.col("step").alias("raised_at"), "withdrawn_at", open_days.alias("open_days")
    )


def target_history(rows: DataFrame, min_months: int = 2, gap: float = GAP, tier2: int = TIER2) -> DataFrame:
    """Audit targets of every monthly release, as periods of an unchanged number of ghost months.

    A release is the first instant (UTC) of a month and knows the rows loaded before it.
    ``valid_to`` is the first release that no longer lists the postal code with the same count,
    null while the entry stands. Rows without a load time are in no release.
    """
    changes = _flag_changes(rows, F.add_months(month_of(utc_day("loaded_at")), 1), gap, tier2)
    per_release = changes.groupBy("pincode", "step").agg(F.sum("change").alias("change")).where("change <> 0")
    releases = Window.partitionBy("pincode").orderBy("step")
    periods = per_release.select(
        "pincode", F.sum("change").over(releases).alias("ghost_months"), F.col("step").alias("valid_from"), F.lead("step").over(releases).alias("valid_to")
    )
    return periods.where(F.col("ghost_months") >= min_months)
